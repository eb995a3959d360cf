"""Test the CLI end to end, from file ingestion to reporting."""

import json
from datetime import date

import pytest

from casemart import cli
from casemart.plans.runs import RUN_LOG
from casemart.schemas import (
    BRONZE,
    FACTS,
    REGION_DIM,
    SILVER,
    STAGED_FACTS,
    STAGED_REGIONS,
)
from casemart.sources.database import URL_SETTING, Database
from tests.builders import (
    collect_sorted_values,
    make_fact,
    write_landing_file,
    make_csv_line,
    make_region,
    make_report,
    overwrite_table,
    write_parquet_file,
)


@pytest.fixture
def casemart(spark, warehouse, capsys):
    def run_cli(*argv):
        args = cli.build_parser().parse_args(["--warehouse", warehouse.root, *argv])
        exit_code = cli.run(spark, args)
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_pipeline_stages_run_individually(casemart, landing):
    write_landing_file(
        landing, "03-25-2025.csv", make_csv_line(), make_csv_line(country_region="KSA")
    )
    for command, field in [
        (("ingest", "--landing", landing.path, "03-25-2025.csv"), "rows_loaded"),
        (("cleanse",), "rows_kept"),
        (("load", "--date", "2025-03-25"), "fact_records"),
    ]:
        exit_code, output = casemart(*command)
        assert (exit_code, json.loads(output)[field]) == (0, 2)
    assert "Ksa" in casemart("sql", "SELECT country_region FROM region_dim")[1]
    assert "400.0" in casemart("query", "top_regions", "date_key=20250325")[1]
    assert "400.0" not in casemart("query", "top_regions", "factor=1")[1]


def test_failures_are_reported_in_exit_code_and_run_log(casemart, warehouse, landing):
    daily_args = ("daily", "--landing", landing.path, "--date", "2025-03-25")
    exit_code, output = casemart(*daily_args)
    assert exit_code == 1 and "03-25-2025.csv not found" in output
    write_landing_file(landing, "03-25-2025.csv", make_csv_line(deaths=-1))
    assert casemart(*daily_args)[0] == 1
    write_landing_file(landing, "03-25-2025.csv", make_csv_line())
    write_landing_file(landing, "stray.txt")
    assert casemart("backfill", "--landing", landing.path)[0] == 0
    assert collect_sorted_values(warehouse.read(RUN_LOG), "status") == [
        "failed",
        "refused",
        "success",
    ]


def test_malformed_batch_is_salvaged_rebuilt_and_corrected(
    spark, casemart, warehouse, landing
):
    # The malformed line is synthetic test data.
    write_landing_file(
        landing, "03-25-2025.csv", make_csv_line(), make_csv_line(deaths="few")
    )
    salvage_output = casemart("salvage", "--landing", landing.path, "03-25-2025.csv")[1]
    assert json.loads(salvage_output)["rows_quarantined"] == 1
    assert json.loads(casemart("rebuild")[1])["rows_written"]["case_facts"] == 1

    overwrite_table(warehouse, STAGED_REGIONS, [make_region("k1", "Belm")])
    key_map_path = f"{warehouse.root}-key-map"
    assert casemart("--output", key_map_path, "merge-regions") == (0, "")
    assert collect_sorted_values(spark.read.parquet(key_map_path), "action") == [
        "added"
    ]
    assert collect_sorted_values(warehouse.read(REGION_DIM), "country_region") == [
        "Arland",
        "Belm",
    ]

    for command, confirmed in (("append-facts", 5), ("upsert-facts", 6)):
        overwrite_table(warehouse, STAGED_FACTS, [make_fact(confirmed=confirmed)])
        assert casemart(command, f"delivery {confirmed}")[0] == 0
        assert collect_sorted_values(warehouse.read(FACTS), "confirmed") == [
            confirmed,
            100,
        ]


def test_streamed_rows_can_be_exported(spark, casemart, configure, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_parquet_file(inbox, BRONZE, [make_report(), make_report(deaths=-1)])
    casemart(
        "stream",
        "cleanse",
        "--inbox",
        str(inbox),
        "--checkpoint",
        str(tmp_path / "progress"),
    )
    export_args = ("export", "silver_reports", "--schema", "silver")
    assert casemart(*export_args)[0] == 1
    database = Database.of_session(spark)
    configure({URL_SETTING: database.url})
    assert json.loads(casemart(*export_args)[1]) == {
        "table": "silver_reports",
        "rows_written": 1,
    }
    assert collect_sorted_values(
        database.read("SELECT * FROM silver.silver_reports"), "deaths"
    ) == [4]
    casemart("load")
    assert casemart("publish-star")[1].count('"rows_written": 1') == 3
    query = "SELECT day_name, deaths FROM gold.case_facts JOIN gold.date_dim USING (date_key)"
    assert "Tuesday" in casemart("database-sql", query)[1]


def test_calendar_options_are_configurable(casemart, warehouse):
    overwrite_table(warehouse, BRONZE, [make_report(ingested_at=date(2021, 1, 1))])
    assert "|2020|      true|" in casemart("query", "calendar_iso_variant")[1]
    non_iso_output = casemart(
        "query", "calendar_iso_variant", "iso_year=false", "weekend=6 7"
    )[1]
    assert "|2021|     false|" in non_iso_output


def test_rejects_unknown_settings(casemart):
    assert casemart("query", "daily_totals", "colour=red") == (
        1,
        "casemart: daily_totals has no setting colour\n",
    )


def test_database_exchange_rejects_empty_table(casemart, warehouse):
    overwrite_table(warehouse, SILVER, [])
    exit_code, output = casemart("query", "database_exchange")
    assert exit_code == 1 and "no rows to append" in output
