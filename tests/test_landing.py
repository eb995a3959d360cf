"""Test validating, ingesting and restoring landing files, and quarantining malformed lines."""

from datetime import date, datetime
from pathlib import Path

import pytest

from casemart.errors import InvalidFileError
from casemart.plans import bronze
from casemart.plans.queries import daily_run
from casemart.plans.sql import INGESTED_REPORTS, LATEST_DAY_REPORT
from casemart.schemas import BRONZE
from casemart.sources.archive import restore_daily_deliveries, restore_deliveries
from casemart.sources.landing import LandingFolder
from casemart.sources.warehouse import Warehouse
from casemart.streaming.queries import file_arrival_stream
from casemart.streaming.sql import INGESTED_ROWS_PER_LAYER
from tests.builders import (
    DAY,
    HEADER,
    collect_sorted_values,
    write_landing_file,
    make_csv_line,
)
from tests.compare import assert_matches_sql, assert_same_rows, fetch

FILE_NAME = "03-25-2025.csv"


def test_ingest_casts_columns_and_sets_ingestion_date(warehouse, landing):
    write_landing_file(
        landing,
        FILE_NAME,
        make_csv_line(lat="33.93911"),
        make_csv_line(country_region="KSA", recovered="41727.0"),
        "",
    )
    assert bronze.ingest_file(warehouse, landing, FILE_NAME) == bronze.IngestReport(
        FILE_NAME, 2, 2, "ok", "success"
    )
    bronze_df = warehouse.read(BRONZE).select(
        "country_region", "lat", "recovered", "ingested_at"
    )
    assert_same_rows(
        bronze_df, [("Arland", 33.93911, 70, DAY), ("KSA", None, 41727, DAY)]
    )
    assert warehouse.read(BRONZE).first().last_update == datetime(
        2025, 3, 25, 5, 22, 52
    )


def test_ingest_handles_crlf_and_byte_order_mark(warehouse, landing):
    text = f'Deaths,Admin2\r\n1,"a, b"\r\n\r\n2,{"x" * 255}'
    Path(landing.path, FILE_NAME).write_bytes(text.encode("utf-8-sig"))
    bronze.ingest_file(warehouse, landing, FILE_NAME)
    assert_same_rows(
        warehouse.read(BRONZE).select("deaths", "admin2"), [(1, "a, b"), (2, "x" * 255)]
    )


def test_ingest_supports_day_first_file_names(spark, warehouse, landing):
    day_first_landing = LandingFolder(spark, landing.path, "dd-MM-yyyy")
    for name in ("25-03-2025.csv", "01-02-2025.csv"):
        write_landing_file(landing, name, make_csv_line())
    bronze.ingest_folder(warehouse, day_first_landing)
    assert collect_sorted_values(warehouse.read(BRONZE), "ingested_at") == [
        date(2025, 2, 1),
        DAY,
    ]
    assert day_first_landing.name_for(DAY) == "25-03-2025.csv"


def test_invalid_files_are_classified_without_blocking_valid_files(warehouse, landing):
    # The malformed files are synthetic test data.
    Path(landing.path, "01-01-2025.csv").touch()
    write_landing_file(landing, "01-02-2025.csv")
    write_landing_file(landing, "01-03-2025.csv", "1", header="Tests")
    write_landing_file(
        landing, "01-04-2025.csv", make_csv_line(), make_csv_line(admin2='"cut')
    )
    write_landing_file(landing, "01-05-2025.csv", make_csv_line(), HEADER)
    write_landing_file(landing, "01-06-2025.csv/a.csv", make_csv_line())
    write_landing_file(landing, "01-06-2025.csv/b.csv", "1", header="Deaths")
    write_landing_file(landing, FILE_NAME, make_csv_line())
    write_landing_file(landing, "notes [1].txt")
    assert [
        (r.verdict, r.rows_loaded) for r in bronze.ingest_folder(warehouse, landing)
    ] == [
        ("empty", 0),
        ("no_rows", 0),
        ("bad_header", 0),
        ("bad_line", 0),
        ("bad_value", 0),
        ("bad_header", 0),
        ("ok", 1),
        ("bad_name", 0),
    ]


def test_ingest_file_raises_for_missing_or_invalid_file(warehouse, landing):
    with pytest.raises(FileNotFoundError):
        bronze.ingest_file(warehouse, landing, FILE_NAME)
    write_landing_file(landing, FILE_NAME)
    with pytest.raises(InvalidFileError, match="no_rows"):
        bronze.ingest_file(warehouse, landing, FILE_NAME)
    assert not warehouse.table(BRONZE).exists()


def test_large_file_is_read_in_multiple_partitions(warehouse, landing, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    write_landing_file(
        landing, FILE_NAME, *(make_csv_line(confirmed=number) for number in range(500))
    )
    assert bronze.ingest_file(warehouse, landing, FILE_NAME).rows_read == 500
    assert collect_sorted_values(warehouse.read(BRONZE), "confirmed") == list(
        range(500)
    )
    assert len(warehouse.read(BRONZE).inputFiles()) > 4


def test_reingestion_overwrites_bronze_and_quarantine_rows(warehouse, landing):
    def ingest_lines(*lines):
        write_landing_file(landing, FILE_NAME, *lines)
        (result,) = bronze.ingest_with_quarantine(warehouse, *landing.files_and_lines())
        assert result.rows_loaded == warehouse.read(BRONZE).count()
        return result.rows_loaded, collect_sorted_values(
            warehouse.read(bronze.QUARANTINE), "line_text"
        )

    # The malformed line is synthetic test data.
    malformed_line = make_csv_line(deaths="few")
    assert ingest_lines(make_csv_line(), malformed_line, HEADER) == (
        1,
        [malformed_line, HEADER],
    )
    assert ingest_lines(malformed_line) == (0, [malformed_line])
    assert ingest_lines(make_csv_line(), make_csv_line()) == (2, [])


def test_quarantine_preserves_source_line_numbers(warehouse, landing, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    # The malformed lines are synthetic test data.
    malformed_line_ids = [2, 77, 78, 300]
    lines = [
        (
            make_csv_line(deaths=f"bad {n}")
            if n in malformed_line_ids
            else make_csv_line() * (n % 9 > 0)
        )
        for n in range(301)
    ]
    write_landing_file(landing, FILE_NAME, *lines[2:])
    bronze.ingest_with_quarantine(warehouse, *landing.files_and_lines())
    quarantined_df = warehouse.read(bronze.QUARANTINE).select("line_id", "line_text")
    assert_same_rows(
        quarantined_df,
        [(n, make_csv_line(deaths=f"bad {n}")) for n in malformed_line_ids],
    )


@pytest.mark.parametrize("lines_per_part", [100, 10**6])
def test_restored_part_files_preserve_content_and_line_order(
    spark, stored_dir, lines_per_part
):
    landing = restore_deliveries(Warehouse(spark, stored_dir), lines_per_part)
    latest_deliveries_sql = """
        SELECT file_name, header_line,
            (SELECT list(line_text ORDER BY line_id) FROM landing_lines WHERE file_id = f.file_id)
        FROM landing_files f
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC) = 1"""
    for name, header, expected_lines in fetch(stored_dir, latest_deliveries_sql):
        part_paths = sorted(Path(landing.path, name).glob("part-*"))
        part_lines = [
            path.read_text(encoding="utf-8").split("\n")[:-1] for path in part_paths
        ]
        assert (
            [lines[:1] for lines in part_lines]
            == [[header] * (header is not None)] * len(part_paths)
            != []
        )
        assert [line for lines in part_lines for line in lines[1:]] == (
            expected_lines or []
        )


def test_daily_restore_excludes_deliveries_for_other_dates(spark, awkward_dir):
    day = date(2025, 3, 1)
    ((restored_day, landing),) = restore_daily_deliveries(
        Warehouse(spark, awkward_dir), [day, date(1999, 1, 1)]
    )
    assert (restored_day, [entry.name for entry in landing.entries()]) == (
        day,
        ["03-01-2025.csv"],
    )


def test_multipart_delivery_ingestion_matches_reference_sql(
    spark, stored_dir, warehouse
):
    landing = restore_deliveries(Warehouse(spark, stored_dir), lines_per_part=150)
    assert len(list(Path(landing.path).glob("*/part-*"))) > len(landing.entries())
    reports = bronze.ingest_folder(warehouse, landing)
    assert all(r.rows_read == r.rows_loaded for r in reports if r.status == "success")
    assert_matches_sql(warehouse.read(BRONZE), stored_dir, INGESTED_REPORTS)


def test_daily_and_streaming_loads_support_multipart_deliveries(spark, awkward_dir):
    daily_df = daily_run(spark, awkward_dir, lines_per_part=5)
    assert_matches_sql(daily_df, awkward_dir, LATEST_DAY_REPORT)
    streamed_df = file_arrival_stream(
        spark, awkward_dir, instalments=1, lines_per_part=200
    )
    assert_matches_sql(streamed_df, awkward_dir, INGESTED_ROWS_PER_LAYER)
