"""Test batch jobs in an isolated warehouse: reruns, late data, rejected batches and failures."""

import hashlib
from dataclasses import astuple, replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from casemart.errors import ConstraintError, EmptyInputError
from casemart.plans import corrections, derived, gold, locations, regions, runs, silver
from casemart.reports import queries as reports
from casemart.reports import summaries
from casemart.schemas import (
    BRONZE,
    DATE_DIM,
    FACTS,
    GOLD,
    REGION_DIM,
    SILVER,
    STAGED_FACTS,
    STAGED_REGIONS,
)
from casemart.sources.table import Table
from casemart.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    HEADER,
    calendar_day,
    collect_sorted_values,
    snapshot_tables,
    make_fact,
    make_df,
    write_landing_file,
    make_csv_line,
    make_region,
    make_report,
    overwrite_table,
)
from tests.compare import assert_same_rows

EARLIER = date(2025, 3, 1)
LATER = date(2025, 3, 26)


def test_cleanse_defaults_to_latest_batch(warehouse):
    overwrite_table(
        warehouse,
        BRONZE,
        [
            make_report(),
            make_report(),
            make_report(deaths=-1),
            make_report(ingested_at=EARLIER),
        ],
    )
    assert silver.cleanse_batch(warehouse) == silver.CleanseReport(
        DAY, 3, 2, 1, "success"
    )
    assert silver.cleanse_batch(warehouse, EARLIER).rows_kept == 1
    silver.cleanse_batch(warehouse)
    assert collect_sorted_values(warehouse.read(SILVER), "ingested_at") == [
        EARLIER,
        DAY,
        DAY,
    ]


def test_batch_without_valid_rows_fails_and_preserves_silver(warehouse):
    overwrite_table(warehouse, BRONZE, [])
    assert silver.cleanse_batch(warehouse).status == "failed"
    overwrite_table(warehouse, SILVER, [make_report(confirmed=1)])
    overwrite_table(warehouse, BRONZE, [make_report(deaths=None)])
    assert silver.cleanse_batch(warehouse) == silver.CleanseReport(
        DAY, 1, 0, 1, "failed"
    )
    assert silver.cleanse_batch(warehouse, LATER).status == "failed"
    assert collect_sorted_values(warehouse.read(SILVER), "confirmed") == [1]


def test_not_null_violation_raises_before_write(warehouse):
    overwrite_table(
        warehouse, BRONZE, [make_report(), make_report(country_region=None)]
    )
    with pytest.raises(ConstraintError, match="1 clean rows"):
        silver.cleanse_batches(
            warehouse, rules=replace(silver.REPORT_RULES, required=())
        )
    assert not warehouse.table(SILVER).exists()


def test_overlong_regions_are_quarantined(spark, warehouse):
    silver_df = make_df(
        spark, SILVER, [make_report(), make_report(province_state="p" * 201)]
    )
    assert [
        gold.extend_regions(warehouse, silver_df).added.count() for _ in range(2)
    ] == [1, 0]
    assert_same_rows(
        warehouse.read(gold.OVERLONG_REGIONS), [("Arland", "p" * 201, DAY)]
    )


def test_gold_load_adds_dimensions_and_facts_idempotently(warehouse):
    day = date(2021, 1, 1)
    rows = [
        make_report(ingested_at=day, country_region=name)
        for name in ("Arland", "Arland", "Belm")
    ]
    overwrite_table(warehouse, SILVER, rows)
    assert gold.load_batch(warehouse) == gold.LoadReport(day, 3, "success", 1, 2, 3)
    assert_same_rows(
        warehouse.read(DATE_DIM),
        [(20210101, day, 5, 1, "Friday", 53, 1, "January", 1, 2021, False)],
    )
    snapshot = snapshot_tables(warehouse, GOLD)
    assert gold.load_batch(warehouse) == gold.LoadReport(day, 3, "success", 0, 0, 3)
    assert snapshot_tables(warehouse, GOLD) == snapshot


def test_existing_region_with_null_province_resolves_to_smallest_key(warehouse):
    overwrite_table(
        warehouse, REGION_DIM, [make_region("b", "Arland"), make_region("a", "Arland")]
    )
    overwrite_table(warehouse, SILVER, [make_report()])
    assert gold.load_batch(warehouse).region_dim_records == 0
    assert_same_rows(
        warehouse.read(FACTS), [(100, 4, 26, 70, 12.5, 4.0, "a", 20250325)]
    )


def test_new_region_key_does_not_collide_with_existing_key(warehouse):
    existing_key = hashlib.sha256(b"6:Arland|~").hexdigest()
    overwrite_table(warehouse, REGION_DIM, [make_region(existing_key, "ARLAND")])
    overwrite_table(warehouse, SILVER, [make_report()])
    gold.load_batch(warehouse)
    keys = dict(
        warehouse.read(REGION_DIM).select("country_region", "region_key").collect()
    )
    assert (
        collect_sorted_values(warehouse.read(FACTS), "region_key")
        == [keys["Arland"]]
        != [existing_key]
    )


def test_gold_load_rejects_entire_batch_with_overlong_name(warehouse):
    overwrite_table(
        warehouse, SILVER, [make_report(), make_report(province_state="p" * 201)]
    )
    assert gold.load_batch(warehouse) == gold.LoadReport(DAY, 2, "refused")
    assert not any(warehouse.table(spec).exists() for spec in GOLD)


def test_facts_with_missing_dimension_rows_are_rejected(spark, warehouse):
    with pytest.raises(ConstraintError, match="1 regions and 1 dates"):
        gold.build_validated_facts(warehouse, make_df(spark, SILVER, [make_report()]))


def test_late_batch_loads_to_gold_without_changing_newer_dates(
    spark, warehouse, landing
):
    write_landing_file(
        landing,
        "03-25-2025.csv",
        make_csv_line(),
        make_csv_line(active=-1),
        make_csv_line(country_region="belm"),
    )
    write_landing_file(landing, "03-01-2025.csv", make_csv_line(confirmed=5))
    first_run, late_run = (
        astuple(runs.run_day(warehouse, landing, day)) for day in (DAY, EARLIER)
    )
    assert first_run == ("03-25-2025.csv", 3, 2, 1, 1, 2, 2, 3, "success", "ok", None)
    assert late_run == ("03-01-2025.csv", 1, 1, 0, 1, 0, 1, 1, "success", "ok", None)
    totals = reports.daily_totals(spark, warehouse.root).collect()
    assert totals == [(20250325, 2, 200, 8), (20250301, 1, 5, 4)]

    backfill_warehouse = Warehouse.create(spark, f"{warehouse.root}-at-once")
    runs.backfill(backfill_warehouse, landing)
    assert snapshot_tables(backfill_warehouse) == snapshot_tables(warehouse)


def test_backfill_isolates_stage_failures_by_date(warehouse, landing):
    overwrite_table(
        warehouse,
        FACTS,
        [make_fact(date_key=key, confirmed=1) for key in (20250302, 20250303)],
    )
    write_landing_file(landing, "02-28-2025.csv", make_csv_line())
    write_landing_file(landing, "03-01-2025.csv")
    write_landing_file(landing, "03-02-2025.csv", make_csv_line(deaths=""))
    write_landing_file(
        landing, "03-03-2025.csv", make_csv_line(province_state="p" * 201)
    )
    write_landing_file(landing, "03-04-2025.csv", make_csv_line())
    results = runs.backfill(warehouse, landing, first=EARLIER)
    assert [(result.status, result.stopped_at) for result in results] == [
        ("refused", "landing"),
        ("failed", "silver"),
        ("failed", "gold"),
        ("success", None),
    ]
    assert collect_sorted_values(warehouse.read(FACTS), "confirmed") == [1, 1, 100]


def test_bronze_row_count_mismatch_stops_run(warehouse, landing, monkeypatch):
    write_landing_file(landing, "03-25-2025.csv", make_csv_line(), make_csv_line())
    original_read = landing.read
    monkeypatch.setattr(
        landing, "read", lambda accepted: original_read(accepted).limit(1)
    )
    result = runs.run_day(warehouse, landing, DAY)
    assert (result.rows_read, result.verified_count, result.stopped_at) == (
        2,
        1,
        "bronze",
    )
    assert not warehouse.table(SILVER).exists()


def test_retry_after_write_failures_matches_uninterrupted_run(
    spark, warehouse, landing, monkeypatch
):
    write_landing_file(
        landing,
        "03-25-2025.csv",
        make_csv_line(),
        make_csv_line(province_state="north"),
    )
    baseline_warehouse = Warehouse.create(spark, f"{warehouse.root}-undisturbed")
    runs.run_day(baseline_warehouse, landing, DAY)
    original_write = Table._write
    tables_to_fail = [FACTS, REGION_DIM, SILVER]

    def flaky_write(table, *args, **options):
        if tables_to_fail and table.spec == tables_to_fail[-1]:
            raise InterruptedError(tables_to_fail.pop().name)
        return original_write(table, *args, **options)

    monkeypatch.setattr(Table, "_write", flaky_write)
    while tables_to_fail:
        with pytest.raises(InterruptedError):
            runs.run_day(warehouse, landing, DAY)
    assert runs.run_day(warehouse, landing, DAY).region_dim_records == 0
    assert snapshot_tables(warehouse) == snapshot_tables(baseline_warehouse)


def test_rebuild_overwrites_silver_and_gold(warehouse):
    overwrite_table(
        warehouse,
        SILVER,
        [make_report(ingested_at=date(2020, 1, 1), country_region="Gone")],
    )
    gold.load_batch(warehouse)
    overwrite_table(warehouse, BRONZE, [])
    with pytest.raises(EmptyInputError):
        runs.rebuild_star(warehouse)
    assert warehouse.read(FACTS).count() == 1
    other_batch_rows = [
        make_report(ingested_at=EARLIER, active=-1),
        make_report(ingested_at=LATER, admin2="x"),
    ]
    overwrite_table(
        warehouse, BRONZE, [make_report(province_state="p" * 201), *other_batch_rows]
    )
    expected_counts = {
        "silver_reports": 2,
        "date_dim": 1,
        "region_dim": 1,
        "case_facts": 1,
    }
    assert runs.rebuild_star(warehouse) == runs.RebuildReport(
        expected_counts, [EARLIER], [DAY]
    )
    assert {
        name: len(rows)
        for name, rows in snapshot_tables(warehouse, [SILVER, *GOLD]).items()
    } == expected_counts


def test_refresh_restates_only_corrected_date(spark, warehouse):
    def load_and_refresh(rows, dates):
        warehouse.table(BRONZE).replace(make_df(spark, BRONZE, rows))
        silver.cleanse_batches(warehouse, dates)
        gold.load_batches(warehouse, dates)
        return derived.refresh(warehouse, dates)

    rows = [
        make_report(ingested_at=day, deaths=n, combined_key="A")
        for day in (EARLIER, DAY)
        for n in (-1, 1)
    ]
    assert load_and_refresh(rows, None) == derived.RefreshReport(2, 2, 2, 2)
    assert load_and_refresh(
        [make_report(deaths=7, combined_key="A")], [DAY]
    ) == derived.RefreshReport(0, 1, 1, 1)
    assert collect_sorted_values(
        warehouse.read(silver.REJECTED_REPORTS), "ingested_at"
    ) == [EARLIER]
    assert collect_sorted_values(
        warehouse.read(summaries.COUNTRY_TOTALS), "deaths"
    ) == [1, 7]


def test_restated_derived_tables_match_full_refresh(warehouse, landing):
    tables = [
        silver.REJECTED_REPORTS,
        locations.DEDUPLICATED_REPORTS,
        locations.LOCATION_HISTORY,
        summaries.COUNTRY_TOTALS,
        summaries.COUNTRY_COVERAGE,
    ]
    write_landing_file(
        landing, "03-01-2025.csv", make_csv_line(combined_key="A", lat=5.0)
    )
    incorrect_lines = make_csv_line(combined_key="A", lat=50.0), make_csv_line(
        combined_key="Q", deaths=-1
    )
    write_landing_file(landing, "03-25-2025.csv", *incorrect_lines)
    with pytest.raises(FileNotFoundError, match="no table"):
        derived.restate_day(warehouse, landing, DAY)
    runs.backfill(warehouse, landing)
    derived.refresh(warehouse)
    assert warehouse.read(locations.LOCATION_HISTORY).count() == 3

    write_landing_file(
        landing,
        "03-25-2025.csv",
        make_csv_line(combined_key="A", lat=5.0, country_region="Belm"),
    )
    derived.restate_day(warehouse, landing, DAY)
    restated_snapshot = snapshot_tables(warehouse, tables)
    assert collect_sorted_values(warehouse.read(locations.LOCATION_HISTORY), "lat") == [
        5.0
    ]
    sandbox = warehouse.sandbox(share=[BRONZE, *GOLD])
    derived.refresh(sandbox)
    assert snapshot_tables(sandbox, tables) == restated_snapshot


def test_control_character_line_is_ingested(warehouse, landing):
    header, valid_line = (text.partition(",")[2] for text in (HEADER, make_csv_line()))
    write_landing_file(landing, "03-25-2025.csv", valid_line, "\x1a", header=header)
    result = runs.run_day(warehouse, landing, DAY)
    assert (result.rows_read, result.verified_count, result.fact_records) == (2, 2, 1)


def test_name_exceeding_silver_length_limit_rejects_only_its_batch(warehouse):
    overwrite_table(
        warehouse,
        BRONZE,
        [make_report(province_state="ß" * 255), make_report(ingested_at=LATER)],
    )
    assert [result.status for result in silver.cleanse_batches(warehouse)] == [
        "refused",
        "success",
    ]
    assert collect_sorted_values(warehouse.read(SILVER), "ingested_at") == [LATER]


def test_rebuild_validation_failure_leaves_gold_unchanged(star, monkeypatch):
    snapshot = snapshot_tables(star, GOLD)
    overwrite_table(star, BRONZE, [make_report(country_region=None)])
    with pytest.raises(EmptyInputError):
        runs.rebuild_star(star)
    lenient_check = partial(
        silver.check_batches, rules=replace(silver.REPORT_RULES, required=())
    )
    monkeypatch.setattr(silver, "check_batches", lenient_check)
    with pytest.raises(ConstraintError):
        runs.rebuild_star(star)
    assert snapshot_tables(star, GOLD) == snapshot


@pytest.fixture
def star(warehouse):
    overwrite_table(warehouse, DATE_DIM, map(calendar_day, (EARLIER, DAY)))
    overwrite_table(
        warehouse, REGION_DIM, [make_region("k1", "Arland"), make_region("k2", "Belm")]
    )
    overwrite_table(
        warehouse,
        FACTS,
        [
            make_fact(),
            make_fact(),
            make_fact(region_key=None),
            make_fact(date_key=20250301),
        ],
    )
    return warehouse


def test_append_quarantines_invalid_rows_and_is_idempotent(spark, star):
    rows = [
        make_fact(region_key=None),
        make_fact(region_key="k9"),
        make_fact(date_key=1),
        make_fact(deaths=None),
    ]
    staged_df = make_df(spark, STAGED_FACTS, rows)
    existing_files = star.read(FACTS).inputFiles()
    assert corrections.append_facts(star, staged_df, "one") == corrections.AppendReport(
        {20250325: 1}, 3
    )
    assert corrections.append_facts(star, staged_df, "one").rows_appended == 0
    assert star.read(FACTS).count() == 5
    assert set(existing_files) < set(star.read(FACTS).inputFiles())
    reasons = collect_sorted_values(star.read(corrections.REJECTED_FACTS), "reason")
    assert reasons == ["missing", "unknown_date", "unknown_region"]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, star):
    latest_fact = make_fact(confirmed=2, staged_at=datetime(2025, 4, 2))
    rows = [
        latest_fact,
        latest_fact,
        make_fact(confirmed=1),
        make_fact(region_key="k2", confirmed=3),
    ]
    unaffected_files = star.table(FACTS).read([20250301]).inputFiles()
    for load_id in ("first", "again"):
        corrections.upsert_facts(star, make_df(spark, STAGED_FACTS, rows), load_id)
        assert collect_sorted_values(star.read(FACTS), "confirmed") == [
            2,
            2,
            3,
            100,
            100,
        ]
    assert star.table(FACTS).read([20250301]).inputFiles() == unaffected_files


def test_merge_regions_is_idempotent(spark, star):
    rows = [
        make_region("x", "Arland"),
        make_region("n2", "New"),
        make_region("n1", "New"),
        make_region("k2", "Other"),
    ]
    for staged_rows in (rows, rows[1:]):
        regions.merge_regions(star, make_df(spark, STAGED_REGIONS, staged_rows))
        assert collect_sorted_values(star.read(REGION_DIM), "region_key") == [
            "k1",
            "k2",
            "n1",
        ]
        key_map_df = star.read(regions.REGION_KEY_MAP).select(
            "region_key", "target_key"
        )
        assert_same_rows(
            key_map_df, [("x", "k1"), ("n2", "n1"), ("n1", "n1"), ("k2", None)]
        )


def test_late_batch_splits_location_history_version(spark, warehouse):
    def merge_history(fips_by_day):
        rows = [
            make_report(
                combined_key="A", ingested_at=date(2025, 1, day), fips=Decimal(code)
            )
            for day, code in fips_by_day.items()
        ]
        locations.update_history(warehouse, make_df(spark, BRONZE, rows))
        history = (
            warehouse.read(locations.LOCATION_HISTORY).orderBy("version").collect()
        )
        return [
            (row.fips, row.valid_from.day, row.valid_to and row.valid_to.day)
            for row in history
        ]

    assert merge_history({1: 7, 5: 7, 9: 8}) == [(7, 1, 9), (8, 9, None)]
    assert merge_history({3: 6}) == [(7, 1, 3), (6, 3, 5), (7, 5, 9), (8, 9, None)]
    assert merge_history({8: 8, 12: 8}) == [
        (7, 1, 3),
        (6, 3, 5),
        (7, 5, 8),
        (8, 8, None),
    ]
