"""Tests for streaming jobs, including micro-batch replay after a failure between write and commit."""

import os
import time
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from casemart.plans import runs
from casemart.schemas import BRONZE, DATE_DIM, FACTS, REGION_DIM, SILVER, STAGED_FACTS
from casemart.streaming import loads, runtime, views
from tests.builders import (
    DAY,
    NAN,
    calendar_day,
    collect_sorted_values,
    make_fact,
    write_landing_file,
    make_csv_line,
    make_region,
    make_report,
    overwrite_table,
    write_parquet_file,
)
from tests.compare import assert_same_rows


@pytest.fixture
def with_a_failure(monkeypatch):
    """Run a job until it has written its micro-batch, fail it before the commit, and restart it."""

    def start_failing_query(stream, batch_handler, *args, **options):
        def process_batch_and_fail(batch_df, load_id):
            batch_handler(batch_df, load_id)
            raise InterruptedError("stopped before the commit")

        return runtime.start(stream, process_batch_and_fail, *args, **options)

    def run_with_restart(start_job):
        with monkeypatch.context() as patch:
            for module in (loads, views):
                patch.setattr(module, "start", start_failing_query)
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                start_job().awaitTermination()
        start_job().awaitTermination()

    return run_with_restart


@pytest.fixture
def feed(spark, warehouse, tmp_path, with_a_failure):
    """Run batches of rows through a streaming job, forcing a replay of each batch.

    Each input file's modification time is set a month earlier than the previous file's.
    """

    def run_batches(job, spec, *batches):
        input_dir = tmp_path / "inbox"
        checkpoint = str(tmp_path / "checkpoint")
        input_dir.mkdir()
        stream = runtime.read_parquet_stream(spark, str(input_dir), spec)
        for index, rows in enumerate(batches):
            write_parquet_file(input_dir, spec, rows, name=f"part-{index}")
            mtime = time.time() - index * 31 * 86_400
            os.utime(input_dir / f"part-{index}.parquet", (mtime, mtime))
            with_a_failure(lambda: job(warehouse, stream, checkpoint))

    return run_batches


def test_each_landing_file_is_loaded_and_logged_once(
    warehouse, landing, tmp_path, with_a_failure
):
    def start_query():
        return loads.watch_landing(warehouse, landing, str(tmp_path / "checkpoint"))

    write_landing_file(landing, "03-25-2025.csv", make_csv_line(), make_csv_line())
    write_landing_file(landing, "read me (1).txt")
    Path(landing.path, "03-26-2025.csv").touch()
    with_a_failure(start_query)
    initial_files = warehouse.read(BRONZE).inputFiles()
    write_landing_file(landing, "03-01-2025.csv", make_csv_line())
    os.utime(Path(landing.path, "03-01-2025.csv"), (1e9, 1e9))
    start_query().awaitTermination()

    assert collect_sorted_values(warehouse.read(FACTS), "date_key") == [
        20250301,
        20250325,
        20250325,
    ]
    assert warehouse.read(REGION_DIM).count() == 1
    assert set(initial_files) < set(warehouse.read(BRONZE).inputFiles())
    assert_same_rows(
        warehouse.read(runs.RUN_LOG).select("file_name", "verdict"),
        [
            ("03-25-2025.csv", "ok"),
            ("read me (1).txt", "bad_name"),
            ("03-26-2025.csv", "empty"),
            ("03-01-2025.csv", "ok"),
        ],
    )


def test_polling_stream_processes_new_files(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = runtime.read_parquet_stream(spark, str(tmp_path / "inbox"), BRONZE)
    query = loads.cleanse_reports(
        warehouse, stream, str(tmp_path / "checkpoint"), poll_seconds=0.2
    )
    try:
        write_parquet_file(tmp_path, BRONZE, [make_report()], name="arriving")
        (tmp_path / "arriving.parquet").rename(tmp_path / "inbox" / "arrived.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(SILVER).count() == 1


def test_cleansing_preserves_source_duplicates_and_is_idempotent_on_replay(
    warehouse, feed
):
    oversized_report = make_report(province_state="P" + "p" * 255)
    feed(
        loads.cleanse_reports,
        BRONZE,
        [make_report(), make_report(deaths=-1)],
        [make_report(), oversized_report],
    )
    assert warehouse.read(SILVER).count() == 2
    assert collect_sorted_values(
        warehouse.read(loads.QUARANTINED_REPORTS), "province_state"
    ) == ["P" + "p" * 255]
    assert len(list(Path(warehouse.table(SILVER).path).glob("_loads/[!.]*"))) == 1


def test_star_schema_load_preserves_existing_facts_for_same_date(warehouse, feed):
    feed(
        loads.load_star,
        SILVER,
        [make_report()],
        [make_report(), make_report(province_state="p" * 201)],
    )
    counts = [warehouse.read(spec).count() for spec in (DATE_DIM, REGION_DIM, FACTS)]
    assert counts == [1, 1, 2]
    assert collect_sorted_values(
        warehouse.read(loads.QUARANTINED_REPORTS), "province_state"
    ) == ["p" * 201]


def test_deduplicates_across_restarts(warehouse, feed):
    undated_report = make_report(lat=1.0, ingested_at=None)
    first_batch = [
        make_report(lat=NAN),
        make_report(lat=0.0),
        make_report(lat=0.0),
        undated_report,
    ]
    second_batch = [
        make_report(lat=-NAN),
        make_report(lat=-0.0),
        make_report(lat=None),
        undated_report,
    ]
    feed(loads.pass_distinct, BRONZE, first_batch, second_batch)
    distinct_df = warehouse.read(loads.DISTINCT_REPORTS).select("lat")
    assert_same_rows(distinct_df, [(NAN,), (0.0,), (1.0,), (None,)])


def test_latest_corrections_span_micro_batches_and_supersede_older_ones(
    warehouse, feed
):
    overwrite_table(warehouse, DATE_DIM, [calendar_day(DAY)])
    overwrite_table(warehouse, REGION_DIM, [make_region("k1", "Arland")])
    overwrite_table(warehouse, FACTS, [make_fact()])
    latest_facts = [
        make_fact(confirmed=count, staged_at=datetime(2025, 4, 2)) for count in (1, 2)
    ]
    feed(
        loads.apply_corrections,
        STAGED_FACTS,
        latest_facts[:1],
        [make_fact(date_key=1)],
        [latest_facts[1], make_fact()],
    )
    assert collect_sorted_values(warehouse.read(FACTS), "confirmed") == [1, 2]


def test_totals_count_each_fact_once(warehouse, feed):
    overwrite_table(warehouse, REGION_DIM, [make_region("k1", "Arland")])
    feed(
        views.maintain_totals,
        FACTS,
        [make_fact(), make_fact(date_key=20250101)],
        [make_fact(confirmed=300)],
    )
    assert_same_rows(
        warehouse.read(views.LIVE_TOTALS).drop("last_load", "month_key"),
        [(20250325, "Arland", 2, 400, 8, 300), (20250101, "Arland", 1, 100, 4, 100)],
    )


def test_quality_metrics_count_each_row_once(warehouse, feed):
    feed(
        views.monitor_quality,
        BRONZE,
        [make_report(), make_report(deaths=None)],
        [make_report(deaths=-1)] * 2,
    )
    assert_same_rows(
        warehouse.read(views.QUALITY_METRICS), [(DAY, 4, 1, 2, 1, 0.75, None)]
    )


def test_late_arriving_report_does_not_overwrite_newer_report(warehouse, feed):
    late_report = make_report(
        combined_key="A", ingested_at=date(2025, 1, 1), confirmed=999
    )
    feed(
        views.maintain_current_figures,
        BRONZE,
        [make_report(combined_key=key) for key in "AB"],
        [late_report],
    )
    latest_df = warehouse.read(views.LATEST_REPORTS).select(
        "combined_key", "confirmed", "reports"
    )
    assert_same_rows(latest_df, [("A", 100, 2), ("B", 100, 1)])
