"""Test reports on small synthetic fact tables against hand-calculated results."""

from datetime import date, timedelta

import pytest

from casemart.reports import queries as reports
from casemart.schemas import DATE_DIM, FACTS, REGION_DIM
from tests.builders import calendar_day, make_fact, make_region, write_parquet_file
from tests.compare import assert_same_rows

MONDAY = date(2025, 3, 3)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


@pytest.fixture
def run(spark, tmp_path):
    """Return a report runner taking (region key, days since ``MONDAY``, confirmed, deaths) rows."""

    def run_report(query, rows):
        date_rows = {offset: calendar_day(day(offset)) for _, offset, _, _ in rows}
        facts = [
            make_fact(
                region_key=key,
                date_key=date_rows[n]["date_key"],
                confirmed=cases,
                deaths=deaths,
            )
            for key, n, cases, deaths in rows
        ]
        regions = [
            make_region("n", "Arland", "North"),
            make_region("a", "Arland"),
            make_region("b", "Belm"),
        ]
        for spec, table_rows in (
            (DATE_DIM, date_rows.values()),
            (REGION_DIM, regions),
            (FACTS, facts),
        ):
            write_parquet_file(tmp_path, spec, table_rows)
        return query(spark, str(tmp_path))

    return run_report


def test_month_end_rollup_uses_last_reported_date_per_region(run):
    rows = [
        ("n", 0, 5, 0),
        ("n", 9, 7, 0),
        ("n", 9, 1, 0),
        ("a", 2, 20, 0),
        ("b", 28, 300, 0),
    ]
    rollup_df = run(reports.month_end_rollup, rows)
    assert_same_rows(
        rollup_df.select(
            "level", "country_region", "province_state", "regions", "confirmed"
        ),
        [
            ("province", "Arland", "North", 1, 8),
            ("province", "Arland", None, 1, 20),
            ("province", "Belm", None, 1, 300),
            ("country", "Arland", None, 2, 28),
            ("country", "Belm", None, 1, 300),
            ("world", None, None, 3, 328),
        ],
    )


def test_weekly_increase_spans_missing_week(run):
    north_rows = [("n", 0, 4, 0), ("n", 6, 10, 0), ("n", 7, 14, 0), ("n", 20, 15, 0)]
    trend_df = run(
        reports.weekly_country_trend, [*north_rows, ("a", 3, 100, 0), ("a", 14, 109, 0)]
    )
    assert_same_rows(
        trend_df,
        [
            ("Arland", day(0), 2, 110, None, None),
            ("Arland", day(7), 1, 14, 4, None),
            ("Arland", day(14), 2, 124, 10, 2.5),
        ],
    )


def test_spike_alert_triggers_above_four_times_median_increase(run):
    # The increases are 1 to 7, then 16 (four times the median, 4), 19 (over four times 4.5) and -3.
    totals = [0, 1, 3, 6, 10, 15, 21, 28, 44, 63, 60]
    alerts_df = run(
        reports.spike_alerts, [("n", n, total, 0) for n, total in enumerate(totals)]
    )
    assert_same_rows(
        alerts_df, [("n", day(9), "spike", 19, 4.5), ("n", day(10), "drop", -3, 5.0)]
    )


def test_smoothing_extrapolates_trend_across_missing_days(run):
    # Day 1: level 110, trend 3. Day 3: level 65 + (110 + 6) / 2 = 123, trend 1.95 + 2.1 = 4.05.
    smoothed_df = run(
        reports.smoothed_trend, [("n", 0, 100, 0), ("n", 1, 120, 0), ("n", 3, 130, 0)]
    )
    assert_same_rows(
        smoothed_df.select("confirmed", "level", "projected_7d"),
        [(100, 100.0, 100.0), (120, 110.0, 131.0), (130, 123.0, 151.35)],
    )


def test_death_lag_correlation_detects_two_day_lag(run):
    # Cases and deaths each increase on one day. With n pairs at a misaligned lag, r = -1 / (n - 1).
    rows = [("n", n, 50 * (n >= 5), 3 * (n >= 7)) for n in range(17)]
    assert_same_rows(
        run(reports.death_lag_correlation, rows),
        [
            ("Arland", 0, 16, -1 / 15),
            ("Arland", 1, 15, -1 / 14),
            ("Arland", 2, 14, 1.0),
        ],
    )
