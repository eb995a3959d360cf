"""Test column expressions against plain Python equivalents."""

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casemart.functions import csv_fields, dates
from casemart.functions.keys import surrogate_key
from casemart.functions.text import WHITE_SPACE, replace_placeholders, title_case
from casemart.functions.values import median_of_sorted, rounded_rate
from casemart.schemas import REPORT_FIELDS
from casemart.session import create_local_df
from tests.builders import INF, calendar_day

FIELDS = {field.name: field for field in REPORT_FIELDS}


def evaluate_expression(spark, build_expr, values, sql_type="string", name="value"):
    df = create_local_df(spark, [(value,) for value in values], f"{name} {sql_type}")
    return [row[0] for row in df.select(build_expr(F.col(name))).collect()]


def test_title_case_capitalizes_after_every_non_letter(spark):
    expected = {
        "dATa": "Data",
        "Data,data": "Data,Data",
        "  DatA   ": "Data",
        "data data   ": "Data Data",
        "guinea-bissau": "Guinea-Bissau",
        "cote d'ivoire": "Cote D'Ivoire",
        "congo (kinshasa)": "Congo (Kinshasa)",
        "KSA": "Ksa",
        "McDonald": "Mcdonald",
        "\t\xa0a  b\tc\n": "A  B\tC",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, title_case, expected) == list(expected.values())


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aZ 7-'\t\xa0ßǆǄŉǰİıΣσςЖж山ªﬁéÉ", max_size=8),
        min_size=200,
        max_size=200,
    )
)
def test_title_case_matches_python(spark, texts):
    assert evaluate_expression(spark, title_case, texts) == [
        text.strip().lower().title() for text in texts
    ]


def test_title_case_handles_european_letters(spark):
    # Skip two letters whose uppercase forms need Unicode 16: Spark supports it, Python may not.
    characters = [chr(code) for code in range(0x20, 0x530) if chr(code) not in "ƛɤ"]
    texts = [
        template.format(character)
        for character in characters
        for template in ("{}a", "A{}a")
    ]
    assert evaluate_expression(spark, title_case, texts) == [
        text.strip().lower().title() for text in texts
    ]


def test_title_case_trims_all_unicode_whitespace(spark):
    assert evaluate_expression(spark, title_case, [f"{WHITE_SPACE}a{WHITE_SPACE}"]) == [
        "A"
    ]


def test_replace_placeholders_requires_exact_match(spark):
    values = [
        "None",
        "N/A",
        "null",
        "Unknown",
        "",
        " ",
        "unknown",
        "Unknown Isle",
        "  ",
        None,
    ]
    assert (
        evaluate_expression(spark, replace_placeholders, values)
        == ["None"] * 6 + values[6:]
    )


def test_file_date_requires_exact_format_and_valid_date(spark):
    valid = {"01-01-2025.csv": date(2025, 1, 1), "12-30-2025.csv": date(2025, 12, 30)}
    invalid = [
        "01-01|2025.csv",
        "01-01-2025.pdf",
        "01-01-2025....csv",
        "25-03-2025.csv",
    ]
    invalid += [
        "02-30-2025.csv",
        "1-1-2025.csv",
        "01-01-2025.CSV",
        "01-01-0000.csv",
        ".csv",
        "",
    ]
    assert evaluate_expression(spark, dates.file_date, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_date_parsing_uses_first_matching_format(spark):
    def parse_date(column):
        return dates.parse_first_matching_format(
            column, ["d-M-yyyy", "M-d-yyyy", "MMMM d, yyyy"]
        )

    assert evaluate_expression(
        spark, parse_date, ["2-3-2025", "2-13-2025", "March 5, 2025", "002-3-2025"]
    ) == [
        (1, date(2025, 3, 2)),
        (2, date(2025, 2, 13)),
        (3, date(2025, 3, 5)),
        None,
    ]


def test_calendar_columns_across_year_boundaries(spark):
    days = [date(2019, 12, 20) + timedelta(offset) for offset in range(800)]
    rows = evaluate_expression(
        spark, lambda day: F.struct(*dates.calendar_columns(day)), days, "date"
    )
    assert [row.asDict() for row in rows] == [calendar_day(day) for day in days]


def test_surrogate_keys_do_not_collide_for_similar_inputs(spark):
    pairs = [
        ("Egypt", None),
        ("Egypt", "~"),
        ("Egypt", ""),
        ("a|1:b", "c"),
        ("a", "b|1:c"),
    ]
    df = create_local_df(spark, pairs, "a string, b string")
    keys = [
        row[0] for row in df.select(surrogate_key(F.col("a"), F.col("b"))).collect()
    ]
    assert len(set(keys)) == len(pairs)
    assert keys[0] == hashlib.sha256(b"5:Egypt|~").hexdigest()


def test_rates_round_half_away_from_zero(spark):
    rates = [1.005, -1.005, 2.674999, INF]
    assert evaluate_expression(spark, rounded_rate, rates, "double") == [
        1.01,
        -1.01,
        2.67,
        INF,
    ]


def test_median_of_sorted(spark):
    arrays = [[], [3], [1, 2], [1, 2, 9]]
    assert evaluate_expression(spark, median_of_sorted, arrays, "array<int>") == [
        None,
        3,
        1.5,
        2,
    ]


@pytest.mark.parametrize(
    ("name", "fitting", "misfits"),
    [
        (
            "deaths",
            {
                "41727.0": 41727,
                "2.5": 3,
                "-2.5": -3,
                " 1e2 ": 100,
                "1e-999999999": 0,
                "0e999": 0,
            },
            [
                "2147483648",
                "1e999999999",
                "1,204",
                "0x10",
                "1 2",
                "\t1",
                ".",
                "e5",
                "1\n",
            ],
        ),
        (
            "fips",
            {"1.005": Decimal("1.01"), "0." + "3" * 60: Decimal("0.33")},
            ["1e8", "--1"],
        ),
        ("lat", {"-.5": -0.5, "1e308": 1e308}, ["1e309", "Infinity", "1f"]),
        (
            "last_update",
            {"2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30)},
            ["2025-03-30 02:30:60", "2025-03-30 02:30", "2025-03-30 02:30:00Z"],
        ),
    ],
)
def test_csv_field_validation_and_conversion(spark, name, fitting, misfits):
    is_valid, converted = (
        F.expr(build_sql(FIELDS[name]))
        for build_sql in (csv_fields.fits, csv_fields.convert)
    )
    results = evaluate_expression(
        spark, lambda _: is_valid, [*fitting, *misfits, None], name=name
    )
    assert results == [True] * len(fitting) + [False] * len(misfits) + [None]
    assert evaluate_expression(spark, lambda _: converted, fitting, name=name) == list(
        fitting.values()
    )


@pytest.mark.parametrize("name", ["deaths", "fips", "lat", "last_update", "admin2"])
def test_fast_path_accepts_only_valid_values(spark, name):
    texts = [
        f"{sign}{'9' * digits}.999" for sign in ("", "-") for digits in range(1, 320)
    ]
    texts += [
        f"2025-{month:02}-{day:02} 23:59:59" for month in range(14) for day in range(33)
    ]

    def build_checks(column):
        return F.array(
            csv_fields.matches_fast_path(column, [FIELDS[name]]),
            F.expr(csv_fields.fits(FIELDS[name])),
        )

    results = set(
        map(tuple, evaluate_expression(spark, build_checks, texts, name=name))
    )
    assert (True, True) in results and (True, False) not in results
