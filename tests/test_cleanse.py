"""Test cleaning rules and constraint checks on small DataFrames."""

import pytest

from casemart.operators import cleanse, constraints
from casemart.operators.batches import get_latest_batch, stamp_batch
from casemart.plans.silver import REPORT_RULES
from casemart.schemas import BRONZE, SILVER
from casemart.session import create_local_df
from tests.builders import DAY, NAN, collect_sorted_values, make_df, make_report
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark):
    rows = [("1", "A", False), (None, "B", True), ("3", "C", None)]
    return create_local_df(spark, rows, "col1 string, col2 string, col3 boolean")


def test_column_names_are_trimmed_and_lowercased(table):
    renamed_df = table.toDF("  Country ", " CASES", "New cOvEr ")
    assert cleanse.normalize_column_names(renamed_df).columns == [
        "country",
        "cases",
        "new cover",
    ]


def test_rejects_duplicate_normalized_column_names(table):
    with pytest.raises(ValueError, match="cases"):
        cleanse.normalize_column_names(table.toDF("Cases", " cases", "other"))


def test_rejects_dataframe_without_columns(table):
    with pytest.raises(ValueError):
        cleanse.normalize_column_names(table.select())
    with pytest.raises(ValueError):
        cleanse.drop_columns(table.select(), ["col1"])


@pytest.mark.parametrize(
    "rule",
    [
        cleanse.drop_columns,
        cleanse.drop_missing,
        cleanse.drop_negatives,
        cleanse.title_case_columns,
        cleanse.standardize_placeholders,
    ],
)
def test_rejects_unknown_columns(table, rule):
    with pytest.raises(KeyError, match="absent"):
        rule(table, ["col1", "absent"])


def test_drop_columns(table):
    assert cleanse.drop_columns(table, ["col1", "col3"]).columns == ["col2"]


def test_drop_missing(table):
    assert_same_rows(cleanse.drop_missing(table, table.columns), [("1", "A", False)])


def test_drop_negatives_checks_every_listed_column(spark):
    df = create_local_df(
        spark, [(1, -2, 3), (1, 2, 3), (1, 2, -3)], "a long, b long, c long"
    )
    assert_same_rows(cleanse.drop_negatives(df, df.columns), [(1, 2, 3)])
    assert cleanse.drop_negatives(df, ["a"]).count() == 3


def test_drop_negatives_keeps_zero_and_drops_nan_and_null(spark):
    df = create_local_df(spark, [(0.0,), (NAN,), (None,)], "`a.b` double")
    assert_same_rows(cleanse.drop_negatives(df, ["a.b"]), [(0.0,)])


def test_empty_cleaning_rules_are_a_no_op(table):
    rules = cleanse.CleaningRules()
    assert_same_rows(rules.apply(table), table)
    assert table.filter(rules.first_failure(table).isNull()).count() == 3


def test_conform_to_schema_matches_columns_by_name(table):
    conformed_df = cleanse.conform_to_schema(
        table.drop("col3"), {"col2": "string", "new": "date", "col1": "int"}
    )
    assert_same_rows(conformed_df, [("A", None, 1), ("B", None, None), ("C", None, 3)])
    with pytest.raises(KeyError, match="col3"):
        cleanse.conform_to_schema(table, {"col1": "int", "col2": "string"})


def test_title_case_runs_before_placeholder_standardization(spark):
    provinces = [None, "unknown", " null", "n/a", "  "]
    cleaned_df = REPORT_RULES.apply(
        make_df(spark, BRONZE, [make_report(province_state=p) for p in provinces])
    )
    assert cleaned_df.columns == SILVER.columns
    assert collect_sorted_values(cleaned_df, "province_state") == [
        "None",
        "None",
        "None",
        "Null",
        None,
    ]


def test_allows_negative_fatality_ratio(spark):
    df = make_df(
        spark,
        BRONZE,
        [make_report(case_fatality_ratio=-1.0), make_report(incident_rate=-1.0)],
    )
    assert collect_sorted_values(REPORT_RULES.apply(df), "case_fatality_ratio") == [
        -1.0
    ]


def test_stamp_batch_overwrites_ingestion_date(spark):
    df = make_df(spark, BRONZE, [make_report(ingested_at=None)])
    assert get_latest_batch(df).count() == 0
    assert collect_sorted_values(
        get_latest_batch(stamp_batch(df, DAY)), "ingested_at"
    ) == [DAY]


def test_duplicate_null_provinces_violate_unique_constraint(spark):
    ddl = "key string, country string, province string"
    existing_df = create_local_df(spark, [("a", "X", None), ("b", "X", "None")], ddl)
    new_df = create_local_df(
        spark, [("c", "X", None), (None, "Y", None), ("b", "Z", None)], ddl
    )
    unique_violations_df = constraints.find_unique_violations(
        existing_df, new_df, ["country", "province"], "key"
    )
    assert_same_rows(unique_violations_df, [("X", None, 1, 1, 2)])
    pk_violations_df = constraints.find_primary_key_violations(
        existing_df, new_df, ["key"]
    )
    assert_same_rows(pk_violations_df, [("b", 1, 1), (None, 0, 1)])


def test_null_foreign_keys_are_not_counted_as_orphans(spark):
    facts_df = create_local_df(spark, [(1,), (10,), (10,), (9,), (None,)], "key int")
    dimension_df = create_local_df(spark, [(1,), (1,)], "key int")
    assert_same_rows(
        constraints.count_orphans(facts_df, dimension_df, "key"), [(4, 3, 2, "9")]
    )
