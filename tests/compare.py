"""Helpers for comparing query results against DuckDB on the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(warehouse_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each flat Parquet table in the warehouse."""
    connection = duckdb.connect()
    for path in Path(warehouse_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}', can_have_nan = true)"
        )
    return connection


def fetch(warehouse_dir: str, query: str) -> list[tuple]:
    return connect(warehouse_dir).sql(query).fetchall()


def assert_matches_sql(result: DataFrame, warehouse_dir: str, query: str) -> None:
    """Assert that the result matches the query's columns, types and rows, ignoring row order."""
    expected = connect(warehouse_dir).sql(query)
    types = [str(sql_type).lower() for sql_type in expected.types]
    assert result.dtypes == [
        (n, _SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, types)
    ]
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]
    return [value is None for value in row], exact_keys, float_keys


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
