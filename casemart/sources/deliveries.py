"""Validation rules for delivered files, applied to DataFrames of files and their lines.

``files`` has ``file_id``, ``file_name`` and ``header_line``; ``lines`` has ``file_id`` and
``line_text``. Both may come from a landing folder or from the warehouse's delivery archive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions import csv_fields
from casemart.functions.dates import FILE_DATE_PATTERN, file_date
from casemart.functions.text import strip
from casemart.functions.values import any_of
from casemart.schemas import REPORT_COLUMNS, REPORT_FIELDS, Field

ACCEPTED = "ok"
BAD_HEADER = "bad_header"
MALFORMED_QUOTING = "broken_quoting"
EXTRA_FIELDS = "surplus_fields"
BAD_VALUE = "bad_value"

_MAX_COMMON_LAYOUTS = 16


def with_recency_rank(files: DataFrame) -> DataFrame:
    """Add ``recency``, which ranks the deliveries of each file name from latest (1) to oldest."""
    recency_window = Window.partitionBy("file_name").orderBy(
        F.desc("arrived_at"), F.desc("file_id")
    )
    return files.withColumn("recency", F.row_number().over(recency_window))


def get_latest_deliveries(files: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name."""
    return with_recency_rank(files).filter(F.col("recency") == 1).drop("recency")


def parse_file_metadata(
    files: DataFrame, pattern: str = FILE_DATE_PATTERN
) -> DataFrame:
    """Parse ``batch_date`` from the file name and ``columns`` from the header (null if invalid).

    A header is valid if its trimmed, lowercased names are distinct report columns.
    ``places`` holds each report column's zero-based position in the file, or -1 if missing.
    """
    header = F.col("header_line")
    unquoted_names = F.expr(f"transform(columns, name -> {csv_fields.unquote('name')})")
    names = F.transform(unquoted_names, lambda name: F.lower(strip(name)))
    known_names = F.array_intersect(names, F.expr(f"array{REPORT_COLUMNS}"))
    is_malformed = csv_fields.has_broken_quoting(header, F.col("columns"))
    positions_sql = ", ".join(
        f"int(array_position(columns, '{name}')) - 1" for name in REPORT_COLUMNS
    )
    return (
        files.withColumn("batch_date", file_date(F.col("file_name"), pattern))
        .withColumn("columns", csv_fields.split_fields(header))
        .withColumn(
            "columns",
            F.when(~is_malformed & (F.size(known_names) == F.size(names)), names),
        )
        .withColumn("places", F.expr(f"array({positions_sql})"))
    )


def data_lines(file_metadata: DataFrame, lines: DataFrame) -> DataFrame:
    """Return non-blank lines joined to their file metadata, with an ``is_doubtful`` flag.

    The flag marks lines that fail the fast-path check; only these need full validation. The check
    is built per header layout, so all lines with an uncommon layout are flagged.
    """
    fields_by_name = {field.name: field for field in REPORT_FIELDS}
    header_counts = (
        file_metadata.dropna(subset="columns").coalesce(1).groupBy("columns").count()
    )
    common_layouts = [
        row.columns
        for row in header_counts.orderBy(F.desc("count")).take(_MAX_COMMON_LAYOUTS)
    ]
    layout = F.array_position(
        F.lit([",".join(names) for names in common_layouts]).cast("array<string>"),
        F.array_join("columns", ","),
    )
    line = F.col("line_text")
    is_fast_path = any_of(
        F.col("layout").eqNullSafe(layout_id)
        & csv_fields.matches_fast_path(line, [fields_by_name[n] for n in names])
        for layout_id, names in enumerate(common_layouts, start=1)
    )
    return (
        lines.filter(~csv_fields.is_blank(line))
        .join(file_metadata.withColumn("layout", layout), "file_id")
        .withColumn("is_doubtful", ~is_fast_path)
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines, adding a string column for each report field.

    Null tokens, missing columns and missing trailing fields become null. ``line_fault`` holds
    the parse error, if any.
    """
    line, fields = F.col("line_text"), F.col("fields")
    parse_error = F.when(
        csv_fields.has_broken_quoting(line, fields), MALFORMED_QUOTING
    ).when(F.array_size(fields) > F.array_size("columns"), EXTRA_FIELDS)
    return (
        lines.withColumn("fields", csv_fields.split_fields(line))
        .withColumn("line_fault", parse_error)
        .transform(
            _transform_report_columns,
            lambda field: f"get(fields, places[{REPORT_FIELDS.index(field)}])",
        )
        .transform(
            _transform_report_columns, lambda field: csv_fields.unquote(field.name)
        )
        .transform(drop_null_tokens)
    )


def judge_lines(split: DataFrame) -> DataFrame:
    """Add each line's first error (``reason``) and leftmost invalid column (``bad_column``), or null."""
    invalid_positions_sql = ", ".join(
        f"if(NOT {csv_fields.fits(field)}, places[{index}], NULL)"
        for index, field in enumerate(REPORT_FIELDS)
    )
    needs_validation = F.col("is_doubtful") & F.col("line_fault").isNull()
    bad_column = F.when(
        needs_validation, F.expr(f"get(columns, least({invalid_positions_sql}))")
    )
    reason = F.coalesce(
        "line_fault", F.when(F.col("bad_column").isNotNull(), BAD_VALUE)
    )
    return split.withColumn("bad_column", bad_column).withColumn("reason", reason)


def validate_values(split: DataFrame) -> DataFrame:
    """Replace each value with a validity flag, or null if it is missing or the line is malformed."""
    return _transform_report_columns(
        split,
        lambda field: (
            f"CASE WHEN line_fault IS NULL AND {field.name} IS NOT NULL"
            f" THEN NOT is_doubtful OR {csv_fields.fits(field)} END"
        ),
    )


def count_lines_by_reason(
    file_metadata: DataFrame, lines: DataFrame, *group_columns: Column
) -> DataFrame:
    """Return the ``count`` of data lines per file, ``reason`` and any extra grouping columns.

    The initial scan only counts, retaining the text just for lines that need full validation.
    """
    text_to_validate = F.when(
        F.col("is_doubtful") & F.isnotnull("columns"), F.col("line_text")
    )
    grouped = data_lines(file_metadata, lines).groupBy(
        "file_id", *group_columns, text_to_validate.alias("line_text")
    )
    line_counts = grouped.count()
    flagged_df = line_counts.join(file_metadata, "file_id").withColumn(
        "is_doubtful", F.lit(True)
    )
    keys = [name for name in line_counts.columns if name not in ("line_text", "count")]
    validated_df = judge_lines(split_lines(flagged_df))
    return validated_df.groupBy(*keys, "reason").agg(F.sum("count").alias("count"))


def validate_files(
    file_metadata: DataFrame, line_counts: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Add ``data_lines`` and ``verdict`` based on the ``count`` of lines per file and ``reason``.

    Any ``extra_aggregates`` are also computed per file over ``line_counts``.
    """
    reason = F.col("reason")
    header = F.col("header_line")
    totals = line_counts.groupBy("file_id").agg(
        F.sum("count").alias("data_lines"),
        F.bool_or(reason == BAD_HEADER).alias("has_other_header"),
        F.bool_or(reason.isin(MALFORMED_QUOTING, EXTRA_FIELDS)).alias("has_bad_line"),
        F.bool_or(reason == BAD_VALUE).alias("has_bad_value"),
        *extra_aggregates,
    )
    verdict = (
        F.when(F.col("batch_date").isNull(), "bad_name")
        .when(header.isNull() | csv_fields.is_blank(header), "empty")
        .when(F.col("data_lines") == 0, "no_rows")
        .when(F.col("columns").isNull() | F.col("has_other_header"), BAD_HEADER)
        .when(F.col("has_bad_line"), "bad_line")
        .when(F.col("has_bad_value"), BAD_VALUE)
        .otherwise(ACCEPTED)
    )
    joined_df = file_metadata.join(totals, "file_id", "left").fillna({"data_lines": 0})
    validated_df = joined_df.withColumn("verdict", verdict)
    return validated_df.drop("has_other_header", "has_bad_line", "has_bad_value")


def audit_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every file with its data line count and a status indicating whether it can be loaded."""
    file_metadata = parse_file_metadata(files)
    return validate_files(file_metadata, count_lines_by_reason(file_metadata, lines))


def drop_null_tokens(texts: DataFrame) -> DataFrame:
    """Replace null tokens in the report columns with nulls."""
    return _transform_report_columns(
        texts, lambda field: csv_fields.nullify_null_tokens(field.name)
    )


def convert_values(texts: DataFrame) -> DataFrame:
    """Cast the report columns from strings to their bronze types."""
    return _transform_report_columns(texts, csv_fields.convert)


def _transform_report_columns(
    df: DataFrame, expression: Callable[[Field], str]
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in REPORT_COLUMNS]
    return df.selectExpr(
        *other_columns, *(f"{expression(f)} AS {f.name}" for f in REPORT_FIELDS)
    )
