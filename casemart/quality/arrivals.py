"""Delivery audits: file names, missing dates, redeliveries, domain violations and schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions import csv_fields, dates
from casemart.functions.text import strip
from casemart.operators.joins import flag_matches
from casemart.operators.reshape import aggregate_per_column
from casemart.schemas import REPORT_COLUMNS, Field
from casemart.sources import deliveries


def build_manifest(files: DataFrame) -> DataFrame:
    """List each delivery with its file name validity, batch date and whether it is the latest."""
    file_name = F.col("file_name")
    return deliveries.with_recency_rank(files).select(
        "file_id",
        "file_name",
        dates.matches_date_format(
            file_name, dates.FILE_DATE_PATTERN, dates.FILE_SUFFIX
        ).alias("shape_ok"),
        dates.file_date(file_name).alias("batch_date"),
        (F.col("recency") == 1).alias("is_current"),
    )


def parse_file_dates(
    files: DataFrame, patterns: Sequence[str] = dates.LOOSE_DATE_PATTERNS
) -> DataFrame:
    """Parse each file name's date with the first matching pattern and format it as DD-MM-YYYY."""
    stem = F.translate(F.substring_index("file_name", ".", 1), "_", "-")
    parsed = files.withColumn(
        "reading", dates.parse_first_matching_format(stem, patterns)
    )
    normalized = F.date_format("reading.parsed_date", "dd-MM-yyyy").alias("normalized")
    return parsed.select("file_id", "file_name", "reading.*", normalized)


def get_delivery_date_range(files: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest batch dates among deliveries with valid file names."""
    batch_date = dates.file_date(F.col("file_name"))
    return tuple(files.agg(F.min(batch_date), F.max(batch_date)).first())


def build_arrival_calendar(
    files: DataFrame,
    stored_dates: DataFrame,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Classify each date in a range as arrived (has a file), stored (has rows) or missing.

    ``stored_dates`` holds date keys. The result is empty if either bound is ``None``.
    """
    report_date = F.col("report_date")
    arrivals = files.groupBy(
        dates.file_date(F.col("file_name")).alias("report_date")
    ).agg(F.count("*").alias("deliveries"), F.min("arrived_at").alias("first_arrival"))
    date_spine = (
        files.sparkSession.range(
            (end_date - start_date).days + 1 if start_date and end_date else 0
        )
        .select(
            F.date_add(dates.date_literal(start_date), F.col("id").cast("int")).alias(
                "report_date"
            )
        )
        .withColumn("date_key", dates.date_key(report_date))
    )
    flagged_dates = flag_matches(date_spine, stored_dates, ["date_key"], "is_stored")
    state = (
        F.when(F.col("deliveries").isNotNull(), "arrived")
        .when(F.col("is_stored"), "stored")
        .otherwise("missing")
    )
    return flagged_dates.join(arrivals, "report_date", "left").select(
        "report_date",
        dates.expected_file_name(report_date).alias("expected_name"),
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        F.datediff(F.col("first_arrival").cast("date"), report_date).alias("days_late"),
        state.alias("state"),
    )


def diff_redeliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines whose counts differ between the two latest deliveries of each file name."""
    recency = F.col("recency")
    delivery_count = F.count("*").over(Window.partitionBy("file_name"))
    latest_two_deliveries = (
        deliveries.with_recency_rank(files)
        .withColumn("delivered", delivery_count)
        .filter((F.col("delivered") > 1) & (recency <= 2))
    )
    return (
        lines.join(latest_two_deliveries, "file_id")
        .filter(~csv_fields.is_blank(F.col("line_text")))
        .groupBy("file_name", "line_text")
        .agg(
            F.count_if(recency == 2).alias("old_count"),
            F.count_if(recency == 1).alias("new_count"),
        )
        .filter(F.col("old_count") != F.col("new_count"))
    )


def count_domain_violations(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the values ``checked`` and the bronze schema ``violations`` per report column.

    Files with an invalid header and lines that cannot be split are skipped.
    """
    readable_files = deliveries.parse_file_metadata(files).dropna(subset="columns")
    return aggregate_per_column(
        deliveries.validate_values(
            deliveries.split_lines(deliveries.data_lines(readable_files, lines))
        ),
        REPORT_COLUMNS,
        lambda name: {"checked": F.count(name), "violations": F.count_if(~F.col(name))},
    )


def detect_schema_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the columns of each date's latest file with those of the previous available date.

    Any file with a parseable header is included, even if its column names are unknown. A column's
    ``change`` is the first match among added, removed, retyped, moved and same.
    """
    header = F.col("header_line")
    fields = csv_fields.split_fields(header)
    parseable_files = (
        deliveries.get_latest_deliveries(files)
        .withColumn("batch_date", dates.file_date(F.col("file_name")))
        .dropna(subset="batch_date")
        .filter(
            ~csv_fields.is_blank(header)
            & ~csv_fields.has_broken_quoting(header, fields)
        )
        .select("file_id", "batch_date", fields.alias("names"))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    next_date = F.lead("batch_date").over(Window.orderBy("batch_date"))
    column_name = F.lower(strip(F.expr(csv_fields.unquote("col")))).alias("column_name")
    column_metadata = (
        parseable_files.withColumn("next_date", next_date)
        .select("*", F.posexplode("names"))
        .groupBy("file_id", "batch_date", "next_date", column_name)
        .agg(F.min("pos").alias("pos"))
        .join(_infer_column_types(parseable_files, lines), ["file_id", "pos"], "left")
        .withColumn(
            "state",
            F.expr("struct(pos + 1 AS position, ifnull(kind, 'empty') AS kind)"),
        )
    )
    stack_expr = "stack(2, batch_date, state, NULL, next_date, NULL, state) AS (day, now, before)"
    comparison = (
        column_metadata.selectExpr("column_name", stack_expr)
        .dropna(subset="day")
        .groupBy(F.col("day").alias("batch_date"), "column_name")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("now"), "removed")
        .when(F.col("now.kind") != F.col("before.kind"), "retyped")
        .when(F.col("now.position") != F.col("before.position"), "moved")
        .otherwise("same")
    )
    previous_columns = (
        F.col(f"before.{field}").alias(f"previous_{field}")
        for field in ("position", "kind")
    )
    return comparison.select(
        "batch_date",
        "column_name",
        "now.*",
        *previous_columns,
        change_type.alias("change"),
    )


def _infer_column_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (``kind``) per file and column position with non-null values."""
    line, fields = F.col("line_text"), F.col("fields")
    is_well_formed = ~csv_fields.has_broken_quoting(line, fields) & (
        F.size(fields) <= F.col("width")
    )
    values = (
        lines.filter(~csv_fields.is_blank(line))
        .join(files.select("file_id", F.size("names").alias("width")), "file_id")
        .withColumn("fields", csv_fields.split_fields(line))
        .select("file_id", F.posexplode(F.when(is_well_formed, fields)))
        .withColumn("text", F.expr(csv_fields.unquote("col")))
        .filter(~F.col("text").isin(*csv_fields.NULL_TOKENS))
    )
    is_number, is_timestamp = (
        F.expr(csv_fields.fits(Field("text", sql_type)))
        for sql_type in ("double", "timestamp_ntz")
    )
    inferred_type = (
        F.when(F.bool_and(F.col("text").rlike(r"\A *+[+-]?[0-9]++ *+\z")), "integer")
        .when(F.bool_and(is_number), "number")
        .when(F.bool_and(is_timestamp), "timestamp")
        .otherwise("text")
    )
    return values.groupBy("file_id", "pos").agg(inferred_type.alias("kind"))
