"""Restore archived deliveries from a warehouse to files in a landing folder."""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from casemart.functions.dates import file_date
from casemart.schemas import LANDING_FILES, LANDING_LINES
from casemart.session import create_local_df, new_scratch_path
from casemart.sources.deliveries import get_latest_deliveries
from casemart.sources.landing import LandingFolder
from casemart.sources.storage import Storage
from casemart.sources.warehouse import Warehouse

LINES_PER_PART = 250_000

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_ .()-]{0,200}")


def restore_deliveries(
    archive: Warehouse, lines_per_part: int = LINES_PER_PART
) -> LandingFolder:
    """Restore the latest delivery for each file name to a new landing folder.

    Each delivery becomes a directory of part files written in parallel. Each part contains the
    header and a contiguous range of lines, unchanged and in order. File names that are not
    path-safe are replaced.
    """
    return _restore_to_landing(archive, _collect_latest_files(archive), lines_per_part)


def restore_daily_deliveries(
    archive: Warehouse,
    dates: Sequence[date] | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> Iterator[tuple[date, LandingFolder]]:
    """Yield ``(date, landing folder)`` for each requested date that has a delivery.

    Defaults to all dates, newest first. Each delivery is restored lazily to its own folder.
    """
    files_by_date = {
        file.batch_date: file
        for file in _collect_latest_files(archive)
        if file.batch_date
    }
    for batch_date in sorted(files_by_date, reverse=True) if dates is None else dates:
        if batch_date in files_by_date:
            yield batch_date, _restore_to_landing(
                archive, [files_by_date[batch_date]], lines_per_part
            )


def _collect_latest_files(archive: Warehouse) -> list[Row]:
    files = get_latest_deliveries(archive.read(LANDING_FILES))
    return files.withColumn("batch_date", file_date(F.col("file_name"))).collect()


def _restore_to_landing(
    archive: Warehouse, files: list[Row], lines_per_part: int
) -> LandingFolder:
    spark = archive.spark
    landing_path = new_scratch_path(spark, "landing")
    parts_path = new_scratch_path(spark, "parts")
    headers = {
        file.file_id: file.header_line for file in files if file.header_line is not None
    }
    lines = archive.read(LANDING_LINES).filter(F.col("file_id").isin(*headers))
    if headers:
        _write_parts(headers, lines, lines_per_part, parts_path)
    storage = Storage(spark, landing_path)
    for file in files:
        is_valid_name = _VALID_NAME_PATTERN.fullmatch(file.file_name)
        target = (
            f"{landing_path}/{file.file_name}"
            if is_valid_name
            else f"{landing_path}/unnamed+{file.file_id}"
        )
        if file.file_id in headers:
            storage.move(f"{parts_path}/file_id={file.file_id}", target)
        else:
            storage.touch(f"{target}/part-00000.txt")
    return LandingFolder(spark, landing_path)


def _write_parts(
    headers: dict[int, str], lines: DataFrame, lines_per_part: int, path: str
) -> None:
    """Write each delivery as part files that start with its header, using one task per part."""
    line_stats = lines.groupBy("file_id").agg(
        F.count("*"), F.min("line_id"), F.max("line_id")
    )
    ranges = dict.fromkeys(headers, (1, 0.0, 1.0))
    for file_id, line_count, min_id, max_id in line_stats.collect():
        ranges[file_id] = (
            math.ceil(line_count / lines_per_part),
            float(min_id),
            max_id - min_id + 1.0,
        )
    *task_offsets, num_tasks = itertools.accumulate(
        (r[0] for r in ranges.values()), initial=0
    )
    layout_df = create_local_df(
        lines.sparkSession,
        [
            (file, headers[file], offset, *ranges[file])
            for file, offset in zip(ranges, task_offsets)
        ],
        "file_id bigint, header_line string, first_task int, parts int, start double, span double",
    )
    header_df = layout_df.select(
        "file_id",
        F.explode(F.expr("sequence(first_task, first_task + parts - 1)")).alias("task"),
        F.lit(None).alias("line_id"),
        F.col("header_line").alias("line_text"),
    )
    partition_id = F.expr(
        "first_task + least(int((line_id - start) / span * parts), parts - 1)"
    )
    body_df = (
        lines.join(layout_df, "file_id")
        .withColumn("task", partition_id)
        .select(header_df.columns)
    )
    (
        body_df.unionByName(header_df)
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("file_id", F.asc_nulls_first("line_id"))
        .select("file_id", "line_text")
        .write.partitionBy("file_id")
        .text(path)
    )
