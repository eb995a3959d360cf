"""Shared DataFrame helpers for selecting texts, checkpointing results and joining them back."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casemart.functions.values import quoted
from casemart.llm.arrays import SLICE_BYTES, slice_batch
from casemart.session import changed_settings, materialize

Batches = Iterator[pa.RecordBatch]

BROADCAST_BYTES = 32 << 20

# Composite key of the id and a hash of the text, which distinguishes rows that share an id.
ROW_KEY = ["doc_id", "edition"]

_KEY_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def as_id(column: str) -> Column:
    return F.col(quoted(column)).cast("long")


def as_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.coalesce(
        F.make_valid_utf8(F.col(quoted(column)).cast("string")), F.lit("")
    )


def select_texts(
    docs: DataFrame, id_column: str, text_column: str, **extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``edition`` and ``text``, plus any extra columns aliased by keyword."""
    text = as_text(text_column)
    columns = {
        "doc_id": as_id(id_column),
        "edition": F.xxhash64(text),
        "text": text,
        **extra_cols,
    }
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes for the rest of the session, unless already configured.

    The default of 10,000 rows is too large for documents: several copies of each batch are held
    in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(2 * SLICE_BYTES))


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` in small batches, releasing unused worker memory after each partition."""

    def map_partition(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def map_texts(
    texts: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to all rows in chunks holding a few megabytes of the ``text`` column."""

    def map_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_batch(batch):
                yield from func(chunk).to_batches()

    return map_arrow_batches(texts, map_partition, schema)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes shuffle files as soon as each write ends."""
    return changed_settings(spark, _SHUFFLE_CLEANUP_CONF)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def checkpoint_with_sum(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Run :func:`checkpoint_frame` and also return the sum of ``metric``, observed on write."""
    observation = Observation()
    checkpointed = checkpoint_frame(
        df.observe(observation, F.sum(metric.cast("long")).alias("total"))
    )
    return checkpointed, observation.get["total"] or 0


def checkpoint_for_join(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Checkpoint one side of a join, adding a broadcast hint if its measured size allows."""
    checkpointed, size_bytes = checkpoint_with_sum(
        df, F.lit(_KEY_BYTES) + payload_bytes
    )
    return F.broadcast(checkpointed) if size_bytes <= BROADCAST_BYTES else checkpointed


def semi_join_rows(
    docs: DataFrame, row_keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the rows of ``docs`` whose ``ROW_KEY`` is in ``row_keys``, unchanged."""
    return _filter_rows(docs, row_keys, id_column, text_column, "left_semi")


def anti_join_rows(
    docs: DataFrame, row_keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the rows of ``docs`` whose ``ROW_KEY`` is not in ``row_keys``, unchanged."""
    return _filter_rows(docs, row_keys, id_column, text_column, "left_anti")


def select_most_frequent(counted: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``; ties are kept or dropped together.

    The cutoff is computed from a histogram, so no single task has to hold the selected rows.
    """
    histogram = counted.groupBy("count").agg(F.count("*").alias("rows"))
    min_count, remaining = None, limit
    for count, n_rows in histogram.orderBy(F.desc("count")).limit(limit).collect():
        remaining -= n_rows
        if remaining >= 0:
            min_count = count
    return counted.filter(F.col("count") >= F.lit(min_count))


def _filter_rows(
    docs: DataFrame, row_keys: DataFrame, id_column: str, text_column: str, how: str
) -> DataFrame:
    prefix = "_" * max(
        map(len, docs.columns)
    )  # Long enough to avoid column name collisions.
    join_keys = checkpoint_for_join(
        row_keys.select(ROW_KEY).distinct().toDF(f"{prefix}id", f"{prefix}edition")
    )
    same_id = as_id(id_column).eqNullSafe(F.col(f"{prefix}id"))
    same_text = F.xxhash64(as_text(text_column)) == F.col(f"{prefix}edition")
    return docs.join(join_keys, same_id & same_text, how)
