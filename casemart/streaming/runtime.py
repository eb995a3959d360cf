"""Helpers for reading file streams, starting streaming jobs and replaying stored rows."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.schemas import TableSpec
from casemart.session import changed_settings, new_scratch_path, temporary_scratch
from casemart.sources.storage import Entry, Storage
from casemart.sources.table import MicroBatchId

# With the default maxFileAge, Spark skips files modified over a week before the newest file.
READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, input_dir: str, spec: TableSpec, max_files: int = 10_000
) -> DataFrame:
    """Read the Parquet files under a directory as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(spec.ddl).option("maxFilesPerTrigger", max_files)
    return reader.options(**READ_ALL_FILES_OPTIONS).parquet(input_dir)


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    poll_seconds: float | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, load_id)`` for each micro-batch, resuming from the checkpoint.

    ``load_id`` is unique to a micro-batch and stays the same when it is retried after a failure.
    Without ``poll_seconds`` the query stops after processing all available data. State is stored
    on disk (RocksDB) instead of the heap unless the session configures its own state store.
    """
    spark = stream.sparkSession

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_scratch(spark):
            batch_handler(batch_df, MicroBatchId(query_id, batch_id))

    writer = stream.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    settings = {
        _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE)
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # A query snapshots the session settings when it starts.
    with _QUERY_START_LOCK, changed_settings(spark, settings):
        return writer.start(checkpointLocation=checkpoint)


def deliver(
    spark: SparkSession,
    chunks: Iterable[Sequence[Entry]],
    start_job: Callable[[str, str], StreamingQuery],
) -> None:
    """Move files into a new input directory in chunks, running the job to completion after each.

    ``start_job(input_dir, checkpoint)`` starts the job. Every run resumes from the same checkpoint.
    """
    scratch_dir = new_scratch_path(spark, "stream")
    input_dir = f"{scratch_dir}/inbox"
    storage = Storage(spark, scratch_dir)
    storage.make_folder(input_dir)
    for chunk in chunks:
        for entry in chunk:
            storage.move(entry.path, f"{input_dir}/{entry.name}")
        start_job(input_dir, f"{scratch_dir}/checkpoint").awaitTermination()


def replay_as_stream(
    df: DataFrame,
    spec: TableSpec,
    start_job: Callable[[DataFrame, str], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay all rows, unchanged, through a streaming job that is restarted between chunks.

    Rows are assigned to chunks at random, regardless of date, so every date has late-arriving data.
    ``start_job(stream, checkpoint)`` starts the job.
    """
    spark = df.sparkSession
    chunked_df = df.withColumn("instalment", F.floor(F.rand(0) * num_chunks))
    with temporary_scratch(spark):
        staging_dir = new_scratch_path(spark, "outbox")
        chunked_df.write.partitionBy("instalment").parquet(staging_dir)
        deliver(
            spark,
            [[entry] for entry in Storage(spark, staging_dir).entries(staging_dir)],
            lambda path, checkpoint: start_job(
                read_parquet_stream(spark, path, spec), checkpoint
            ),
        )
