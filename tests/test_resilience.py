"""Test loads under task failures, using a separate Spark session with task retries enabled."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from casemart.schemas import FACTS
from casemart.session import (
    build_session,
    clear_scratch,
    materialize_and_count,
    shared_folder,
)
from casemart.sources.database import Database
from casemart.sources.warehouse import Warehouse

NUM_ROWS = 30_000


def write_with_failing_tasks(folder: str) -> dict[str, int]:
    """Run writes where each task fails once after emitting most of its output; return row counts."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure that is made up for the test")

    spark = build_session("local[2,2]", {"spark.checkpoint.dir": f"{folder}/shared"})
    spark.sparkContext.setLogLevel("OFF")
    column_overrides = {"date_key": "id % 3", "region_key": "'k1'"}
    columns = [
        f"{type_}({column_overrides.get(name, 'id')}) AS {name}"
        for name, type_ in FACTS.types.items()
    ]
    df = (
        spark.range(NUM_ROWS, numPartitions=2)
        .selectExpr(columns)
        .mapInArrow(fail_first_attempt, FACTS.ddl)
    )
    table = Warehouse.create(spark, f"{folder}/warehouse").table(FACTS)
    materialized_df, row_count = materialize_and_count(df)
    counts = {"counted": row_count, "materialized": materialized_df.count()}
    counts["replaced"] = table.replace(df, regroup=False)
    table.append_once(df, "load")
    table.merge(lambda existing_df: existing_df.union(df))
    counts["stored"] = table.read().count()
    clear_scratch(spark)
    spark.stop()
    return counts


def test_task_retries_do_not_lose_or_duplicate_rows(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        counts = pool.submit(write_with_failing_tasks, str(tmp_path)).result()
    assert counts == {
        "counted": NUM_ROWS,
        "materialized": NUM_ROWS,
        "replaced": NUM_ROWS,
        "stored": 3 * NUM_ROWS,
    }
    assert not list((tmp_path / "shared").glob("casemart-*"))


def test_cluster_session_does_not_fall_back_to_local_defaults():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="spark.casemart.database.url"):
        Database.of_session(cluster_session)
