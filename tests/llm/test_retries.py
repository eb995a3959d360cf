"""Test operators under task failures, using a separate Spark session with retries enabled."""

from __future__ import annotations

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext

from casemart.llm.queries import BYTE_TOKENIZER
from casemart.llm.substring_dedup import remove_repeated_passages
from casemart.llm.token_files import read_token_files, write_token_files
from casemart.session import build_session
from tests.llm.samples import make_documents_df, reference_token_ids, generate_text

ROWS = [(doc_id, generate_text(doc_id % 20, 60)) for doc_id in range(30)]


def run_with_failing_tasks(folder: str) -> tuple[list, list]:
    """Run the operators, failing each document-reading task once after it emits all its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure that is made up for the test")

    spark_conf = {
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.shuffle.partitions": "2",
    }
    spark = build_session("local[2,2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    docs = make_documents_df(spark, ROWS)
    docs = docs.mapInArrow(fail_once, docs.schema)
    write_token_files(docs, f"{folder}/tokens", BYTE_TOKENIZER, 2)
    token_rows = (
        read_token_files(spark, f"{folder}/tokens").select("start", "ids").collect()
    )
    deduped_rows = (
        remove_repeated_passages(docs).select("doc_id", "n_removed").collect()
    )
    spark.stop()
    return [row.ids for row in sorted(token_rows)], [
        row.n_removed for row in sorted(deduped_rows)
    ]


def test_task_retries_are_idempotent_and_use_shared_checkpoint_dir(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        token_ids, removed_counts = pool.submit(
            run_with_failing_tasks, str(tmp_path)
        ).result()
    assert token_ids == [
        [*reference_token_ids(BYTE_TOKENIZER, text), 2] for _, text in ROWS
    ]
    assert removed_counts == [0] * 20 + [60] * 10
    assert list((tmp_path / "shared").glob("casemart-*/rows-*"))
