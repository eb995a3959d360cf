"""Corpus pipeline tests. The documents and the email address are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from casemart.llm.frames import checkpoint_frame
from casemart.llm.queries import WORD_TOKENIZER
from casemart.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import replace_random_words, reference_token_ids, generate_text

_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, edition string"
)
_BENCHMARK_ITEM = generate_text(9, 30)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows):
        document_rows = [
            (*row, len(row[1]) if row[1] else None, "other") for row in rows
        ]
        create_local_df(spark, document_rows, _DOCUMENTS_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = create_local_df(
            spark, [(1, _BENCHMARK_ITEM)], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return spark.read.parquet(f"{tmp_path}/documents.parquet")

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus, tmp_path):
    original = generate_text(1, 300)
    pii_text = f"{generate_text(2, 80)} ada [at] example [dot] org"
    docs = write_corpus(
        [
            (1, original, "en", "web"),
            (1, original, "en", "web"),
            (2, replace_random_words(original, 1, 2), "en", None),
            (3, None, "en", "web"),
            (4, "Это совсем другой язык, и его никто не учил.", None, "web"),
            (
                5,
                f"{generate_text(3, 200)} {replace_random_words(_BENCHMARK_ITEM, 1, 3)}",
                "en",
                "web",
            ),
            (6, pii_text, None, None),
            (7, generate_text(4, 9000), "en", "books"),
        ]
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = checkpoint_frame(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [[1, 1, 2, 5, 6, 7], [1, 5, 6, 7], [1, 6, 7], [1, 6, 7]]
    assert docs.filter("n_chars <> length(text)").isEmpty()
    expected_texts = {
        1: original,
        6: f"{generate_text(2, 80)} <EMAIL>",
        7: generate_text(4, 9000),
    }
    expected = [
        (i, reference_token_ids(WORD_TOKENIZER, text))
        for i, text in expected_texts.items()
    ]
    assert_same_rows(
        encode(spark, docs, str(tmp_path)).select("doc_id", "ids"), expected
    )


def test_empty_corpus_produces_empty_output(spark, write_corpus, tmp_path):
    write_corpus([])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
