from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import frames, queries, sql
from casemart.llm.arrays import split_words
from casemart.llm.parcels import PACKET_SCHEMA, BucketPartitioner
from casemart.llm.substring_dedup import remove_repeated_passages
from casemart.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def reference_substring_dedup(rows, width):
    def extract_words_and_ngrams(text):
        words = (text or "").encode().split()
        return words, [
            tuple(words[i : i + width]) for i in range(len(words) - width + 1)
        ]

    first_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in extract_words_and_ngrams(text)[1]:
            first_doc_id.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, ngrams = extract_words_and_ngrams(text)
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if doc_id is not None and first_doc_id[ngram] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def split_letters_as_words(texts):
    return split_words(pa.array([" ".join(text) for text in texts], pa.string()))


@given(
    st.lists(st.text("abc", max_size=25), max_size=5),
    st.lists(st.tuples(st.text("abcd"), st.integers(0, 5)), max_size=4),
)
@settings(max_examples=500, deadline=None)
def test_matching_statistics_use_only_earlier_documents(passages, query_docs):
    original = SuffixAutomaton.build(
        split_letters_as_words(passages), np.arange(len(passages))
    )
    automaton = SuffixAutomaton.from_bytes(original.to_bytes())
    expected = [
        max(
            n
            for n in range(end + 1)
            if text[end - n : end] in "|".join(passages[:doc_id])
        )
        for text, doc_id in query_docs
        for end in range(1, len(text) + 1)
    ]
    texts = split_letters_as_words(text for text, _ in query_docs)
    doc_ids = np.array([doc_id for _, doc_id in query_docs], np.int64)
    assert automaton.matching_statistics(texts, doc_ids).tolist() == expected


def test_spans_merge_within_a_text_but_not_across_texts():
    automaton = SuffixAutomaton.build(
        split_letters_as_words(["abc", "cde"]), np.array([1, 2])
    )
    texts = split_letters_as_words(["xabcdexab", "", "abab", "cde"])
    spans = automaton.repeated_spans(texts, np.array([3, 3, 3, 2]), 2)
    assert np.transpose(spans).tolist() == [[0, 1, 6], [0, 7, 9], [2, 0, 4]]


@pytest.mark.parametrize("broadcast_bytes", [0, frames.BROADCAST_BYTES])
def test_sharded_deduplication_matches_brute_force(
    spark, configure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passage = generate_text(1, 30)
    long_text = generate_text(2, 3000)
    rows = [
        *make_edge_case_rows(),
        *((1000 - i, generate_text(i, i % 70, vocabulary=3)) for i in range(120)),
        *(
            (
                2000 + i * 37 % 101,
                f"{generate_text(i, i % 9)} {passage} {generate_text(-i, 4)}",
            )
            for i in range(100)
        ),
        *[
            (-5, long_text),
            (30, replace_random_words(long_text, 1, 200)),
            (31, long_text),
            (31, long_text),
            (31, passage),
        ],
        *[(32, EDGE_CASE_TEXTS[6]), (33, "la " * 40), (34, "la " * 7), (None, passage)],
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), 6, segment_words=8, shard_segments=40
    )
    actual = [(*row[:3], row.text.encode().split()) for row in deduped_df.collect()]
    assert_same_rows(actual, reference_substring_dedup(rows, 6))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c a b c"), (2, " Title\n\nx a\tb  c\ny  z\n")]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows), 3)
    assert_same_rows(
        deduped_df, [(1, 6, 0, "a b c a b c"), (2, 7, 3, " Title\n\nx y  z\n")]
    )


def test_whitespace_is_removed_only_with_an_adjacent_word(spark):
    rows = [
        (1, "é b"),
        (2, " \n é b x "),
        (3, " \t"),
        (4, ""),
        (5, "é b"),
        (6, "x é b\n"),
    ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows).coalesce(1), 2)
    texts = [row.text for row in deduped_df.orderBy("doc_id").collect()]
    assert texts == ["é b", "x ", " \t", "", "", "x "]


def test_empty_input_produces_empty_output(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_matches_sql(spark, corpus_dir):
    result_df = queries.repeated_passages(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, sql.DEDUPLICATED_WORDS)


@pytest.mark.parametrize("fan_out", [4, 1024])
def test_packets_are_routed_to_target_buckets_regardless_of_fan_out(spark, fan_out):
    partitioner = BucketPartitioner(50, fan_out)

    def encode_packets(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            yield from partitioner.send(
                "values", values % 50, values, -values << 40
            ).to_batches()

    def decode_packets(packets):
        values, shifted = packets.records("values", 2)
        return pa.table(
            {"bucket": np.full(len(values), packets.bucket), "a": values, "b": shifted}
        )

    packets_df = spark.range(500).mapInArrow(encode_packets, PACKET_SCHEMA)
    result_df = partitioner.deliver(
        packets_df, decode_packets, "bucket long, a long, b long"
    )
    assert_same_rows(
        result_df, [(value % 50, value, -value << 40) for value in range(500)]
    )
