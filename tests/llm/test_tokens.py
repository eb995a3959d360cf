"""Test token counts, IDs and token files against the tokenizer libraries' whole-text output."""

from __future__ import annotations

import heapq
import os
import struct
import zlib
from hashlib import sha256
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from casemart.llm import queries
from casemart.llm.bpe import (
    EncodedChunk,
    merge_encodings,
    decode_ids,
    encode_texts,
    split_text,
)
from casemart.llm.huffman import HuffmanCode, compute_code_lengths
from casemart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from casemart.llm.token_counts import count_tokens
from casemart.llm.token_files import read_token_files, write_token_files
from casemart.llm.tokenizer import load_tokenizer
from tests.compare import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    reference_token_ids,
    library_tokenizer,
    make_edge_case_rows,
    generate_text,
)

_FRAGMENTS = [
    *" \n\t\r.,!?';:-<|>=×÷éßİΣ中🙂\u00a0\u3000\u2003\u0085\u1680\x1c\x00\u0301\u0323\u1100\u1161",
    *[
        "the",
        "ing",
        "A",
        "'s",
        "'ll",
        "42",
        "<|endoftext|>",
        "<|startoftext|>",
        "  ",
        "ab",
    ],
]
_texts = st.lists(
    st.one_of(
        st.sampled_from(_FRAGMENTS),
        st.text(max_size=3),
        st.builds(str.__mul__, st.sampled_from(_FRAGMENTS), st.integers(2, 150)),
    ),
    max_size=40,
).map("".join)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def named_tokenizer(request, spark):
    return request.param, load_tokenizer(spark, request.param)


@given(texts=st.lists(_texts, min_size=1, max_size=3))
@settings(max_examples=300, deadline=None)
def test_pre_token_encoding_matches_whole_text_encoding(named_tokenizer, texts):
    name, tokenizer = named_tokenizer
    counts, pre_tokens = tokenizer.cut(pa.array(["before", *texts])[1:])
    ids = iter(tokenizer.encode(pre_tokens).to_pylist())
    for text, count in zip(texts, counts, strict=True):
        assert list(chain(*(next(ids) for _ in range(count)))) == reference_token_ids(
            name, text
        )


def test_batch_encoding_matches_per_word_encoding(named_tokenizer):
    name, tokenizer = named_tokenizer
    stems = ["the", "re", "Déjà", "ß", "x" * 300, "a1", "\0", ""]
    words = [
        prefix + a + b
        for prefix in ("", " ", "\n", "\n\n")
        for a in stems
        for b in stems
    ]
    assert tokenizer.encode(pa.array(words)).to_pylist() == [
        reference_token_ids(name, w) for w in words
    ]


@pytest.mark.parametrize("merge", [("a", "Ā"), ("Ā", "a"), ("Ċ", "a")])
def test_merges_do_not_cross_word_boundaries(spark, tmp_path, merge):
    # Synthetic vocabulary: all bytes, plus one merge containing a null byte or a newline.
    symbols = [*sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()), "".join(merge)]
    model = tokenizers.models.BPE(
        {symbol: i for i, symbol in enumerate(symbols)}, [merge]
    )
    reference = tokenizers.Tokenizer(model)
    reference.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    reference.save(str(tmp_path / "bytes.json"))
    words = ["a", "a", "\na"]
    actual = load_tokenizer(spark, str(tmp_path / "bytes.json")).encode(pa.array(words))
    assert actual.to_pylist() == [reference.encode(word).ids for word in words]


def test_pre_tokenization_splits_words_and_punctuation(named_tokenizer):
    _, pre_tokens = named_tokenizer[1].cut(pa.array(["Déjà vu, again."]))
    assert pre_tokens.to_pylist() == ["Déjà", " vu", ",", " again", "."]


@given(text=_texts, leaf_size=st.integers(8, 400))
@settings(max_examples=300, deadline=None)
def test_merged_chunks_match_whole_text_encoding(named_tokenizer, text, leaf_size):
    name, tokenizer = named_tokenizer
    chunks = [
        EncodedChunk(t, np.array(reference_token_ids(name, t), np.int32))
        for t in split_text(text, leaf_size)
    ]
    merged = merge_encodings(chunks, tokenizer)
    assert (merged.text, merged.ids.tolist()) == (text, reference_token_ids(name, text))


@pytest.mark.parametrize("broadcast", [0, 20, 10_000])
def test_edge_case_token_counts_are_independent_of_broadcast_size(spark, broadcast):
    rows = [*make_edge_case_rows(), (20, generate_text(1, 3000, vocabulary=300))]
    counts_df = count_tokens(
        make_documents_df(spark, rows), BYTE_TOKENIZER, broadcast_pre_tokens=broadcast
    )
    expected = [
        (i, len((t or "").encode()), len(reference_token_ids(BYTE_TOKENIZER, t)))
        for i, t in rows
    ]
    assert_same_rows(counts_df, expected)


def test_count_tokens_with_sentencepiece_model(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows()), path
    ).drop("n_bytes")
    assert_same_rows(
        counts_df,
        [(i, len(reference.encode(text or ""))) for i, text in make_edge_case_rows()],
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        "id", F.unhex(F.lit("61FF62")).cast("string").alias("body")
    )
    counts_df = count_tokens(
        invalid_df, BYTE_TOKENIZER, id_column="id", text_column="body"
    )
    assert_same_rows(
        counts_df, [(0, 5, len(reference_token_ids(BYTE_TOKENIZER, "a�b")))]
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_round_trip_matches_reference_for_edge_cases_and_long_texts(
    spark, many_partitions, name
):
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(2, 8000)),
        (21, generate_text(3, 2000).replace(" ", "")),
    ]
    encoded_df = encode_texts(
        make_documents_df(spark, rows),
        name,
        with_decoded=True,
        leaf_size=500,
        broadcast_pre_tokens=50,
    ).cache()
    decode = library_tokenizer(name).decode
    expected_ids = [(i, reference_token_ids(name, text)) for i, text in rows]
    assert_same_rows(
        encoded_df,
        [(i, x, decode(x, skip_special_tokens=False)) for i, x in expected_ids],
    )
    assert_same_rows(decode_ids(encoded_df, name), encoded_df.drop("ids"))
    encoded_df.unpersist()


@given(
    counts=st.lists(st.integers(0, 10**6), min_size=1, max_size=6),
    max_bits=st.integers(3, 4),
)
@settings(deadline=None)
def test_length_limited_codes_are_optimal(counts, max_bits):
    nonzero_counts = [count for count in counts if count]
    codes = product(range(1, max_bits + 1), repeat=len(nonzero_counts))
    min_cost = min(
        np.dot(nonzero_counts, code)
        for code in codes
        if sum(0.5**bits for bits in code) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert np.dot(counts, lengths) == min_cost
    assert (
        lengths.max() <= max_bits
        and sum(0.5 ** int(bits) for bits in lengths if bits) <= 1
    )


def test_large_max_bits_matches_unconstrained_huffman_coding():
    counts = np.random.default_rng(1).zipf(1.5, 500).clip(max=10_000)
    heap, total_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        total_bits += merged
        heapq.heappush(heap, merged)
    assert np.dot(counts, compute_code_lengths(counts, 24)) == total_bits


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError, match="cannot code 5 symbols"):
        compute_code_lengths(np.ones(5, np.int64), 2)


@pytest.mark.parametrize(
    ("count", "stride"), [(1, 4), (5, 100), (999, 1), (4096, 64), (5000, 77)]
)
def test_encoded_symbols_decode_from_any_checkpoint(count, stride):
    symbols = np.random.default_rng(count).zipf(1.3, count).clip(max=900)
    code = HuffmanCode(compute_code_lengths(np.bincount(symbols), 10))
    bits, checkpoints = code.encode(symbols, stride)
    for start in (0, len(checkpoints) // 2):
        decoded = code.decode(bits, checkpoints[start:], stride, count - start * stride)
        assert decoded.tolist() == symbols[start * stride :].tolist()


def test_token_files_contain_all_rows_in_doc_id_order(spark, many_partitions, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((100 - i, generate_text(i, 50 * i)) for i in range(40)),
    ]
    path = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, rows),
        path,
        BYTE_TOKENIZER,
        60_000,
        max_bits=12,
        stride=7,
    )
    actual = read_token_files(spark, path).orderBy("start").collect()
    expected = [
        (i, [*reference_token_ids(BYTE_TOKENIZER, text), 60_000]) for i, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(row.ids) for row in actual])[:-1],
    ]
    assert spark.read.parquet(f"{path}/shards").count() > 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents_df(spark, rows[:1]), path, BYTE_TOKENIZER, 2)


def test_empty_dataframe_produces_no_tokens(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    path = str(tmp_path / "tokens")
    write_token_files(empty_df, path, BYTE_TOKENIZER, 2)
    assert read_token_files(spark, path).collect() == []
    assert count_tokens(empty_df, BYTE_TOKENIZER).collect() == []
    assert encode_texts(empty_df, WORD_TOKENIZER, with_decoded=True).collect() == []


def test_token_count_and_stream_queries_match_reference(
    spark, corpus_dir, corpus_texts
):
    expected_counts = []
    expected_stream = []
    offset = 0
    for doc_id, text in corpus_texts.items():
        ids = reference_token_ids(BYTE_TOKENIZER, text)
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 1024))
        packed = struct.pack(f"<{len(ids) + 1}I", *ids, 2)
        expected_stream.append((doc_id, offset, len(ids) + 1, zlib.crc32(packed)))
        offset += len(ids) + 1
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected_counts)
    assert_same_rows(queries.token_stream(spark, corpus_dir), expected_stream)


def test_bpe_round_trip_query_matches_reference(spark, corpus_dir, corpus_texts):
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = reference_token_ids(WORD_TOKENIZER, text)
        decoded = library_tokenizer(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        digests = (
            sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)
