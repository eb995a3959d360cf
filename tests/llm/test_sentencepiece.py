from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from casemart.llm.arrays import to_list_array
from casemart.llm.tokenizer import load_tokenizer
from tests.llm.samples import EDGE_CASE_TEXTS

_MODEL = "piece_bpe_32k.model"
_FRAGMENTS = [
    *"   \t\n.1éłя中🙂\x00\u00a0\u0301\u2581\ufeff",
    *["the", "a b", "ing ", "<s>", "</s>", "<0x20>"],
]
_texts = st.lists(st.sampled_from(_FRAGMENTS), max_size=15).map("".join)


@cache
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], _MODEL))
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark, _MODEL)


def encode_by_pre_token(tokenizer, texts: list[str]) -> list[list[int]]:
    counts, pre_tokens = tokenizer.cut(pa.array(["sliced off ", *texts])[1:])
    rows = to_list_array(counts, tokenizer.encode(pre_tokens)).to_pylist()
    return [[token for ids in row for token in ids] for row in rows]


def test_pre_tokenization_splits_on_single_spaces(tokenizer):
    counts, pre_tokens = tokenizer.cut(pa.array(["déjà vu, да ", "", " wide  gap a"]))
    assert counts.tolist() == [3, 0, 2]
    assert pre_tokens.to_pylist() == ["déjà", "vu,", "да ", " wide  gap", "a"]


@given(st.lists(_texts, max_size=4))
@example([text or "" for text in EDGE_CASE_TEXTS])
@settings(max_examples=500, deadline=None)
def test_pre_token_encoding_matches_full_text_encoding(tokenizer, texts):
    assert encode_by_pre_token(tokenizer, texts) == [
        library().encode(text) for text in texts
    ]


def test_corpus_encoding_matches_sentencepiece_and_deduplicates_pre_tokens(
    tokenizer, corpus_texts
):
    texts = list(corpus_texts.values())
    assert encode_by_pre_token(tokenizer, texts) == [
        library().encode(text) for text in texts
    ]
    pre_tokens = tokenizer.pre_tokens(pa.array(texts))
    assert len(pre_tokens.codes) > 2 * len(pre_tokens.distinct)
