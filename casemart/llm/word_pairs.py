"""Assign ids to the words of a corpus and hash-partition its bigrams into buckets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import (
    Words,
    hash_strings,
    mix64,
    offsets,
    run_indices,
    split_words,
)
from casemart.llm.frames import map_texts, select_most_frequent, checkpoint_frame
from casemart.llm.parcels import BucketPartitioner
from casemart.session import temporary_scratch

# No word contains a space. The end-of-text token is also the context of a text's first word.
_END_TOKEN = " "
_RARE_FLAG = 1 << 62
# Each context is salted across enough buckets to fill at most this fraction of each.
_CONTEXT_SHARE = 1 / 8


class Pairs(NamedTuple):
    """One bigram per token: the ``row`` of its text, its ``context``, ``word`` and ``bucket``."""

    row: np.ndarray
    context: np.ndarray
    word: np.ndarray
    bucket: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The tokens of a training corpus: ASCII-lowercased words plus one end token per text.

    The ``n_frequent`` most frequent tokens use their rank as id, which encodes compactly and
    identifies hot contexts. Only these are broadcast: ``frequent`` holds their hashes and the number
    of buckets each is salted across as a context. All other words are identified by a 62-bit hash.
    """

    n_tokens: int
    n_distinct: int
    n_frequent: int
    bucket_tokens: int
    buckets: BucketPartitioner
    frequent: Broadcast

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.frequent.value[0])

    def pairs(self, texts: pa.Array) -> Pairs:
        tokens = _tokens(texts)
        hashes = hash_strings(tokens.distinct)
        ranks = self._ranks.get_indexer(hashes)
        ids = np.where(
            ranks < 0, (hashes >> np.uint64(2)).astype(np.int64) | _RARE_FLAG, ranks
        )
        words = tokens.codes
        contexts = np.roll(tokens.codes, 1)
        salt = hashes[words] % self.frequent.value[1][ranks][contexts]
        bucket = self.buckets.of((hashes >> np.uint64(1))[contexts] + salt)
        return Pairs(run_indices(tokens.counts), ids[contexts], ids[words], bucket)

    def home(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the bucket that stores each word's word-level statistics."""
        return self.buckets.of(mix64(word_ids))


def build_vocabulary(
    texts: DataFrame, max_frequent_words: int, bucket_tokens: int
) -> Vocabulary:
    """Count the tokens of all texts and rank up to ``max_frequent_words`` of them by frequency."""
    with temporary_scratch(texts.sparkSession):
        counts = checkpoint_frame(_count_tokens(texts))
        n_distinct, n_tokens = counts.agg(
            F.count("*"), F.zeroifnull(F.sum("count"))
        ).first()
        ranked = select_most_frequent(counts, max_frequent_words).toArrow()
    buckets = BucketPartitioner.holding(n_tokens, bucket_tokens)
    ranked = ranked.sort_by([("count", "descending"), ("hash", "ascending")])
    tokens_per_salt = max(_CONTEXT_SHARE * n_tokens / buckets.count, 1)
    # The appended entry is the default for unranked words (index -1).
    n_salts = np.ceil(
        np.append(ranked["count"].to_numpy(), 1) / tokens_per_salt
    ).astype(np.uint64)
    hashes = ranked["hash"].to_numpy().astype(np.uint64)
    frequent = texts.sparkSession.sparkContext.broadcast((hashes, n_salts))
    return Vocabulary(
        n_tokens, n_distinct, len(ranked), bucket_tokens, buckets, frequent
    )


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a 64-bit key that identifies each bigram within a bucket."""
    return mix64(contexts) + words.astype(np.uint64)


def sum_by(keys: np.ndarray, records: np.ndarray, labels: int) -> np.ndarray:
    """Group records by key, keeping the first ``labels`` fields and summing the rest."""
    codes, distinct = pd.factorize(keys)
    sums = np.zeros((len(records), len(distinct)), np.int64)
    for field, values in enumerate(records):
        if field < labels:
            sums[field, codes] = values
        else:
            np.add.at(sums[field], codes, values)
    return sums


def lookup_by_key(
    keys: np.ndarray, fields: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the fields for ``query_keys``, or zeros for missing keys. ``keys`` must be unique."""
    return np.pad(fields, ((0, 0), (0, 1))).take(
        pd.Index(keys).get_indexer(query_keys), axis=1
    )


def _tokens(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(
        words.codes.astype(np.intp), offsets(words.counts)[1:], len(words.distinct)
    )
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
    return Words(words.counts + 1, codes, distinct)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        tokens = _tokens(batch["text"])
        hashes = hash_strings(tokens.distinct).view(np.int64)
        return pa.table({"hash": hashes, "count": np.bincount(tokens.codes)})

    counts = map_texts(texts.select("text"), count_batch, "hash long, count long")
    return counts.groupBy("hash").agg(F.sum("count").alias("count"))
