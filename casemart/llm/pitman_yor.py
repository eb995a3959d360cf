"""A hierarchical Pitman-Yor bigram language model (Teh, 2006), fitted by Gibbs sampling.

In the Chinese restaurant franchise representation, each context word has a restaurant whose dishes
are the words that follow it. Each of its tables counts as a customer in the root restaurant, the
parent of all contexts. The root's base distribution is uniform over the vocabulary plus one unknown
token.

Bigrams are partitioned into buckets, with skewed contexts split across several, and each word has a
home bucket that aggregates its counts. A sweep has two grouped stages. Home buckets resample the
root and send the updates to the buckets containing the word; those resample their bigrams and send
their table counts back. A singleton bigram always has one table and is not resampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.frames import map_texts, as_text
from casemart.llm.parcels import PACKET_SCHEMA, BucketPackets, StateStore, map_packets
from casemart.llm.seating import PitmanYor
from casemart.llm.word_pairs import (
    Vocabulary,
    build_vocabulary,
    lookup_by_key,
    pair_keys,
    sum_by,
)

# Word record: the word, its count, and its singleton-bigram table counts as target and as context.
WORD_FIELDS = 4
# Each sample appends the word's root customer count, root table count and table count as a context.
SAMPLE_FIELDS = 3

_MAX_SAMPLES = 64


class RootTotals(NamedTuple):
    """Total customer and table counts of the root restaurant in one sweep."""

    customers: int
    tables: int


@dataclass(frozen=True)
class Franchise:
    """The model parameters that tasks need: the vocabulary and the prior for each level."""

    vocabulary: Vocabulary
    contexts: PitmanYor
    root: PitmanYor

    def root_probability(
        self, customers: np.ndarray, tables: np.ndarray, root: RootTotals
    ) -> np.ndarray:
        base_weight = self.root.parent_weight(root.tables) / (
            self.vocabulary.n_distinct + 1
        )
        weight = self.root.own_weight(customers, tables) + base_weight
        return weight / (self.root.concentration + root.customers)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model's Gibbs samples, stored as packets in the shared directory.

    ``pairs`` holds the ``singles`` (context, word) and ``repeated`` (context, word, count, table
    count summed over samples) bigrams. ``words`` holds each word's record, and ``roots`` each
    sample's root totals.
    """

    franchise: Franchise
    roots: tuple[RootTotals, ...]
    pairs: DataFrame
    words: DataFrame


def fit_language_model(
    docs: DataFrame,
    *,
    contexts: PitmanYor = PitmanYor(discount=0.8, concentration=10.0),
    root: PitmanYor = PitmanYor(discount=0.6, concentration=10.0),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    frequent_words: int = 1 << 19,
    bucket_tokens: int = 600_000,
    text_column: str = "text",
) -> LanguageModel:
    """Fit the model on all tokens, keeping ``samples`` Gibbs sweeps after ``burn_in`` sweeps.

    The chain starts with one table per dish, which is Kneser-Ney smoothing. Each sweep resamples
    every dish's tables as a block, so few sweeps are needed. Results depend only on ``seed`` and
    the texts, not on partitioning or task retries. A model fitted on empty input assigns
    probability one to every text.
    """
    if burn_in < 0 or not 1 <= samples <= _MAX_SAMPLES:
        raise ValueError(
            f"burn_in must not be negative, and samples be 1 to {_MAX_SAMPLES}"
        )
    texts = docs.select(as_text(text_column).alias("text"))
    vocabulary = build_vocabulary(texts, frequent_words, bucket_tokens)
    franchise = Franchise(vocabulary, contexts, root)
    map_buckets = vocabulary.buckets.deliver
    pair_packets = map_texts(texts, partial(_emit_pairs, vocabulary), PACKET_SCHEMA)
    store = StateStore(docs.sparkSession)
    store.put(map_buckets(pair_packets, partial(_count_pairs, vocabulary)))

    rng = np.random.default_rng(seed)
    root_totals = [RootTotals(0, vocabulary.n_distinct)]
    for sweep in range(burn_in + samples + 1):
        sampler = _GibbsSweep(
            franchise, root_totals[-1], (seed, sweep), is_sample=sweep > burn_in
        )
        if sweep:
            store.put(
                map_buckets(store.get("repeated", "offers"), sampler.reseat_pairs)
            )
        root_aux = root.draw_appetite(root_totals[-1].tables, rng)
        store.put(
            map_buckets(
                store.get("words", "tallies"), partial(sampler.reseat_root, root_aux)
            )
        )
        root_totals.append(_aggregate_root_totals(store.get("root")))
    store.discard("offers", "tallies", "root")
    pairs = store.get("singles", "repeated")
    return LanguageModel(
        franchise, tuple(root_totals[-samples:]), pairs, store.get("words")
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """The two stages of one sweep. ``before`` holds the root totals from the previous sweep."""

    franchise: Franchise
    before: RootTotals
    seed: tuple[int, int]
    is_sample: bool

    def reseat_pairs(self, delivery: BucketPackets) -> pa.Table:
        contexts, words, counts, table_sums = delivery.records("repeated", 4)
        updates = delivery.records("offers", 4)
        root_counts = lookup_by_key(updates[0], updates[1:3], words)
        context_aux = lookup_by_key(updates[0], updates[3:], contexts)[0].view(
            np.float64
        )
        rates = context_aux * self.franchise.root_probability(*root_counts, self.before)
        rng = np.random.default_rng([*self.seed, delivery.bucket, 0])
        tables = self.franchise.contexts.draw_tables(counts, rates, rng)
        table_sums += self.is_sample * tables
        pair_state = delivery.keep("repeated", contexts, words, counts, table_sums)
        table_counts = _emit_table_counts(
            self.franchise.vocabulary, delivery.bucket, contexts, words, tables
        )
        return pa.concat_tables([pair_state, table_counts])

    def reseat_root(self, root_aux: float, delivery: BucketPackets) -> pa.Table:
        vocabulary = self.franchise.vocabulary
        records = delivery.records("words", WORD_FIELDS)
        records = sum_by(records[0], records, labels=1)
        records = records[:, np.argsort(records[0])]
        words, source_buckets, *partial_counts = delivery.records("tallies", 4)
        word_indices = np.searchsorted(records[0], words)
        customers, context_tables = totals = records[2:WORD_FIELDS].copy()
        for total, counts in zip(totals, partial_counts):
            np.add.at(total, word_indices, counts)

        rng = np.random.default_rng([*self.seed, delivery.bucket, 1])
        rates = np.full(len(customers), root_aux / (vocabulary.n_distinct + 1))
        tables = self.franchise.root.draw_tables(customers, rates, rng)
        context_aux = self.franchise.contexts.draw_appetite(context_tables, rng).view(
            np.int64
        )
        updates = (field[word_indices] for field in (customers, tables, context_aux))
        sample = (customers, tables, context_tables) if self.is_sample else ()
        packets = [
            delivery.keep("words", *records, *sample),
            delivery.keep(
                "root", customers.sum(keepdims=True), tables.sum(keepdims=True)
            ),
            vocabulary.buckets.send("offers", source_buckets, words, *updates),
        ]
        return pa.concat_tables(packets)


def _emit_pairs(vocabulary: Vocabulary, rows: pa.RecordBatch) -> pa.Table:
    _, contexts, words, buckets = vocabulary.pairs(rows["text"])
    records = [buckets, contexts, words, np.ones_like(words)]
    return vocabulary.buckets.send(
        "pairs", *sum_by(pair_keys(contexts, words), records, labels=3)
    )


def _count_pairs(vocabulary: Vocabulary, delivery: BucketPackets) -> pa.Table:
    records = delivery.records("pairs", 3)
    records = sum_by(pair_keys(*records[:2]), records, labels=2)
    contexts, words, counts = records[:, np.lexsort(records[1::-1])]
    is_singleton = counts == 1
    repeated = contexts[~is_singleton], words[~is_singleton], counts[~is_singleton]
    singletons = is_singleton.astype(np.int64)
    zeros = np.zeros_like(counts)
    by_word = np.block(
        [[words, contexts], [counts, zeros], [singletons, zeros], [zeros, singletons]]
    )
    by_word = sum_by(by_word[0], by_word, labels=1)
    packets = [
        delivery.keep("singles", contexts[is_singleton], words[is_singleton]),
        delivery.keep("repeated", *repeated, zeros[~is_singleton]),
        vocabulary.buckets.send("words", vocabulary.home(by_word[0]), *by_word),
        _emit_table_counts(
            vocabulary, delivery.bucket, *repeated[:2], np.ones_like(repeated[2])
        ),
    ]
    return pa.concat_tables(packets)


def _emit_table_counts(
    vocabulary: Vocabulary,
    bucket: int,
    contexts: np.ndarray,
    words: np.ndarray,
    tables: np.ndarray,
) -> pa.Table:
    """Send each word's table counts in this bucket (as target and context) to its home bucket."""
    zeros = np.zeros_like(tables)
    table_counts = np.block([[words, contexts], [tables, zeros], [zeros, tables]])
    words, *sums = sum_by(table_counts[0], table_counts, labels=1)
    source_buckets = np.full(len(words), bucket)
    return vocabulary.buckets.send(
        "tallies", vocabulary.home(words), words, source_buckets, *sums
    )


def _aggregate_root_totals(subtotals: DataFrame) -> RootTotals:
    def unpack(delivery: BucketPackets) -> Iterator[pa.Table]:
        yield pa.table(
            list(delivery.records("root", len(RootTotals._fields))),
            list(RootTotals._fields),
        )

    totals = map_packets(subtotals, unpack, "customers long, tables long")
    return RootTotals(
        *totals.agg(*(F.zeroifnull(F.sum(name)) for name in RootTotals._fields)).first()
    )
