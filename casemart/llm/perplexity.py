"""Document perplexity scoring using the averaged predictions of a Pitman-Yor model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import mix64
from casemart.llm.frames import map_texts, select_texts
from casemart.llm.parcels import (
    PACKET_SCHEMA,
    BucketPartitioner,
    BucketPackets,
    map_packets,
    build_packet,
)
from casemart.llm.pitman_yor import SAMPLE_FIELDS, WORD_FIELDS, LanguageModel
from casemart.llm.word_pairs import lookup_by_key, pair_keys, sum_by

# Log probabilities are summed in fixed point with this unit, so the result is order-independent.
_LOG_PROB_UNIT = 2.0**-34
_NULL_ID = -(2**63)
_BYTES_PER_TOKEN = 6
_MAX_HOT_BUCKETS = 100_000
_TOKENS_PER_BATCH = 1 << 16
_SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute the log probability and perplexity of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per
    id. ``score`` is the log10 probability of the words and the end-of-text token, with each token's
    probability averaged over the model's samples. ``base_score`` is the equivalent under a unigram
    model with add-one smoothing, and ``n_known`` counts in-vocabulary tokens.

    Tokens are shuffled to their bigram's bucket, and partial sums are aggregated by document.
    Statistics for frequent words are broadcast; those for rare words are fetched from the buckets
    that own them. To handle skew, buckets with hot bigrams are replicated and documents are
    hash-partitioned across the replicas.

    An empty text has only the end-of-text token. Rows that share an id are aggregated as one
    document, as are all rows with null ids.
    """
    texts = select_texts(docs, id_column, text_column)
    texts = texts.select(F.coalesce("doc_id", F.lit(_NULL_ID)).alias("doc_id"), "text")
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + F.lit(_BYTES_PER_TOKEN))).first()[0]
        or 0
    )
    scorer = _Scorer(model, total_bytes // _BYTES_PER_TOKEN)
    model_partitioner = model.franchise.vocabulary.buckets
    replica_partitioner = scorer.desks

    tokens = map_texts(texts, scorer.send_tokens, PACKET_SCHEMA)
    requests = replica_partitioner.deliver(tokens, scorer.request_rare_words)
    responses = model_partitioner.deliver(requests.union(model.words), scorer.answer)
    pairs = map_packets(model.pairs, scorer.replicate)
    partial_sums = replica_partitioner.deliver_again(
        tokens, pairs.union(responses), scorer.score
    )
    return replica_partitioner.deliver(
        partial_sums, _sum_scores, ", ".join(f"{name} long" for name in _SCORE_COLUMNS)
    ).select(
        F.nullif("doc_id", F.lit(_NULL_ID)).alias("doc_id"),
        "n_tokens",
        "n_known",
        (F.col("base_score") * _LOG_PROB_UNIT).alias("base_score"),
        (F.col("score") * _LOG_PROB_UNIT).alias("score"),
        F.pow(10.0, -F.col("score") * _LOG_PROB_UNIT / F.col("n_tokens")).alias(
            "perplexity"
        ),
    )


class _Scorer:
    """Stages of the scoring pipeline. ``desks`` partitions records across model bucket replicas."""

    def __init__(self, model: LanguageModel, expected_tokens: int):
        self._franchise = model.franchise
        self._roots = model.roots
        self._vocabulary = vocabulary = model.franchise.vocabulary
        self._record_fields = WORD_FIELDS + SAMPLE_FIELDS * len(model.roots)
        # The corpus to score may be larger than the one that the buckets were sized for.
        token_capacity = vocabulary.buckets.count * vocabulary.bucket_tokens
        self._growth = max(round(expected_tokens / token_capacity), 1)
        self._hot = _find_hot_buckets(model)
        max_replicas = self._growth * int(self._hot[1].max(initial=1))
        self.desks = BucketPartitioner(vocabulary.buckets.count * max_replicas)
        frequent_stats = self._figures(
            _append_unknown_record(
                _collect_frequent_records(model, self._record_fields)
            )
        )
        self._frequent = model.words.sparkSession.sparkContext.broadcast(frequent_stats)

    def request_rare_words(self, delivery: BucketPackets) -> pa.Table:
        word_ids = delivery.records("tokens", 4)[1:3]
        rare_words = pd.unique(word_ids[word_ids >= self._vocabulary.n_frequent])
        reply_buckets = np.full(len(rare_words), delivery.bucket)
        return self._vocabulary.buckets.send(
            "requests", self._vocabulary.home(rare_words), rare_words, reply_buckets
        )

    def answer(self, delivery: BucketPackets) -> pa.Table:
        records = delivery.records("words", self._record_fields)
        words, reply_buckets = delivery.records("requests", 2)
        indices = pd.Index(records[0]).get_indexer(words)
        return self.desks.send(
            "words", reply_buckets[indices >= 0], *records[:, indices[indices >= 0]]
        )

    def replicate(self, delivery: BucketPackets) -> Iterator[pa.Table]:
        for kind, n_fields in (("singles", 2), ("repeated", 4)):
            records = delivery.records(kind, n_fields)
            for replica in range(
                self._replicas([delivery.bucket])[0] if records.size else 0
            ):
                replica_bucket = (
                    delivery.bucket + replica * self._vocabulary.buckets.count
                )
                yield build_packet(replica_bucket, kind, *records)

    def send_tokens(self, batch: pa.RecordBatch) -> pa.Table:
        doc_ids, contexts, words, replica_buckets = self._tokens(batch)
        keys = pair_keys(pair_keys(contexts, words), doc_ids)
        tokens = sum_by(
            keys,
            [replica_buckets, doc_ids, contexts, words, np.ones_like(words)],
            labels=4,
        )
        _, doc_ids, _, words, occurrences = tokens
        # Compute all metrics except the score here for frequent words to reduce shuffled data.
        is_frequent = words < self._vocabulary.n_frequent
        counts = np.zeros(len(words))
        counts[is_frequent] = self._frequent.value[words[is_frequent], 0]
        unigram_metrics = self._unigram_figures(counts, occurrences * is_frequent)
        partial_sums = self._send_sums(
            doc_ids, occurrences, *unigram_metrics, np.zeros_like(occurrences)
        )
        return pa.concat_tables([self.desks.send("tokens", *tokens), partial_sums])

    def score(self, delivery: BucketPackets) -> pa.Table:
        prior = self._franchise.contexts
        vocabulary = self._vocabulary
        doc_ids, contexts, words, occurrences = delivery.records("tokens", 4)
        bigram_weights = self._own_weights(delivery, pair_keys(contexts, words))
        rare_records = _append_unknown_record(
            delivery.records("words", self._record_fields)
        )
        rare_words = pd.Index(rare_records[0])
        rare_stats = self._figures(rare_records)

        def lookup_word_stats(tokens: np.ndarray) -> list[np.ndarray]:
            stats = self._frequent.value.take(tokens, axis=0, mode="clip")
            rare_indices = np.flatnonzero(tokens >= vocabulary.n_frequent)
            stats[rare_indices] = rare_stats.take(
                rare_words.get_indexer(tokens[rare_indices]), axis=0
            )
            return [stats[:, 0], *np.vsplit(stats.T[1:], 2)]

        counts = np.empty(len(words))
        probabilities = np.empty(len(words))
        for start in range(0, len(words), _TOKENS_PER_BATCH):
            batch_slice = slice(start, start + _TOKENS_PER_BATCH)
            counts[batch_slice], root_probs, _ = lookup_word_stats(words[batch_slice])
            context_counts, _, parent_weights = lookup_word_stats(contexts[batch_slice])
            weight = bigram_weights[batch_slice] + sum(
                map(np.multiply, parent_weights, root_probs)
            ) / len(root_probs)
            probabilities[batch_slice] = weight / (prior.concentration + context_counts)
        unigram_metrics = self._unigram_figures(
            counts, occurrences * (words >= vocabulary.n_frequent)
        )
        partial_sums = self._send_sums(
            doc_ids,
            np.zeros_like(occurrences),
            *unigram_metrics,
            occurrences * _fixed_point_log10(probabilities),
        )
        received_sums = delivery.keep(
            "sums", *delivery.records("sums", len(_SCORE_COLUMNS))
        )
        return pa.concat_tables([partial_sums, received_sums])

    def _unigram_figures(
        self, counts: np.ndarray, occurrences: np.ndarray
    ) -> list[np.ndarray]:
        """Return each word's contribution to ``n_known`` and ``base_score``."""
        total = self._vocabulary.n_tokens + self._vocabulary.n_distinct + 1
        return [
            occurrences * (counts > 0),
            occurrences * _fixed_point_log10((counts + 1) / total),
        ]

    def _send_sums(self, doc_ids: np.ndarray, *metrics: np.ndarray) -> pa.Table:
        sums = sum_by(doc_ids, [doc_ids, *metrics], labels=1)
        return self.desks.send("sums", self.desks.of(mix64(sums[0])), *sums)

    def _own_weights(self, delivery: BucketPackets, keys: np.ndarray) -> np.ndarray:
        """Return each bigram's discounted count, averaged over the model's samples."""
        singletons = delivery.records("singles", 2)
        repeated = delivery.records("repeated", 4)
        ones = np.ones(singletons.shape[1])
        counts = np.append(ones, repeated[2])
        mean_table_counts = np.append(ones, repeated[3] / len(self._roots))
        model_keys = pair_keys(*np.hstack([singletons, repeated[:2]]))
        return lookup_by_key(
            model_keys,
            self._franchise.contexts.own_weight(counts, mean_table_counts)[None],
            keys,
        )[0]

    def _figures(self, records: np.ndarray) -> np.ndarray:
        """Return a row per word: count, per-sample root probabilities, then parent weights."""
        samples = records[WORD_FIELDS:].reshape(
            len(self._roots), SAMPLE_FIELDS, records.shape[1]
        )
        root_probs = map(
            self._franchise.root_probability, samples[:, 0], samples[:, 1], self._roots
        )
        parent_weights = self._franchise.contexts.parent_weight(samples[:, 2])
        return np.column_stack([records[1], *root_probs, *parent_weights])

    def _replicas(self, buckets: np.ndarray) -> np.ndarray:
        return self._growth * np.maximum(
            lookup_by_key(self._hot[0], self._hot[1:], buckets)[0], 1
        )

    def _tokens(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return the document id, context, word and replica bucket of each token."""
        row_indices, contexts, words, buckets = self._vocabulary.pairs(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        replica = (mix64(doc_ids) >> np.uint64(1)).astype(np.int64)[
            row_indices
        ] % self._replicas(buckets)
        return (
            doc_ids[row_indices],
            contexts,
            words,
            buckets + replica * self._vocabulary.buckets.count,
        )


def _find_hot_buckets(model: LanguageModel) -> np.ndarray:
    """Return two rows: skewed bucket ids and their token loads as multiples of the target load."""
    vocabulary = model.franchise.vocabulary
    target_load = max(
        vocabulary.n_tokens // vocabulary.buckets.count,
        vocabulary.bucket_tokens // 4,
        1,
    )

    def measure_skew(delivery: BucketPackets) -> Iterator[pa.Table]:
        skew_factor = (
            delivery.records("repeated", 4)[2].sum(keepdims=True) // target_load
        )
        yield pa.table({"bucket": [delivery.bucket], "multiple": skew_factor})

    repeated_pairs = model.pairs.where(F.col("kind") == "repeated")
    bucket_loads = map_packets(
        repeated_pairs, measure_skew, "bucket long, multiple long"
    )
    hot_buckets = (
        bucket_loads.where("multiple > 1")
        .orderBy(F.desc("multiple"))
        .limit(_MAX_HOT_BUCKETS)
        .collect()
    )
    return np.array(hot_buckets, np.int64).reshape(-1, 2).T


def _collect_frequent_records(model: LanguageModel, n_fields: int) -> np.ndarray:
    """Collect the bounded set of frequent-word records to the driver, sorted by rank."""
    n_frequent = model.franchise.vocabulary.n_frequent

    def filter_frequent(delivery: BucketPackets) -> Iterator[pa.Table]:
        records = delivery.records("words", n_fields)
        yield delivery.keep("words", *records[:, records[0] < n_frequent])

    if not n_frequent:
        return np.empty((n_fields, 0), np.int64)
    records = BucketPackets(
        map_packets(model.words, filter_frequent).toArrow()
    ).records("words", n_fields)
    return records[:, np.argsort(records[0])]


def _append_unknown_record(records: np.ndarray) -> np.ndarray:
    """Append an all-zero record for out-of-vocabulary words."""
    return np.pad(records, ((0, 0), (0, 1)))


def _fixed_point_log10(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / _LOG_PROB_UNIT).astype(np.int64)


def _sum_scores(delivery: BucketPackets) -> pa.Table:
    partial_sums = delivery.records("sums", len(_SCORE_COLUMNS))
    return pa.table(
        list(sum_by(partial_sums[0], partial_sums, labels=1)), _SCORE_COLUMNS
    )
