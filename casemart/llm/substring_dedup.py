"""Exact substring deduplication across documents, using a suffix automaton per reference shard."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import (
    mix64,
    offsets,
    run_indices,
    positions_in_runs,
    split_words,
    translate_bytes,
    to_utf8_buffer,
    window_hashes,
)
from casemart.llm.frames import (
    ROW_KEY,
    Batches,
    map_arrow_batches,
    map_texts,
    select_texts,
    checkpoint_frame,
    checkpoint_for_join,
    checkpoint_with_sum,
)
from casemart.llm.parcels import PACKET_SCHEMA, BucketPartitioner, BucketPackets
from casemart.llm.suffix_automaton import SuffixAutomaton
from casemart.operators.joins import null_safe_join

_BYTES_PER_WORD = 6
# Number of adjacent source segments colocated in a shard, since a copy of one overlaps the next.
_COLOCATED_SEGMENTS = 16
# Maximum size of a probe batch, as a multiple of the number of segments in an automaton.
_PROBES_PER_SEGMENT = 8
_IS_SPACE = bytes(chr(byte) in string.whitespace for byte in range(256))

_SEGMENT_KEY = ["doc_id", "segment"]
_SEGMENT_PAIR_KEY = [*_SEGMENT_KEY, "source_id", "source_segment"]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    *,
    segment_words: int = 128,
    shard_segments: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for every row.

    A word and its trailing whitespace are removed if the word is in a sequence of at least
    ``min_words`` words that also occurs in a document with a smaller id. Matching uses the original
    input. Words are split on ASCII whitespace and compared without normalization.

    The corpus is matched against itself, so probing every shard with every text would take
    quadratic time. Instead, texts are split into overlapping segments, and n-gram fingerprints
    identify the source segments where duplicated content first occurs. Only source segments are
    indexed in shards, and each segment probes only the shards of its sources. The automata's
    matching statistics then determine what is removed. The automata are broadcast if their measured
    size allows it; otherwise each is sent only to the tasks that need it.

    Rows with a null id are neither deduplicated nor used as sources. Rows that share an id are not
    deduplicated against each other, and each gets its own output row.
    """
    if min(min_words, segment_words, shard_segments) < 1:
        raise ValueError("min_words, segment_words and shard_segments must be positive")
    texts = select_texts(docs, id_column, text_column)
    texts_with_id = texts.dropna(subset="doc_id")
    candidate_pairs = checkpoint_frame(
        _find_sources(texts_with_id, min_words, segment_words)
    )
    sources = (
        candidate_pairs.select("source_id", "source_segment")
        .toDF(*_SEGMENT_KEY)
        .distinct()
    )
    sources, n_sources = checkpoint_with_sum(sources, F.lit(1))
    segment_keys = sources.union(candidate_pairs.select(_SEGMENT_KEY))
    segments = checkpoint_frame(
        _extract_segments(texts_with_id, segment_keys, min_words, segment_words)
    )

    def assign_shard(doc_column: str, segment_column: str):
        group_hash = F.xxhash64(
            doc_column, F.expr(f"{segment_column} DIV {_COLOCATED_SEGMENTS}")
        )
        return F.pmod(group_hash, n_sources // shard_segments + 1).alias("shard")

    reference = segments.join(
        sources.select(*_SEGMENT_KEY, assign_shard(*_SEGMENT_KEY)), _SEGMENT_KEY
    )
    automata = checkpoint_for_join(_build_automata(reference), F.length("automaton"))
    probes = checkpoint_frame(
        candidate_pairs.select(
            *_SEGMENT_KEY, assign_shard("source_id", "source_segment")
        ).distinct()
    )
    probe_batches = _batch_probes(
        segments, probes, _PROBES_PER_SEGMENT * shard_segments
    )
    spans = _find_repeated_spans(probe_batches, automata, min_words)
    spans_by_row = spans.groupBy(ROW_KEY).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    return _remove_spans(
        texts.join(
            checkpoint_for_join(spans_by_row, 40 * F.size("spans")), ROW_KEY, "left"
        )
    )


def _find_sources(texts: DataFrame, width: int, segment_words: int) -> DataFrame:
    """Pair each segment with the segments of earlier documents where its n-grams first occur.

    Each task resolves duplicates among its own rows and shuffles each fingerprint for only one
    document, so a passage shared by a third of all documents does not skew a single bucket.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitioner = BucketPartitioner.holding(total_bytes // _BYTES_PER_WORD)

    def emit_fingerprints(batch: pa.RecordBatch) -> pa.Table:
        words = split_words(batch["text"])
        ngram_counts = np.maximum(words.counts - width + 1, 0)
        rows = run_indices(ngram_counts)
        positions = positions_in_runs(ngram_counts)
        hashes = mix64(
            window_hashes(words.hashes(), width)[
                offsets(words.counts)[rows] + positions
            ]
        )
        segment_keys = np.stack(
            [batch["doc_id"].to_numpy()[rows], positions // segment_words]
        )
        is_first, pairs = _find_first_occurrences(hashes, segment_keys)
        hashes = hashes[is_first]
        segment_keys = segment_keys[:, is_first]
        is_new = ~pd.Index(hashes + segment_keys[1].astype(np.uint64)).duplicated()
        ngram_packets = partitioner.send(
            "runs",
            partitioner.of(hashes[is_new]),
            hashes[is_new],
            *segment_keys[:, is_new],
        )
        pair_packets = partitioner.send(
            "routes", partitioner.of(mix64(pairs[0] + pairs[1])), *pairs
        )
        return pa.concat_tables([ngram_packets, pair_packets])

    def match_fingerprints(bucket_packets: BucketPackets) -> pa.Table:
        ngrams = bucket_packets.records("runs", 3)
        _, pairs = _find_first_occurrences(ngrams[0], ngrams[1:])
        return pa.table(
            list(np.hstack([pairs, bucket_packets.records("routes", 4)])),
            _SEGMENT_PAIR_KEY,
        )

    packets = map_texts(
        texts.select("doc_id", "text"), emit_fingerprints, PACKET_SCHEMA
    )
    return partitioner.deliver(
        packets,
        match_fingerprints,
        ", ".join(f"{name} long" for name in _SEGMENT_PAIR_KEY),
    ).distinct()


def _find_first_occurrences(
    hashes: np.ndarray, segment_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag entries in their fingerprint's earliest document, and pair the rest with that source.

    ``segment_keys`` has one row of document ids and one row of segment indices.
    """
    codes, unique_hashes = pd.factorize(hashes)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, segment_keys[0])
    is_duplicate = segment_keys[0] > min_doc_ids[codes]
    source_indices = np.empty(len(unique_hashes), np.intp)
    source_indices[codes[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    pairs = np.vstack(
        [
            segment_keys[:, is_duplicate],
            segment_keys[:, source_indices[codes[is_duplicate]]],
        ]
    )
    is_new = np.ones(pairs.shape[1], bool)
    is_new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
    return ~is_duplicate, pairs[:, is_new]


def _extract_segments(
    texts: DataFrame, segment_keys: DataFrame, width: int, segment_words: int
) -> DataFrame:
    """Extract each requested segment's ``words``, extended to cover all n-grams starting in it."""

    def slice_segments(batch: pa.RecordBatch) -> pa.Table:
        passages = []
        for text, segments in zip(
            batch["text"].cast(pa.binary()), batch["segments"].to_pylist()
        ):
            words = text.as_py().split()
            starts = (segment * segment_words for segment in segments)
            passages += [
                b" ".join(words[start : start + segment_words + width - 1])
                for start in starts
            ]
        keys = batch.select(ROW_KEY).take(
            run_indices(batch["segments"].value_lengths().to_numpy())
        )
        segments = batch["segments"].flatten().to_numpy()
        columns = [
            *keys.columns,
            segments,
            segments * segment_words,
            pa.array(passages, pa.string()),
        ]
        return pa.table(columns, [*ROW_KEY, "segment", "start", "words"])

    segments_by_doc = segment_keys.groupBy("doc_id").agg(
        F.collect_set("segment").alias("segments")
    )
    selected_texts = texts.join(
        checkpoint_for_join(segments_by_doc, 8 * F.size("segments")), "doc_id"
    )
    schema = "doc_id long, edition long, segment long, start long, words string"
    return map_texts(selected_texts, slice_segments, schema)


def _build_automata(reference: DataFrame) -> DataFrame:
    def build_automaton(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("words", "ascending")])
        passages = split_words(shard["words"].combine_chunks())
        automaton = SuffixAutomaton.build(passages, shard["doc_id"].to_numpy())
        return pa.table(
            {"shard": shard["shard"][:1], "automaton": [automaton.to_bytes()]}
        )

    passages = reference.select("shard", "doc_id", "words").distinct()
    return passages.groupBy("shard").applyInArrow(
        build_automaton, "shard long, automaton binary"
    )


def _batch_probes(segments: DataFrame, probes: DataFrame, batch_size: int) -> DataFrame:
    """Group the segments that probe each ``shard`` into ``visitors`` arrays, one per batch."""
    n_batches = F.ceil(F.count("*") / batch_size).alias("batches")
    probes = null_safe_join(probes, probes.groupBy("shard").agg(n_batches), ["shard"])
    batch_id = F.pmod(F.xxhash64(*_SEGMENT_KEY), F.col("batches"))
    probe_segments = F.collect_set(F.struct(*ROW_KEY, "start", "words"))
    return (
        segments.join(probes, _SEGMENT_KEY)
        .groupBy("shard", batch_id)
        .agg(probe_segments.alias("visitors"))
    )


def _find_repeated_spans(
    probe_batches: DataFrame, automata: DataFrame, min_words: int
) -> DataFrame:
    """Return the ``start`` and ``end`` word offsets of each duplicate span in the probe segments."""

    def probe_automata(batches: Batches) -> Batches:
        for probe_batch in (
            row for batch in batches for row in batch.to_struct_array()
        ):
            automaton = SuffixAutomaton.from_bytes(probe_batch["automaton"].as_py())
            doc_ids, editions, segment_starts, words = probe_batch[
                "visitors"
            ].values.flatten()
            probe_indices, *span_bounds = automaton.repeated_spans(
                split_words(words), doc_ids.to_numpy(), min_words
            )
            columns = [
                doc_ids.take(probe_indices),
                editions.take(probe_indices),
                *segment_starts.to_numpy()[probe_indices] + span_bounds,
            ]
            yield pa.record_batch(columns, [*ROW_KEY, "start", "end"])

    joined = null_safe_join(probe_batches, automata, ["shard"]).select(
        "automaton", "visitors"
    )
    return map_arrow_batches(
        joined, probe_automata, "doc_id long, edition long, start long, end long"
    )


def _remove_spans(texts: DataFrame) -> DataFrame:
    def remove_from_batch(batch: pa.RecordBatch) -> pa.Table:
        data, text_bounds = to_utf8_buffer(batch["text"])
        n_words, chunk_bounds = _split_at_word_starts(data, text_bounds)
        first_chunks = np.searchsorted(chunk_bounds, text_bounds)
        span_rows = run_indices(batch["spans"].value_lengths().fill_null(0).to_numpy())
        starts, ends = batch["spans"].flatten().flatten().to_numpy().reshape(-1, 2).T
        start_counts, end_counts = (
            np.bincount(
                first_chunks[span_rows] + positions, minlength=len(chunk_bounds)
            )
            for positions in (starts, ends)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        sizes = np.diff(chunk_bounds)
        output_bytes = np.frombuffer(data, np.uint8)[np.repeat(keep_mask, sizes)]
        buffers = map(
            pa.py_buffer,
            (offsets(sizes * keep_mask)[first_chunks].astype(np.int32), output_bytes),
        )
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": np.diff(offsets(~keep_mask)[first_chunks]),
                "text": pa.StringArray.from_buffers(len(batch), *buffers),
            }
        )

    return map_texts(
        texts,
        remove_from_batch,
        "doc_id long, n_words long, n_removed long, text string",
    )


def _split_at_word_starts(
    data: bytes, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the byte offsets of its chunks.

    A chunk is a word plus its trailing whitespace. A text's first chunk also includes any leading
    whitespace.
    """
    is_space = translate_bytes(data, _IS_SPACE).view(bool)
    is_boundary = np.concatenate(([True], is_space))
    is_boundary[text_bounds] = True
    is_boundary[:-1] &= ~is_space
    word_starts = np.flatnonzero(is_boundary[:-1])
    first_words = np.searchsorted(word_starts, text_bounds)
    n_words = np.diff(first_words)
    is_boundary[word_starts[first_words[:-1][n_words > 0]]] = False
    is_boundary[text_bounds] = True
    return n_words, np.flatnonzero(is_boundary)
