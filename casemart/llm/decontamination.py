"""Benchmark decontamination using edit-distance matching with a pigeonhole filter."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import (
    Words,
    mix64,
    offsets,
    positions_in_runs,
    split_words,
    window_hashes,
)
from casemart.llm.frames import (
    ROW_KEY,
    map_texts,
    select_texts,
    checkpoint_with_sum,
    anti_join_rows,
)
from casemart.operators.joins import union_all
from casemart.operators.ranking import with_running_total

_NOT_WORD = re.compile(r"[^\w\n]+|_")
# Kana and Han characters are written without spaces, so each counts as a word.
_CJK_CHARACTER = re.compile("[\u3040-\u30ff\u3400-\u9fff]")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.25,
    min_words: int = 4,
    shard_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``edition`` (a hash of the text), ``item_id``, ``n_words``
    (the item's word count) and ``distance`` (the minimum word-level edit distance between the item
    and any span of the document). Case, punctuation and whitespace are ignored.

    A match may differ in up to ``error_rate`` of the item's words. An item that allows k edits is
    split into k + 1 segments, so every match contains at least one exact segment. Myers' algorithm
    then computes the distance around each segment hit. The benchmark is broadcast in shards of
    ``shard_bytes``; documents are scanned once per shard and never shuffled.

    Null items and items shorter than ``min_words`` are not evidence of contamination and never
    match. Items are deduplicated. Documents are processed row by row, so their ids may be null or
    duplicated.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be at least 0 and under 1, and min_words positive"
        )
    texts = select_texts(docs, id_column, text_column)
    schema = "doc_id long, edition long, item_id long, n_words long, distance long"
    return union_all(
        map_texts(texts, _BenchmarkMatcher(shard, error_rate, min_words).search, schema)
        for shard in _broadcast_shards(benchmark, shard_bytes)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows matched by :func:`find_benchmark_items` and return the rest unchanged."""
    column_options = {"id_column": id_column, "text_column": text_column}
    matches = find_benchmark_items(docs, benchmark, **column_options, **options)
    return anti_join_rows(docs, matches, **column_options)


def min_substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the distance matrix is encoded
    as two bit vectors, ``vp`` and ``vn``, which mark vertical deltas of +1 and -1. ``hp`` and
    ``hn`` mark the horizontal deltas, and ``d0`` marks diagonal deltas of zero.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_or_vn = symbol_masks.get(symbol, 0) | vn
        d0 = ((match_or_vn & vp) + vp) ^ vp | match_or_vn
        hp, hn = vn | full_mask & ~(d0 | vp), vp & d0
        distance += (hp >> last_row) - (hn >> last_row)
        min_distance = min(min_distance, distance)
        vn = full_mask & (hp << 1) & d0
        vp = full_mask & (hn << 1 | ~(hp << 1 | d0))
    return min_distance


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts into case-folded alphanumeric words, normalizing each distinct token once."""
    tokens = split_words(texts)
    lines = "\n".join(tokens.distinct.to_numpy(zero_copy_only=False))
    lines = _NOT_WORD.sub(" ", unicodedata.normalize("NFKC", lines).casefold())
    normalized = split_words(
        pa.array(_CJK_CHARACTER.sub(r" \g<0> ", lines).split("\n"))
    )
    sizes = normalized.counts[tokens.codes]
    indices = np.repeat(
        offsets(normalized.counts)[tokens.codes], sizes
    ) + positions_in_runs(sizes)
    counts = np.diff(offsets(sizes)[offsets(tokens.counts)])
    return Words(counts, normalized.codes[indices], normalized.distinct)


class _BenchmarkMatcher:
    """Matches texts against one benchmark shard. The segment index is built once per task."""

    def __init__(self, shard: Broadcast, error_rate: float, min_words: int):
        self._shard = shard
        self._error_rate = error_rate
        self._min_words = min_words

    def search(self, batch: pa.RecordBatch) -> pa.Table:
        words = normalize_words(batch["text"])
        vocab_ids = pc.index_in(words.distinct, self._words.distinct).fill_null(-1)
        symbols = vocab_ids.to_numpy()[words.codes]
        matches = []
        for (row, item), windows in self._windows(
            symbols, offsets(words.counts)
        ).items():
            pattern = self._items[item].tolist()
            spans = (
                symbols[start:end].tolist() for start, end in _merge_windows(windows)
            )
            distance = min(min_substring_edit_distance(pattern, span) for span in spans)
            if distance <= self._budget(item):
                matches.append((row, item, len(pattern), distance))
        rows, items, word_counts, distances = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        keys = batch.select(ROW_KEY).take(rows).columns
        columns = [
            *keys,
            self._shard.value["item_id"].take(items),
            word_counts,
            distances,
        ]
        return pa.table(columns, [*ROW_KEY, "item_id", "n_words", "distance"])

    def _windows(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Return the candidate match windows around segment hits, keyed by (row, item)."""
        windows = defaultdict(list)
        hashes = mix64(symbols)
        for width, (index, postings) in self._pieces.items():
            segment_ids = index.get_indexer(window_hashes(hashes, width))
            hits = np.flatnonzero(segment_ids >= 0)
            rows = np.searchsorted(bounds, hits, side="right") - 1
            for hit, row in zip(hits.tolist(), rows.tolist()):
                for item, offset in postings[segment_ids[hit]]:
                    start = hit - offset - self._budget(item)
                    end = hit - offset + len(self._items[item]) + self._budget(item)
                    windows[row, item].append(
                        (max(start, bounds[row]), min(end, bounds[row + 1]))
                    )
        return windows

    def _budget(self, item: int) -> int:
        return int(len(self._items[item]) * self._error_rate)

    @cached_property
    def _words(self) -> Words:
        return normalize_words(self._shard.value["text"].combine_chunks())

    @cached_property
    def _items(self) -> list[np.ndarray]:
        return [
            self._words.codes[a:b] for a, b in pairwise(offsets(self._words.counts))
        ]

    @cached_property
    def _pieces(self) -> dict[int, tuple[pd.Index, list]]:
        """Inverted index from segment hash to (item, offset) postings, for each segment width."""
        by_width = defaultdict(lambda: defaultdict(list))
        for item, symbols in enumerate(self._items):
            if len(symbols) >= self._min_words:
                n_segments = self._budget(item) + 1
                bounds = [len(symbols) * i // n_segments for i in range(n_segments + 1)]
                widths = {end - start for start, end in pairwise(bounds)}
                hashes = {
                    width: window_hashes(mix64(symbols), width) for width in widths
                }
                for start, end in pairwise(bounds):
                    by_width[end - start][hashes[end - start][start]].append(
                        (item, start)
                    )
        return {
            width: (pd.Index(np.fromiter(postings, np.uint64)), list(postings.values()))
            for width, postings in by_width.items()
        }


def _merge_windows(windows: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping windows so that no word is compared with the same item twice."""
    (start, end), *remaining = sorted(windows)
    for next_start, next_end in remaining:
        if next_start > end:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end


def _broadcast_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[Broadcast]:
    """Broadcast the distinct items in shards that exceed ``shard_bytes`` by less than one item."""
    size = F.octet_length("text") + F.lit(8)
    items = (
        select_texts(benchmark, "item_id", "text").distinct().withColumn("size", size)
    )
    items = with_running_total(items, [], F.struct(*ROW_KEY), "size", "through")
    items, n_bytes = checkpoint_with_sum(
        items.withColumnRenamed("doc_id", "item_id"), F.col("size")
    )
    for start in range(0, max(n_bytes, 1), shard_bytes):
        shard = items.where(F.col("through").between(start + 1, start + shard_bytes))
        yield benchmark.sparkSession.sparkContext.broadcast(
            shard["item_id", "text"].toArrow()
        )
