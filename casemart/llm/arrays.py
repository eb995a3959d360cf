"""Arrow and NumPy helpers for tasks: ragged arrays, word splitting, hashing and local grouping."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process about this much text at a time to bound the size of intermediate arrays.
SLICE_BYTES = 2 << 20

_ROW_BYTES = 256
_WINDOW_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words: word ``counts`` per text and flat ``codes`` into ``distinct``."""

    counts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = offsets(sizes)[:-1]
    total_bytes = sizes.sum()
    num_slices = max(round(total_bytes / SLICE_BYTES), 1)
    for start, end in pairwise(run_bounds(starts * num_slices // max(total_bytes, 1))):
        yield batch.slice(start, end - start)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its run, given the run lengths."""
    starts = offsets(lengths)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the :func:`offsets` of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``(major, minor)`` index pairs and their counts."""
    keys = np.sort(major.astype(np.int64) << 32 | minor)
    bounds = run_bounds(keys)
    distinct_keys = keys[bounds[:-1]]
    return distinct_keys >> 32, distinct_keys & 0xFFFFFFFF, np.diff(bounds)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte :func:`offsets`."""
    texts = texts.cast(pa.string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int32, len(texts) + 1, 4 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]


def translate_bytes(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), np.uint8)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    bounds = token_lists.offsets.to_numpy()
    counts = np.diff(bounds - np.searchsorted(np.flatnonzero(~is_word), bounds))
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(counts, encoded.indices.to_numpy(), encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixing function."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position, truncating windows at the array's end."""
    combined = hashes.copy()
    for step in range(1, min(window_size, len(hashes))):
        combined[:-step] *= _WINDOW_BASE
        combined[:-step] += hashes[step:]
    return combined


def spanning_edges(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce a graph to a forest with the same connected components, using union-find.

    ``src`` and ``dst`` are indexes into ``ids``. The result has one edge from each component's root
    id ``a`` to every other id ``b`` in that component.
    """
    roots = np.arange(len(ids))
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(ids))
    return pa.table({"a": ids[roots[is_non_root]], "b": ids[is_non_root]})
