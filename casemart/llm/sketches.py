"""Shingle sets, MinHash signatures and their odd sketches (Mitzenmacher et al., 2014)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemart.llm.arrays import (
    mix64,
    offsets,
    positions_in_runs,
    split_words,
    window_hashes,
)

SKETCH_BITS = 512

_MAX_SAMPLES = 320
_MISS_RATE = 1e-6
_SAFETY_DEVIATIONS = 5
_SEED = 20140407


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set size and the concatenated sets, each as sorted 64-bit hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    starts = offsets(words.counts)
    windows = window_hashes(hashes, width)
    for row in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        windows[starts[row]] = window_hashes(
            hashes[starts[row] : starts[row + 1]], width
        )[0]
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(windows[np.repeat(starts[:-1], sizes) + positions_in_runs(sizes)])
    bounds = offsets(sizes)
    for start, end in pairwise(bounds):
        shingles[start:end].sort()
    is_new = (shingles != np.roll(shingles, 1)) | (positions_in_runs(sizes) == 0)
    return np.diff(offsets(is_new)[bounds]), shingles[is_new]


@dataclass(frozen=True)
class MinHashSketcher:
    """Computes MinHash signatures of ``bands * rows`` values for LSH at a similarity threshold."""

    threshold: float
    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float) -> MinHashSketcher:
        """Choose the most selective banding with a 1e-6 false negative rate at the threshold."""

        def min_bands(rows: int) -> int:
            return math.ceil(
                math.log(_MISS_RATE) / math.log(max(1 - threshold**rows, _MISS_RATE))
            )

        candidates = [
            rows for rows in range(1, 17) if rows == 1 or threshold**rows > 1e-3
        ]
        rows = max(
            (rows for rows in candidates if rows * min_bands(rows) <= _MAX_SAMPLES),
            default=1,
        )
        return cls(threshold, min_bands(rows), rows)

    @property
    def max_differing_bits(self) -> int:
        """The Hamming distance cutoff, which sketches at the threshold exceed once in millions.

        Each MinHash value on which two sets disagree flips two random bits. The Hamming distance
        therefore estimates similarity, and is most precise for highly similar sets.
        """
        flips = 2 * self.bands * self.rows * (1 - self.threshold)
        parity_bias = math.exp(-2 * flips / SKETCH_BITS)
        sampling_variance = 2 * flips * self.threshold * parity_bias**2
        collision_variance = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - flips * parity_bias**2
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return (
            math.ceil(SKETCH_BITS / 2 * (1 - parity_bias) + _SAFETY_DEVIATIONS * stddev)
            + 4
        )

    def sample(self, sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return one signature row per non-empty set, from its minimum under each permutation."""
        n_permutations = self.bands * self.rows
        multipliers = (
            mix64(np.arange(_SEED, _SEED + n_permutations)).astype(np.uint32) | 1
        )
        values = shingles.astype(np.uint32) | 1
        starts = offsets(sizes[sizes > 0])[:-1]
        permuted = np.empty_like(values)
        min_hashes = np.empty((n_permutations, len(starts)), np.int64)
        for i, multiplier in enumerate(multipliers):
            min_hashes[i] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(min_hashes.T << 16 | np.arange(n_permutations))

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        return (
            signatures.reshape(-1, self.bands, self.rows).sum(axis=2).astype(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return bitmaps, as rows of 64-bit words, in which each MinHash value flips one bit."""
        bits = (signatures % np.uint64(SKETCH_BITS)).astype(np.int64)
        sketches = np.zeros((len(signatures), SKETCH_BITS // 64), np.int64)
        np.bitwise_xor.at(
            sketches, (np.arange(len(signatures))[:, None], bits >> 6), 1 << (bits & 63)
        )
        return sketches


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the left and right sketches."""
    distances = np.zeros((len(left), len(right)), np.int16)
    for left_words, right_words in zip(
        left.T.astype(np.uint64), right.T.astype(np.uint64)
    ):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances
