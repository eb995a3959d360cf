"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from casemart.llm.arrays import offsets, run_bounds

# A codeword plus its bit offset within its first byte must fit in a single 32-bit read.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` with package-merge; unused symbols get 0."""
    symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(symbols)} symbols in {max_bits} of {MAX_CODE_BITS} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) == 1:
        lengths[symbols] = 1
        return lengths
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[symbols], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(symbols))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    n_selected = max(2 * len(symbols) - 2, 0)
    for is_symbol in reversed(levels):
        n_symbols = np.count_nonzero(is_symbol[:n_selected])
        lengths[symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-symbol code lengths.

    Codewords are assigned in order of length, then symbol, and packed most significant bit first.
    """

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self._bits = int(lengths.max(initial=1))

    def encode(self, symbols: np.ndarray, stride: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bytes and the bit offset of every ``stride``-th symbol.

        ``symbols`` must not be empty.
        """
        lengths = self.lengths[symbols]
        if not lengths.all():
            raise ValueError(
                "a symbol has no code: the input changed after it was counted"
            )
        bounds = offsets(lengths)
        starts = bounds[:-1]
        # Align each codeword in a 64-bit window starting at the 32-bit word with its first bit.
        aligned = self._words[symbols] >> (starts & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(aligned, run_bounds(starts >> 5)[:-1])
        packed = np.zeros(len(word_pairs) + 1, np.uint32)
        packed[:-1] = word_pairs >> np.uint64(32)
        packed[1:] |= word_pairs.astype(np.uint32)
        return (
            packed.astype(">u4").tobytes()[: (bounds[-1] + 7) // 8],
            starts[::stride].copy(),
        )

    def decode(
        self, data: bytes, checkpoints: np.ndarray, stride: int, count: int
    ) -> np.ndarray:
        """Decode ``count`` symbols, starting at the first of the consecutive ``checkpoints``.

        Decoding advances from all checkpoints in parallel, with one table lookup per symbol.
        """
        steps = min(stride, count)
        padded = data + bytes(steps * self._bits // 8 + 5)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        cursors = checkpoints.astype(np.int64)
        entries = np.empty((steps, len(cursors)), np.int32)
        for step in range(steps):
            lookahead = windows[cursors >> 3] >> (32 - self._bits - (cursors & 7))
            entries[step] = self._table[lookahead & ((1 << self._bits) - 1)]
            cursors += entries[step] & 31
        return entries.T.ravel()[:count] >> 5

    def _ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols in canonical order and the number of lookup table entries for each."""
        used_symbols = np.flatnonzero(self.lengths)
        symbols = used_symbols[np.argsort(self.lengths[used_symbols], kind="stable")]
        return symbols, 1 << (self._bits - self.lengths[symbols].astype(np.int64))

    @cached_property
    def _words(self) -> np.ndarray:
        """The codeword for each symbol, left-aligned in 64 bits."""
        symbols, sizes = self._ranges()
        codewords = np.zeros(len(self.lengths), np.uint64)
        codewords[symbols] = offsets(sizes)[:-1].astype(np.uint64) << np.uint64(
            64 - self._bits
        )
        return codewords

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from lookahead bits to the next symbol, as ``symbol << 5 | length``."""
        symbols, sizes = self._ranges()
        entries = np.repeat(
            (symbols << 5 | self.lengths[symbols]).astype(np.int32), sizes
        )
        return np.resize(entries, 1 << self._bits)
