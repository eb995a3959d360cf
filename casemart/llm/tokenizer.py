"""Tokenizer wrappers, and encoders that tokenize each frequent pre-token only once."""

from __future__ import annotations

import codecs
import os
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.arrays import (
    Words,
    to_list_array,
    hash_strings,
    offsets,
    slice_batch,
    translate_bytes,
    to_utf8_buffer,
)
from casemart.llm.frames import (
    Batches,
    map_arrow_batches,
    map_texts,
    select_most_frequent,
)

# Longer pre-tokens are never broadcast, so a row limit also bounds the broadcast size in bytes.
MAX_BROADCAST_PRE_TOKEN_BYTES = 64

_TEXTS_PER_CALL = 256
_WORDS_PER_RUN = 16
_SLICES_PER_COUNT = 8

# Split before whitespace that follows non-whitespace, and before punctuation in _STOPS that follows
# a letter or digit. The lookup tables map each byte to a bitmask of the splits that it starts,
# allows after itself, or allows after a character in which it is the second-to-last byte.
_AT_SPACE, _AT_STOP = 1, 2
_SPLIT_AT_BOTH = _AT_SPACE | _AT_STOP
_STOPS = ".,;:!?"


def _byte_table(default: int, *overrides: tuple[bytes, int]) -> bytes:
    values = {byte: value for byte_group, value in overrides for byte in byte_group}
    return bytes(values.get(byte, default) for byte in range(256))


_SPLIT_STARTS = _byte_table(
    0, (string.whitespace.encode(), _AT_SPACE), (_STOPS.encode(), _AT_STOP)
)
_ALLOWED_SPLITS = _byte_table(
    _SPLIT_AT_BOTH,
    (bytes([*range(0x21), 0x7F]), 0),  # control characters and space
    (
        string.punctuation.encode() + b"\x97\xb7",
        _AT_SPACE,
    ),  # includes the last bytes of × and ÷
)
_ALLOWED_SPLITS_AFTER_NEXT = _byte_table(
    _AT_SPACE,
    (b"\xc3", _SPLIT_AT_BOTH),  # accented Latin letters
    (b"\x80\x81\x9a\xa0\xc2", 0),  # all Unicode whitespace, among other characters
)

# UTF-8 width, by leading byte, of characters that never normalize to whitespace.
_NON_SPACE_WIDTHS = _byte_table(
    0,
    (bytes(range(0x21, 0x7F)), 1),  # visible ASCII
    (b"\xc3\xc4\xc5\xd0\xd1", 2),  # accented Latin and Cyrillic letters
)
_SPACE_MARK = "\u2581"

# Splitting is enabled for a tokenizer only if it leaves this text's token ids unchanged.
_PROBE_TEXT = "It's 3.14, isn't it?\n\nYes!  Déjà vu;\tsee a.b: c.\r\n (No) we'll\nend. 中文 New York "

# Byte-level models map each byte to a printable character. Plain words need no splitting, so they
# can be null-terminated, concatenated and BPE-encoded together, unless a token spans a null byte or
# the boundary between a line break and a word.
_PLAIN_WORD = "^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_CHARACTERS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_NULL = _BYTE_CHARACTERS[0]
_LINE_BREAK = _BYTE_CHARACTERS[ord("\n")]
_CROSSES_BOUNDARY = re.compile(rf"\S{_NULL}|{_NULL}\S|{_LINE_BREAK}[A-Za-z\xc3]")


@dataclass
class _TokenizerFile:
    """A lazily parsed tokenizer file. Workers reuse broadcasts across tasks, so each parses once."""

    content: bytes
    parse: Callable[[bytes], object]

    @cached_property
    def parsed(self):
        return self.parse(self.content)


class Tokenizer:
    """Wraps a Hugging Face ``.json`` tokenizer, without truncating, padding or adding tokens.

    The file is read once and broadcast, so executors don't need access to its path.
    """

    def __init__(self, spark: SparkSession, path: Path):
        self._file = spark.sparkContext.broadcast(
            _TokenizerFile(path.read_bytes(), self._parse)
        )
        self._can_be_cut = self._survives_cutting()
        self._takes_plain_words = self._can_be_cut and self._merges_bare_bytes()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_tokens"}

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Split texts into pre-tokens, returning the count per text and all pre-tokens in order.

        Splits occur only at boundaries that no token can span, so unusual sequences stay intact.
        """
        return (
            self._cut(texts)
            if self._can_be_cut
            else (np.ones(len(texts), np.int64), texts)
        )

    def pre_tokens(self, texts: pa.Array) -> Words:
        counts, pre_tokens = self.cut(texts)
        encoded = pre_tokens.dictionary_encode()
        return Words(counts, encoded.indices.to_numpy(), encoded.dictionary)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        is_plain = np.zeros(len(texts), bool)
        if self._takes_plain_words:
            is_plain = pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
        fallback_ids = self.encode_strings(texts.filter(~is_plain).to_pylist())
        counts = np.fromiter(map(len, fallback_ids), np.int64, len(fallback_ids))
        ids = to_list_array(
            counts, np.fromiter(chain.from_iterable(fallback_ids), np.int32)
        )
        if is_plain.any():
            ids = pa.concat_arrays(
                [ids, self._encode_plain_words(texts.filter(is_plain))]
            )
        return ids.take(_partitioned_positions(is_plain))

    def encode_strings(self, texts: Sequence[str]) -> list[list[int]]:
        return _encode_in_batches(self._library, texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens."""
        if self._library.decoder is None:
            tokens = self._tokens.take(ids.flatten())
            return pc.binary_join(
                to_list_array(ids.value_lengths().to_numpy(), tokens), " "
            )
        texts = self._library.decode_batch(ids.to_pylist(), skip_special_tokens=False)
        return pa.array(texts, pa.string())

    @property
    def _library(self):
        return self._file.value.parsed

    @staticmethod
    def _parse(content: bytes) -> tokenizers.Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark runs one task per core.
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the word cache: it outlives the model, so worker memory would grow with each task.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._library.id_to_token, range(self._library.get_vocab_size()))
        )

    def _merges_bare_bytes(self) -> bool:
        """Check if batched plain words can go directly to the BPE model, which is much faster."""
        pre_tokenizer = self._library.pre_tokenizer
        model = self._library.model
        return (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and not pre_tokenizer.add_prefix_space
            and self._library.normalizer is None
            and not any(
                token.content.strip().isalpha() for token in self._added_tokens()
            )
            and isinstance(model, tokenizers.models.BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and not model.ignore_merges
            and model.token_to_id(_NULL) is not None
            and not _CROSSES_BOUNDARY.search(" ".join(self._library.get_vocab()))
        )

    def _encode_plain_words(self, words: pa.Array) -> pa.ListArray:
        model = self._library.model
        data, bounds = to_utf8_buffer(pc.binary_join_element_wise(words, "", "\0"))
        byte_level_text, _ = codecs.charmap_decode(data, "strict", _BYTE_CHARACTERS)
        chunk_bounds = [*bounds[:-1:_WORDS_PER_RUN].tolist(), len(data)]
        chunks = [byte_level_text[start:end] for start, end in pairwise(chunk_bounds)]
        encoded = _encode_in_batches(tokenizers.Tokenizer(model), chunks)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        is_end = ids == model.token_to_id(_NULL)
        return to_list_array(
            np.diff(np.flatnonzero(is_end), prepend=-1) - 1, ids[~is_end]
        )

    def _added_tokens(self) -> list[tokenizers.AddedToken]:
        return list(self._library.get_added_tokens_decoder().values())

    def _survives_cutting(self) -> bool:
        for token in self._added_tokens():
            is_context_sensitive = token.lstrip or token.rstrip or token.single_word
            if is_context_sensitive or set(token.content) & set(
                string.whitespace + _STOPS
            ):
                return False
        return self._library.pre_tokenizer is not None and self._probe_keeps_its_ids()

    def _probe_keeps_its_ids(self) -> bool:
        _, pre_tokens = self._cut(pa.array([_PROBE_TEXT]))
        expected_ids, *pre_token_ids = self.encode_strings(
            [_PROBE_TEXT, *pre_tokens.to_pylist()]
        )
        return expected_ids == list(chain(*pre_token_ids))

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        return _split_before_spaces_and_punctuation(texts)


class SentencePieceTokenizer(Tokenizer):
    """Wraps a SentencePiece ``.model`` tokenizer.

    SentencePiece prepends a space to each input. Pre-tokens therefore omit their leading space, so
    they encode to the same ids in isolation as in the full text.
    """

    def encode_strings(self, texts: Sequence[str]) -> list[list[int]]:
        return self._library.encode(list(texts), num_threads=1)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return pa.array(
            [self._library.decode(row) or "" for row in ids.to_pylist()], pa.string()
        )

    @staticmethod
    def _parse(content: bytes) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=content)

    def _merges_bare_bytes(self) -> bool:
        return False

    def _survives_cutting(self) -> bool:
        pieces = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        return not spans_words and self._probe_keeps_its_ids()

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        return _split_on_single_spaces(texts)


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a tokenizer file, resolving relative paths against ``TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    return (SentencePieceTokenizer if file.suffix == ".model" else Tokenizer)(
        spark, file
    )


class CorpusEncoder:
    """Encodes texts to token ids, using a broadcast lookup table for frequent pre-tokens."""

    def __init__(self, tokenizer: Tokenizer, frequent_df: DataFrame):
        """Broadcast a lookup from ``text`` and ``ids`` of a :func:`select_frequent_pre_tokens` result."""
        self.tokenizer = tokenizer
        table = frequent_df.select("text", "ids").toArrow()
        hashes = hash_strings(table["text"].combine_chunks())
        is_unique = ~pd.Index(hashes).duplicated(keep=False)
        ids = table["ids"].combine_chunks().filter(is_unique).cast(pa.list_(pa.int32()))
        index = pd.Index(hashes[is_unique])
        self._table = frequent_df.sparkSession.sparkContext.broadcast((index, ids))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        index, cached_ids = self._table.value
        words = self.tokenizer.pre_tokens(texts)
        rows = index.get_indexer(hash_strings(words.distinct))
        is_rare = rows < 0
        frequent_ids = cached_ids.take(rows[~is_rare])
        rare_ids = self.tokenizer.encode(words.distinct.filter(is_rare))
        ids = pa.concat_arrays([frequent_ids, rare_ids]).take(
            _partitioned_positions(is_rare)[words.codes]
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(offsets(words.counts)), ids.values
        )


def count_pre_tokens(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct pre-token as ``text``, with its ``count`` across all texts."""

    def count_partition(batches: Batches) -> Batches:
        arrays = (
            tokenizer.cut(chunk["text"])[1]
            for batch in batches
            for chunk in slice_batch(batch)
        )
        for first in arrays:
            partial_counts = pc.value_counts(
                pa.chunked_array([first, *islice(arrays, _SLICES_PER_COUNT)])
            )
            yield from pa.table(partial_counts.flatten(), ["text", "count"]).to_batches(
                1 << 16
            )

    counts = map_arrow_batches(
        texts.select("text"), count_partition, "text string, count long"
    )
    return counts.groupBy("text").agg(F.sum("count").alias("count"))


def select_frequent_pre_tokens(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent pre-tokens that are short enough to broadcast."""
    return select_most_frequent(
        counts.where(F.octet_length("text") <= MAX_BROADCAST_PRE_TOKEN_BYTES), limit
    )


def encode_pre_tokens(counts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add an ``ids`` column with the token ids of each pre-token."""

    def encode_batch(batch: pa.RecordBatch) -> pa.Table:
        return pa.table(batch.append_column("ids", tokenizer.encode(batch["text"])))

    schema = "text string, count long, ids array<int>"
    return map_texts(counts.select("text", "count"), encode_batch, schema)


def _encode_in_batches(
    tokenizer: tokenizers.Tokenizer, texts: Sequence[str]
) -> list[list[int]]:
    batches = (
        texts[i : i + _TEXTS_PER_CALL] for i in range(0, len(texts), _TEXTS_PER_CALL)
    )
    encode = tokenizer.encode_batch_fast
    return [
        encoding.ids
        for batch in batches
        for encoding in encode(batch, add_special_tokens=False)
    ]


def _split_before_spaces_and_punctuation(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array]:
    data, bounds = to_utf8_buffer(texts)
    allowed = translate_bytes(data, _ALLOWED_SPLITS).copy()
    multibyte = np.flatnonzero(np.frombuffer(data, np.uint8) >= 0x80)
    allowed[multibyte] &= translate_bytes(data, _ALLOWED_SPLITS_AFTER_NEXT)[
        multibyte - 1
    ]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = translate_bytes(data, _SPLIT_STARTS)[1:] & allowed[:-1]
    is_split[bounds] = True
    splits = np.flatnonzero(is_split).astype(np.int32)
    pre_tokens = pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return np.diff(np.searchsorted(splits, bounds)), pre_tokens


def _split_on_single_spaces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split each text on spaces between two known non-whitespace characters, dropping the space."""
    data, bounds = to_utf8_buffer(texts)
    octets = np.frombuffer(data, np.uint8)
    widths = np.pad(translate_bytes(data, _NON_SPACE_WIDTHS), 2)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[bounds] = True
    is_enclosed = ((widths[1:-3] == 1) | (widths[:-4] == 2)) & (widths[3:-1] > 0)
    is_delimiter = (octets == ord(" ")) & is_enclosed & ~is_split[:-1] & ~is_split[1:]
    is_split[:-1] |= is_delimiter
    splits = np.flatnonzero(is_split)
    starts = (splits - np.searchsorted(np.flatnonzero(is_delimiter), splits)).astype(
        np.int32
    )
    buffers = map(pa.py_buffer, (starts, octets[~is_delimiter]))
    pre_tokens = pa.StringArray.from_buffers(len(splits) - 1, *buffers)
    return np.diff(np.searchsorted(splits, bounds)), pre_tokens


def _partitioned_positions(mask: np.ndarray) -> np.ndarray:
    """Return each element's index after a stable partition with false entries before true ones."""
    true_cumsum = np.cumsum(mask)
    n_false = len(mask) - np.count_nonzero(mask)
    false_positions = np.arange(len(mask)) - true_cumsum
    return np.where(mask, n_false + true_cumsum - 1, false_positions)
