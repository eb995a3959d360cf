"""Distributed BPE encoding and decoding, with a tree merge of encoded chunks for long texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.values import quoted
from casemart.llm.arrays import to_list_array, run_indices, positions_in_runs
from casemart.llm.frames import (
    ROW_KEY,
    as_id,
    map_texts,
    select_texts,
    checkpoint_frame,
)
from casemart.llm.tokenizer import (
    CorpusEncoder,
    Tokenizer,
    count_pre_tokens,
    encode_pre_tokens,
    select_frequent_pre_tokens,
    load_tokenizer,
)

# Initial window size in characters on each side of a chunk boundary; exceeds any special token.
_INITIAL_SPLICE_WINDOW = 64
# One matching token proves a BPE splice correct; the rest let the pre-tokenizer resynchronise.
_MIN_MATCHING_TOKENS = 4

_CHUNK_SCHEMA = "doc_id long, edition long, place long, text string"


class EncodedChunk(NamedTuple):
    """A chunk of text and the token ids from encoding it in isolation."""

    text: str
    ids: np.ndarray


def encode_texts(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    with_decoded: bool = False,
    leaf_size: int = 16_384,
    broadcast_pre_tokens: int = 1 << 19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, identical to encoding its text unchunked.

    Long texts are recursively halved, possibly mid-word, until no chunk exceeds ``leaf_size``
    characters. The chunks are encoded across the cluster and then merged pairwise up the tree.
    Short texts are encoded whole and never shuffled. ``with_decoded`` adds a ``decoded`` column.

    Rows with null or duplicate ids each produce an output row. Empty text produces no token ids.
    """
    if leaf_size < 1:
        raise ValueError("leaf_size must be positive")
    tokenizer = load_tokenizer(docs_df.sparkSession, tokenizer_path)
    texts_df = select_texts(docs_df, id_column, text_column)
    frequent_df = select_frequent_pre_tokens(
        checkpoint_frame(count_pre_tokens(texts_df, tokenizer)), broadcast_pre_tokens
    )
    encoder = CorpusEncoder(tokenizer, encode_pre_tokens(frequent_df, tokenizer))
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )

    def build_result(doc_ids: pa.Array, ids: pa.ListArray) -> pa.Table:
        decoded = {"decoded": tokenizer.decode(ids)} if with_decoded else {}
        return pa.table({"doc_id": doc_ids, "ids": ids, **decoded})

    def encode_short_texts(batch: pa.RecordBatch) -> pa.Table:
        return build_result(batch["doc_id"], encoder.encode(batch["text"]))

    def encode_chunks(batch: pa.RecordBatch) -> pa.Table:
        return pa.table(batch.append_column("ids", encoder.encode(batch["text"])))

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("place")
        ids = (chunk_ids.values.to_numpy() for chunk_ids in chunks["ids"])
        merged_ids = merge_encodings(
            list(map(EncodedChunk, chunks["text"].to_pylist(), ids)), tokenizer
        ).ids
        result = build_result(
            chunks["doc_id"][:1], to_list_array(np.array([len(merged_ids)]), merged_ids)
        )
        return result.append_column("count", chunks["count"][:1])

    is_long = F.octet_length("text") > leaf_size
    chunks_df = _split_into_chunks(texts_df.filter(is_long), leaf_size)
    encoded_df = map_texts(
        chunks_df, encode_chunks, f"{_CHUNK_SCHEMA}, count long, ids array<int>"
    )
    merged_df = encoded_df.groupBy(ROW_KEY).applyInArrow(
        merge_chunks, f"{schema}, count long"
    )
    exploded_df = merged_df.withColumn(
        "count", F.explode(F.sequence(F.lit(1), "count"))
    ).drop("count")
    short_df = texts_df.filter(~is_long).drop("edition")
    return map_texts(short_df, encode_short_texts, schema).unionByName(exploded_df)


def decode_ids(
    encoded_df: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text for each row.

    Special tokens are preserved, and a null id list is treated as empty.
    """
    tokenizer = load_tokenizer(encoded_df.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    ids = F.coalesce(F.array_compact(quoted(ids_column)), F.array()).cast("array<int>")
    return encoded_df.select(
        as_id(id_column).alias("doc_id"), decode(ids).alias("decoded")
    )


def split_text(text: str, leaf_size: int) -> Iterator[str]:
    """Recursively halve a text and yield the resulting chunks in order."""
    middle = _skip_combining_marks(text, len(text) // 2, 1)
    if len(text) <= leaf_size or middle == len(text):
        yield text
    else:
        yield from split_text(text[:middle], leaf_size)
        yield from split_text(text[middle:], leaf_size)


def merge_encodings(
    chunks: Sequence[EncodedChunk], tokenizer: Tokenizer
) -> EncodedChunk:
    """Merge consecutive encoded chunks into the encoding of their concatenated text."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_encodings(chunks[:middle], tokenizer)
    right = merge_encodings(chunks[middle:], tokenizer)
    window_radius = _INITIAL_SPLICE_WINDOW
    while (ids := _splice(left, right, window_radius, tokenizer)) is None:
        window_radius *= 2
    return EncodedChunk(left.text + right.text, ids)


def _splice(
    left: EncodedChunk, right: EncodedChunk, window_radius: int, tokenizer: Tokenizer
) -> np.ndarray | None:
    """Splice the token ids of two adjacent chunks by re-encoding a window around their boundary.

    Each half of the window is also encoded separately. Its ids align with the chunk's when compared
    from the boundary, and with the window's when compared from the window's edge. Where these two
    matches overlap, the chunk and window have the same tokens at the same position, so it is safe
    to splice there. Returns None if either overlap is too short. No overlap is required on a side
    where the window covers the entire chunk.
    """
    start = _skip_combining_marks(left.text, max(len(left.text) - window_radius, 0), -1)
    end = _skip_combining_marks(right.text, min(window_radius, len(right.text)), 1)
    segments = [
        left.text[start:],
        right.text[:end],
        left.text[start:] + right.text[:end],
    ]
    tail_ids, head_ids, window_ids = (
        np.array(ids, np.int32) for ids in tokenizer.encode_strings(segments)
    )
    replaced_left = _common_prefix_length(left.ids[::-1], tail_ids[::-1])
    replaced_right = _common_prefix_length(right.ids, head_ids)
    skipped_left = len(tail_ids) - replaced_left
    skipped_right = len(head_ids) - replaced_right
    overlap_left = _common_prefix_length(window_ids, tail_ids) - skipped_left
    overlap_right = (
        _common_prefix_length(window_ids[::-1], head_ids[::-1]) - skipped_right
    )
    if start > 0 and overlap_left < _MIN_MATCHING_TOKENS:
        return None
    if end < len(right.text) and overlap_right < _MIN_MATCHING_TOKENS:
        return None
    prefix_ids = left.ids[: len(left.ids) - replaced_left]
    suffix_ids = right.ids[replaced_right:]
    boundary_ids = window_ids[skipped_left : len(window_ids) - skipped_right]
    return np.concatenate([prefix_ids, boundary_ids, suffix_ids])


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_length] != b[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


def _skip_combining_marks(text: str, index: int, step: int) -> int:
    """Move a split index past combining marks, as normalisation can reorder a run of any length."""
    while 0 < index < len(text) and unicodedata.combining(text[index]):
        index += step
    return index


def _split_into_chunks(texts_df: DataFrame, leaf_size: int) -> DataFrame:
    """Split texts into chunks and shuffle them across partitions.

    Chunks of identical rows are deduplicated, with the number of copies in ``count``.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.Table:
        chunks = pa.array(
            [list(split_text(text, leaf_size)) for text in batch["text"].to_pylist()]
        )
        chunk_counts = chunks.value_lengths().to_numpy()
        keys = batch.select(ROW_KEY).take(run_indices(chunk_counts))
        columns = [*keys.columns, positions_in_runs(chunk_counts), chunks.flatten()]
        return pa.table(columns, [*ROW_KEY, "place", "text"])

    chunks_df = map_texts(texts_df, split_batch, _CHUNK_SCHEMA)
    return chunks_df.groupBy(chunks_df.columns).count()
