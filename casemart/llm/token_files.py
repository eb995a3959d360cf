"""Store a corpus as one stream of Huffman-coded token ids, in independently decodable blocks.

The output directory holds three Parquet tables, so Spark's commit protocol applies and failed
tasks leave no partial output:

``code``
    ``id`` and ``bits``: each token id's codeword length in the canonical Huffman code.
``blocks``
    One row per block of whole documents: its ``shard``, its first token's ``offset`` in the shard,
    ``doc_ids`` and their ``lengths``, the encoded ``bits``, and ``checkpoints``, the bit offsets of
    every ``stride``-th token. Shards and their blocks are sorted by ascending ``doc_id``.
``shards``
    ``shard`` and ``start``, its token offset in the stream. This table is written last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.arrays import to_list_array, offsets, slice_batch
from casemart.llm.frames import (
    ROW_KEY,
    Batches,
    map_arrow_batches,
    select_texts,
    checkpoint_frame,
)
from casemart.llm.huffman import HuffmanCode, compute_code_lengths
from casemart.llm.tokenizer import (
    CorpusEncoder,
    count_pre_tokens,
    encode_pre_tokens,
    select_frequent_pre_tokens,
    load_tokenizer,
)
from casemart.session import create_local_df

_CODE_SCHEMA = "id int, bits int"
_SHARD_SCHEMA = "shard int, start long"
_BLOCK_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "stride int, checkpoints array<long>, bits binary"
)
# Huffman-coded data doesn't compress further. Rows are large, so check the page size after each.
_BLOCK_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    max_bits: int = 20,
    stride: int = 256,
    broadcast_pre_tokens: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a directory with no token files yet.

    The code is optimal for the corpus-wide token counts, with codewords of at most ``max_bits``.
    Those counts are derived from pre-token counts, so no document's ids are stored uncompressed.

    Every row is written. An empty text yields only ``end_id``, null document ids sort first, and
    rows with duplicate ids are ordered deterministically.
    """
    if end_id < 0 or stride < 1:
        raise ValueError("end_id must not be negative and stride must be positive")
    spark = docs.sparkSession
    tokenizer = load_tokenizer(spark, tokenizer_path)
    texts = select_texts(docs, id_column, text_column)
    vocabulary = checkpoint_frame(
        encode_pre_tokens(count_pre_tokens(texts, tokenizer), tokenizer)
    )
    encoder = CorpusEncoder(
        tokenizer, select_frequent_pre_tokens(vocabulary, broadcast_pre_tokens)
    )
    code = HuffmanCode(
        compute_code_lengths(_count_ids(vocabulary, end_id, docs.count()), max_bits)
    )
    lengths = [
        (symbol, bits) for symbol, bits in enumerate(code.lengths.tolist()) if bits
    ]
    create_local_df(spark, lengths, _CODE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/code"
    )

    def encode_shard(batches: Batches) -> Batches:
        offset = 0
        for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
            encoded = encoder.encode(chunk["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            )
            bits, checkpoints = code.encode(ids, stride)
            yield pa.record_batch(
                {
                    "shard": chunk["shard"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": _to_single_list(chunk["doc_id"]),
                    "lengths": _to_single_list(
                        encoded.value_lengths().to_numpy() + np.int64(1)
                    ),
                    "stride": pa.array([stride], pa.int32()),
                    "checkpoints": _to_single_list(checkpoints),
                    "bits": [bits],
                }
            )
            offset += len(ids)

    sorted_texts = texts.repartitionByRange(*ROW_KEY).sortWithinPartitions(ROW_KEY)
    shards = sorted_texts.select(
        F.spark_partition_id().alias("shard"), "doc_id", "text"
    )
    blocks = map_arrow_batches(shards, encode_shard, _BLOCK_SCHEMA)
    blocks.write.options(**_BLOCK_OPTIONS).parquet(f"{path}/blocks")
    _write_shard_starts(spark, path)


def read_token_files(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    If ``packed`` is true, ``ids`` is binary (four little-endian bytes per id) instead of an array.
    """
    code_lengths = dict(
        spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").collect()
    )
    code = HuffmanCode(_to_dense_array(code_lengths))
    shard_starts = dict(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").collect()
    )

    def decode_blocks(batches: Batches) -> Batches:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            lengths = block["lengths"].values.to_numpy()
            ids = code.decode(
                block["bits"].as_py(),
                block["checkpoints"].values.to_numpy(),
                block["stride"].as_py(),
                block["n_tokens"].as_py(),
            )
            start = shard_starts[block["shard"].as_py()] + block["offset"].as_py()
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": start + offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": (
                        _to_binary_array(lengths, ids)
                        if packed
                        else to_list_array(lengths, ids)
                    ),
                }
            )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_arrow_batches(
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks"),
        decode_blocks,
        schema,
    )


def _count_ids(vocabulary: DataFrame, end_id: int, n_docs: int) -> np.ndarray:
    """Count the occurrences of each token id. Collects at most one row per id to the driver."""
    exploded = vocabulary.select(F.explode("ids").alias("id"), "count")
    counts = dict(exploded.groupBy("id").agg(F.sum("count")).collect())
    return _to_dense_array(counts | {end_id: counts.get(end_id, 0) + n_docs})


def _write_shard_starts(spark: SparkSession, path: str) -> None:
    """Write each shard's cumulative token offset. Collects one row per file to the driver."""
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    sizes = dict(sorted(blocks.groupBy("shard").agg(F.sum("n_tokens")).collect()))
    starts = zip(sizes, offsets(np.fromiter(sizes.values(), np.int64)).tolist())
    create_local_df(spark, starts, _SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def _to_dense_array(values: dict[int, int]) -> np.ndarray:
    dense = np.zeros(max(values, default=0) + 1, np.int64)
    dense[list(values)] = list(values.values())
    return dense


def _to_single_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_list_array(np.array([len(values)]), values)


def _to_binary_array(lengths: np.ndarray, ids: np.ndarray) -> pa.Array:
    buffers = (offsets(4 * lengths).astype(np.int32), ids.astype("<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )
