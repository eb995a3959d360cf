"""Shuffle large numbers of small records, such as one per word of a corpus, by bucket id.

As individual Spark rows, the records would take several times the corpus size on disk. Instead,
each task packs a bucket's records into one compressed row, a packet, for Spark to shuffle and group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from casemart.llm.arrays import run_bounds
from casemart.llm.frames import shuffle_cleanup
from casemart.operators.joins import union_all
from casemart.session import create_local_df, new_scratch_path
from casemart.sources.storage import Storage

PACKET_SCHEMA = "kind string, bucket long, payload binary"

# Records per bucket. A task holds one bucket in memory at a time.
BUCKET_RECORDS = 800_000

_MIN_BUCKETS = 32
_RECORDS_PER_BATCH = 1 << 14
_PACKET_ARROW_SCHEMA = pa.schema(
    {"kind": pa.string(), "bucket": pa.int64(), "payload": pa.binary()}
)


class BucketPackets:
    """All packets for one bucket."""

    def __init__(self, packets: pa.Table):
        self.bucket: int = packets["bucket"][0].as_py()
        self._parcels = packets

    def records(self, kind: str, n_fields: int) -> np.ndarray:
        """Decode ``kind`` records into one integer row per field (``n_fields`` rows if empty)."""
        payloads = self._parcels["payload"].filter(
            pc.equal(self._parcels["kind"], kind)
        )
        if not len(payloads):
            return np.empty((n_fields, 0), np.int64)
        return _unpack(payload.as_py() for payload in payloads)[1:]

    def keep(self, kind: str, *fields: np.ndarray) -> pa.Table:
        """Build a packet of records addressed to this bucket."""
        return build_packet(self.bucket, kind, *fields)


@dataclass(frozen=True)
class BucketPartitioner:
    """Routes records to ``count`` buckets in ``fan_out``-way stages to keep packets large."""

    count: int
    fan_out: int = 1024

    @classmethod
    def holding(
        cls, n_records: int, records_per_bucket: int = BUCKET_RECORDS
    ) -> BucketPartitioner:
        return cls(max(-(-n_records // records_per_bucket), _MIN_BUCKETS))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.astype(np.uint64) % np.uint64(self.count)).astype(np.int64)

    def send(self, kind: str, buckets: np.ndarray, *fields: np.ndarray) -> pa.Table:
        """Partition records, given as one integer array per field, into packets for ``buckets``."""
        return _partition_into_packets(
            kind, buckets, fields, self._spans()[0], _compression_order(fields)
        )

    def deliver(
        self,
        packets: DataFrame,
        handler: Callable[[BucketPackets], pa.Table],
        schema: str = PACKET_SCHEMA,
    ) -> DataFrame:
        """Shuffle packets and call ``handler`` once for each bucket that has any."""
        return self._grouped(packets).applyInArrow(
            lambda table: handler(BucketPackets(table)), schema
        )

    def deliver_again(
        self,
        packets: DataFrame,
        derived_packets: DataFrame,
        handler: Callable[[BucketPackets], pa.Table],
    ) -> DataFrame:
        """Like :meth:`deliver`, but cogroup ``packets`` with packets derived from them.

        The inputs are shuffled separately so that Spark reuses the shuffle from the earlier
        :meth:`deliver` call instead of computing and writing ``packets`` twice.
        """
        cogrouped = self._grouped(packets).cogroup(self._grouped(derived_packets))
        return cogrouped.applyInArrow(
            lambda left, right: handler(BucketPackets(pa.concat_tables([left, right]))),
            PACKET_SCHEMA,
        )

    def _grouped(self, packets: DataFrame) -> GroupedData:
        for span in self._spans()[1:]:
            rebalanced_df = packets.hint("rebalance", "bucket").sortWithinPartitions(
                "kind", "bucket"
            )
            packets = rebalanced_df.mapInArrow(
                partial(_repartition_packets, span), PACKET_SCHEMA
            )
        return packets.groupBy("bucket")

    def _spans(self) -> list[int]:
        """Return the number of buckets that share a packet at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.count:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


class StateStore:
    """Stores iteration state, the latest packets of each kind, in the shared scratch directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[str, str] = {}

    def put(self, packets: DataFrame) -> None:
        """Write packets, then delete previously stored packets of the same kinds."""
        path = new_scratch_path(self._spark, "parcels")
        with shuffle_cleanup(self._spark):
            packets.write.partitionBy("kind").parquet(path)
        for entry in Storage(self._spark, path).entries(path):
            kind = entry.name.removeprefix("kind=")
            self.discard(kind)
            self._folders[kind] = entry.path

    def discard(self, *kinds: str) -> None:
        for path in (
            self._folders.pop(kind) for kind in kinds if kind in self._folders
        ):
            Storage(self._spark, path).remove(path)

    def get(self, *kinds: str) -> DataFrame:
        reader = self._spark.read.schema("bucket long, payload binary")
        stored_dfs = (
            reader.parquet(self._folders[kind]).withColumn("kind", F.lit(kind))
            for kind in kinds
            if kind in self._folders
        )
        return union_all([create_local_df(self._spark, [], PACKET_SCHEMA), *stored_dfs])


def build_packet(bucket: int, kind: str, *fields: np.ndarray) -> pa.Table:
    """Build a single packet of records for one bucket."""
    n_records = len(fields[0])
    return _parcels(
        kind, [bucket], [0, n_records], [np.zeros(n_records, np.int64), *fields]
    )


def map_packets(
    packets: DataFrame,
    handler: Callable[[BucketPackets], Iterable[pa.Table]],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Apply ``handler`` to each packet without a shuffle. Each packet must hold a whole bucket."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packet in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            for table in handler(BucketPackets(pa.table(packet))):
                yield from table.to_batches()

    return packets.mapInArrow(process_batches, schema)


def _repartition_packets(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent packets and repartition their records into packets covering fewer buckets."""

    def unpack_with_bucket_ids(packet: dict) -> np.ndarray:
        records = _unpack([packet["payload"]])
        records[0] += packet["bucket"]
        return records

    packets = (packet for batch in batches for packet in batch.to_pylist())
    for kind, group in groupby(packets, lambda packet: packet["kind"]):
        for records in _batch_records(
            map(unpack_with_bucket_ids, group), BUCKET_RECORDS
        ):
            order = np.arange(records.shape[1])
            yield from _partition_into_packets(
                kind, records[0], records[1:], span, order
            ).to_batches()


def _batch_records(
    chunks: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= batch_size:
            yield np.concatenate(buffer, axis=1)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _compression_order(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Return sort indices that group records by which fields need more than 32 bits.

    When a field mixes ranks and hashes, the ranks' zero bytes then form runs that compress quickly.
    """
    width_masks = np.zeros(len(fields[0]), np.uint8)
    for values in fields:
        width_masks = 2 * width_masks + (
            np.asarray(values, np.int64).view(np.uint64) >= 1 << 32
        )
    return np.argsort(width_masks, kind="stable")


def _partition_into_packets(
    kind: str,
    buckets: np.ndarray,
    fields: Iterable[np.ndarray],
    span: int,
    order: np.ndarray,
) -> pa.Table:
    """Pack records in ``order``, prefixing each with its bucket's offset within the span."""
    span_ids = buckets // span
    sort_keys = span_ids.astype(np.min_scalar_type(span_ids.max(initial=0)))
    order = order.take(np.argsort(sort_keys.take(order), kind="stable"))
    base_buckets = span_ids.take(order) * span
    bounds = run_bounds(base_buckets)
    sorted_fields = [
        buckets.take(order) - base_buckets,
        *(field.take(order) for field in fields),
    ]
    return _parcels(kind, base_buckets[bounds[:-1]], bounds.tolist(), sorted_fields)


def _parcels(
    kind: str,
    buckets: Iterable[int],
    bounds: Sequence[int],
    fields: Iterable[np.ndarray],
) -> pa.Table:
    """Encode each run of records as a packet: field count, widths and compressed byte planes."""
    planes_by_field = list(map(_to_byte_planes, fields))
    header = bytes([len(planes_by_field), *map(len, planes_by_field)])
    planes = np.concatenate(
        planes_by_field, out=np.empty((sum(header[1:]), bounds[-1]), np.uint8)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    chunks = (planes[:, start:end].ravel() for start, end in pairwise(bounds))
    payloads = [header + compress(chunk) for chunk in chunks]
    return pa.table(
        [[kind] * len(payloads), buckets, payloads], schema=_PACKET_ARROW_SCHEMA
    )


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split integers into byte planes for better compression, dropping unused high-order bytes."""
    values = np.ascontiguousarray(values, "<i8")
    bit_width = int(np.bitwise_or.reduce(values.view("<u8"), initial=1)).bit_length()
    return values.view(np.uint8).reshape(-1, 8).T[: -(-bit_width // 8)]


def _unpack(payloads: Iterable[bytes]) -> np.ndarray:
    """Decode the records from one or more packet payloads with the same fields."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks_by_widths = defaultdict(list)
    for payload in payloads:
        widths = payload[1 : 1 + payload[0]]
        raw_bytes = np.frombuffer(decompress(payload[1 + len(widths) :]), np.uint8)
        chunks_by_widths[widths].append(raw_bytes.reshape(sum(widths), -1))
    n_records = sum(
        chunk.shape[1] for chunks in chunks_by_widths.values() for chunk in chunks
    )
    records = np.zeros((len(widths), n_records, 8), np.uint8)
    end = 0
    for widths, chunks in chunks_by_widths.items():
        positions = [
            (field, byte_index)
            for field, width in enumerate(widths)
            for byte_index in range(width)
        ]
        for planes in _batch_records(chunks, _RECORDS_PER_BATCH):
            start, end = end, end + planes.shape[1]
            for (field, byte_index), plane in zip(positions, planes):
                records[field, start:end, byte_index] = plane
    return records.view("<i8")[:, :, 0]
