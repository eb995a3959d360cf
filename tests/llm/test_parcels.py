from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm.parcels import (
    PACKET_SCHEMA,
    BucketPartitioner,
    BucketPackets,
    build_packet,
)


def test_packets_with_mixed_byte_widths_decode_together():
    boundaries = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(256**n + offset for n in range(8) for offset in (-1, 0)),
    ]
    batches = [
        np.array([[first, 0], [1, second]])
        for first in boundaries
        for second in boundaries
    ]
    batches += [np.empty((2, 0), np.int64), *np.arange(120_000).reshape(6, 2, -1)]
    packets = pa.concat_tables(build_packet(3, "values", *batch) for batch in batches)
    records = BucketPackets(packets).records("values", 2)
    assert sorted(records.T.tolist()) == sorted(np.hstack(batches).T.tolist())


def test_mixed_ranks_and_hashes_encode_with_low_overhead():
    rng, size = np.random.default_rng(1), 4000
    is_hash = rng.random(size) < 0.1
    values = np.where(
        is_hash, rng.integers(2**63, size=size), rng.integers(2**16, size=size)
    )
    packets = BucketPartitioner(1).send("values", np.zeros(size, np.int64), values)
    assert packets["payload"].nbytes < 1.1 * np.where(is_hash, 8, 2).sum()
    assert sorted(BucketPackets(packets).records("values", 1)[0]) == sorted(values)


@pytest.mark.parametrize("fan_out", [4, 1024])
def test_reused_packets_are_computed_once(spark, fan_out):
    partitioner = BucketPartitioner(20, fan_out)
    n_encoded = spark.sparkContext.accumulator(0)

    def encode_packets(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            n_encoded.add(len(values))
            yield from partitioner.send("own", values % 10, values).to_batches()

    def forward_values(packets):
        values = packets.records("own", 1)[0]
        return partitioner.send("passed", values % 10 + 5, values)

    def sum_values(packets):
        sums = (packets.records(kind, 1).sum(axis=1) for kind in ("own", "passed"))
        return packets.keep("sums", np.array([packets.bucket]), *sums)

    packets_df = spark.range(100).mapInArrow(encode_packets, PACKET_SCHEMA)
    sums = partitioner.deliver_again(
        packets_df, partitioner.deliver(packets_df, forward_values), sum_values
    ).toArrow()
    bucket_sums = [sum(range(bucket, 100, 10)) for bucket in range(10)]
    expected = list(zip(range(15), bucket_sums + [0] * 5, [0] * 5 + bucket_sums))
    assert sorted(zip(*BucketPackets(sums).records("sums", 3))) == expected
    assert n_encoded.value == 100
