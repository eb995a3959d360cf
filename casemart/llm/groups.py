"""Connected components of similar rows, and pairwise comparison in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.frames import checkpoint_frame
from casemart.operators.components import connected_components
from casemart.operators.joins import null_safe_join, with_group_aggregates

EDGE_SCHEMA = "a long, b long"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to its component's minimum node, ``root``."""
    components = checkpoint_frame(connected_components(edges))
    with_root = with_group_aggregates(
        components, ["component"], F.min("node").alias("root")
    )
    return with_root.select("node", "root")


def compare_in_tiles(
    members: DataFrame,
    row_weight: Column,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each pair of members in a ``group`` once, skipping pairs where both are ``core``.

    The caller handles core pairs separately; in a large group of duplicates, that is nearly all
    pairs. Members are hash-partitioned by ``node`` into blocks, and ``row_weight`` is the fraction
    of a block that one member occupies. Each pair of blocks (a tile) is processed independently,
    so no task has to hold an entire group.

    ``compare`` receives a tile and the row indices of its two blocks, which are identical when a
    block is compared with itself. It should return a summary rather than the individual pairs.
    """
    is_core, is_outer = F.col("core"), ~F.col("core")
    block_counts = members.groupBy("group").agg(
        F.ceil(
            F.sum(F.when(is_outer, F.least(row_weight, F.lit(1))).otherwise(0))
        ).alias("rim_blocks"),
        F.ceil(
            F.sum(F.when(is_core, F.least(row_weight, F.lit(1))).otherwise(0))
        ).alias("core_blocks"),
    )
    outer_blocks = F.col("rim_blocks")
    core_blocks = F.col("core_blocks")
    block_id = F.when(is_core, outer_blocks + F.pmod(F.xxhash64("node"), core_blocks))
    paired_blocks = F.sequence(
        F.lit(0), outer_blocks + F.when(is_core, 0).otherwise(core_blocks) - 1
    )
    tiled = (
        null_safe_join(members, block_counts.filter(outer_blocks > 0), ["group"])
        .withColumn(
            "block", block_id.otherwise(F.pmod(F.xxhash64("node"), outer_blocks))
        )
        .select(*members.columns, "block", F.explode(paired_blocks).alias("partner"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        return compare(tile, left, right)

    return (
        tiled.drop("partner")
        .groupBy("group", "low", "high")
        .applyInArrow(compare_tile, schema)
    )
