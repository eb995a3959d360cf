"""Nearest-neighbour search using a distributed k-d tree, built and traversed level by level.

Points are partitioned into leaves of bounded size. Each point searches its own leaf first, which
gives an upper bound on the distance to its neighbours. The leaves with the nearest bounding boxes
are searched next to tighten that bound, followed by all remaining leaves still within it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.joins import null_safe_join, union_all, with_group_aggregates
from casemart.session import materialize, materialize_and_count

_MAX_BRANCHES = 8
_INITIAL_PROBES = 24


def nearest_neighbours(
    df: DataFrame,
    key: str,
    vector_col: str,
    dimensions: int,
    count: int,
    leaf_size: int = 1024,
    probes: int | None = None,
) -> DataFrame:
    """Return the ``count`` nearest neighbours per key as ``peer_rank``, ``peer_key``, ``distance``.

    Keys must be unique strings, and distances are Euclidean. A task compares at most about
    ``leaf_size`` by ``leaf_size`` points at a time, even if most points are identical.

    By default the search is exact and covers every leaf that could hold a closer neighbour, which
    is expensive for evenly distributed, high-dimensional data. Setting ``probes`` limits each point
    to that many of the nearest leaves. The work per point is then independent of table size, but
    the result is approximate.
    """
    axes = [f"x{index}" for index in range(dimensions)]
    coordinates = [
        F.col(vector_col)[index].alias(axis) for index, axis in enumerate(axes)
    ]
    root = df.select(
        F.col(key).alias("key"), F.lit(0).cast("bigint").alias("cell"), *coordinates
    )
    points, num_points = materialize_and_count(root)
    num_leaves = max(num_points / leaf_size, 1)
    depth = math.ceil(math.log(num_leaves, _MAX_BRANCHES))
    fanout = math.ceil(num_leaves ** (1 / max(depth, 1)))
    for level in range(depth):
        points = materialize(_split_cells(points, axes, fanout, seed=level))

    leaf_blocks = _pack_blocks(
        points.withColumn("bound", F.lit(math.inf)), axes, "leaf"
    )
    query_cols = {
        f"query_{field}": F.col(f"leaf_{field}")
        for field in ("keys", "bounds", "values")
    }
    candidates = _search_blocks(leaf_blocks.withColumns(query_cols), dimensions, count)

    def search_leaves(visits: DataFrame) -> DataFrame:
        query_blocks = _pack_blocks(
            _in_shards(visits, leaf_size), axes, "query", "shard"
        )
        return _search_blocks(
            null_safe_join(query_blocks, leaf_blocks, ["cell"]), dimensions, count
        )

    if depth:
        candidates = materialize(candidates)
        levels = _compute_bounding_boxes(points, axes, fanout, depth)
        initial_probes = _INITIAL_PROBES if probes is None else probes
        visits, skipped = _find_candidate_leaves(
            _with_distance_bounds(points, candidates, count),
            levels,
            axes,
            initial_probes,
        )
        candidates = candidates.union(search_leaves(visits))
        if probes is None and fanout**depth > initial_probes:
            candidates = materialize(
                _keep_k_nearest(candidates, count).drop("peer_rank")
            )
            incomplete_queries = _with_distance_bounds(points, candidates, count).join(
                skipped, "key"
            )
            extra_visits, _ = _find_candidate_leaves(
                incomplete_queries.where("to_skipped < bound"), levels, axes
            )
            candidates = candidates.union(
                search_leaves(extra_visits.join(visits, ["key", "cell"], "left_anti"))
            )

    ranked = _keep_k_nearest(candidates, count)
    return ranked.select(F.col("key").alias(key), "peer_rank", "peer_key", "distance")


def _keep_k_nearest(candidates: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy("distance", "peer_key")
    )
    return candidates.withColumn("peer_rank", rank).where(F.col("peer_rank") <= count)


def _split_cells(
    points: DataFrame, axes: list[str], fanout: int, seed: int
) -> DataFrame:
    """Split each cell into roughly equal-sized children along its highest-variance axis.

    A small jitter breaks ties between equal coordinates. It cannot affect the result, because the
    search uses bounding boxes computed from the points actually assigned to each cell.
    """
    variances = F.array(*map(F.var_pop, axes))
    split_axis = (
        (F.array_position(variances, F.array_max(variances)) - 1)
        .cast("int")
        .alias("axis")
    )
    coordinate = F.get(F.array(*axes), F.col("axis"))
    jitter = F.xxhash64(F.lit(seed), "key") / 2.0**63 * 1e-9 * (F.abs(coordinate) + 1)
    projected = null_safe_join(
        points, materialize(points.groupBy("cell").agg(split_axis)), ["cell"]
    )
    projected = projected.withColumn("place", coordinate + jitter)
    probabilities = [index / fanout for index in range(1, fanout)]
    splits = projected.groupBy("cell").agg(
        F.percentile_approx("place", probabilities, 1000).alias("cuts")
    )
    branch = sum(F.expr(f"int(place > cuts[{index}])") for index in range(fanout - 1))
    child = (F.col("cell") * fanout + branch).alias("cell")
    return null_safe_join(projected, splits, ["cell"]).select("key", child, *axes)


def _compute_bounding_boxes(
    points: DataFrame, axes: list[str], fanout: int, depth: int
) -> list[DataFrame]:
    """Return the bounding box of each ``child`` of a ``cell``, per level from the root down."""

    def get_ancestor(cell_col: str, levels_up: int) -> Column:
        return F.expr(f"{cell_col} div {fanout**levels_up}")

    agg_specs = [(F.min, f"low_{axis}", axis) for axis in axes]
    agg_specs += [(F.max, f"high_{axis}", axis) for axis in axes]
    leaf_boxes = materialize(
        points.groupBy("cell").agg(
            *(agg_fn(x).alias(name) for agg_fn, name, x in agg_specs)
        )
    )
    return [
        leaf_boxes.groupBy(get_ancestor("cell", levels_up).alias("child"))
        .agg(*(agg_fn(name).alias(name) for agg_fn, name, _ in agg_specs))
        .withColumn("cell", get_ancestor("child", 1))
        for levels_up in reversed(range(depth))
    ]


def _with_distance_bounds(
    points: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return each point with its own leaf (``home``) and current search radius (``bound``).

    The radius is the k-th nearest distance so far, or infinity with fewer than ``count`` candidates.
    """
    bound = F.when(F.count("*") == count, F.max("distance"))
    bounds_df = candidates.groupBy("key").agg(bound.alias("bound"))
    queries = points.withColumnRenamed("cell", "home").join(bounds_df, "key", "left")
    return queries.fillna({"bound": math.inf})


def _find_candidate_leaves(
    queries: DataFrame,
    levels: list[DataFrame],
    axes: list[str],
    probes: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Pair each point with the other leaves within its bound, or the nearest ``probes`` of them.

    The second DataFrame lists the points that skipped a bounding box because of the probe limit,
    with the minimum distance to a skipped box in ``to_skipped``.
    """
    frontier = queries.withColumn("cell", F.lit(0).cast("bigint"))
    skipped = []
    axis_distances = [
        F.expr(f"greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0)")
        for axis in axes
    ]
    box_distance = F.sqrt(sum(distance**2 for distance in axis_distances))
    box_rank = F.row_number().over(Window.partitionBy("key").orderBy("to_box", "child"))
    for boxes in levels:
        candidates = null_safe_join(frontier, boxes, ["cell"]).withColumn(
            "to_box", box_distance
        )
        candidates = candidates.where("to_box < bound").withColumn(
            "cell", F.col("child")
        )
        is_selected = F.lit(True)
        if probes is not None:
            candidates = candidates.withColumn("turn", box_rank).where(
                f"turn <= {probes + 1}"
            )
            is_selected = F.col("turn") <= probes
        candidates = materialize(
            candidates.select(*frontier.columns, "to_box", is_selected.alias("taken"))
        )
        skipped.append(candidates.where("NOT taken"))
        frontier = candidates.where("taken").select(frontier.columns)
    visits = frontier.where(F.col("cell") != F.col("home")).select(
        "key", "cell", "bound", *axes
    )
    return visits, union_all(skipped).groupBy("key").agg(
        F.min("to_box").alias("to_skipped")
    )


def _in_shards(visits: DataFrame, size: int) -> DataFrame:
    """Hash each leaf's queries into shards of about ``size`` rows to limit skew."""
    with_shard_counts = with_group_aggregates(
        visits, ["cell"], F.ceil(F.count("*") / size).alias("shards")
    )
    return with_shard_counts.withColumn("shard", F.pmod(F.xxhash64("key"), "shards"))


def _pack_blocks(
    points: DataFrame, axes: list[str], prefix: str, *keys: str
) -> DataFrame:
    """Pack points into one row per cell and ``keys``, as key, bound and flat coordinate arrays."""
    point = F.struct("key", "bound", F.array(*axes).alias("values"))
    packed = points.groupBy("cell", *keys).agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    values = F.flatten("points.values").alias(f"{prefix}_values")
    bounds = F.col("points.bound").alias(f"{prefix}_bounds")
    return packed.select(
        "cell", F.col("points.key").alias(f"{prefix}_keys"), bounds, values
    )


def _search_blocks(blocks: DataFrame, dimensions: int, count: int) -> DataFrame:
    schema = "key string, peer_key string, distance double"
    return blocks.mapInPandas(_make_block_search_fn(dimensions, count), schema)


def _make_block_search_fn(dimensions: int, count: int) -> Callable:
    """Build a ``mapInPandas`` function that finds each query's nearest points in its paired leaf."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                queries = block.query_values.reshape(-1, dimensions)
                leaf = block.leaf_values.reshape(-1, dimensions)
                centred = leaf - leaf[0]
                scores = (centred**2).sum(axis=1) - 2 * (queries - leaf[0]) @ centred.T
                self_idx = pd.Index(block.leaf_keys).get_indexer(block.query_keys)
                scores[self_idx >= 0, self_idx[self_idx >= 0]] = np.inf
                k = min(count, len(leaf))
                neighbour_idx = np.argpartition(scores, k - 1, axis=1)[:, :k].ravel()
                query_idx = np.repeat(np.arange(len(queries)), k)
                pairs = {
                    "key": block.query_keys[query_idx],
                    "peer_key": block.leaf_keys[neighbour_idx],
                    "distance": np.linalg.norm(
                        queries[query_idx] - leaf[neighbour_idx], axis=1
                    ),
                }
                exceeds_bound = pairs["distance"] > block.query_bounds[query_idx]
                yield pd.DataFrame(pairs)[
                    (neighbour_idx != self_idx[query_idx]) & ~exceeds_bound
                ]

    return search
