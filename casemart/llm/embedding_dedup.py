"""Near-duplicate vector detection by sorting on random-hyperplane hashes (Charikar, 2002)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.values import quoted
from casemart.llm.arrays import to_matrix, run_bounds, spanning_edges
from casemart.llm.frames import as_id, checkpoint_frame, checkpoint_with_sum
from casemart.llm.groups import EDGE_SCHEMA, compare_in_tiles, find_connected_components
from casemart.operators.joins import null_safe_join, union_all, with_group_aggregates
from casemart.operators.ranking import with_running_total

_HASH_BITS = 62
_MIN_PASSES = 4
_PASSES_PER_BATCH = 4
_WINDOWS_PER_CHUNK = 8
_BLOCK_VECTORS = 1024
_CROWD_BLOCK_VECTORS = 8192
_DENSE_BLOCK_VALUES = 1 << 20
_ROWS_PER_BATCH = 128
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    *,
    window: int = 256,
    miss_rate: float = 1e-4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` (the component's minimum id) per row.

    Vectors with the same dimension and label are linked if their cosine similarity is at least
    ``threshold``. Each pass sorts them by the signs of random projections and compares each with
    the next ``window`` vectors. Verified pairs from all passes form the connected components.

    In dense regions, two similar vectors can sort more than a window apart. Each vector's
    probability of missing a neighbour at the threshold is therefore estimated from the surrounding
    hashes, and vectors for which it exceeds ``miss_rate`` are compared pairwise. That is quadratic
    in their number, so extra passes are run for their label first when that is cheaper.

    A window may cover only some neighbours of a high-degree vector, so the links within each
    component are then counted exactly, without materializing the edge list.

    A row has no links if its id, label or vector is null, or if the vector is zero or has a null
    or non-finite element. Rows that share an id are treated as separate vectors.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1 or window < 1:
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and window be positive"
        )
    normalized = checkpoint_frame(
        _normalize_vectors(vectors, id_column, vector_column, label_column)
    )
    nodes = checkpoint_frame(
        normalized.dropna(subset="node")
        .groupBy("node", "space")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("id"),
            F.min("unit").alias("unit"),
        )
    )
    sort_orders, dense_ids, n_dense = _plan_sort_orders(
        nodes, threshold, window, miss_rate, seed
    )
    edges = [
        checkpoint_frame(_compare_windows(nodes, batch, threshold, window))
        for batch in _batch_passes(sort_orders)
    ]
    roots = find_connected_components(union_all(edges))
    if n_dense:
        dense_nodes = nodes.join(dense_ids, "node", "left_semi")
        extra_edges, n_extra_edges = checkpoint_with_sum(
            _compare_dense_nodes(dense_nodes, roots, threshold), F.lit(1)
        )
        if n_extra_edges:
            roots = find_connected_components(roots.toDF("a", "b").union(extra_edges))
    members = checkpoint_frame(
        nodes.join(roots.withColumnRenamed("root", "group"), "node")
    )
    with_min_id = with_group_aggregates(members, ["group"], F.min("id").alias("least"))
    linked = with_min_id.select("node", "least").join(
        _count_neighbours(members, threshold), "node"
    )
    node_stats = nodes.drop("unit").join(linked, "node", "left")
    return null_safe_join(
        normalized.select("vec_id", "node"), node_stats, ["node"], "left"
    ).select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("partners")).alias("n_links"),
        F.coalesce("least", "id", "vec_id").alias("component_id"),
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
    )


def _divide_vector(vector: str, divisor: str) -> Column:
    """Divide a vector by a scalar.

    The divisor is kept out of the lambda so that Spark doesn't recompute it for every element.
    """
    return F.zip_with(vector, F.array_repeat(divisor, F.size(vector)), F.try_divide)


def _normalize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """L2-normalize the vectors and assign their ``space`` and ``node`` keys.

    A ``space`` identifies a label and dimension. Identical vectors in a space share a ``node``,
    which is null for rows that cannot be linked.
    """
    df = vectors.select(
        as_id(id_column).alias("vec_id"),
        (F.col(quoted(label_column)) if label_column else F.lit(0)).alias("label"),
        F.col(quoted(vector_column)).cast("array<double>").alias("vector"),
    )
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    df = df.withColumn(
        "largest", F.array_max(F.transform("vector", lambda x: F.abs(x)))
    )
    df = df.withColumn("scaled", _divide_vector("vector", "largest"))
    df = df.withColumn("length", F.sqrt(_dot("scaled", "scaled")))
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & (F.nanvl("length", F.lit(0.0)) > 0)
    )
    return df.select(
        "vec_id",
        F.when(is_valid, F.xxhash64("label", "vector")).alias("node"),
        F.xxhash64("label", F.size("vector")).alias("space"),
        _divide_vector("scaled", "length").alias("unit"),
    )


def _plan_sort_orders(
    nodes: DataFrame, threshold: float, window: int, miss_rate: float, seed: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the sort orders of all passes, the nodes still above ``miss_rate`` and their count."""
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    initial = {
        "done": F.lit(0),
        "passes": _estimate_passes(bit_match_prob, window, miss_rate),
    }
    plan = nodes.groupBy("space").count().withColumns(initial)
    sort_orders = _sort_by_hashes(nodes, plan, seed)
    dense_nodes, n_dense = checkpoint_with_sum(
        _find_dense_nodes(sort_orders, bit_match_prob, window, miss_rate), F.lit(1)
    )
    if (
        n_dense
        and not (
            extra_plan := checkpoint_frame(_plan_extra_passes(plan, dense_nodes))
        ).isEmpty()
    ):
        sort_orders = sort_orders.union(_sort_by_hashes(nodes, extra_plan, seed))
        dense_nodes, n_dense = checkpoint_with_sum(
            _find_dense_nodes(sort_orders, bit_match_prob, window, miss_rate), F.lit(1)
        )
    return sort_orders, dense_nodes, n_dense


def _estimate_passes(bit_match_prob: float, window: int, miss_rate: float) -> Column:
    """Estimate the passes needed for uniform vectors, where each hash bit halves a space."""
    prefix_bits = F.log2(F.greatest(2 * F.col("count") / window, F.lit(1.01)))
    required_passes = F.ceil(
        math.log(miss_rate) / F.log1p(-F.pow(bit_match_prob, prefix_bits))
    )
    return F.greatest(required_passes, F.lit(_MIN_PASSES))


def _find_dense_nodes(
    sort_orders: DataFrame, bit_match_prob: float, window: int, miss_rate: float
) -> DataFrame:
    """Return each ``node`` that has had fewer passes than ``needed`` for its local density.

    A neighbour is guaranteed to be in a node's window if it shares a longer hash prefix with the
    node than the first row outside the window does, on either side.
    """
    strides = Window.partitionBy("space", "pass", F.col("rank") % (window + 1)).orderBy(
        "rank"
    )
    boundary_diffs = (
        fn("hash").over(strides).bitwiseXOR(F.col("hash")) for fn in (F.lag, F.lead)
    )
    hash_diff = F.col("differing")
    prefix_bits = _HASH_BITS - F.floor(F.log2(hash_diff))
    log_miss = (
        F.when(hash_diff.isNull(), -math.inf)
        .when(hash_diff > 0, F.log1p(-F.pow(bit_match_prob, prefix_bits)))
        .otherwise(0.0)
    )
    required_passes = F.coalesce(F.try_divide("passes", "settled"), F.lit(math.inf))
    return (
        sort_orders.withColumn("differing", F.least(*boundary_diffs))
        .groupBy("space", "node")
        .agg(
            F.count("*").alias("passes"),
            (F.sum(log_miss) / math.log(miss_rate)).alias("settled"),
        )
        .filter("settled < 1")
        .select("space", "node", required_passes.alias("needed"))
    )


def _plan_extra_passes(plan: DataFrame, dense_nodes: DataFrame) -> DataFrame:
    """Plan enough extra passes to bring most dense nodes within the miss rate.

    Only spaces where this shuffles fewer vector copies than a tiled comparison are included.
    """
    dense_stats = dense_nodes.groupBy("space").agg(
        F.count("*").alias("crowd"), F.percentile_approx("needed", 0.9).alias("needed")
    )
    pass_cost = (F.col("needed") - F.col("passes") + 1) * F.col("count")
    tile_cost = F.col("crowd") ** 2 / _CROWD_BLOCK_VECTORS
    eligible = plan.join(dense_stats, "space").filter(pass_cost < tile_cost)
    return eligible.select(
        "space", F.col("passes").alias("done"), F.ceil("needed").alias("passes")
    )


def _sort_by_hashes(nodes: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Rank each ``node`` by hash within its space for every pending ``pass`` in the plan."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by("width") for batch in batches):
            for start, end in pairwise(run_bounds(batch["width"].to_numpy())):
                rows = batch[start:end]
                vectors = to_matrix(rows["unit"])
                for pass_id in range(
                    pc.min(rows["done"]).as_py(), pc.max(rows["passes"]).as_py()
                ):
                    rng = np.random.default_rng([seed, pass_id])
                    signs = (
                        vectors @ rng.standard_normal((vectors.shape[1], _HASH_BITS))
                        > 0
                    )
                    columns = {
                        "node": rows["node"],
                        "space": rows["space"],
                        "pass": np.full(len(rows), pass_id),
                        "hash": signs @ (1 << np.arange(_HASH_BITS)),
                    }
                    is_pending = (rows["done"].to_numpy() <= pass_id) & (
                        pass_id < rows["passes"].to_numpy()
                    )
                    yield pa.record_batch(columns).filter(is_pending)

    pass_ranges = plan.select("space", "done", "passes")
    planned = null_safe_join(nodes, pass_ranges, ["space"]).withColumn(
        "width", F.size("unit")
    )
    hashes = checkpoint_frame(
        planned.mapInArrow(hash_vectors, "node long, space long, pass long, hash long")
    )
    weighted = hashes.withColumn("one", F.lit(1))
    return with_running_total(
        weighted, ["space", "pass"], F.struct("hash", "node"), "one", "rank"
    )


def _batch_passes(sort_orders: DataFrame) -> Iterator[DataFrame]:
    """Yield passes in batches to bound disk usage, as each pass shuffles a copy of all vectors."""
    last_pass = sort_orders.agg(F.max("pass")).first()[0] or 0
    for start in range(0, last_pass + 1, _PASSES_PER_BATCH):
        yield sort_orders.filter(
            F.col("pass").between(start, start + _PASSES_PER_BATCH - 1)
        )


def _compare_windows(
    nodes: DataFrame, sort_orders: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return spanning edges for the similar pairs within each sliding window.

    Each sort order is processed in chunks that overlap by one window.
    """

    def compare_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("rank")
        vectors, pairs = to_matrix(chunk["unit"]), []
        for start in range(0, len(vectors), window):
            similarities = (
                vectors[start : start + window] @ vectors[start : start + 2 * window].T
            )
            is_match = np.tril(np.triu(similarities >= threshold, 1), window)
            pairs.append(start + np.argwhere(is_match))
        return spanning_edges(chunk["node"].to_numpy(), *np.concatenate(pairs).T)

    stride = window * _WINDOWS_PER_CHUNK
    chunk_ids = F.sequence(
        F.expr(f"(rank - {window}) DIV {stride}"), F.expr(f"rank DIV {stride}")
    )
    ranked = sort_orders.select("node", "pass", "rank").join(
        nodes["node", "space", "unit"], "node"
    )
    chunked = ranked.withColumn("stretch", F.explode(chunk_ids))
    return chunked.groupBy("space", "pass", "stretch").applyInArrow(
        compare_chunk, EDGE_SCHEMA
    )


def _compare_dense_nodes(
    dense_nodes: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Compare the dense nodes of each space pairwise and return edges between their components.

    Pairs within the component with the most dense nodes are already connected and are skipped.
    """

    def find_edges(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        root_ids, codes = np.unique(tile["root"].to_numpy(), return_inverse=True)
        vectors = to_matrix(tile["unit"])
        right_vectors, edges = vectors[right].T, []
        for rows in np.array_split(left, len(left) // _ROWS_PER_BATCH + 1):
            matches = np.flatnonzero(vectors[rows] @ right_vectors >= threshold)
            left_idx, right_idx = np.divmod(matches, len(right))
            edges.append(
                spanning_edges(root_ids, codes[rows[left_idx]], codes[right[right_idx]])
            )
        endpoints = (
            np.searchsorted(root_ids, col.to_numpy())
            for col in pa.concat_tables(edges).columns
        )
        return spanning_edges(root_ids, *endpoints)

    root = F.coalesce("root", "node").alias("root")
    with_root = dense_nodes.join(roots, "node", "left")
    with_root = checkpoint_frame(
        with_root.select("node", F.col("space").alias("group"), "unit", root)
    )
    sizes = with_root.groupBy("group", "root").count()
    largest = sizes.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    members = null_safe_join(with_root, largest, ["group"]).withColumn(
        "core", F.expr("root = largest")
    )
    row_weight = F.greatest(
        F.size("unit") / _DENSE_BLOCK_VALUES, F.lit(1 / _CROWD_BLOCK_VECTORS)
    )
    return compare_in_tiles(
        checkpoint_frame(members.drop("largest")), row_weight, find_edges, EDGE_SCHEMA
    )


def _count_neighbours(members: DataFrame, threshold: float) -> DataFrame:
    """Count each node's neighbours among the other nodes of its component, including duplicates.

    By the triangle inequality, vectors within half the threshold angle of the component's centroid
    are all linked to each other, so only pairs involving other vectors need to be compared.
    """
    centroids = (
        members.select("group", F.posexplode("unit"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("sum"))
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
        )
    )
    similarity = F.try_divide(_dot("unit", "centre"), F.sqrt(_dot("centre", "centre")))
    is_core = (
        F.zeroifnull(similarity)
        >= math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    )
    with_centroid = null_safe_join(members, centroids, ["group"])
    members = checkpoint_frame(
        with_centroid.select("node", "group", "copies", "unit", is_core.alias("core"))
    )

    def count_in_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        vectors = to_matrix(tile["unit"])
        copies = tile["copies"].to_numpy()
        adjacency = (vectors[left] @ vectors[right].T >= threshold) & (
            left[:, None] != right
        )
        counts = np.zeros(len(tile), np.int64)
        counts[left], counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        return pa.table({"node": tile["node"], "partners": counts})

    core_nodes = with_group_aggregates(
        members.filter("core"), ["group"], F.sum("copies").alias("all")
    )
    core_counts = core_nodes.select(
        "node", (F.col("all") - F.col("copies")).alias("partners")
    )
    tile_counts = compare_in_tiles(
        members, F.lit(1 / _BLOCK_VECTORS), count_in_tile, "node long, partners long"
    )
    return (
        core_counts.union(tile_counts)
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )
