"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.joins import null_safe_join, with_group_aggregates
from casemart.session import materialize, materialize_and_count


def build_star_edges(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting each group as a star, avoiding all-pairs edges."""
    with_hub = with_group_aggregates(
        memberships, [group_col], F.min(member_col).alias("a")
    )
    return with_hub.select("a", F.col(member_col).alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` id for each ``node`` linked to another by an edge (``a``, ``b``).

    Each iteration follows two hops from every node, each to the neighbour with the minimum hash,
    and merges the node into whichever of the three has the minimum hash. This removes a large
    fraction of the nodes, so even a long chain converges in a logarithmic number of iterations and
    a star in one. Every iteration is materialized to truncate the lineage.
    """
    mappings = []
    edges, edge_count = materialize_and_count(_normalize_edges(edges))
    while edge_count:
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        edges, edge_count = materialize_and_count(
            _normalize_edges(_contract_edges(edges, mappings[-1]))
        )
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop().toDF("node", "component")
    for representatives in reversed(mappings):
        joined = null_safe_join(
            representatives,
            components.withColumnRenamed("node", "head"),
            ["head"],
            "left",
        )
        components = joined.select(
            "node", F.coalesce("component", "head").alias("component")
        )
    return components


def label_components(
    members: DataFrame, edges: DataFrame, label_col: str, prefix: str
) -> DataFrame:
    """Return each label with its component's minimum label and size.

    Each label must belong to exactly one ``node``.
    """
    assignments = null_safe_join(members, connected_components(edges), ["node"], "left")
    assignments = materialize(
        assignments.select(
            label_col, F.coalesce("component", "node").alias("component")
        )
    )
    aggregates = F.min(label_col).alias(f"{prefix}_label"), F.count("*").alias(
        f"{prefix}_size"
    )
    return with_group_aggregates(assignments, ["component"], *aggregates).drop(
        "component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    next_hops = symmetric_edges.groupBy("node").agg(
        F.min_by("other", hash_node("other")).alias("near")
    )
    paths = null_safe_join(next_hops, next_hops.toDF("near", "far"), ["near"])
    candidates = (
        F.struct(hash_node(node).alias("rank"), F.col(node).alias("id"))
        for node in paths.columns
    )
    return paths.select("node", F.least(*candidates)["id"].alias("head"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = null_safe_join(
            edges, representatives.toDF(endpoint, f"head_{endpoint}"), [endpoint]
        )
    return edges.select(F.col("head_a").alias("a"), F.col("head_b").alias("b"))
