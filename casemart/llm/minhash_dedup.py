"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact Jaccard checks."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.values import quoted
from casemart.llm.arrays import (
    to_list_array,
    to_matrix,
    matrix_to_list_array,
    offsets,
    run_indices,
    spanning_edges,
)
from casemart.llm.frames import (
    ROW_KEY,
    as_id,
    map_texts,
    semi_join_rows,
    select_texts,
    checkpoint_frame,
    checkpoint_for_join,
    anti_join_rows,
)
from casemart.llm.groups import EDGE_SCHEMA, compare_in_tiles, find_connected_components
from casemart.llm.sketches import (
    SKETCH_BITS,
    MinHashSketcher,
    hamming_distances,
    build_shingle_sets,
)
from casemart.operators.joins import null_safe_join, union_all, with_group_aggregates

_BLOCK_SKETCHES = 1024
_BLOCK_SETS = 400
_BLOCK_SHINGLES = 400_000
_SHINGLES_PER_PRODUCT = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``edition`` (text hash), ``n_shingles`` and ``component_id`` per row.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest id in each connected component of matches. There are no false
    positives. The false negative rate is about one in a million at the threshold, and far lower
    for more similar pairs.

    Identical sets are deduplicated first. Sets that share an LSH band and have similar odd sketches
    form a candidate group, and only candidates are read again for exact comparison. In both LSH
    buckets and candidate groups, members are first compared with one leader, which resolves a
    group of near duplicates in linear time. The remaining members are compared with all others in
    tiles, so bucket sizes are not capped.

    Texts without words and rows with null ids never match. Rows that share an id are treated as
    one document with the union of their matches.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    sketcher = MinHashSketcher.for_threshold(threshold)
    texts = select_texts(docs, id_column, text_column)
    sketches = checkpoint_frame(_compute_sketches(texts, shingle_words, sketcher))
    eligible_df = sketches.where(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    min_row_key = F.min(F.struct(*ROW_KEY)).alias("first")
    set_keys = checkpoint_frame(
        with_group_aggregates(
            eligible_df.select("set_key", *ROW_KEY), ["set_key"], min_row_key
        )
    )
    exact_duplicates = set_keys.where(F.struct(*ROW_KEY) != F.col("first"))
    distinct_df = eligible_df.join(
        checkpoint_for_join(exact_duplicates.select(ROW_KEY)), ROW_KEY, "left_anti"
    )

    candidate_groups = _find_candidate_groups(
        distinct_df.withColumnRenamed("doc_id", "node"), sketcher
    )
    verified_edges = _verify_candidates(
        texts, candidate_groups, shingle_words, Fraction(str(threshold))
    )
    exact_edges = exact_duplicates.select(
        F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")
    )
    components = find_connected_components(
        union_all([exact_edges, verified_edges])
    ).withColumnRenamed("node", "doc_id")
    joined_df = null_safe_join(sketches, components, ["doc_id"], "left")
    return joined_df.select(
        *ROW_KEY, "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    If several rows share that id, only one is kept. All rows with null ids are kept. Rows are
    returned unchanged.
    """
    columns = {"id_column": id_column, "text_column": text_column}
    groups = find_near_duplicate_groups(docs, **columns, **options).dropna(
        subset="doc_id"
    )
    versions = checkpoint_frame(groups.groupBy(*ROW_KEY, "component_id").count())
    versions = with_group_aggregates(
        versions, ["doc_id"], F.min("edition").alias("first")
    )
    is_canonical = (F.col("doc_id") == F.col("component_id")) & (
        F.col("edition") == F.col("first")
    )
    # Only canonical rows with the same id and text need a shuffle to deduplicate.
    duplicates = checkpoint_frame(versions.where(~is_canonical | (F.col("count") > 1)))
    canonical_copies = semi_join_rows(docs, duplicates.where(is_canonical), **columns)
    row_struct = F.struct(*map(quoted, docs.columns))
    deduplicated_df = canonical_copies.groupBy(as_id(id_column).alias("id")).agg(
        F.first(row_struct).alias("row")
    )
    return anti_join_rows(docs, duplicates, **columns).union(
        deduplicated_df.select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, sketcher: MinHashSketcher
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.Table:
        sizes, shingles = build_shingle_sets(batch["text"], shingle_words)
        samples = sketcher.sample(sizes, shingles)
        starts = offsets(sizes[sizes > 0])[:-1]
        fingerprints = np.stack(
            [ufunc.reduceat(shingles, starts) for ufunc in (np.add, np.bitwise_xor)], 1
        )
        set_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "edition": batch["edition"],
                "n_shingles": sizes,
                "set_key": matrix_to_list_array(fingerprints.astype(np.int64)).take(
                    set_indices
                ),
                "bands": matrix_to_list_array(sketcher.band_keys(samples)).take(
                    set_indices
                ),
                "sketch": matrix_to_list_array(sketcher.odd_sketches(samples)).take(
                    set_indices
                ),
            }
        )

    array_fields = "set_key array<long>, bands array<long>, sketch array<long>"
    return map_texts(
        texts,
        sketch_batch,
        f"doc_id long, edition long, n_shingles long, {array_fields}",
    )


def _find_candidate_groups(
    sketches_df: DataFrame, sketcher: MinHashSketcher
) -> DataFrame:
    """Return each ``node`` with a sketch match, and its group's representative as ``group``."""
    bands = sketches_df.select("node", F.explode("bands").alias("group"))
    buckets = bands.groupBy("group").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    collisions = bands.join(
        checkpoint_for_join(buckets.where(F.col("size") > 1)), "group"
    )
    leaders = sketches_df.groupBy(F.col("node").alias("leader")).agg(
        F.min("sketch").alias("leading")
    )
    members = null_safe_join(
        collisions, sketches_df.select("node", "n_shingles", "sketch"), ["node"]
    )
    hamming_distance = sum(
        F.bit_count(F.col("sketch")[word].bitwiseXOR(F.col("leading")[word]))
        for word in range(SKETCH_BITS // 64)
    )
    members = checkpoint_frame(
        null_safe_join(members, leaders, ["leader"])
        .withColumn("core", hamming_distance <= sketcher.max_differing_bits)
        .drop("leading")
    )

    def compare_sketches(
        tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        sketches = to_matrix(tile["sketch"])
        sizes = tile["n_shingles"].to_numpy()
        is_close = (
            hamming_distances(sketches[left], sketches[right])
            <= sketcher.max_differing_bits
        )
        a, b = (
            side[matches] for side, matches in zip((left, right), np.nonzero(is_close))
        )
        min_size = np.minimum(sizes[a], sizes[b])
        max_size = np.maximum(sizes[a], sizes[b])
        passes_size_filter = min_size + 1 > sketcher.threshold * max_size
        return spanning_edges(
            tile["node"].to_numpy(), a[passes_size_filter], b[passes_size_filter]
        )

    leader_edges = members.where("core").selectExpr("node AS a", "leader AS b")
    tile_edges = compare_in_tiles(
        members, F.lit(1 / _BLOCK_SKETCHES), compare_sketches, EDGE_SCHEMA
    )
    # Sets with more band collisions are closer to the centre of their candidate group.
    collision_counts = members.groupBy("node").agg(F.sum("size").alias("company"))
    components = checkpoint_frame(
        find_connected_components(leader_edges.union(tile_edges)).join(
            collision_counts, "node"
        )
    )
    representative = F.max_by("node", F.struct("company", "node")).alias("group")
    return with_group_aggregates(components, ["root"], representative).select(
        "node", "group"
    )


def _verify_candidates(
    texts: DataFrame,
    candidate_groups: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Check exact Jaccard similarity and return edges spanning the matches within each group."""
    numerator, denominator = threshold.limit_denominator(10**6).as_integer_ratio()

    def meets_threshold(intersection_size, total_size):
        return denominator * intersection_size >= numerator * (
            total_size - intersection_size
        )

    def shingle_batch(batch: pa.RecordBatch) -> pa.Table:
        sizes, shingles = build_shingle_sets(batch["text"], shingle_words)
        shingle_sets = to_list_array(sizes, shingles.view(np.int64))
        return pa.table(
            {"node": batch["node"], "group": batch["group"], "shingles": shingle_sets}
        )

    def compare_sets(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        intersection_sizes = _intersection_sizes(
            sizes, pc.list_flatten(tile["shingles"]).to_numpy(), left, right
        )
        a, b = np.nonzero(
            meets_threshold(intersection_sizes, sizes[left, None] + sizes[right])
        )
        return spanning_edges(tile["node"].to_numpy(), left[a], right[b])

    candidate_texts = texts.selectExpr("doc_id AS node", "text").join(
        checkpoint_for_join(candidate_groups), "node"
    )
    shingle_sets = checkpoint_frame(
        map_texts(
            candidate_texts,
            shingle_batch,
            "node long, group long, shingles array<long>",
        )
    )
    leaders = (
        shingle_sets.where("node = group")
        .groupBy("group")
        .agg(F.min("shingles").alias("leading"))
    )
    intersection_size = F.size(F.array_intersect("shingles", "leading")).cast("long")
    matches_leader = meets_threshold(
        intersection_size, F.size("shingles").cast("long") + F.size("leading")
    )
    members = checkpoint_frame(
        null_safe_join(shingle_sets, leaders, ["group"])
        .withColumn("core", matches_leader)
        .drop("leading")
    )
    block_fraction = F.greatest(
        F.size("shingles") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_SETS)
    )
    leader_edges = members.where("core").selectExpr("node AS a", "group AS b")
    return leader_edges.union(
        compare_in_tiles(members, block_fraction, compare_sets, EDGE_SCHEMA)
    )


def _intersection_sizes(
    sizes: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each left/right pair using incidence matrix products."""
    codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    set_indices = run_indices(sizes)[is_shared[codes]]
    shared_codes = codes[is_shared[codes]]
    chunk_ids, columns = np.divmod(
        offsets(is_shared)[shared_codes], _SHINGLES_PER_PRODUCT
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(sizes), columns[in_chunk].max() + 1), np.float32)
        incidence[set_indices[in_chunk], columns[in_chunk]] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts
