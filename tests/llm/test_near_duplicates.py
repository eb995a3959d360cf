"""Check near-duplicate document and vector groups against brute-force pairwise comparison."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casemart.llm import embedding_dedup, queries, sql
from casemart.llm.embedding_dedup import find_near_duplicate_vectors
from casemart.llm.groups import compare_in_tiles
from casemart.llm.minhash_dedup import drop_near_duplicates, find_near_duplicate_groups
from casemart.llm.sketches import MinHashSketcher, hamming_distances, build_shingle_sets
from casemart.session import create_local_df
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    reference_connected_components,
)


def reference_shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1 if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def make_vectors_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        dict.fromkeys(["node", "space", "unit", "vector"], F.lit("other"))
    )


def reference_vector_clusters(rows, threshold):
    ids, matrix, labels = (np.array(column) for column in zip(*rows))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, degree, roots[i])
        for i, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def make_clustered_pairs(n_pairs, unrelated):
    """Build same-label vectors with cosine 0.931 within pairs and about ``unrelated`` across."""
    rng = np.random.default_rng(5)
    anchors, orthogonal = rng.normal(size=(2, n_pairs, 64))
    anchors[:, 0] = math.sqrt(63 * unrelated / (1 - unrelated))
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    matrix = np.vstack(
        [anchors, 0.931 * anchors + math.sqrt(1 - 0.931**2) * orthogonal]
    )
    return [(i, vector, 0) for i, vector in enumerate(matrix.tolist())]


def test_tiles_compare_each_pair_once_and_skip_core_pairs(spark):
    members_df = spark.range(60).selectExpr(
        "id AS node", "id % 2 AS group", "id < 40 AS core"
    )

    def list_pairs(tile, left, right):
        nodes = tile["node"].to_pylist()
        pairs = {
            tuple(sorted((nodes[a], nodes[b]))) for a in left for b in right if a != b
        }
        return pa.table({"pair": pa.array(pairs, pa.list_(pa.int64()))})

    pairs_df = compare_in_tiles(
        members_df, F.lit(1 / 4), list_pairs, "pair array<long>"
    )
    expected = [
        ([a, b],) for a, b in combinations(range(60), 2) if a % 2 == b % 2 and b >= 40
    ]
    assert_same_rows(pairs_df, expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_pairs_at_threshold_pass_lsh_and_sketch_filters(threshold):
    sketcher = MinHashSketcher.for_threshold(threshold)
    n_shared = round(100 * threshold)
    words = [[f"{pair}x{i}" for i in range(100)] for pair in range(2000)]
    full, subset = (
        sketcher.sample(
            *build_shingle_sets(pa.array(" ".join(w[:size]) for w in words), 1)
        )
        for size in (100, n_shared)
    )
    assert (sketcher.band_keys(full) == sketcher.band_keys(subset)).any(axis=1).all()
    distances = hamming_distances(
        sketcher.odd_sketches(full), sketcher.odd_sketches(subset)
    )
    assert (
        (distances <= sketcher.max_differing_bits) == np.eye(2000)
    ).mean() > 0.99 * (threshold > 0.5)
    assert distances.diagonal().max() <= sketcher.max_differing_bits


@pytest.mark.parametrize("width", [2, 5])
def test_document_groups_match_brute_force(spark, many_partitions, width):
    base = generate_text(1, 200)
    passage = generate_text(2, 80)
    chain = [generate_text(3, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 14 // width))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "TWO words",
        *chain,
        *[base] * 60,
        *(
            replace_random_words(base, seed, 1 + seed % (30 // width))
            for seed in range(150)
        ),
        *(
            f"{passage} {generate_text(seed, 5 + seed % 30)}"
            for seed in range(100, 220)
        ),
        *(generate_text(seed, 30) for seed in range(300, 340)),
    ]
    rows = [(index * 7919 % 1009 - 500, text) for index, text in enumerate(texts)]
    shingle_sets = {i: reference_shingles(text, width) for i, text in rows}
    pairs = combinations((item for item in shingle_sets.items() if item[1]), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 5 * len(a & b) >= 4 * len(a | b)]
    roots = reference_connected_components(shingle_sets, edges)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), shingle_words=width
    ).drop("edition")
    assert_same_rows(
        groups_df, [(i, len(shingle_sets[i]), roots[i]) for i in shingle_sets]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    retained = [(1, text), (4, None), (5, None), (None, text), (None, text)]
    duplicates = [
        (1, text),
        (2, text),
        (3, replace_random_words(text, 1, 1)),
        (4, None),
    ]
    docs = make_documents_df(
        spark,
        [
            *duplicates,
            *retained,
            (6, other_text),
            (6, generate_text(3, 50)),
            (7, other_text),
        ],
    )
    deduped_df = drop_near_duplicates(docs).cache()
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.filter("NOT doc_id <=> 6").select("doc_id", "text"), retained
    )
    assert deduped_df.filter("doc_id = 6").count() == 1
    deduped_df.unpersist()


def test_vector_groups_larger_than_window_match_brute_force(spark):
    rng = np.random.default_rng(3)
    random_vectors = rng.normal(size=(1200, 24))
    noisy_copies = random_vectors[:300] + rng.normal(size=(300, 24)) * 0.38
    center = rng.normal(size=24)
    offsets = rng.normal(size=(700, 24))
    dense_cluster = center + offsets * rng.uniform(0, 0.2, (700, 1))
    arc = np.zeros((30, 24))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(30) / 6), np.sin(np.arange(30) / 6)
    matrix = np.vstack(
        [
            random_vectors,
            noisy_copies,
            dense_cluster,
            arc,
            [arc[5]] * 40,
            noisy_copies[:50],
        ]
    )
    ids = rng.permutation(len(matrix)).tolist()
    rows = list(zip(ids, matrix.tolist(), [0] * (len(matrix) - 50) + [1] * 50))
    groups_df = find_near_duplicate_vectors(
        make_vectors_df(spark, rows), 0.93, window=32, label_column="label"
    )
    assert_same_rows(groups_df, reference_vector_clusters(rows, 0.93))


def test_finds_near_duplicates_in_anisotropic_embeddings(spark):
    rows = make_clustered_pairs(600, unrelated=0.88)
    groups_df = find_near_duplicate_vectors(
        make_vectors_df(spark, rows), 0.93, window=8, label_column="label"
    )
    assert_same_rows(groups_df, reference_vector_clusters(rows, 0.93))


def test_additional_passes_shrink_dense_region_spanning_many_blocks(spark, monkeypatch):
    vectors_df = make_vectors_df(spark, make_clustered_pairs(500, unrelated=0.4))
    normalized_df = embedding_dedup._normalize_vectors(
        vectors_df, "vec_id", "embedding", "label"
    )
    monkeypatch.setattr(embedding_dedup, "_CROWD_BLOCK_VECTORS", 8)
    sort_orders_df, _, n_dense = embedding_dedup._plan_sort_orders(
        normalized_df, 0.93, 16, 1e-4, 0
    )
    rows_per_pass = dict(sort_orders_df.groupBy("pass").count().collect())
    assert rows_per_pass == dict.fromkeys(range(len(rows_per_pass)), 1000)
    assert n_dense < 250


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
        *((i, [1.0, 1.0], None) for i in (120, 121)),
        (122, [1.0, 1.0], 2),
        (123, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    matched_rows = [
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1e-300], 1),
        (3, [2.0, 2.1], 1),
    ]
    vectors_df = make_vectors_df(
        spark, [*unmatched_rows, *matched_rows, matched_rows[-1]]
    )
    expected = [
        *((i, 0, i) for i, _, _ in unmatched_rows),
        *((i, 3, 1) for i in (1, 2, 3, 3)),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, 0.93, label_column="label"), expected
    )


def test_empty_tables_have_no_groups(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert find_near_duplicate_vectors(make_vectors_df(spark, []), 0.9).collect() == []


def test_minhash_duplicates_query_matches_sql(spark, corpus_dir):
    result_df = queries.minhash_duplicates(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, sql.SHINGLE_COMPONENTS)


def test_embedding_duplicates_query_matches_sql(spark, tmp_path):
    rng = np.random.default_rng(4)
    embeddings = pa.array(
        [*rng.normal(size=(400, 5)).tolist(), None], pa.list_(pa.float32())
    )
    columns = {
        "vec_id": range(401),
        "embedding": embeddings,
        "label": np.arange(401) % 3,
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    result_df = queries.embedding_duplicates(spark, tmp_path)
    assert_matches_sql(result_df, tmp_path, sql.VECTOR_COMPONENTS)
