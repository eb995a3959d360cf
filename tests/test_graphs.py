"""Test connected components, proximity and nearest neighbours against brute-force results."""

from collections import Counter

import numpy as np
import pytest

from casemart.operators import neighbours
from casemart.operators.components import connected_components
from casemart.operators.neighbours import nearest_neighbours
from casemart.operators.proximity import (
    EARTH_RADIUS_KM,
    find_linked_cells,
    assign_grid_cells,
)
from casemart.session import create_local_df


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1500)]
    edges = [*chain_edges, *star_edges, (2000, 2001), (2001, 2000), (3000, 3000)]
    nodes_by_component = {}
    for node, component in connected_components(
        create_local_df(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(301)), list(range(1000, 1500)), [2000, 2001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


@pytest.mark.parametrize("direct_limit", [4096, 4])
def test_linked_cells_match_brute_force_radius_search(spark, direct_limit):
    rng = np.random.default_rng(5)
    clusters = [rng.normal((10, lon), 0.03, (150, 2)) for lon in (20.0, 20.58, 21.25)]
    antimeridian_points = rng.uniform((-1, 179), (1, 181), (120, 2))
    polar_points = rng.uniform((89, -180), (90, 180), (80, 2))
    points = np.concatenate([*clusters, antimeridian_points, polar_points, clusters[0]])
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    gridded_df = assign_grid_cells(
        create_local_df(spark, points.tolist(), "lat double, lon double"),
        "lat",
        "lon",
        50,
    )
    cells = [tuple(row.cell) for row in gridded_df.collect()]

    lat, lon = np.radians(points).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    within_radius = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine)) <= 50
    assert all(cells[i] != cells[j] for i, j in np.argwhere(~within_radius))
    expected = {
        frozenset((cells[i], cells[j]))
        for i, j in np.argwhere(within_radius)
        if cells[i] != cells[j]
    }
    actual = {
        frozenset(map(tuple, row))
        for row in find_linked_cells(gridded_df, direct_limit).collect()
    }
    assert actual == expected


@pytest.mark.parametrize(("size", "leaf_size"), [(1, 8), (4, 1024), (30, 4), (900, 40)])
def test_nearest_neighbours_are_exact_with_duplicate_points(spark, size, leaf_size):
    points = np.random.default_rng(size).normal(size=(size, 4)).cumsum(axis=1)
    points[: size // 3] = points[0]
    rows = [(str(index), point) for index, point in enumerate(points.tolist())]
    points_df = create_local_df(spark, rows, "id string, point array<double>")
    actual = nearest_neighbours(points_df, "id", "point", 4, 5, leaf_size).collect()

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert (
        len(actual)
        == len({(row.id, row.peer_key) for row in actual})
        == size * min(5, size - 1)
    )
    for key, rank, peer_key, distance in actual:
        assert key != peer_key
        assert distance == pytest.approx(distances[int(key), int(peer_key)])
        assert distance == pytest.approx(np.sort(distances[int(key)])[rank])


def test_approximate_search_reaches_90_percent_recall_with_few_probes(
    spark, monkeypatch
):
    points = np.random.default_rng(1).normal(size=(4000, 13)).cumsum(axis=1)
    rows = [(str(index), point) for index, point in enumerate(points.tolist())]
    points_df = create_local_df(spark, rows, "id string, point array<double>")
    original_in_shards = neighbours._in_shards
    recorded_probes = []

    def record_probes(probes_df, size):
        recorded_probes.extend(probes_df.select("key", "cell").collect())
        return original_in_shards(probes_df, size)

    monkeypatch.setattr(neighbours, "_in_shards", record_probes)
    actual = nearest_neighbours(
        points_df, "id", "point", 13, 5, leaf_size=20, probes=16
    ).collect()
    assert len({cell for _, cell in recorded_probes}) >= 200
    assert max(Counter(key for key, _ in recorded_probes).values()) <= 16
    kth_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[5] + 1e-9 for point in points
    ]
    assert len(actual) == 20_000
    assert (
        np.mean([row.distance <= kth_distances[int(row.id)] for row in actual]) >= 0.9
    )


def test_nearest_neighbours_are_exact_when_few_leaves_can_be_pruned(spark):
    points = np.random.default_rng(2).uniform(size=(2000, 13))
    rows = [(str(index), point) for index, point in enumerate(points.tolist())]
    points_df = create_local_df(spark, rows, "id string, point array<double>")
    actual = nearest_neighbours(points_df, "id", "point", 13, 5, leaf_size=10).collect()

    rankings = [np.argsort(np.linalg.norm(points - point, axis=1)) for point in points]
    assert len(actual) == len({(row.id, row.peer_rank) for row in actual}) == 10_000
    assert (
        sum(
            int(peer_key) != rankings[int(key)][rank]
            for key, rank, peer_key, _ in actual
        )
        == 0
    )
