"""Find geographic points within a given distance of each other, without a cross join.

Points are converted to 3D Cartesian coordinates, so the poles and the date line need no special
handling. They are assigned to cubic grid cells so small that all points in a cell are within the
distance, leaving only links between cells to find (as in grid-based DBSCAN; Gan and Tao, 2015).
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.joins import null_safe_join, union_all
from casemart.session import materialize, materialize_and_count

EARTH_RADIUS_KM = 6371.0

# The link radius in cell widths: just above a cell's diagonal, the square root of 3.
_LINK_RADIUS_CELLS = 1.7321
_AXES = ("x", "y", "z")
_ROOT_COLUMNS = ("root_a", "root_b")

# Subdivision factor and depth limit for dense cells. At the maximum depth a cell is a billionth of
# the link radius wide, and any unresolved pairs are compared point by point.
_SPLITS_PER_AXIS = 4
_MAX_DEPTH = 15


def assign_grid_cells(
    df: DataFrame, latitude: str, longitude: str, distance_km: float
) -> DataFrame:
    """Add the coordinates ``x``, ``y`` and ``z``, in cell widths, and their grid ``cell``."""
    if distance_km <= 0:
        raise ValueError("the distance must be positive")
    chord = 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    radius = _LINK_RADIUS_CELLS / chord
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    coordinates = {
        "x": radius * F.cos(lat_rad) * F.cos(lon_rad),
        "y": radius * F.cos(lat_rad) * F.sin(lon_rad),
        "z": radius * F.sin(lat_rad),
    }
    return df.withColumns(coordinates).withColumn("cell", _cell_id(0))


def find_linked_cells(df: DataFrame, max_comparisons: int = 4096) -> DataFrame:
    """Return the cell pairs ``a``, ``b`` that have points within the link radius of each other.

    Most neighbours are resolved by their bounding boxes or one representative point each. The rest
    are compared point by point if that takes at most ``max_comparisons`` comparisons, and are
    otherwise subdivided into child cells that are resolved in the same way. The result is exact.
    """
    points = df.select(*_AXES).distinct()
    links, dense_pairs = [], None
    for depth in range(_MAX_DEPTH + 1):
        cells = materialize(_summarize_cells(points, depth))
        pairs = (
            _find_neighbour_pairs(cells)
            if dense_pairs is None
            else _expand_to_child_pairs(dense_pairs, cells)
        )
        limit = math.inf if depth == _MAX_DEPTH else max_comparisons
        state = F.col("state")
        classified, unresolved_count = materialize_and_count(
            _classify_cell_pairs(pairs, limit), state == "crowded"
        )
        new_links = classified.filter(state == "linked").select(*_ROOT_COLUMNS)
        new_links = new_links.union(
            _compare_points(classified.filter(state == "sparse"), points, depth)
        ).distinct()
        if not unresolved_count:
            links.append(new_links)
            break
        links.append(materialize(new_links))
        dense_pairs = null_safe_join(
            classified.filter(state == "crowded"), links[-1], _ROOT_COLUMNS, "left_anti"
        )
        dense_pairs, unresolved_count = materialize_and_count(
            dense_pairs.select("cell_a", "cell_b")
        )
        if not unresolved_count:
            break
        dense_cells = dense_pairs.select(
            F.explode(F.array("cell_a", "cell_b")).alias("cell")
        ).distinct()
        remaining = null_safe_join(
            points.withColumn("cell", _cell_id(depth)),
            dense_cells,
            ["cell"],
            "left_semi",
        )
        points = materialize(remaining.select(*_AXES))
    return union_all(links).toDF("a", "b")


def _cell_id(depth: int) -> Column:
    return F.struct(
        *(
            F.floor(F.col(axis) * float(_SPLITS_PER_AXIS**depth)).alias(axis)
            for axis in _AXES
        )
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _is_within_radius(deltas: list[Column]) -> Column:
    return sum(delta * delta for delta in deltas) <= _LINK_RADIUS_CELLS**2


def _points_are_linked() -> Column:
    return _is_within_radius(
        [F.col(f"{axis}_a") - F.col(f"{axis}_b") for axis in _AXES]
    )


def _summarize_cells(points: DataFrame, depth: int) -> DataFrame:
    """Return each cell's parent, root, point count, bounding box and a representative point."""
    keys = {
        "cell": _cell_id(depth),
        "parent": _cell_id(max(depth - 1, 0)),
        "root": _cell_id(0),
    }
    return points.groupBy(*(cell.alias(name) for name, cell in keys.items())).agg(
        F.count("*").cast("double").alias("size"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        *(F.min_by(axis, F.xxhash64(*_AXES)).alias(axis) for axis in _AXES),
    )


def _find_neighbour_pairs(cells: DataFrame) -> DataFrame:
    """Return each unordered pair of cells at most two grid steps apart along every axis."""
    offsets = [
        step for step in itertools.product(range(-2, 3), repeat=3) if step > (0, 0, 0)
    ]
    offset_array = F.expr(f"array({', '.join(f'array{step}' for step in offsets)})")
    neighbour_coords = [
        (F.col("cell_a")[axis] + F.col("step")[i]).alias(axis)
        for i, axis in enumerate(_AXES)
    ]
    candidates = _suffix_columns(cells, "a").withColumn("step", F.explode(offset_array))
    candidates = candidates.withColumn("cell_b", F.struct(*neighbour_coords))
    return candidates.join(_suffix_columns(cells, "b"), "cell_b")


def _expand_to_child_pairs(dense_pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand each dense cell pair into all pairs of its two cells' children."""
    pairs = dense_pairs.toDF("parent_a", "parent_b")
    for side in "ab":
        pairs = null_safe_join(pairs, _suffix_columns(cells, side), [f"parent_{side}"])
    return pairs


def _classify_cell_pairs(pairs: DataFrame, max_comparisons: float) -> DataFrame:
    bbox_gaps = [
        F.greatest(
            F.col(f"low_{axis}_a") - F.col(f"high_{axis}_b"),
            F.col(f"low_{axis}_b") - F.col(f"high_{axis}_a"),
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    state = (
        F.when(_points_are_linked(), "linked")
        .when(F.col("size_a") * F.col("size_b") <= max_comparisons, "sparse")
        .otherwise("crowded")
    )
    candidates = pairs.filter(_is_within_radius(bbox_gaps))
    return candidates.select(*_ROOT_COLUMNS, "cell_a", "cell_b", state.alias("state"))


def _compare_points(pairs: DataFrame, points: DataFrame, depth: int) -> DataFrame:
    cell_points = points.withColumn("cell", _cell_id(depth))
    for side in "ab":
        pairs = null_safe_join(
            pairs, _suffix_columns(cell_points, side), [f"cell_{side}"]
        )
    return pairs.filter(_points_are_linked()).select(*_ROOT_COLUMNS)
