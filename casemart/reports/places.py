"""Entity resolution and spatial clustering of the locations in raw reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.values import is_finite
from casemart.operators.components import build_star_edges, label_components
from casemart.operators.proximity import find_linked_cells, assign_grid_cells
from casemart.session import materialize

LOCATION_KEY = "combined_key"


def has_valid_coordinates() -> Column:
    """Check that coordinates are in range and not (0, 0), the source placeholder for unknown."""
    lat, lon = F.col("lat"), F.col("long_")
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def resolve_location_identities(reports: DataFrame) -> DataFrame:
    """Group location keys into connected components by shared FIPS codes or coordinates."""
    # Adding zero normalizes -0.0 to 0.0 so they count as the same coordinate.
    position = F.struct(*((F.col(name) + 0).alias(name) for name in ("lat", "long_")))
    locations = materialize(
        reports.filter(F.col(LOCATION_KEY).isNotNull())
        .select(
            LOCATION_KEY,
            "fips",
            F.when(has_valid_coordinates(), position).alias("position"),
        )
        .distinct()
    )
    fips_edges, position_edges = (
        build_star_edges(
            locations.filter(F.col(match_key).isNotNull()), match_key, LOCATION_KEY
        )
        for match_key in ("fips", "position")
    )
    nodes = (
        locations.select(LOCATION_KEY)
        .distinct()
        .withColumn("node", F.col(LOCATION_KEY))
    )
    return label_components(
        nodes, fips_edges.union(position_edges), LOCATION_KEY, prefix="group"
    )


def find_outbreak_areas(
    reports: DataFrame, min_rate: float = 5000.0, distance_km: float = 50.0
) -> DataFrame:
    """Cluster high-incidence locations by transitively linking those within ``distance_km``."""
    rate = F.col("incident_rate")
    hotspots = reports.filter(
        F.col(LOCATION_KEY).isNotNull()
        & (rate >= min_rate)
        & is_finite("incident_rate")
        & has_valid_coordinates()
    )
    gridded_points = materialize(
        assign_grid_cells(
            hotspots.select(LOCATION_KEY, "lat", "long_"), "lat", "long_", distance_km
        )
    )
    location_cells = gridded_points.select(LOCATION_KEY, "cell").distinct()
    edges = find_linked_cells(gridded_points).union(
        build_star_edges(location_cells, LOCATION_KEY, "cell")
    )
    nodes = location_cells.groupBy(LOCATION_KEY).agg(F.min("cell").alias("node"))
    return label_components(nodes, edges, LOCATION_KEY, prefix="cluster")
