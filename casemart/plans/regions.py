"""Merge regions from other environments into the region dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.constraints import has_null, is_too_long
from casemart.operators.joins import flag_matches, null_safe_join, with_group_aggregates
from casemart.plans.dimensions import build_region_key_lookup
from casemart.schemas import (
    REGION_DIM,
    REGION_NAME_COLUMNS,
    STAGED_REGIONS,
    TableSpec,
    make_fields,
)
from casemart.session import materialize, materialize_and_count
from casemart.sources.warehouse import Warehouse

REGION_KEY_MAP = TableSpec(
    "region_key_map",
    (*STAGED_REGIONS.fields, *make_fields("string", "action", "target_key")),
)


def classify_staged_regions(
    staged_df: DataFrame, region_dim_df: DataFrame
) -> DataFrame:
    """Return each distinct staged row with its merge ``action`` and any matching ``stored_key``.

    A row is ``invalid`` if it violates the dimension's constraints, ``matched`` if its natural key
    (the region name columns) already exists, a ``key_clash`` if another existing or staged region
    uses its surrogate key, and ``added`` otherwise.
    """
    candidates_df = with_group_aggregates(
        staged_df.distinct(), ["region_key"], F.count("*").alias("pairs")
    )
    candidates_df = flag_matches(
        candidates_df, region_dim_df, ["region_key"], "key_taken"
    )
    key_lookup_df = build_region_key_lookup(region_dim_df).withColumnRenamed(
        "region_key", "stored_key"
    )
    action = (
        F.when(
            has_null(REGION_DIM.required) | is_too_long(REGION_DIM.widths), "invalid"
        )
        .when(F.col("stored_key").isNotNull(), "matched")
        .when(F.col("key_taken") | (F.col("pairs") > 1), "key_clash")
        .otherwise("added")
    )
    joined_df = null_safe_join(
        candidates_df, key_lookup_df, REGION_NAME_COLUMNS, "left"
    )
    return joined_df.select(
        *STAGED_REGIONS.columns, action.alias("action"), "stored_key"
    )


def merge_regions(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Insert the new staged regions and record the target key for each staged row.

    Each new natural key is inserted once, with its smallest surrogate key. Returns the key map
    rows produced by this merge.
    """
    dimension_table = warehouse.target(REGION_DIM)
    is_added = F.col("action") == "added"
    classified_df, added_count = materialize_and_count(
        classify_staged_regions(staged_df, dimension_table.read()), is_added
    )
    added_df = build_region_key_lookup(classified_df.filter(is_added))
    new_keys_df = added_df.withColumnRenamed("region_key", "new_key")
    target_key = F.expr(
        "CASE action WHEN 'matched' THEN stored_key WHEN 'added' THEN new_key END"
    )
    resolved_df = null_safe_join(
        classified_df, new_keys_df, REGION_NAME_COLUMNS, "left"
    ).withColumn("target_key", target_key)
    key_map_df = materialize(resolved_df.select(REGION_KEY_MAP.columns))
    if added_count:
        dimension_table.append(added_df)

    def upsert_key_map(existing_df: DataFrame) -> DataFrame:
        incoming_keys_df = key_map_df.select(STAGED_REGIONS.columns)
        return null_safe_join(
            existing_df, incoming_keys_df, STAGED_REGIONS.columns, "left_anti"
        ).unionByName(key_map_df)

    warehouse.table(REGION_KEY_MAP).merge(upsert_key_map)
    return key_map_df
