"""DuckDB reference queries over the static tables, used to test the streaming jobs' output."""

from __future__ import annotations

from casemart.functions import sql
from casemart.plans.sql import (
    CORRECTIONS,
    IS_CLEAN,
    IS_COMPLETE,
    IS_TOO_LONG,
    JOIN_STORED_KEYS,
    STORED_KEYS,
    select_cleaned,
    select_loadable,
)
from casemart.schemas import COUNTS
from casemart.sources.sql import DELIVERY_VALIDATION_CTES

INGESTED_ROWS_PER_LAYER = f"""
WITH {DELIVERY_VALIDATION_CTES}, clean AS ({select_cleaned("ingested")}),
bronze AS (SELECT ingested_at, count(*) AS n FROM ingested GROUP BY ALL),
silver AS (SELECT ingested_at, count(*) AS n FROM clean GROUP BY ALL),
gold AS (
    SELECT ingested_at, count(*) AS n, count(DISTINCT (country_region, province_state)) AS regions,
        {sql.sums(("confirmed", "deaths"))}
    FROM ({select_loadable("clean")}) GROUP BY ALL
)
SELECT ingested_at, bronze.n AS bronze_rows, coalesce(silver.n, 0) AS silver_rows,
    coalesce(gold.n, 0) AS fact_rows, coalesce(regions, 0) AS regions,
    coalesce(confirmed, 0) AS total_confirmed, coalesce(deaths, 0) AS total_deaths
FROM bronze LEFT JOIN silver USING (ingested_at) LEFT JOIN gold USING (ingested_at)
"""

ALL_BATCHES_CLEANED = select_cleaned("bronze_reports")

LOADED_REGION_TOTALS = f"""
WITH {STORED_KEYS}
SELECT {sql.date_key("ingested_at")} AS date_key, country_region, province_state, stored_key,
    count(*) AS records, {sql.sums(("confirmed", "deaths"))}
FROM silver_reports {JOIN_STORED_KEYS}
WHERE NOT {IS_TOO_LONG} GROUP BY ALL
"""

DISTINCT_REPORTS = "SELECT DISTINCT * FROM bronze_reports"

CORRECTED_TOTALS = f"""
WITH {CORRECTIONS},
previous AS (
    SELECT region_key, date_key, sum(confirmed)::BIGINT AS previous_confirmed
    FROM case_facts GROUP BY ALL
)
SELECT region_key, date_key, staged_at, count(*) AS records, {sql.sums(COUNTS)}, previous_confirmed
FROM corrections LEFT JOIN previous USING (region_key, date_key) GROUP BY ALL
"""

COUNTRY_DATE_TOTALS = """
SELECT date_key, country_region, count(*) AS records, sum(confirmed)::BIGINT AS total_confirmed,
    sum(deaths)::BIGINT AS total_deaths, max(confirmed) AS max_confirmed
FROM case_facts LEFT JOIN region_dim USING (region_key) GROUP BY ALL
"""

DROPPED_ROW_COUNTS = f"""
SELECT ingested_at, count(*) AS rows_read, count(*) FILTER (NOT {IS_COMPLETE}) AS dropped_missing,
    count(*) FILTER ({IS_COMPLETE} AND NOT {IS_CLEAN}) AS dropped_negative,
    count(*) FILTER ({IS_CLEAN}) AS rows_kept, (rows_read - rows_kept) / rows_read AS loss_share,
    max(last_update) AS newest_update
FROM bronze_reports GROUP BY ingested_at
"""

LATEST_REPORTS = """
SELECT combined_key, ingested_at, last_update, confirmed, deaths,
    count(*) OVER (PARTITION BY combined_key) AS reports
FROM bronze_reports
WHERE combined_key IS NOT NULL AND ingested_at IS NOT NULL AND confirmed >= 0 AND deaths >= 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY combined_key
    ORDER BY ingested_at DESC, last_update DESC NULLS LAST, confirmed DESC, deaths DESC)
"""
