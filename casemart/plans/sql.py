"""DuckDB reference queries that give tests the expected results of the load dry runs."""

from __future__ import annotations

from casemart.functions import sql
from casemart.reports.sql import COUNTRY_TOTALS
from casemart.schemas import COUNTS, FACTS, MEASURES
from casemart.sources.sql import DELIVERY_VALIDATION_CTES

_COUNTS = ", ".join(COUNTS)
_MEASURES = ", ".join(MEASURES)
_DATE_KEY = sql.date_key("ingested_at")

FACT_MEASURES = ", ".join(
    f"{name}::BIGINT AS {name}" if name in COUNTS else name for name in MEASURES
)

IS_COMPLETE = """(
    ingested_at IS NOT NULL AND country_region IS NOT NULL AND confirmed IS NOT NULL
    AND deaths IS NOT NULL AND recovered IS NOT NULL AND active IS NOT NULL
    AND coalesce(NOT isnan(incident_rate) AND NOT isnan(case_fatality_ratio), false))"""

IS_CLEAN = f"({IS_COMPLETE} AND least({_COUNTS}) >= 0 AND incident_rate >= 0)"

IS_TOO_LONG = (
    "(length(country_region) > 200 OR coalesce(length(province_state), 0) > 200)"
)

# CTE ``stored_keys``: the canonical (lowest) region key for each stored country and province.
STORED_KEYS = """
stored_keys AS (
    SELECT country_region AS country, province_state AS province, min(region_key) AS stored_key
    FROM region_dim GROUP BY ALL
)"""

JOIN_STORED_KEYS = """
LEFT JOIN stored_keys
    ON country = country_region AND province IS NOT DISTINCT FROM province_state"""

# CTE ``corrections``: the latest valid staged facts for each region and date.
CORRECTIONS = """
corrections AS (
    SELECT * FROM staged_facts
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(incident_rate) AND NOT isnan(case_fatality_ratio)
        AND region_key IN (SELECT region_key FROM region_dim)
        AND date_key IN (SELECT date_key FROM date_dim)
    QUALIFY staged_at = max(staged_at) OVER (PARTITION BY region_key, date_key)
)"""


def select_cleaned(table: str) -> str:
    """Build a query that cleans the bronze rows in ``table`` into silver rows."""
    return f"""
    SELECT {sql.replace_placeholders(sql.title_case("province_state"))} AS province_state,
        {sql.title_case("country_region")} AS country_region, {_MEASURES}, ingested_at
    FROM {table} WHERE {IS_CLEAN}"""


def select_loadable(table: str) -> str:
    """Build a query for the silver batches in ``table`` that pass gold validation."""
    is_rejected = f"bool_or({IS_TOO_LONG}) OVER (PARTITION BY ingested_at)"
    return f"SELECT * FROM {table} QUALIFY NOT {is_rejected}"


def select_latest_batch(table: str) -> str:
    """Build a query for the latest batch in ``table``."""
    return f"SELECT * FROM {table} WHERE ingested_at = (SELECT max(ingested_at) FROM {table})"


def _select_calendar(table: str) -> str:
    dates = f"SELECT DISTINCT ingested_at FROM {table} WHERE ingested_at IS NOT NULL"
    return f"SELECT {sql.calendar_columns('ingested_at')} FROM ({dates})"


INGESTED_REPORTS = f"WITH {DELIVERY_VALIDATION_CTES} SELECT * FROM ingested"

QUARANTINED_LINES = f"""
WITH {DELIVERY_VALIDATION_CTES}
SELECT line_id, file_name, reason, if(reason = 'bad_value', misfit, NULL) AS bad_column, line_text
FROM judged_lines
WHERE recency = 1 AND batch_date IS NOT NULL AND header_ok AND reason IS NOT NULL
"""

LATEST_BATCH_CLEANED = (
    f"WITH batch AS ({select_latest_batch('bronze_reports')}) {select_cleaned('batch')}"
)

SILVER_AFTER_BACKFILL = f"""
WITH clean AS ({select_cleaned("bronze_reports")})
SELECT * FROM clean
UNION ALL
SELECT * FROM silver_reports WHERE ingested_at NOT IN (SELECT ingested_at FROM clean)
"""

SILVER_AFTER_APPEND = (
    f"SELECT * FROM silver_reports UNION ALL {select_cleaned('bronze_reports')}"
)

REJECTED_REPORTS = f"""
SELECT ingested_at, combined_key, country_region, {_COUNTS},
    if({IS_COMPLETE}, 'negative', 'missing') AS rule,
    CASE WHEN ingested_at IS NULL THEN 'ingested_at'
         WHEN country_region IS NULL THEN 'country_region'
         WHEN confirmed IS NULL THEN 'confirmed' WHEN deaths IS NULL THEN 'deaths'
         WHEN recovered IS NULL THEN 'recovered' WHEN active IS NULL THEN 'active'
         WHEN coalesce(isnan(incident_rate), true) THEN 'incident_rate'
         WHEN coalesce(isnan(case_fatality_ratio), true) THEN 'case_fatality_ratio'
         WHEN deaths < 0 THEN 'deaths' WHEN confirmed < 0 THEN 'confirmed'
         WHEN recovered < 0 THEN 'recovered' WHEN active < 0 THEN 'active'
         ELSE 'incident_rate' END AS failed_column
FROM bronze_reports WHERE NOT {IS_CLEAN}
"""

CLEANING_REPORTS = f"""
SELECT ingested_at AS batch_date, count(*) AS rows_read, count(*) FILTER ({IS_CLEAN}) AS rows_kept,
    rows_read - rows_kept AS rows_removed, if(rows_kept > 0, 'success', 'failed') AS status
FROM bronze_reports WHERE ingested_at IS NOT NULL GROUP BY ingested_at
"""

SILVER_CALENDAR = _select_calendar("silver_reports")

NEW_DATES = f"SELECT * FROM ({SILVER_CALENDAR}) ANTI JOIN date_dim USING (date_key)"

PENDING_DATES = f"""
SELECT * FROM ({_select_calendar("bronze_reports")}) ANTI JOIN date_dim USING (date_key)
"""

ISO_CALENDAR = f"""
SELECT {sql.calendar_columns("ingested_at", year="isoyear", weekend_from=5)}
FROM (SELECT DISTINCT ingested_at FROM bronze_reports WHERE ingested_at IS NOT NULL)
"""

DERIVED_KEY = """sha256(length(country_region) || ':' || country_region || '|'
    || coalesce(length(province_state) || ':' || province_state, '~'))"""

NEW_REGIONS = f"""
WITH {STORED_KEYS}
SELECT DISTINCT {DERIVED_KEY} AS region_key, country_region, province_state
FROM silver_reports {JOIN_STORED_KEYS}
WHERE stored_key IS NULL AND NOT {IS_TOO_LONG}
"""

SILVER_REGIONS = """
SELECT country_region, province_state, min(ingested_at) AS first_seen
FROM silver_reports GROUP BY ALL
"""

UNMATCHED_REGIONS = f"""
WITH {STORED_KEYS}
SELECT seen.* FROM ({SILVER_REGIONS}) seen {JOIN_STORED_KEYS} WHERE stored_key IS NULL
"""

REGIONS_WITH_DERIVED_KEYS = f"SELECT *, {DERIVED_KEY} AS derived_key FROM region_dim"

SILVER_WITH_KEYS = f"""
WITH {STORED_KEYS}
SELECT silver_reports.*, stored_key AS region_key FROM silver_reports {JOIN_STORED_KEYS}
"""

LOADED_FACTS = f"""
WITH {STORED_KEYS},
facts AS (
    SELECT {FACT_MEASURES}, coalesce(stored_key, {DERIVED_KEY}) AS region_key,
        {_DATE_KEY} AS date_key
    FROM ({select_loadable("silver_reports")}) {JOIN_STORED_KEYS}
)
SELECT {", ".join(FACTS.columns)} FROM facts
"""

SILVER_AS_FACTS = f"""
WITH {STORED_KEYS}
SELECT {FACT_MEASURES}, stored_key AS region_key, {_DATE_KEY} AS date_key
FROM silver_reports {JOIN_STORED_KEYS}
"""

LATEST_BATCH_LOADED = f"""
WITH {STORED_KEYS}, batch AS ({select_latest_batch("silver_reports")}), loaded AS ({select_loadable("batch")})
SELECT {_DATE_KEY} AS date_key, country_region, province_state, stored_key, {FACT_MEASURES}
FROM loaded {JOIN_STORED_KEYS}
"""

DATES_AFTER_GOLD_BACKFILL = f"""
WITH {STORED_KEYS},
loaded AS (
    SELECT {_DATE_KEY} AS date_key, coalesce(stored_key, {DERIVED_KEY}) AS region_key, {_COUNTS}
    FROM ({select_loadable("silver_reports")}) {JOIN_STORED_KEYS}
),
facts AS (
    SELECT * FROM loaded
    UNION ALL
    SELECT date_key, region_key, {_COUNTS} FROM case_facts ANTI JOIN loaded USING (date_key)
),
dates AS (
    SELECT date_key,
        CASE WHEN date_key IN (SELECT date_key FROM loaded) THEN 'loaded'
             WHEN date_key IN (SELECT {_DATE_KEY} FROM silver_reports) THEN 'refused'
             ELSE 'untouched' END AS state
    FROM (SELECT date_key FROM date_dim UNION SELECT date_key FROM loaded)
)
SELECT date_key, state, count(confirmed) AS records, count(DISTINCT region_key) AS regions,
    {", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in COUNTS)}
FROM dates LEFT JOIN facts USING (date_key) GROUP BY date_key, state
"""

REBUILT_STAR_TOTALS = f"""
WITH clean AS ({select_cleaned("bronze_reports")})
SELECT ingested_at AS full_date, dayname(ingested_at) AS day_name, country_region, province_state,
    count(*) AS records, {sql.sums(COUNTS)}
FROM ({select_loadable("clean")}) GROUP BY ALL
"""

LATEST_DAY_REPORT = f"""
WITH {DELIVERY_VALIDATION_CTES}, {STORED_KEYS},
batch AS ({select_latest_batch("ingested")}), clean AS ({select_cleaned("batch")}), loaded AS ({select_loadable("clean")})
SELECT strftime(ingested_at, '%m-%d-%Y.csv') AS file_name,
    count(*) AS rows_read,
    (SELECT count(*) FROM clean) AS rows_transformed,
    count(*) - (SELECT count(*) FROM clean) AS rows_removed,
    (SELECT count(DISTINCT ingested_at) FROM loaded
     WHERE {_DATE_KEY} NOT IN (SELECT date_key FROM date_dim)) AS date_dim_records,
    (SELECT count(DISTINCT (country_region, province_state)) FROM loaded {JOIN_STORED_KEYS}
     WHERE stored_key IS NULL) AS region_dim_records,
    (SELECT count(*) FROM loaded) AS fact_records,
    count(*) AS verified_count,
    if(EXISTS (FROM loaded), 'success', 'failed') AS status
FROM batch GROUP BY ingested_at
"""

FACT_TOTALS_AFTER_BACKFILL = f"""
WITH {DELIVERY_VALIDATION_CTES}, clean AS ({select_cleaned("ingested")}),
loaded AS (
    SELECT {_DATE_KEY} AS date_key, country_region, province_state, {_COUNTS}
    FROM ({select_loadable("clean")})
),
facts AS (
    SELECT * FROM loaded
    UNION ALL
    SELECT date_key, country_region, province_state, {_COUNTS}
    FROM case_facts LEFT JOIN region_dim USING (region_key)
    WHERE date_key NOT IN (SELECT date_key FROM loaded)
)
SELECT date_key, country_region, province_state, count(*) AS records, {sql.sums(COUNTS)}
FROM facts GROUP BY ALL
"""

DATE_TOTALS_AFTER_APPEND = f"""
WITH facts AS (
    SELECT date_key, {_COUNTS}, 0 AS appended FROM case_facts
    UNION ALL
    SELECT date_key, {_COUNTS}, 1 FROM staged_facts
    WHERE COLUMNS({list(COUNTS)}) IS NOT NULL
        AND NOT isnan(incident_rate) AND NOT isnan(case_fatality_ratio)
        AND date_key IN (SELECT date_key FROM date_dim)
        AND (region_key IS NULL OR region_key IN (SELECT region_key FROM region_dim))
)
SELECT date_key, count(*) AS records, {sql.sums(("appended", *COUNTS))} FROM facts GROUP BY ALL
"""

FACTS_AFTER_UPSERT = f"""
WITH {CORRECTIONS}
SELECT region_key, date_key, {_MEASURES}, 'kept' AS origin
FROM case_facts ANTI JOIN corrections USING (region_key, date_key)
UNION ALL
SELECT region_key, date_key, {_MEASURES}, 'replaced'
FROM corrections SEMI JOIN case_facts USING (region_key, date_key)
UNION ALL
SELECT region_key, date_key, {_MEASURES}, 'inserted'
FROM corrections ANTI JOIN case_facts USING (region_key, date_key)
"""

MERGED_REGION_KEYS = f"""
WITH {STORED_KEYS},
judged AS (
    SELECT region_key, country_region, province_state, stored_key,
        CASE WHEN region_key IS NULL OR country_region IS NULL OR length(region_key) > 100
                OR {IS_TOO_LONG} THEN 'invalid'
             WHEN stored_key IS NOT NULL THEN 'matched'
             WHEN region_key IN (SELECT region_key FROM region_dim)
                OR count(*) OVER (PARTITION BY region_key) > 1 THEN 'key_clash'
             ELSE 'added' END AS action
    FROM (SELECT DISTINCT * FROM staged_regions) {JOIN_STORED_KEYS}
)
SELECT region_key, country_region, province_state, action,
    CASE action
        WHEN 'matched' THEN stored_key
        WHEN 'added' THEN min(region_key) OVER (PARTITION BY country_region, province_state, action)
    END AS target_key
FROM judged
"""

LATEST_REPORT_PER_DAY = f"""
SELECT ingested_at, combined_key, last_update, {_COUNTS},
    count(*) OVER (PARTITION BY ingested_at, combined_key) AS copies
FROM bronze_reports
WHERE ingested_at IS NOT NULL AND combined_key IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ingested_at, combined_key
    ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ("last_update", *COUNTS))})
"""

LOCATION_VERSIONS = """
WITH known AS (
    SELECT combined_key, ingested_at, last_update, fips,
        if(isnan(lat), NULL, lat) AS lat, if(isnan(long_), NULL, long_) AS long_
    FROM bronze_reports WHERE combined_key IS NOT NULL AND ingested_at IS NOT NULL
),
daily AS (
    SELECT * FROM known
    QUALIFY 1 = row_number() OVER (
        PARTITION BY combined_key, ingested_at
        ORDER BY last_update DESC NULLS LAST, fips DESC NULLS LAST, lat DESC NULLS LAST,
            long_ DESC NULLS LAST)
),
starts AS (
    SELECT * FROM daily
    WINDOW w AS (PARTITION BY combined_key ORDER BY ingested_at)
    QUALIFY row_number() OVER w = 1 OR fips IS DISTINCT FROM lag(fips) OVER w
        OR lat IS DISTINCT FROM lag(lat) OVER w OR long_ IS DISTINCT FROM lag(long_) OVER w
)
SELECT combined_key, (row_number() OVER w)::INT AS version, fips, lat, long_,
    ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY combined_key ORDER BY ingested_at)
"""


def _use_corrected_layers(query: str) -> str:
    """Rewrite a query to read the corrected ``final_*`` CTEs instead of the stored tables."""
    for table in ("bronze_reports", "case_facts", "date_dim", "region_dim"):
        query = query.replace(table, f"final_{table}")
    return query


DERIVED_TABLES_AFTER_CORRECTIONS = f"""
WITH {DELIVERY_VALIDATION_CTES}, {STORED_KEYS},
corrected AS (
    SELECT * FROM ingested
    WHERE ingested_at IN (SELECT ingested_at FROM bronze_reports)
        OR {_DATE_KEY} IN (SELECT date_key FROM case_facts)
),
clean AS ({select_cleaned("corrected")}),
loaded AS (
    SELECT *, {_DATE_KEY} AS date_key, coalesce(stored_key, {DERIVED_KEY}) AS region_key
    FROM ({select_loadable("clean")}) {JOIN_STORED_KEYS}
),
final_bronze_reports AS (
    FROM corrected UNION ALL FROM bronze_reports ANTI JOIN corrected USING (ingested_at)
),
final_case_facts AS (
    SELECT date_key, region_key, {_COUNTS} FROM loaded
    UNION ALL
    SELECT date_key, region_key, {_COUNTS} FROM case_facts ANTI JOIN loaded USING (date_key)
),
final_date_dim AS (
    SELECT date_key, full_date FROM date_dim UNION SELECT date_key, ingested_at FROM loaded
),
final_region_dim AS (
    SELECT region_key, country_region FROM region_dim
    UNION SELECT region_key, country_region FROM loaded
)
SELECT 'country_daily_totals' AS source, * FROM ({_use_corrected_layers(COUNTRY_TOTALS)})
UNION ALL BY NAME
SELECT 'rejected_rows' AS source, * FROM ({_use_corrected_layers(REJECTED_REPORTS)})
UNION ALL BY NAME
SELECT 'location_history' AS source, * FROM ({_use_corrected_layers(LOCATION_VERSIONS)})
"""

PUBLISHED_TOTALS = f"""
WITH regions AS (
    SELECT * FROM region_dim WHERE length(region_key) <= 100 AND NOT {IS_TOO_LONG}
    QUALIFY province_state IS NULL
        OR region_key = min(region_key) OVER (PARTITION BY country_region, province_state)
)
SELECT date_key, region_key, full_date, country_region, province_state,
    count(*) AS records, {sql.sums(COUNTS)}
FROM case_facts JOIN date_dim USING (date_key) LEFT JOIN regions USING (region_key)
WHERE length(day_name) <= 10 AND length(month_name) <= 10
    AND isfinite(incident_rate) AND isfinite(case_fatality_ratio)
    AND (region_key IS NULL OR country_region IS NOT NULL)
GROUP BY ALL
"""
