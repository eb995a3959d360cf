"""DuckDB reference queries used to test the data quality audits and profiles."""

from __future__ import annotations

from casemart.functions import sql
from casemart.functions.csv_fields import NULL_TOKENS
from casemart.plans.sql import IS_CLEAN
from casemart.schemas import BRONZE, MEASURES, REPORT_FIELDS, Field
from casemart.sources.sql import (
    DELIVERY_VALIDATION_CTES,
    FILE_METADATA_CTE,
    has_valid_quoting,
    split_fields,
    try_cast_field,
)

_DATE_KEY = sql.date_key("ingested_at")

DELIVERY_MANIFEST = f"""
WITH {FILE_METADATA_CTE}
SELECT file_id, file_name, shape_ok, batch_date, recency = 1 AS is_current FROM named_files
"""

DELIVERY_VERDICTS = f"""
WITH {DELIVERY_VALIDATION_CTES} SELECT file_id, file_name, data_lines, verdict FROM judged_files
"""

PARSED_FILE_DATES = f"""
WITH stems AS (
    SELECT *, replace(split_part(file_name, '.', 1), '_', '-') AS stem, string_split(stem, '-') AS p
    FROM landing_files
),
readings AS (
    SELECT file_id, file_name, [
        CASE WHEN stem SIMILAR TO '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}'
            THEN {sql.real_date("p[3]", "p[1]", "p[2]")} END,
        CASE WHEN stem SIMILAR TO '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}'
            THEN {sql.real_date("p[3]", "p[2]", "p[1]")} END,
        CASE WHEN stem SIMILAR TO '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'
            THEN {sql.real_date("p[1]", "p[2]", "p[3]")} END,
        CASE WHEN stem SIMILAR TO '[0-9]{{8}}'
            THEN {sql.real_date("stem[1:4]", "stem[5:6]", "stem[7:8]")} END,
        CASE WHEN stem SIMILAR TO '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}'
            THEN {sql.real_date("('20' || p[3])", "p[1]", "p[2]")} END
    ] AS dates
    FROM stems
)
SELECT file_id, file_name,
    list_position(list_transform(dates, lambda d: d IS NOT NULL), true)::INT AS form_number,
    dates[form_number] AS parsed_date, strftime(parsed_date, '%d-%m-%Y') AS normalized
FROM readings
"""

ARRIVAL_CALENDAR = f"""
WITH {FILE_METADATA_CTE},
days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE
        AS report_date
    FROM named_files
),
stored AS (
    SELECT date_key FROM case_facts
    UNION SELECT {_DATE_KEY} FROM bronze_reports UNION SELECT {_DATE_KEY} FROM silver_reports
)
SELECT report_date, strftime(report_date, '%m-%d-%Y.csv') AS expected_name,
    count(file_id) AS deliveries, (min(arrived_at)::DATE - report_date)::INT AS days_late,
    CASE WHEN count(file_id) > 0 THEN 'arrived'
         WHEN {sql.date_key("report_date")} IN (FROM stored) THEN 'stored'
         ELSE 'missing' END AS state
FROM days LEFT JOIN named_files ON batch_date = report_date GROUP BY report_date
"""

CHANGED_LINES = rf"""
WITH {FILE_METADATA_CTE}
SELECT file_name, line_text, count(*) FILTER (recency = 2) AS old_count,
    count(*) FILTER (recency = 1) AS new_count
FROM landing_lines JOIN named_files USING (file_id)
WHERE file_name IN (SELECT file_name FROM named_files WHERE recency = 2)
    AND NOT regexp_full_match(line_text, '[ \t]*')
GROUP BY ALL HAVING old_count <> new_count
"""

_WIDTHS = (
    ("silver_reports", "country_region", 200),
    ("silver_reports", "province_state", 200),
    ("staged_regions", "country_region", 200),
    ("staged_regions", "province_state", 200),
    ("staged_regions", "region_key", 100),
)

_LINE_VIOLATIONS = [
    f"SELECT 'landing_lines' AS source, '{field.name}' AS column_name,"
    f" count({field.name}) AS checked, checked - count({try_cast_field(field)}) AS violations"
    " FROM judged_lines WHERE header_ok AND coalesce(reason, 'bad_value') = 'bad_value'"
    for field in REPORT_FIELDS
]
_WIDTH_VIOLATIONS = [
    f"SELECT '{table}', '{name}', count({name}), count(*) FILTER (length({name}) > {width})"
    f" FROM {table}"
    for table, name, width in _WIDTHS
]
DOMAIN_VIOLATIONS = f"WITH {DELIVERY_VALIDATION_CTES} {sql.union_all(_LINE_VIOLATIONS + _WIDTH_VIOLATIONS)}"

_REQUIRED_COLUMNS = {
    "bronze_reports": ("country_region", *MEASURES, "ingested_at"),
    "staged_regions": ("region_key", "country_region"),
    "staged_facts": (*MEASURES, "date_key"),
}


def nan_to_null(name: str) -> str:
    """Return a SQL expression for a column, replacing NaN with null if its bronze type is double."""
    return (
        f"if(isnan({name}), NULL, {name})"
        if BRONZE.types.get(name) == "double"
        else name
    )


MISSING_VALUES = sql.union_all(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows_checked,"
    f" count(*) - count({nan_to_null(name)}) AS violations FROM {table}"
    for table, names in _REQUIRED_COLUMNS.items()
    for name in names
)

PRIMARY_KEY_VIOLATIONS = f"""
WITH keys(dimension, key_value, is_new) AS (
    SELECT 'region_dim', region_key, false FROM region_dim
    UNION ALL SELECT 'region_dim', region_key, true FROM staged_regions
    UNION ALL SELECT 'date_dim', date_key::VARCHAR, false FROM date_dim
    UNION ALL SELECT DISTINCT 'date_dim', {_DATE_KEY}::VARCHAR, true FROM silver_reports
)
SELECT dimension, key_value, count(*) FILTER (NOT is_new) AS stored_rows,
    count(*) FILTER (is_new) AS new_rows
FROM keys GROUP BY dimension, key_value HAVING count(*) > 1 OR key_value IS NULL
"""

DUPLICATE_REGIONS = """
SELECT country_region, province_state, count(*) FILTER (NOT is_staged) AS stored_rows,
    count(*) FILTER (is_staged) AS staged_rows, count(DISTINCT region_key) AS distinct_keys
FROM (SELECT *, false AS is_staged FROM region_dim UNION ALL SELECT *, true FROM staged_regions)
GROUP BY ALL HAVING count(*) > 1
"""

ORPHANED_FACTS = sql.union_all(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name,
        (SELECT count({key}) FROM {table}) AS rows_checked, count({key}) AS violations,
        count(DISTINCT {key}) AS missing_keys, min({key})::VARCHAR AS first_missing
    FROM {table} ANTI JOIN {dimension} USING ({key})"""
    for table in ("case_facts", "staged_facts")
    for dimension, key in (("region_dim", "region_key"), ("date_dim", "date_key"))
)

ROWS_PER_LAYER = f"""
WITH layers(date_key, layer, is_clean) AS (
    SELECT {_DATE_KEY}, 'bronze', {IS_CLEAN} FROM bronze_reports WHERE ingested_at IS NOT NULL
    UNION ALL SELECT {_DATE_KEY}, 'silver', false FROM silver_reports
    UNION ALL SELECT date_key, 'facts', false FROM case_facts
    UNION ALL SELECT date_key, 'dates', false FROM date_dim
),
counts AS (
    SELECT date_key, count(*) FILTER (layer = 'bronze') AS bronze_rows,
        count(*) FILTER (is_clean) AS clean_rows, count(*) FILTER (layer = 'silver') AS silver_rows,
        count(*) FILTER (layer = 'facts') AS fact_rows, bool_or(layer = 'dates') AS in_date_dim
    FROM layers GROUP BY date_key
)
SELECT *,
    date_key IS NOT DISTINCT FROM (SELECT max(date_key) FROM counts WHERE bronze_rows > 0)
        AS newest_bronze,
    CASE WHEN bronze_rows > 0 AND clean_rows <> silver_rows THEN 'silver_behind'
         WHEN silver_rows > 0 AND silver_rows <> fact_rows THEN 'gold_behind'
         WHEN fact_rows = 0 THEN 'no_facts' ELSE 'ok' END AS state
FROM counts
"""

INCONSISTENT_REPORT_COUNTS = """
SELECT ingested_at, country_region, count(*) AS reports,
    count(*) FILTER (active <> confirmed::BIGINT - deaths - recovered) AS active_mismatch,
    count(*) FILTER (deaths::BIGINT + recovered > confirmed) AS over_resolved,
    count(*) FILTER (confirmed > 0 AND NOT isnan(case_fatality_ratio)
        AND abs(case_fatality_ratio - 100e0 * deaths / nullif(confirmed, 0)) > 1e-4)
        AS ratio_mismatch
FROM bronze_reports GROUP BY ALL
"""

SPELLING_VARIANTS = f"""
WITH names(column_name, raw_value, clean_value) AS (
    SELECT 'country_region', country_region, {sql.title_case("country_region")} FROM bronze_reports
    UNION ALL
    SELECT 'province_state', province_state,
        {sql.replace_placeholders(sql.title_case("province_state"))}
    FROM bronze_reports
)
SELECT column_name, raw_value, clean_value, count(*) AS row_count,
    count(*) OVER (PARTITION BY column_name, clean_value) AS spellings
FROM names WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value, clean_value
"""

REPORTING_GAPS = """
WITH loaded AS (
    SELECT date_key, row_number() OVER (ORDER BY date_key) AS number
    FROM (SELECT DISTINCT date_key FROM case_facts)
),
starts AS (
    SELECT region_key, min(date_key) AS first_key FROM case_facts
    WHERE region_key IS NOT NULL GROUP BY ALL
),
expected AS (SELECT region_key, date_key, number FROM starts JOIN loaded ON date_key > first_key),
missed AS (
    SELECT *, number - row_number() OVER (PARTITION BY region_key ORDER BY number) AS stretch
    FROM expected ANTI JOIN case_facts USING (region_key, date_key)
)
SELECT region_key, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
    count(*) AS missed_days, max(date_key) = (SELECT max(date_key) FROM loaded) AS ongoing
FROM missed GROUP BY region_key, stretch
"""


def unpivot_finite_values(
    table: str, columns: tuple[str, ...], *id_columns: str
) -> str:
    """Return SQL that unpivots ``columns`` to ``name`` and ``value``, nulling non-finite values."""
    unpivoted = sql.union_all(
        f"SELECT {', '.join([*id_columns, repr(name)])} AS name, {name}::DOUBLE AS value FROM {table}"
        for name in columns
    )
    return f"SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM ({unpivoted})"


DRIFT = f"""
WITH stacked AS ({unpivot_finite_values("silver_reports", MEASURES, "ingested_at")}),
steps AS (
    SELECT ingested_at AS later, lag(ingested_at) OVER (ORDER BY ingested_at) AS previous_date
    FROM (SELECT DISTINCT ingested_at FROM silver_reports) QUALIFY previous_date IS NOT NULL
),
sides AS (
    SELECT later, previous_date, name, value, if(ingested_at = later, value, NULL) AS a,
        if(ingested_at = later, NULL, value) AS b
    FROM steps JOIN stacked ON ingested_at BETWEEN previous_date AND later
),
gaps AS (
    SELECT *, count(a) OVER below / nullif(count(a) OVER whole, 0)
        - count(b) OVER below / nullif(count(b) OVER whole, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY later, name), below AS (whole ORDER BY value)
)
SELECT later AS ingested_at, name AS measure, previous_date, count(a) AS value_count,
    max(abs(gap)) AS distance
FROM gaps GROUP BY ALL
"""

COLUMN_PROFILE = sql.union_all(
    f"""
    SELECT '{field.name}' AS column_name, {position} AS column_position,
        '{field.type}' AS data_type,
        count(*) AS row_count, count(*) * 15 AS cell_count, count(v) AS non_null,
        count(DISTINCT v) AS distinct_values,
        count(DISTINCT v) + (count(v) < count(*))::INT AS distinct_with_null
    FROM (SELECT {nan_to_null(field.name)} AS v FROM bronze_reports)"""
    for position, field in enumerate(BRONZE.fields, start=1)
)

COLUMN_TYPES = f"""
SELECT column_name, column_position, data_type, row_count, non_null FROM ({COLUMN_PROFILE})
"""

TABLE_SHAPE = """
SELECT count(*) AS row_count, 15 AS column_count, count(*) * 15 AS cell_count FROM bronze_reports
"""

SUMMARY_STATISTICS = f"""
SELECT name AS column_name, count(value) AS value_count, avg(value) AS mean,
    stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM ({unpivot_finite_values("bronze_reports", ("fips", "lat", "long_", *MEASURES))}) GROUP BY name
"""

COUNTRY_FREQUENCIES = """
SELECT country_region, count(*) AS row_count FROM bronze_reports WHERE country_region IS NOT NULL
GROUP BY ALL ORDER BY row_count DESC, country_region
"""

CLEAN_RATE_RANGES = f"""
SELECT ingested_at, count(*) AS clean_rows,
    min(incident_rate) AS min_incident_rate, max(incident_rate) AS max_incident_rate,
    min(case_fatality_ratio) AS min_case_fatality_ratio,
    max(case_fatality_ratio) AS max_case_fatality_ratio
FROM bronze_reports WHERE {IS_CLEAN} GROUP BY ALL
"""

REPORTS_PREVIEW = f"""
SELECT * FROM bronze_reports
ORDER BY ingested_at NULLS LAST, combined_key NULLS LAST,
    {", ".join(f"{name} NULLS LAST" for name in BRONZE.columns)}
LIMIT 10
"""

SCHEMA_CHANGES = rf"""
WITH {FILE_METADATA_CTE},
used AS (
    SELECT file_id, batch_date, row_number() OVER (ORDER BY batch_date) AS turn,
        list_transform({split_fields("header_line")}, lambda n: lower({sql.strip("n")})) AS names
    FROM named_files
    WHERE recency = 1 AND batch_date IS NOT NULL AND {has_valid_quoting("header_line")}
        AND NOT regexp_full_match(header_line, '[ \t]*')
),
split AS (
    SELECT turn, names, {split_fields("line_text")} AS fields
    FROM landing_lines JOIN used USING (file_id)
    WHERE {has_valid_quoting("line_text")} AND NOT regexp_full_match(line_text, '[ \t]*')
),
cells AS (
    SELECT turn, generate_subscripts(fields, 1) AS position, unnest(fields) AS cell
    FROM split WHERE len(fields) <= len(names)
),
kinds AS (
    SELECT turn, position,
        CASE WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'integer'
             WHEN count({try_cast_field(Field("cell", "double"))}) = count(*) THEN 'number'
             WHEN count({try_cast_field(Field("cell", "timestamp_ntz"))}) = count(*) THEN 'timestamp'
             ELSE 'text' END AS kind
    FROM cells WHERE cell NOT IN {NULL_TOKENS} GROUP BY turn, position
),
listed AS (
    SELECT DISTINCT turn, column_name, list_position(names, column_name) AS position
    FROM (SELECT *, unnest(names) AS column_name FROM used)
),
described AS (
    SELECT turn, column_name, position::INT AS position, coalesce(kind, 'empty') AS kind
    FROM listed LEFT JOIN kinds USING (turn, position)
),
earlier(turn, column_name, previous_position, previous_kind) AS (
    SELECT turn + 1, column_name, position, kind FROM described
)
SELECT batch_date, column_name, position, kind, previous_position, previous_kind,
    CASE WHEN previous_kind IS NULL THEN 'added' WHEN kind IS NULL THEN 'removed'
         WHEN kind <> previous_kind THEN 'retyped' WHEN position <> previous_position THEN 'moved'
         ELSE 'same' END AS change
FROM described FULL JOIN earlier USING (turn, column_name) JOIN used USING (turn)
"""
