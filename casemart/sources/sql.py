"""DuckDB reference SQL for testing the source queries and delivery validation rules."""

from __future__ import annotations

from casemart.functions import sql
from casemart.functions.csv_fields import NULL_TOKENS
from casemart.schemas import LAYERS, REPORT_COLUMNS, REPORT_FIELDS, Field

_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^,"]*)"""
_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def has_valid_quoting(line: str) -> str:
    return f"regexp_full_match({line}, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')"


def split_fields(line: str) -> str:
    unquoted = """if(f[1] = '"', replace(f[2:-2], '""', '"'), f)"""
    quoted = f"regexp_extract_all(',' || {line}, ',({_FIELD_PATTERN})', 1)"
    return f"list_transform({quoted}, lambda f: {unquoted})"


def try_cast_field(field: Field) -> str:
    """Build SQL that casts a raw report column to its declared type, or null if it is invalid."""
    name = field.name
    if field.type == "string":
        return f"CASE WHEN length({name}) <= {field.width} THEN {name} END"
    if field.type == "timestamp_ntz":
        is_timestamp = (
            f"regexp_full_match({name}, '{_TIMESTAMP_PATTERN}') AND {name} >= '0001'"
        )
        return f"CASE WHEN {is_timestamp} THEN TRY_CAST({name} AS TIMESTAMP) END"
    is_number = f"regexp_full_match({name}, '{_NUMBER_PATTERN}') AND isfinite(TRY_CAST({name} AS DOUBLE))"
    number = f"TRY_CAST({name} AS DECIMAL(18, 0))" if field.type == "int" else name
    return f"CASE WHEN {is_number} THEN TRY_CAST({number} AS {field.type}) END"


_RAW_VALUE_EXPRS = ", ".join(
    f"if(fields[list_position(names, '{name}')] IN {NULL_TOKENS}, NULL,"
    f" fields[list_position(names, '{name}')]) AS {name}"
    for name in REPORT_COLUMNS
)
_INVALID_POSITION_EXPRS = ", ".join(
    f"CASE WHEN {field.name} IS NOT NULL AND {try_cast_field(field)} IS NULL"
    f" THEN list_position(names, '{field.name}') END"
    for field in REPORT_FIELDS
)

# CTE ``named_files``: each delivery with the batch date from its name and its arrival rank.
FILE_METADATA_CTE = rf"""
named_files AS (
    SELECT *,
        regexp_full_match(file_name, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}\.csv') AS shape_ok,
        CASE WHEN shape_ok
            THEN {sql.real_date("file_name[7:10]", "file_name[1:2]", "file_name[4:5]")}
        END AS batch_date,
        row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) AS recency
    FROM landing_files
)"""

# CTEs for the validation results (``judged_lines``, ``judged_files``) and the accepted rows
# (``ingested``).
DELIVERY_VALIDATION_CTES = rf"""
{FILE_METADATA_CTE},
headed_files AS (
    SELECT *,
        list_transform({split_fields("header_line")}, lambda n: lower({sql.strip("n")})) AS names,
        {has_valid_quoting("header_line")} AND len(list_distinct(names)) = len(names)
            AND list_has_all({list(REPORT_COLUMNS)}, names) AS header_ok
    FROM named_files
),
split_lines AS MATERIALIZED (
    SELECT *, {split_fields("line_text")} AS fields
    FROM landing_lines JOIN headed_files USING (file_id)
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
),
line_texts AS MATERIALIZED (SELECT *, {_RAW_VALUE_EXPRS} FROM split_lines),
judged_lines AS MATERIALIZED (
    SELECT *,
        names[least({_INVALID_POSITION_EXPRS})] AS misfit,
        CASE WHEN NOT {has_valid_quoting("line_text")} THEN 'broken_quoting'
             WHEN len(fields) > len(names) THEN 'surplus_fields'
             WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason
    FROM line_texts
),
judged_files AS (
    SELECT f.file_id, f.file_name, f.batch_date, f.recency, count(l.line_id) AS data_lines,
        CASE WHEN f.batch_date IS NULL THEN 'bad_name'
             WHEN regexp_full_match(coalesce(f.header_line, ''), '[ \t]*') THEN 'empty'
             WHEN count(l.line_id) = 0 THEN 'no_rows'
             WHEN NOT f.header_ok THEN 'bad_header'
             WHEN bool_or(l.reason <> 'bad_value') THEN 'bad_line'
             WHEN bool_or(l.reason = 'bad_value') THEN 'bad_value'
             ELSE 'ok' END AS verdict
    FROM headed_files f LEFT JOIN judged_lines l USING (file_id)
    GROUP BY f.file_id, f.file_name, f.batch_date, f.recency, f.header_line, f.header_ok
),
accepted_texts AS (
    SELECT {", ".join(REPORT_COLUMNS)}, batch_date AS ingested_at FROM judged_lines
    WHERE file_id IN (SELECT file_id FROM judged_files WHERE verdict = 'ok' AND recency = 1)
),
ingested AS (
    SELECT {", ".join(f"{try_cast_field(field)} AS {field.name}" for field in REPORT_FIELDS)},
        ingested_at
    FROM accepted_texts
)"""

ACCEPTED_FIELDS = f"WITH {DELIVERY_VALIDATION_CTES} SELECT * FROM accepted_texts"

DATED_FILE_AUDIT = f"""
WITH {DELIVERY_VALIDATION_CTES}
SELECT file_name, batch_date, if(header_line IS NULL, 0, data_lines) AS data_lines, verdict
FROM judged_files JOIN landing_files USING (file_id, file_name)
WHERE recency = 1 AND batch_date IS NOT NULL
"""

LATEST_SILVER_WITH_DATE = """
SELECT *, max(ingested_at) OVER () AS max_date FROM silver_reports QUALIFY ingested_at = max_date
"""

NON_NULL_COUNTS_PER_COLUMN = sql.union_all(
    f"SELECT '{layer}' AS layer, '{spec.name}' AS table_name, '{name}' AS column_name,"
    f' count(*) AS row_count, count("{name}") AS non_null FROM {spec.name}'
    for layer, specs in LAYERS.items()
    for spec in specs
    for name in spec.columns
)

ROUND_TRIP_TOTALS = """
SELECT ingested_at, country_region, count(*) AS records,
    count(*) - count(province_state) AS null_provinces,
    sum(confirmed)::BIGINT AS total_confirmed, sum(deaths)::BIGINT AS total_deaths,
    max(incident_rate) AS max_incident_rate
FROM silver_reports
WHERE isfinite(incident_rate) AND isfinite(case_fatality_ratio)
GROUP BY ALL
"""
