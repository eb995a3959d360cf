"""DuckDB reference queries that give the expected results for the operator tests."""

from __future__ import annotations

from casemart.functions import sql
from casemart.plans.sql import IS_COMPLETE, select_latest_batch

CLEAN_CUSTOMERS = f"""
SELECT c_custkey, {sql.title_case("c_name")} AS c_name, c_acctbal,
    {sql.replace_placeholders(sql.title_case("c_mktsegment"))} AS c_mktsegment
FROM customer WHERE c_name IS NOT NULL AND c_acctbal >= 0 AND NOT isnan(c_acctbal)
"""

PROJECTED_REPORTS = """
SELECT * EXCLUDE (fips, admin2, last_update, lat, long_, combined_key) FROM bronze_reports
"""

COMPLETE_REPORTS = f"SELECT * FROM bronze_reports WHERE {IS_COMPLETE}"

NON_NEGATIVE_REPORTS = """
SELECT * FROM bronze_reports
WHERE confirmed >= 0 AND deaths >= 0 AND recovered >= 0 AND active >= 0 AND incident_rate >= 0
    AND NOT isnan(incident_rate)
"""

TITLE_CASED_REPORTS = f"""
SELECT * REPLACE ({sql.title_case("province_state")} AS province_state,
    {sql.title_case("country_region")} AS country_region)
FROM bronze_reports
"""

REPORTS_WITH_STANDARDIZED_NULLS = f"""
SELECT * REPLACE ({sql.replace_placeholders("province_state")} AS province_state)
FROM bronze_reports
"""

CONFORMED_STAGED_FACTS = """
SELECT confirmed, deaths, active, recovered, incident_rate, case_fatality_ratio, region_key,
    date_key
FROM staged_facts
"""

LATEST_BRONZE = select_latest_batch("bronze_reports")

LATEST_SILVER = select_latest_batch("silver_reports")

LATEST_BRONZE_DATE = "SELECT max(ingested_at) AS max_date FROM bronze_reports"

LATEST_BRONZE_ROW_COUNT = f"SELECT count(*) AS row_count FROM ({LATEST_BRONZE})"
