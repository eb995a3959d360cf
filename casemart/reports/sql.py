"""DuckDB reference queries used to test the reports."""

from __future__ import annotations

from casemart.functions import sql
from casemart.schemas import COUNTS

# CTE ``days``: totals per region for each date that has facts.
DAILY_REGION_TOTALS = f"""
days AS (
    SELECT region_key, full_date, {sql.sums(COUNTS)}
    FROM case_facts JOIN date_dim USING (date_key)
    WHERE region_key IS NOT NULL GROUP BY ALL
)"""

# CTE ``steps``: day-over-day changes per region, where both calendar days have facts.
_DAILY_CHANGES = f"""
{DAILY_REGION_TOTALS},
steps AS (
    SELECT t.region_key, t.full_date, t.confirmed - y.confirmed AS new_confirmed,
        t.deaths - y.deaths AS new_deaths
    FROM days t JOIN days y ON t.region_key = y.region_key AND t.full_date = y.full_date + 1
)"""

_DAY_WINDOW = "PARTITION BY region_key ORDER BY full_date"

FACTS_WITH_REGIONS = "SELECT * FROM case_facts JOIN region_dim USING (region_key)"

DENORMALIZED_STAR = """
SELECT date_key, * EXCLUDE (date_key)
FROM case_facts JOIN date_dim USING (date_key) JOIN region_dim USING (region_key)
"""

COUNTRY_MONTH_STAR = f"""
{DENORMALIZED_STAR} WHERE year = 2025 AND month = 3 AND country_region = 'Ulvarin Union'
"""

DATE_TOTALS = """
SELECT date_key, count(*) AS records, sum(confirmed)::BIGINT AS total_confirmed,
    sum(deaths)::BIGINT AS total_deaths
FROM case_facts GROUP BY date_key
"""

LATEST_DATE_TOTALS = f"{DATE_TOTALS} ORDER BY date_key DESC LIMIT 10"

LARGEST_FACTS = f"""
SELECT country_region, province_state, confirmed, deaths,
    {sql.two_places("case_fatality_ratio * 100")} AS fatality_pct
FROM case_facts JOIN region_dim USING (region_key)
WHERE date_key = 20250325
ORDER BY confirmed DESC, country_region, province_state NULLS LAST, deaths, case_fatality_ratio
LIMIT 20
"""

COUNTRY_MONTH_FACTS = f"""
SELECT full_date, country_region, confirmed, deaths, recovered, active,
    {sql.two_places("incident_rate")} AS incident_rate
FROM case_facts JOIN date_dim USING (date_key) JOIN region_dim USING (region_key)
WHERE year = 2025 AND month = 3 AND country_region = 'Ulvarin Union'
ORDER BY full_date, province_state NULLS LAST
"""

COUNTRY_TOTALS = f"""
WITH {DAILY_REGION_TOTALS},
totals AS (
    SELECT full_date, country_region, count(*) AS regions, {sql.sums(COUNTS)}
    FROM days JOIN region_dim USING (region_key) GROUP BY ALL
)
SELECT *, 100e0 * deaths / nullif(confirmed, 0) AS fatality_pct,
    confirmed / nullif(sum(confirmed) OVER (PARTITION BY full_date), 0) AS world_share
FROM totals
"""

RELATIVE_INCIDENCE = """
WITH totals AS (
    SELECT date_key, region_key, country_region, sum(confirmed) AS cases,
        sum(confirmed * 1e5 / incident_rate) AS population
    FROM case_facts JOIN region_dim USING (region_key)
    WHERE confirmed > 0 AND incident_rate > 0 AND isfinite(incident_rate) GROUP BY ALL
)
SELECT date_key, region_key, country_region, population, 1e5 * cases / population AS incidence,
    1e5 * sum(cases) OVER w / sum(population) OVER w AS country_incidence,
    incidence / country_incidence AS relative_incidence
FROM totals WINDOW w AS (PARTITION BY date_key, country_region)
"""

NEW_CASES = f"""
WITH {DAILY_REGION_TOTALS},
changes AS (
    SELECT region_key, full_date, confirmed, (full_date - lag(full_date) OVER w)::INT AS days_since,
        confirmed - lag(confirmed) OVER w AS new_confirmed,
        deaths - lag(deaths) OVER w AS new_deaths
    FROM days WINDOW w AS ({_DAY_WINDOW})
)
SELECT *, sum(new_confirmed) OVER ({_DAY_WINDOW} RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_7d
FROM changes
"""

FILLED_SERIES = f"""
WITH {DAILY_REGION_TOTALS},
grid AS (
    SELECT region_key,
        unnest(generate_series(min(full_date), (SELECT max(full_date) FROM days), INTERVAL 1 DAY))
            ::DATE AS full_date
    FROM days GROUP BY region_key
)
SELECT g.region_key, g.full_date, confirmed, deaths, (g.full_date - d.full_date)::INT AS age_days
FROM grid g ASOF JOIN days d ON g.region_key = d.region_key AND g.full_date >= d.full_date
"""

REPAIRED_SERIES = f"""
WITH {DAILY_REGION_TOTALS},
fixed AS (
    SELECT region_key, full_date, confirmed AS reported,
        min(confirmed) OVER ({_DAY_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS repaired
    FROM days
)
SELECT *, repaired - lag(repaired) OVER ({_DAY_WINDOW}) AS new_confirmed FROM fixed
"""

ALERTS = f"""
WITH {_DAILY_CHANGES},
compared AS (
    SELECT region_key, full_date, new_confirmed AS increase,
        if(count(*) OVER w >= 7, median(new_confirmed::DOUBLE) OVER w, NULL) AS baseline
    FROM steps
    WINDOW w AS ({_DAY_WINDOW} RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT region_key, full_date, if(increase < 0, 'drop', 'spike') AS kind, increase, baseline
FROM compared WHERE increase < 0 OR (baseline > 0 AND increase > 4 * baseline)
"""

SMOOTHED_SERIES = f"""
WITH RECURSIVE {DAILY_REGION_TOTALS},
numbered AS MATERIALIZED (SELECT *, row_number() OVER ({_DAY_WINDOW}) AS step FROM days),
smoothed AS (
    SELECT region_key, full_date, step, confirmed, confirmed::DOUBLE AS level, 0e0 AS trend
    FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.region_key, n.full_date, n.step, n.confirmed,
        5e-1 * n.confirmed + 5e-1 * (s.level + (n.full_date - s.full_date) * s.trend) AS new_level,
        3e-1 * (new_level - s.level) / (n.full_date - s.full_date) + 7e-1 * s.trend
    FROM smoothed s JOIN numbered n ON n.region_key = s.region_key AND n.step = s.step + 1
)
SELECT region_key, full_date, confirmed, level, level + 7 * trend AS projected_7d FROM smoothed
"""

MONTHLY_GROWTH = f"""
WITH {DAILY_REGION_TOTALS}
SELECT region_key, date_trunc('month', full_date)::DATE AS month_start, count(*) AS days_used,
    exp(regr_intercept(ln(confirmed), day(full_date) - 1)) AS fitted_start,
    exp(regr_slope(ln(confirmed), day(full_date) - 1)) AS daily_factor
FROM days WHERE confirmed > 0 GROUP BY ALL HAVING count(*) >= 7
"""

WEEKLY_TREND = f"""
WITH {DAILY_REGION_TOTALS},
closing AS (
    SELECT region_key, date_trunc('week', full_date)::DATE AS week_start,
        arg_max(confirmed, full_date) AS confirmed
    FROM days GROUP BY ALL
),
increases AS (
    SELECT *,
        confirmed - lag(confirmed) OVER (PARTITION BY region_key ORDER BY week_start)
            AS new_confirmed
    FROM closing
),
weeks AS (
    SELECT country_region, week_start, count(*) AS regions,
        {sql.sums(("confirmed", "new_confirmed"))}
    FROM increases JOIN region_dim USING (region_key) GROUP BY ALL
)
SELECT w.*, if(p.new_confirmed > 0, w.new_confirmed / p.new_confirmed, NULL) AS growth
FROM weeks w
LEFT JOIN weeks p ON p.country_region = w.country_region AND p.week_start = w.week_start - 7
"""

MONTH_END_ROLLUP = f"""
WITH {DAILY_REGION_TOTALS},
closing AS (
    SELECT *, date_trunc('month', full_date)::DATE AS month_start FROM days
    QUALIFY full_date = max(full_date) OVER (PARTITION BY region_key, month_start)
)
SELECT month_start,
    CASE grouping(country_region, province_state)
        WHEN 0 THEN 'province' WHEN 1 THEN 'country' ELSE 'world' END AS level,
    country_region, province_state, count(*) AS regions, {sql.sums(COUNTS)}
FROM closing JOIN region_dim USING (region_key)
GROUP BY month_start, ROLLUP (country_region, province_state)
"""

LATEST_RANKING = f"""
WITH {DAILY_REGION_TOTALS},
latest AS (
    SELECT region_key, max(full_date) AS last_date, arg_max(confirmed, full_date) AS confirmed,
        arg_max(deaths, full_date) AS deaths, arg_max(days.active, full_date) AS active,
        max(days.active) AS peak_active,
        first(full_date ORDER BY days.active DESC, full_date) AS peak_date
    FROM days GROUP BY region_key
)
SELECT *, rank() OVER (PARTITION BY country_region ORDER BY confirmed DESC) AS country_rank
FROM region_dim JOIN latest USING (region_key)
"""

WEEKDAY_INDEX = f"""
WITH {_DAILY_CHANGES},
totals AS (
    SELECT country_region, day_of_week, count(*) AS observations, {sql.sums(["new_confirmed"])}
    FROM steps JOIN region_dim USING (region_key) JOIN date_dim USING (full_date) GROUP BY ALL
)
SELECT *, new_confirmed / observations
    / nullif(sum(new_confirmed) OVER w / sum(observations) OVER w, 0) AS weekday_index
FROM totals WINDOW w AS (PARTITION BY country_region)
"""

LAGGED_CORRELATIONS = f"""
WITH {_DAILY_CHANGES},
daily AS (
    SELECT country_region, full_date, {sql.sums(("new_confirmed", "new_deaths"))}
    FROM steps JOIN region_dim USING (region_key) GROUP BY ALL
)
SELECT c.country_region, (d.full_date - c.full_date)::INT AS lag_days, count(*) AS pairs,
    CASE WHEN count(DISTINCT c.new_confirmed) > 1 AND count(DISTINCT d.new_deaths) > 1
        THEN corr(c.new_confirmed, d.new_deaths) END AS correlation
FROM daily c
JOIN daily d ON c.country_region = d.country_region AND d.full_date - c.full_date BETWEEN 0 AND 21
GROUP BY 1, 2 HAVING count(*) >= 14
"""

_HAS_VALID_COORDINATES = (
    "lat BETWEEN -90 AND 90 AND long_ BETWEEN -180 AND 180 AND (lat <> 0 OR long_ <> 0)"
)


def _select_components(prefix: str) -> str:
    """Return SQL that finds the connected components of ``labels``, using ``links`` as edges.

    Each location key gets the minimum key and the size of its component.
    """
    return f"""
reached AS (
    SELECT combined_key, combined_key AS other FROM labels
    UNION
    SELECT combined_key, links.b FROM reached JOIN links ON links.a = reached.other
)
SELECT combined_key, min(other) AS {prefix}_label, count(*) AS {prefix}_size
FROM reached GROUP BY combined_key"""


IDENTITY_GROUPS = f"""
WITH RECURSIVE
labels AS MATERIALIZED (
    SELECT DISTINCT combined_key, fips, if({_HAS_VALID_COORDINATES}, lat, NULL) AS north, long_ AS east
    FROM bronze_reports WHERE combined_key IS NOT NULL
),
links AS MATERIALIZED (
    SELECT x.combined_key AS a, y.combined_key AS b FROM labels x JOIN labels y USING (fips)
    UNION
    SELECT x.combined_key, y.combined_key FROM labels x JOIN labels y USING (north, east)
),
{_select_components("group")}
"""

OUTBREAK_AREAS = f"""
WITH RECURSIVE
labels AS MATERIALIZED (
    SELECT DISTINCT combined_key, radians(lat) AS north, radians(long_) AS east
    FROM bronze_reports
    WHERE ingested_at = (SELECT max(ingested_at) FROM bronze_reports) AND combined_key IS NOT NULL
        AND isfinite(incident_rate) AND incident_rate >= 5000 AND {_HAS_VALID_COORDINATES}
),
links AS MATERIALIZED (
    SELECT DISTINCT x.combined_key AS a, y.combined_key AS b
    FROM labels x JOIN labels y ON y.north BETWEEN x.north - 0.01 AND x.north + 0.01
    WHERE 2 * 6371 * asin(least(1, sqrt(sin((x.north - y.north) / 2) ** 2
        + cos(x.north) * cos(y.north) * sin((x.east - y.east) / 2) ** 2))) <= 50
),
{_select_components("cluster")}
"""
