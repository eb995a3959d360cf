"""DuckDB SQL equivalents of the column expressions, used by the tests' reference queries."""

from __future__ import annotations

from collections.abc import Iterable

_SPACE = r"[\pZ\t-\r\x{85}]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def title_case(text: str) -> str:
    tokens = f"regexp_extract_all(lower({strip(text)}), '[{_CASED}]+|[^{_CASED}]+')"
    title_cased = (
        f"array_to_string(list_transform({tokens}, lambda w: upper(w[1]) || w[2:]), '')"
    )
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({title_cased}, '') END"


def replace_placeholders(text: str) -> str:
    return f"if({text} IN ('None', 'Unknown', '', ' ', 'N/A', 'null'), 'None', {text})"


def date_key(day: str) -> str:
    return f"CAST(strftime({day}, '%Y%m%d') AS BIGINT)"


def real_date(year: str, month: str, day: str) -> str:
    date_string = f"{year} || '-' || {month} || '-' || {day}"
    return f"CASE WHEN {year} <> '0000' THEN TRY_CAST({date_string} AS DATE) END"


def calendar_columns(day: str, year: str = "year", weekend_from: int = 6) -> str:
    return f"""
    {date_key(day)} AS date_key, {day} AS full_date, isodow({day})::INT AS day_of_week,
    day({day})::INT AS day_of_month, dayname({day}) AS day_name,
    weekofyear({day})::INT AS week_of_year, month({day})::INT AS month,
    monthname({day}) AS month_name, quarter({day})::INT AS quarter, {year}({day})::INT AS year,
    isodow({day}) >= {weekend_from} AS is_weekend"""


def two_places(number: str) -> str:
    """Round a double's shortest decimal representation to two places, with ties away from zero."""
    as_decimal = f"TRY_CAST(({number})::VARCHAR AS DECIMAL(18, 2))"
    return f"CASE WHEN abs({number}) < 1e-4 THEN 0 ELSE coalesce({as_decimal}::DOUBLE, {number}) END"


def sums(columns: Iterable[str]) -> str:
    return ", ".join(f"sum({name})::BIGINT AS {name}" for name in columns)


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)
