"""Expressions that validate and cast the CSV fields of a report file.

Spark's CSV reader tolerates malformed quoting and its casts accept values that reports don't allow,
so line validation rules are defined explicitly here. Value-level rules apply to every column of a
report, so they are SQL strings, which are much faster to build than Column objects.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.schemas import Field

# Field values treated as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Fast-path values: numbers with too few integer digits to overflow, and non-leap-day timestamps.
_SAFE_DIGITS = {"int": 9, "decimal(10,2)": 7, "double": 300}
_SAFE_TIME = (
    "[1-9][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31)[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and dropping characters outside any field."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def has_broken_quoting(line: Column, fields: Column) -> Column:
    """Check whether :func:`split_fields` dropped characters because of malformed quoting."""
    return F.array_join(fields, ",") != line


def matches_fast_path(line: Column, schema: Sequence[Field]) -> Column:
    """Check whether a single regex match proves a line valid for the given header columns.

    This covers nearly all lines. A line that doesn't match may still pass full validation.
    """
    *leading, last = map(_fast_path_pattern, schema)
    return line.rlike(
        r"\A" + "".join(rf"(?>{pattern}(?:,|\z))" for pattern in leading) + rf"{last}\z"
    )


def unquote(field: str) -> str:
    """Return SQL that strips a field's enclosing quotes and unescapes doubled quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def nullify_null_tokens(expr: str) -> str:
    """Return SQL that replaces null tokens with null."""
    return f"if({expr} IN {NULL_TOKENS}, NULL, {expr})"


def convert(field: Field) -> str:
    """Return SQL to cast a string that :func:`fits`: ``17.0`` and ``1.7e1`` become the int 17."""
    as_double = f"try_cast({field.name} AS double)"
    if field.type in ("string", "double", "timestamp_ntz"):
        return f"try_cast({field.name} AS {field.type})"
    # Check the magnitude first so the decimal cast never sees extreme exponents like 1e-999999.
    bounded = f"if(abs({as_double}) < 1e-18, '0', if(abs({as_double}) < 1e18, {field.name}, NULL))"
    cast_input = (
        f"try_cast({bounded} AS decimal(18,0))" if field.type == "int" else bounded
    )
    return f"try_cast({cast_input} AS {field.type})"


def fits(field: Field) -> str:
    """Return SQL that validates a string against the field's type and maximum length.

    Null input is always valid and evaluates to null.
    """
    if field.type == "string":
        return f"length({field.name}) <= {field.width}"
    pattern = _TIME if field.type == "timestamp_ntz" else _NUMBER
    value = convert(field)
    in_range = (
        f"abs({value}) < double('inf')"
        if field.type == "double"
        else f"{value} IS NOT NULL"
    )
    return f"if({field.name} IS NULL, NULL, {field.name} RLIKE r'{pattern}' AND {in_range})"


def _fast_path_pattern(field: Field) -> str:
    if field.type == "string":
        quantifier = f"{{0,{field.width}}}+"
        return f'(?:[^,"]{quantifier}|"[^"]{quantifier}"|"(?:[^"]|""){quantifier}")'
    if field.type == "timestamp_ntz":
        value_pattern = _SAFE_TIME
    else:
        value_pattern = rf"-?[0-9]{{1,{_SAFE_DIGITS[field.type]}}}+(?:\.[0-9]++)?+"
    alternatives = "|".join([value_pattern, *map(re.escape, NULL_TOKENS)])
    return f'(?:"(?:{alternatives})"|{alternatives})'
