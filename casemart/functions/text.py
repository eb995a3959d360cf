"""Expressions that normalise place names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property; Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that sources use for a missing name, and the sentinel they are normalised to.
PLACEHOLDERS = ("None", "Unknown", "", " ", "N/A", "null")
MISSING_NAME = "None"

_UNCASED = r"([^a-z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"

# Matches text already in title case: ASCII non-letters around words made of a common Latin,
# Greek or Cyrillic capital followed by lowercase letters.
_CAPITAL = r"[\p{Lu}&&[\x{41}-\x{12f}\x{131}-\x{17f}\x{391}-\x{3a9}\x{400}-\x{42f}]]"
_NON_LETTER = r"[ -@\[-`{-~]"
_TITLED = rf"\A{_NON_LETTER}*+(?:{_CAPITAL}\p{{Ll}}*+(?:{_NON_LETTER}++|\z))*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Strip whitespace and capitalise only the letters that don't directly follow a cased letter.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted after each
    uncased character: ``cote d'ivoire`` becomes ``Cote D'Ivoire`` and ``guinea-bissau`` becomes
    ``Guinea-Bissau``. Most names are already in title case and need only one regex match.
    """
    spaced = F.regexp_replace(F.lower(text), _UNCASED, "$1 ")
    title_cased = F.regexp_replace(F.initcap(spaced), f"{_UNCASED} ", "$1")
    return F.when(text.rlike(_TITLED), F.trim(text)).otherwise(strip(title_cased))


def replace_placeholders(
    text: Column, placeholders: Sequence[str] = PLACEHOLDERS, marker: str = MISSING_NAME
) -> Column:
    """Replace values that exactly match a placeholder with ``marker``, preserving nulls."""
    return F.when(text.isin(*placeholders), marker).otherwise(text)
