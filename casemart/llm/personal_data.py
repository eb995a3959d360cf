"""Detect and mask PII: email and IP addresses, card and phone numbers, even when obfuscated."""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from casemart.functions.values import quoted
from casemart.llm.deobfuscation import OBFUSCATION_HINT, NormalizedText
from casemart.llm.frames import as_id, as_text, limit_arrow_batch_size

_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind is only an optimization: it avoids retrying at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "masked": pa.string()})


class Span(NamedTuple):
    """A PII match in a text. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id``, the ``spans`` from :func:`find_spans` and the ``masked`` text per row.

    Rows are processed independently without a shuffle, so ids may be null or duplicated. A null
    text has no spans and stays null.
    """
    findings = docs.select(
        as_id(id_column).alias("doc_id"),
        F.col(quoted(text_column)).alias("text"),
        _detect_and_mask(docs, text_column).alias("found"),
    )
    return findings.select(
        "doc_id", "found.spans", F.coalesce("found.masked", "text").alias("masked")
    )


def mask_personal_data(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Replace each PII match with a placeholder like ``<EMAIL>``, keeping all rows and columns."""
    masked = _detect_and_mask(docs, text_column)["masked"]
    return docs.withColumn(text_column, F.coalesce(masked, F.col(quoted(text_column))))


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, ordered by kind (email, ip, card, phone), then by position.

    The detectors run on the raw text, and again after normalizing homoglyphs, spelled-out digits
    and obfuscated at signs and dots. Matches in the normalized text are mapped back to source
    offsets and added as ``disguised``, unless a plain span of the same kind already covers them.
    """
    normalized = NormalizedText(text)
    spans = []
    for kind, detect in _DETECTORS.items():
        plain_spans = list(detect(text))
        kind_spans = [Span(kind, *span, False) for span in plain_spans]
        for span in detect(normalized.text) if normalized.text != text else ():
            start, end = normalized.source_span(*span)
            n_preceding = bisect_right(plain_spans, (start, len(text)))
            if not n_preceding or plain_spans[n_preceding - 1][1] < end:
                kind_spans.append(Span(kind, start, end, True))
        spans += sorted(kind_spans)
    return spans


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with its kind's placeholder; overlapping spans merge into the first."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _detect_and_mask(docs: DataFrame, text_column: str) -> Column:
    """Return a struct column of PII spans and masked text, the latter null if nothing matched."""

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_texts(texts: pa.Array) -> pa.Array:
        findings = [([], None)] * len(texts)
        # The prefilter keeps plain PII too: it always has a digit or at sign, and both are hints.
        has_hint = pc.match_substring_regex(texts, OBFUSCATION_HINT).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_hint):
            text = texts[row].as_py()
            if spans := find_spans(text):
                findings[row] = (spans, mask_spans(text, spans))
        return pa.array(findings, _FINDINGS_TYPE)

    limit_arrow_batch_size(docs.sparkSession)
    return scan_texts(as_text(text_column))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by scanning back from each at sign; a local-part regex takes quadratic time."""
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE_NUMBER.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            yield match.span()


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


_DETECTORS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
KINDS = tuple(_DETECTORS)
