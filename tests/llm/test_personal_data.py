"""PII detection and masking tests. All addresses, numbers and obfuscated forms are synthetic."""

from __future__ import annotations

import re
import time
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import queries
from casemart.llm.deobfuscation import OBFUSCATION_HINT
from casemart.llm.personal_data import (
    KINDS,
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from tests.compare import assert_same_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows

_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_FRAGMENTS = [
    *"@.+- (_)0é１\u200b",
    *[
        "a",
        "b.c",
        "x@y.z",
        "1.2",
        "256",
        "007",
        "4111 1111",
        "1111 1111",
        "+49",
        "5550123",
    ],
    *[" dot ", "[at]", " at ", "com", "one ", "TWO ", "plus ", "а"],
]
_texts = st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join)


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(character) for character in candidate if character.isdigit()]
        luhn = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in _PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@given(_texts)
@settings(max_examples=1500, deadline=None)
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.array([text]), OBFUSCATION_HINT)[0].as_py()
    )


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ada [at] example [dot] org"),
        ("email", "ada(AT)mail.example(.)com"),
        ("email", "ada dot k at example dot co dot uk"),
        ("email", "ada @ example.com"),
        ("email", "аdа＠ехаmрlе．соm"),
        ("email", "a\u200bda@exam\u00adple.com"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "１９２。０。２。１７"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "٤١١١–١١١١–١١١١–١١١١"),
        ("phone", "plus one 555 zero one two, three four five"),
        ("phone", "+49 fünf fünf fünf null eins zwei drei"),
        ("phone", "+33 cinq un deux 555 0123"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguised):
    text = f"ﬁve\u200b naïve (at) ｘ; see {disguised}; two more"
    assert [(s.kind, text[s.start : s.end]) for s in find_spans(text)] == [
        (kind, disguised)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product of one or two vectors at example.com.",
        "Buy 5 @ 3.50 each, plus 2 more; version 1.2.3 came at 300.1.2.3.",
        "Number 4111 1111 1111 1112 fails its check. Привет, как дела?",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text) == []


def test_article_after_number_is_not_parsed_as_digit():
    assert [span.disguised for span in find_spans("+1 (555) 555-0123 un jour")] == [
        False
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "+1", "a@", "a@b.", "one ", " at a", "[ "]
)
def test_long_repetitive_input_takes_linear_time(unit):
    start = time.process_time()
    find_spans(unit * 100_000)
    assert time.process_time() - start < 10


def test_masking_preserves_edge_case_rows_and_replaces_only_pii(spark):
    pii_text = "Mail ada [at] example [dot] org or +1 555 010.0.2.1@example.com from 192.0.2.1."
    docs = make_documents_df(spark, [*make_edge_case_rows(), (30, pii_text)])
    expected = [*make_edge_case_rows(), (30, "Mail <EMAIL> or <PHONE> from <IP>.")]
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert_same_rows(masked_df.select("doc_id", "text"), expected)
    assert_same_rows(find_personal_data(docs).drop("spans"), expected)
    assert find_personal_data(make_documents_df(spark, [])).collect() == []


def test_personal_data_query_matches_reference(spark, corpus_dir, corpus_texts):
    expected = []
    for doc_id, text in corpus_texts.items():
        spans = reference_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized, 0)
        )
    assert any(row[-2] for row in expected)
    assert_same_rows(queries.personal_data(spark, corpus_dir), expected)
