from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import queries
from casemart.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    min_substring_edit_distance,
)
from casemart.llm.frames import read_corpus_table
from casemart.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev[j] + (text_token != pattern_token),
                    prev[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def find_benchmark_matches(spark, rows, items, **options):
    matches = find_benchmark_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), **options
    )
    return matches.select("doc_id", "item_id", "distance")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 4))
)
@settings(max_examples=500, deadline=None)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("shard_bytes", [200, 10**6])
def test_finds_all_matches_within_max_edit_distance(spark, shard_bytes):
    rng = random.Random(5)
    items = [
        (i, generate_text(i, rng.randrange(4, 16), vocabulary=4)) for i in range(15)
    ]
    rows = [
        (i, generate_text(100 + i, rng.randrange(60), vocabulary=5)) for i in range(80)
    ]
    pairs = [
        (d, i, text.split(), item.split()) for d, text in rows for i, item in items
    ]
    distances = [
        (d, i, reference_edit_distance(item, text), len(item) // 4)
        for d, i, text, item in pairs
    ]
    expected = [
        (d, i, distance)
        for d, i, distance, max_edits in distances
        if distance <= max_edits
    ]
    assert 50 < len(expected) < len(pairs) / 2
    assert_same_rows(
        find_benchmark_matches(spark, rows, items, shard_bytes=shard_bytes), expected
    )


def test_matching_ignores_formatting_and_counts_word_edits(spark):
    item = generate_text(1, 39) + " Straße"
    rows = [
        (
            1,
            f"{generate_text(2, 5000)} “{item.upper().replace(' ', ',  | ')}”!! {generate_text(3, 50)}",
        ),
        (2, replace_random_words(item, 1, 10)),
        (3, replace_random_words(item, 1, 11)),
        (4, " ".join(item.split()[:20])),
        (5, " ".join(item.split()[20:])),
        (6, "他问：天空为什么是蓝色的呢"),
    ]
    items = [(7, item), (7, item), (8, None), (9, "w1"), (None, "天空为什么是蓝色的？")]
    assert_same_rows(
        find_benchmark_matches(spark, rows, items),
        [(1, 7, 0), (2, 7, 10), (6, None, 0)],
    )


def test_only_contaminated_rows_are_dropped(spark):
    item = generate_text(1, 20)
    docs = make_documents_df(
        spark, [*make_edge_case_rows(), (3, item), (None, item), (40, item), (40, item)]
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, item)]))
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), make_edge_case_rows())


def test_empty_inputs_return_no_matches(spark):
    assert find_benchmark_matches(spark, make_edge_case_rows(), []).collect() == []
    assert (
        find_benchmark_matches(spark, [], [(1, generate_text(1, 20))]).collect() == []
    )


def test_benchmark_leaks_query_matches_substring_search(
    spark, corpus_dir, corpus_texts
):
    benchmark_rows = read_corpus_table(spark, corpus_dir, "benchmark").collect()
    items = [row.text.lower() for row in benchmark_rows]
    match_counts = {
        i: sum(item in text.lower() for item in items)
        for i, text in corpus_texts.items()
    }
    assert any(match_counts.values())
    expected = [
        (i, count > 0, count, 0 if count else None) for i, count in match_counts.items()
    ]
    assert_same_rows(queries.benchmark_leaks(spark, corpus_dir), expected)
