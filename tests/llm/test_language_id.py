"""Language identification tests. All pages, hosts and sentences are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casemart.llm import queries
from casemart.llm.frames import read_corpus_table
from casemart.llm.language_id import (
    UNDETERMINED,
    extract_document_evidence,
    fit_text_model,
    identify_languages,
    filter_by_language,
    extract_page_evidence,
)
from casemart.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows

# Two symmetric synthetic languages with one shared word, which is equally likely under both.
GERMAN = "abc abd abe"
FRENCH = "xyz xyw xyv"
EITHER = "mmm"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"{GERMAN} {EITHER} " * 50, "de"), (f"{FRENCH} {EITHER} " * 50, "FR-ca")]
    return fit_text_model(
        create_local_df(spark, [*rows, ("qqq", None)], "text string, lang string")
    )


def collect_language_predictions(spark, model, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    evidence = extract_page_evidence(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )
    return sorted(identify_languages(evidence, model).collect())


def test_each_evidence_type_resolves_ambiguous_text(spark, model):
    ambiguous_pages = {
        ("https://plain.test/", EITHER): None,
        ("https://a.test/", f"<html class=x LANG='fr-CA'>{EITHER}"): "fr",
        (None, f'<meta http-equiv="Content-Language" content="de">{EITHER}'): "de",
        ("https://user@example.fr:8080/de", EITHER): "fr",
        ("http://de.mixed.test/page", EITHER): "de",
        ("http://FR.mixed.test/page", EITHER): "fr",
        ("http://new.french.test/page", EITHER): "fr",
    }
    hosts = {
        "de.mixed": GERMAN,
        "fr.mixed": FRENCH,
        "old.french": FRENCH,
        "german": GERMAN,
    }
    host_pages = [(f"http://{host}.test/", text) for host, text in hosts.items()] * 30
    predictions = collect_language_predictions(
        spark, model, [*ambiguous_pages, *host_pages]
    )[: len(ambiguous_pages)]
    assert [row.language if row.accepted else None for row in predictions] == list(
        ambiguous_pages.values()
    )


def test_unambiguous_text_outweighs_other_evidence(spark, model):
    hidden_markup = (
        f"<script>{FRENCH * 9}</script><!-- {FRENCH * 9} --><p title='{FRENCH * 9}'>"
    )
    page = (
        "https://example.fr/",
        f"<html lang=fr>{hidden_markup}{GERMAN} {GERMAN}</p>",
    )
    prediction = collect_language_predictions(
        spark, model, [page, *[(page[0], f"<html lang=fr>{FRENCH}")] * 50]
    )[0]
    assert (prediction.language, prediction.accepted) == ("de", True)


def test_texts_without_letters_or_in_unknown_scripts_are_rejected(spark, model):
    texts = [
        None,
        "",
        "<p></p>",
        "12 34 !!!",
        "Это совсем другой язык, и его никто не учил.",
    ]
    predictions = collect_language_predictions(
        spark, model, [("https://example.de/", text) for text in texts]
    )
    assert {(row.language, row.accepted) for row in predictions} == {
        (UNDETERMINED, False)
    }


def test_filtering_keeps_identified_rows_unchanged(spark, model):
    german_rows = [
        (3, GERMAN),
        (None, GERMAN),
        (50, GERMAN),
        (50, GERMAN),
        (51, GERMAN * 20_000),
    ]
    docs = make_documents_df(
        spark, [*make_edge_case_rows(), *german_rows, (52, FRENCH)]
    )
    filtered_df = filter_by_language(
        docs, model, ["de"], declared_column=None, host_column="host"
    )
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), german_rows)


def test_model_fit_without_labels_rejects_all_documents(spark):
    null_columns = dict.fromkeys(["lang", "source"], F.lit(None))
    for rows in ([], make_edge_case_rows()):
        docs = make_documents_df(spark, rows).withColumns(null_columns)
        assert filter_by_language(docs, fit_text_model(docs)).collect() == []


def test_text_only_held_out_accuracy(spark, stored_dir):
    docs = read_corpus_table(spark, stored_dir, "documents")
    held_out_df = docs.filter("doc_id % 2 = 1")
    evidence = extract_document_evidence(
        held_out_df, declared_column=None, host_column=None
    )
    predictions_df = identify_languages(
        evidence, fit_text_model(docs.filter("doc_id % 2 = 0"))
    )
    is_correct = (F.col("language") == F.col("lang")) & F.col("accepted")
    assert (
        predictions_df.join(held_out_df, "doc_id")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.98
    )


def test_languages_query_classifies_every_document_and_page(
    spark, corpus_dir, corpus_texts
):
    predictions = queries.languages(spark, corpus_dir).collect()
    pages = (
        read_corpus_table(spark, corpus_dir, "pages")
        .select(F.lit(None), "page_id")
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in predictions], [*((i, None) for i in corpus_texts), *pages]
    )
    assert sum(row.accepted for row in predictions) > 0.99 * len(predictions)
