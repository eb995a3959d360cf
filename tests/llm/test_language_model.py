from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from casemart.llm import perplexity, queries
from casemart.llm.frames import map_texts
from casemart.llm.parcels import BucketPackets
from casemart.llm.perplexity import score_documents
from casemart.llm.pitman_yor import SAMPLE_FIELDS, WORD_FIELDS, fit_language_model
from casemart.llm.seating import PitmanYor
from tests.compare import assert_same_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows


def reference_tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def generate_markov_text(seed: int, n_words: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(n_words):
        state = (7 * state + rng.choice((1, 2, 20))) % 60
        words.append(f"w{state}")
    return " ".join(words)


def reference_table_count_posterior(
    prior: PitmanYor, customers: int, probability: float
) -> np.ndarray:
    """Return the exact table-count posterior for one dish in the Chinese restaurant process."""
    weights = np.zeros(customers + 1)
    weights[1], tables = 1, np.arange(customers + 1)
    for n_seated in range(1, customers):
        new_table_weights = np.roll(
            weights * prior.parent_weight(tables) * probability, 1
        )
        weights = weights * prior.own_weight(n_seated, tables) + new_table_weights
        weights /= weights.sum()
    return weights


@pytest.mark.parametrize(
    ("customers", "probability"), [(2, 0.3), (40, 0.2), (3000, 0.3)]
)
def test_gibbs_sampler_converges_to_exact_posterior(customers, probability):
    prior = PitmanYor(0.6, 50.0)
    rng = np.random.default_rng(1)
    tables = np.ones(4000, np.int64)
    for _ in range(12):
        rates = prior.draw_appetite(tables, rng) * probability
        tables = prior.draw_tables(np.full(4000, customers), rates, rng)
    posterior = reference_table_count_posterior(prior, customers, probability)
    values = np.arange(customers + 1)
    mean = posterior @ values
    assert tables.mean() == pytest.approx(mean, rel=0.03)
    assert tables.std() == pytest.approx(
        math.sqrt(posterior @ (values - mean) ** 2), rel=0.1
    )


def test_out_of_range_discount_is_rejected():
    with pytest.raises(ValueError, match="discount"):
        PitmanYor(1.0, 1.0)


def test_corpus_without_repeats_matches_hand_computed_probabilities(spark):
    prior = PitmanYor(0.5, 1.0)
    options = {"contexts": prior, "root": prior, "burn_in": 0, "samples": 1}
    model = fit_language_model(make_documents_df(spark, [(1, "a B")]), **options)
    # The root has three observations, one per table, and four token types including unknown.
    known, unknown = (0.5 + 2.5 / 4) / 4, 2.5 / 4 / 4
    seen_bigram = (0.5 + 1.5 * known) / 2
    unseen_bigram = 1.5 * known / 2
    assert seen_bigram + 2 * unseen_bigram + 1.5 * unknown / 2 == 1
    scored_df = score_documents(
        make_documents_df(spark, [(1, "A b"), (2, None), (3, "z b")]), model
    )
    probabilities = {
        1: seen_bigram**3,
        2: unseen_bigram,
        3: 1.5 * unknown / 2 * known * seen_bigram,
    }
    expected = [
        (i, math.log10(probability)) for i, probability in probabilities.items()
    ]
    assert_same_rows(scored_df.select("doc_id", "score"), expected)


@pytest.fixture(scope="module")
def chain_model(spark):
    """Fit with small buckets and few broadcast words; one bigram is a third of the corpus."""
    rows = [
        (i, generate_markov_text(i, 60) + " la" * 30 * (i % 7 > 0)) for i in range(200)
    ]
    return fit_language_model(
        make_documents_df(spark, rows),
        burn_in=1,
        samples=2,
        frequent_words=20,
        bucket_tokens=400,
    )


def test_held_out_score_exceeds_unigram_and_shuffled_baselines(spark, chain_model):
    text = generate_markov_text(1000, 3000)
    shuffled_text = " ".join(random.Random(1).sample(text.split(), 3000))
    docs = make_documents_df(spark, enumerate([text, shuffled_text]))
    original, shuffled = sorted(score_documents(docs, chain_model).collect())
    assert original.base_score == shuffled.base_score
    assert 3 < original.perplexity < 3.5 and original.score > original.base_score / 3
    assert shuffled.perplexity > 100


def test_stored_counts_are_consistent_and_probabilities_sum_to_one(chain_model):
    words = BucketPackets(chain_model.words.toArrow()).records("words", 0)
    bigrams = BucketPackets(chain_model.pairs.toArrow())
    singletons = bigrams.records("singles", 2)
    repeated = bigrams.records("repeated", 4)
    samples = words[WORD_FIELDS:].reshape(2, SAMPLE_FIELDS, -1)
    assert (2 <= repeated[3]).all() and (repeated[3] <= 2 * repeated[2]).all()
    assert (samples[0] != samples[1]).any()
    for (customers, tables, _), root in zip(samples, chain_model.roots, strict=True):
        with_unknown = np.append(customers, 0), np.append(tables, 0)
        assert chain_model.franchise.root_probability(
            *with_unknown, root
        ).sum() == pytest.approx(1)
    for word, count, (customers, _, context_tables) in zip(
        *words[:2], samples.sum(axis=0).T
    ):
        for side, tables in enumerate((context_tables, customers)):
            n_singletons = np.sum(singletons[side] == word)
            repeats = repeated[:, repeated[side] == word]
            assert (count, tables) == (
                n_singletons + repeats[2].sum(),
                2 * n_singletons + repeats[3].sum(),
            )


def test_edge_case_rows_are_scored_once_per_id(spark, chain_model):
    token_counts = Counter()
    for doc_id, text in make_edge_case_rows():
        token_counts[doc_id] += len(reference_tokenize(text))
    scored_rows = score_documents(
        make_documents_df(spark, make_edge_case_rows()), chain_model
    ).collect()
    assert_same_rows([row[:2] for row in scored_rows], token_counts.items())
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    assert score_documents(make_documents_df(spark, []), chain_model).collect() == []


def test_scoring_tokenizes_each_text_once(spark, chain_model, monkeypatch):
    n_tokenized = spark.sparkContext.accumulator(0)

    def map_and_count(texts, batch_fn, schema):
        def count_and_apply(batch):
            n_tokenized.add(len(batch))
            return batch_fn(batch)

        return map_texts(texts, count_and_apply, schema)

    monkeypatch.setattr(perplexity, "map_texts", map_and_count)
    docs = make_documents_df(
        spark, [(i, generate_markov_text(i, 40)) for i in range(30)]
    )
    assert len(score_documents(docs, chain_model).collect()) == 30
    assert n_tokenized.value == 30


def test_scores_do_not_depend_on_partitioning(spark):
    docs = make_documents_df(
        spark, [(i, generate_markov_text(i, 40)) for i in range(50)]
    )
    coalesced_scores, repartitioned_scores = (
        sorted(
            score_documents(df, fit_language_model(df, burn_in=0, samples=1)).collect()
        )
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    assert coalesced_scores == repartitioned_scores


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(make_documents_df(spark, []), burn_in=0, samples=1)
    scored_df = score_documents(make_documents_df(spark, [(1, "a b")]), model)
    assert_same_rows(scored_df, [(1, 3, 0, 0.0, 0.0, 1.0)])


def test_language_model_scores_query_matches_reference(spark, corpus_dir, corpus_texts):
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in corpus_texts}
    counts = Counter(
        t
        for i, text in corpus_texts.items()
        if not held_out[i]
        for t in reference_tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in corpus_texts.items():
        frequencies = [counts[token] for token in reference_tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                len(frequencies),
                sum(map(bool, frequencies)),
                total,
                base_score,
            )
        )
    scored_rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in scored_rows], expected)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
