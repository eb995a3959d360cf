"""Language identification that combines text, declared language and host-based priors."""

from __future__ import annotations

import string
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import (
    matrix_to_list_array,
    slice_batch,
    translate_bytes,
    to_utf8_buffer,
)
from casemart.llm.frames import (
    ROW_KEY,
    Batches,
    map_arrow_batches,
    map_texts,
    select_texts,
    checkpoint_frame,
    as_text,
    anti_join_rows,
)
from casemart.operators.joins import null_safe_join

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs by majority language. Priors for other suffixes are learned from the data.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
# Each letter appears in three trigrams, so raw log-likelihoods count it three times.
_OVERLAP = 3
_MIN_SMOOTHING = 0.01
_MAX_RELIABILITY = 0.99
_LEVELS = ("suffix", "domain", "host")
_LETTERS = bytes(
    b if b >= 0x80 or chr(b) in string.ascii_letters else 0 for b in range(256)
)

_MARKUP = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed byte trigrams, with one row of ``weights`` per language.

    The last language is ``UNDETERMINED``. Its trigram distribution is uniform, so it scores
    highest on trigrams that were not seen in training.
    """

    languages: tuple[str, ...]
    weights: Broadcast


def fit_text_model(
    labelled_df: DataFrame, *, text_column: str = "text", label_column: str = "lang"
) -> TextModel:
    """Fit a fixed-size trigram model on all rows that have a language tag."""
    tag = _primary_language_subtag(as_text(label_column)).alias("language")
    texts = labelled_df.select(tag, as_text(text_column).alias("text")).dropna(
        subset="language"
    )
    language_rows = (
        texts.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} names more than {MAX_LANGUAGES} languages")
    languages = sorted(row.language for row in language_rows)

    def count_trigrams(batches: Batches) -> Batches:
        counts = np.zeros((len(languages), _FEATURES), np.int64)
        for rows in (rows for batch in batches for rows in slice_batch(batch)):
            for language in rows["language"].unique():
                _, features = _hash_trigrams(
                    rows["text"].filter(pc.equal(rows["language"], language))
                )
                counts[languages.index(language.as_py())] += np.bincount(
                    features, None, _FEATURES
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    cell_counts = (
        map_arrow_batches(texts, count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages) + 1, _FEATURES))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    totals = counts.sum(1, keepdims=True)
    n_distinct = np.count_nonzero(counts, 1, keepdims=True)
    smoothing = np.maximum((n_distinct + 1) / (n_distinct + 1 + totals), _MIN_SMOOTHING)
    weights = np.log(
        (1 - smoothing) * counts / np.maximum(totals, 1) + smoothing / _FEATURES
    )
    sc = labelled_df.sparkSession.sparkContext
    return TextModel(
        (*languages, UNDETERMINED), sc.broadcast(weights.astype(np.float32))
    )


def extract_page_evidence(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract the visible text, declared language and host from each web page."""
    html = as_text(html_column)
    tags = (
        _primary_language_subtag(F.regexp_extract(html, pattern, 1))
        for pattern in _DECLARATIONS
    )
    host = F.regexp_extract(
        as_text(url_column), r"^(?:[\w+.-]+://)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    evidence = select_texts(
        pages, id_column, html_column, declared=F.coalesce(*tags), host=host
    )
    return evidence.withColumn("text", F.regexp_replace("text", _MARKUP, " "))


def extract_document_evidence(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    declared_column: str | None = "lang",
    host_column: str | None = "source",
) -> DataFrame:
    """Extract the text, declared language (tag) and host (source) from plain-text documents."""
    declared, host = (
        as_text(c) if c else F.lit("") for c in (declared_column, host_column)
    )
    return select_texts(
        docs,
        id_column,
        text_column,
        declared=_primary_language_subtag(declared),
        host=host,
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    *,
    min_confidence: float = 0.65,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Return ``doc_id``, ``edition``, ``language``, ``confidence`` and ``accepted`` for each row.

    ``evidence`` comes from :func:`extract_page_evidence` or :func:`extract_document_evidence`.
    A language's posterior is proportional to the product of three factors:

    * the likelihood of the text;
    * the likelihood of the declared language, whose reliability is estimated from how often
      declarations match the text predictions in this corpus;
    * a prior from the host's other texts, each of which votes for its most likely language. Votes
      are smoothed hierarchically: host towards domain, domain towards suffix (TLD), and suffix
      towards the corpus distribution and the suffix's country language. Each parent level counts
      as ``prior_strength`` votes.

    A row is accepted if its language is known and its confidence is at least ``min_confidence``.
    A text without letters is ``UNDETERMINED``, as is every text if the model has no languages.
    Missing evidence is ignored, and rows with null or duplicate ids are classified like any other.
    """
    if prior_strength <= 0:
        raise ValueError("prior_strength must be positive")
    scored_df = checkpoint_frame(_with_host_parts(_score_texts(evidence, model)))
    languages = F.lit(list(model.languages))
    indexes = range(len(model.languages))
    votes = F.array(*(F.count_if(F.col("vote") == index) for index in indexes)).alias(
        "votes"
    )
    declared_index = F.when(
        F.isnotnull("declared"), _language_index(model, F.col("declared"))
    )
    is_match = declared_index == F.col("vote")
    corpus_votes, n_matches, n_declared = scored_df.agg(
        votes, F.count_if(is_match), F.count(is_match)
    ).first()
    reliability = min((n_matches + 1) / (n_declared + 2), _MAX_RELIABILITY)

    combined_df = scored_df.withColumn("prior", _corpus_prior(model, corpus_votes))
    for level in _LEVELS:
        vote_counts = (
            scored_df.dropna(subset=level)
            .groupBy(level)
            .agg(votes, F.count("vote").alias("cast"))
        )
        smoothed_prior = F.coalesce(_smoothed_votes(prior_strength), "prior")
        combined_df = null_safe_join(
            combined_df, vote_counts, [level], "left"
        ).withColumn("prior", smoothed_prior)
        combined_df = combined_df.drop("votes", "cast")

    def log_joint(prior: Column, index: Column) -> Column:
        mismatch_prob = (1 - reliability) / max(len(model.languages) - 1, 1)
        declared_likelihood = F.when(declared_index == index, reliability).otherwise(
            mismatch_prob
        )
        return F.col("likelihoods")[index] + F.log(prior * declared_likelihood)

    combined_df = combined_df.withColumn("joint", F.transform("prior", log_joint))
    combined_df = combined_df.withColumn("best", F.array_max("joint"))
    normalizer = F.aggregate(
        "joint", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("best"))
    )
    best_language = F.get(
        languages, (F.array_position("joint", F.col("best")) - 1).cast("int")
    )
    has_letters = F.isnotnull("vote")
    predictions = combined_df.select(
        *ROW_KEY,
        F.when(has_letters, best_language).otherwise(UNDETERMINED).alias("language"),
        F.when(has_letters, 1 / normalizer).otherwise(0.0).alias("confidence"),
    )
    is_accepted = (F.col("language") != UNDETERMINED) & (
        F.col("confidence") >= min_confidence
    )
    return predictions.withColumn("accepted", is_accepted)


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Collection[str] | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    declared_column: str | None = "lang",
    host_column: str | None = "source",
    **options,
) -> DataFrame:
    """Return the input rows that :func:`identify_languages` accepts in a requested language."""
    columns = {"id_column": id_column, "text_column": text_column}
    evidence = extract_document_evidence(
        docs, **columns, declared_column=declared_column, host_column=host_column
    )
    is_requested = F.col("language").isin(
        list(model.languages if languages is None else languages)
    )
    rejected_df = identify_languages(evidence, model, **options).filter(
        ~(F.col("accepted") & is_requested)
    )
    return anti_join_rows(docs, rejected_df, **columns)


def _primary_language_subtag(tag: Column) -> Column:
    """Return the primary subtag of a tag such as ``en-GB``, or null if invalid or undetermined."""
    primary = F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,8})(?![a-z])", 1)
    return F.when(~primary.isin("", UNDETERMINED), primary)


def _language_index(model: TextModel, language: Column) -> Column:
    """Return a language's index in the model, mapping unknown languages to ``UNDETERMINED``."""
    languages = list(model.languages)
    return F.pmod(F.array_position(F.lit(languages), language) - 1, len(languages))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the hash of the trigram centred on each letter byte."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    data, bounds = to_utf8_buffer(pc.binary_join_element_wise(" ", lowercased, " ", ""))
    letters = translate_bytes(data, _LETTERS).astype(np.uint32)
    starts = np.flatnonzero(letters[1:-1] > 0)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[starts]
    features = trigrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    return np.searchsorted(starts, bounds), features.astype(np.intp)


def _score_texts(evidence: DataFrame, model: TextModel) -> DataFrame:
    """Replace each text with its log ``likelihoods`` and argmax ``vote`` (null if no letters)."""

    def score_batch(batch: pa.RecordBatch) -> pa.Table:
        bounds, features = _hash_trigrams(batch["text"])
        has_letters = np.diff(bounds) > 0
        log_likelihoods = np.zeros((len(batch), len(model.languages)))
        for index, weights in enumerate(model.weights.value):
            sums = np.add.reduceat(
                weights[features], bounds[:-1][has_letters], dtype=np.float64
            )
            log_likelihoods[has_letters, index] = sums / _OVERLAP
        scored = batch.drop_columns("text").append_column(
            "likelihoods", matrix_to_list_array(log_likelihoods)
        )
        votes = pa.array(log_likelihoods.argmax(axis=1), mask=~has_letters)
        return pa.table(scored.append_column("vote", votes))

    passthrough_schema = "doc_id long, edition long, declared string, host string"
    texts = evidence.select(*ROW_KEY, "declared", "host", "text")
    return map_texts(
        texts,
        score_batch,
        f"{passthrough_schema}, likelihoods array<double>, vote long",
    )


def _with_host_parts(df: DataFrame) -> DataFrame:
    host = F.nullif(F.lower(F.btrim("host", F.lit(". "))), F.lit(""))
    is_domain_name = host.rlike(r"\.[^.0-9][^.]*$")
    domain, suffix = (
        F.when(is_domain_name, F.substring_index(host, ".", -n_labels))
        for n_labels in (2, 1)
    )
    return df.withColumns({"host": host, "domain": domain, "suffix": suffix})


def _corpus_prior(model: TextModel, votes: list[int]) -> Column:
    """Return the corpus language prior, mixed 50/50 with a known country TLD's language."""
    corpus_probs = F.lit([(count + 1) / (sum(votes) + len(votes)) for count in votes])
    index_by_suffix = {
        suffix: model.languages.index(language)
        for language, suffixes in COUNTRY_SUFFIXES.items()
        if language in model.languages
        for suffix in suffixes.split()
    }
    lookup = F.create_map(
        *(F.lit(value) for entry in index_by_suffix.items() for value in entry)
    )
    country_language = F.try_element_at(lookup.cast("map<string, int>"), "suffix")
    mixed_probs = F.transform(
        corpus_probs,
        lambda prob, index: (prob + (index == country_language).cast("int")) / 2,
    )
    return F.when(F.isnull(country_language), corpus_probs).otherwise(mixed_probs)


def _smoothed_votes(prior_strength: float) -> Column:
    """Return a group's leave-one-out vote distribution, smoothed towards the current ``prior``."""
    n_other_votes = F.col("cast") - F.isnotnull("vote").cast("int")

    def exclude_own_vote(votes: Column, index: Column) -> Column:
        return votes - index.eqNullSafe(F.col("vote")).cast("int")

    def smooth(votes: Column, prior: Column) -> Column:
        return (votes + prior_strength * prior) / (n_other_votes + prior_strength)

    return F.zip_with(F.transform("votes", exclude_own_vote), "prior", smooth)
