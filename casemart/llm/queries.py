"""Queries that run the operators on corpus tables, reporting texts and token ids as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.bpe import encode_texts
from casemart.llm.decontamination import find_benchmark_items
from casemart.llm.embedding_dedup import find_near_duplicate_vectors
from casemart.llm.frames import read_corpus_table
from casemart.llm.language_id import (
    extract_document_evidence,
    fit_text_model,
    identify_languages,
    extract_page_evidence,
)
from casemart.llm.minhash_dedup import find_near_duplicate_groups
from casemart.llm.perplexity import score_documents
from casemart.llm.personal_data import KINDS, find_personal_data
from casemart.llm.pitman_yor import fit_language_model
from casemart.llm.substring_dedup import remove_repeated_passages
from casemart.llm.token_counts import count_tokens
from casemart.llm.token_files import read_token_files, write_token_files
from casemart.operators.joins import null_safe_join, union_all
from casemart.session import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def token_counts(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer: str = BYTE_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context length limit."""
    counts = count_tokens(read_corpus_table(spark, corpus_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the language of each document and web page with a model fitted on labeled documents.

    Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs, pages = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "pages")
    )
    model = fit_text_model(docs)
    doc_languages = identify_languages(extract_document_evidence(docs), model)
    page_languages = identify_languages(extract_page_evidence(pages), model)
    combined = union_all(
        [doc_languages, page_languages.withColumnRenamed("doc_id", "page_id")]
    )
    return combined.select("doc_id", "page_id", "language", "confidence", "accepted")


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and its decoded text."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return encode_texts(docs, tokenizer, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's same-label near-duplicate count, component id and ``kept`` flag."""
    vectors = read_corpus_table(spark, corpus_dir, "embeddings")
    groups = find_near_duplicate_vectors(vectors, threshold, label_column="label")
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def minhash_duplicates(
    spark: SparkSession, corpus_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, threshold=threshold
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of benchmark items in each document and their minimum edit distance."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    leaks = (
        find_benchmark_items(docs, read_corpus_table(spark, corpus_dir, "benchmark"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.min("distance").alias("least_distance"))
    )
    return null_safe_join(docs.select("doc_id"), leaks, ["doc_id"], "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "least_distance",
    )


def token_stream(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, corpus_dir, "documents"), path, tokenizer, end_id
    )
    stored = read_token_files(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the plain spans, and a list of all spans."""
    findings = find_personal_data(read_corpus_table(spark, corpus_dir, "documents"))
    plain_spans = F.filter("spans", lambda span: ~span.disguised)

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return findings.select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def repeated_passages(
    spark: SparkSession, corpus_dir: str, min_words: int = 13
) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, corpus_dir, "documents"), min_words
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, corpus_dir: str, folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score each document with a language model fitted on all but the held-out fold."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(
        held_out_fold
    )
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.franchise.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
