"""Corpus pipeline: language filtering, deduplication, decontamination, PII masking, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All but the last stage preserve the input columns. Every stage
accepts an empty table; see the individual operators for how they handle nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.bpe import encode_texts
from casemart.llm.decontamination import drop_contaminated
from casemart.llm.frames import read_corpus_table, checkpoint_frame
from casemart.llm.language_id import fit_text_model, filter_by_language
from casemart.llm.minhash_dedup import drop_near_duplicates
from casemart.llm.personal_data import mask_personal_data
from casemart.llm.queries import WORD_TOKENIZER


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages tagged in the corpus.

    Null and empty texts are dropped. A null tag or source is only treated as missing evidence.
    """
    return filter_by_language(docs, fit_text_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the corpus's benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row; return ``doc_id``, ``n_tokens``, ``ids`` and the decoded text's hash."""
    return encode_texts(docs, WORD_TOKENIZER, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_frame(stage(spark, docs, sf_dir))
    return docs
