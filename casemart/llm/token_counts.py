"""Count tokens from a corpus's distinct pre-tokens, without materializing per-document token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import count_pairs, run_indices
from casemart.llm.frames import ROW_KEY, map_texts, select_texts, checkpoint_frame
from casemart.llm.tokenizer import (
    Tokenizer,
    count_pre_tokens,
    select_frequent_pre_tokens,
    load_tokenizer,
)

_FREQUENCY_SCHEMA = (
    "doc_id long, edition long, n_bytes long, settled long, text string, frequency long"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    broadcast_pre_tokens: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, including null and duplicate ids.

    Each distinct pre-token is tokenized once. Its token count is joined to its frequency in each
    document, and the products are summed. The most frequent pre-tokens would skew that join, so
    they are broadcast and only the rest are shuffled.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(spark, tokenizer_path)
    texts = select_texts(docs, id_column, text_column)
    vocabulary = checkpoint_frame(
        _count_pieces(count_pre_tokens(texts, tokenizer), tokenizer)
    )
    frequent = (
        select_frequent_pre_tokens(vocabulary, broadcast_pre_tokens)
        .drop("count")
        .toArrow()
    )
    frequencies = _count_frequencies(
        texts, tokenizer, spark.sparkContext.broadcast(frequent)
    )

    # Document summary rows have a null pre-token. Salt them so that null isn't a hot key.
    salt = F.when(F.isnull("text"), F.hash(*ROW_KEY)).otherwise(F.hash("text"))
    join_cond = F.col("text").eqNullSafe(F.col("known")) & (salt == F.hash("known"))
    joined = frequencies.join(
        vocabulary.selectExpr("text AS known", "pieces"), join_cond, "left"
    )
    totals = joined.groupBy(ROW_KEY).agg(
        F.sum(F.coalesce("settled", F.col("frequency") * F.col("pieces"))).alias(
            "tokens"
        ),
        F.max("n_bytes").alias("n_bytes"),
        F.count("n_bytes").alias("copies"),
    )
    n_tokens = F.explode(
        F.array_repeat(F.expr("tokens DIV copies"), F.col("copies").cast("int"))
    )
    return totals.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))


def _count_pieces(pre_token_counts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def add_piece_counts(batch: pa.RecordBatch) -> pa.Table:
        n_pieces = tokenizer.encode(batch["text"]).value_lengths()
        return pa.table(batch.append_column("pieces", n_pieces))

    return map_texts(
        pre_token_counts, add_piece_counts, "text string, count long, pieces int"
    )


def _count_frequencies(
    texts: DataFrame, tokenizer: Tokenizer, lookup: Broadcast
) -> DataFrame:
    """Return one row per document and rare pre-token, with its ``text`` and ``frequency``.

    Each document also gets a summary row with its ``n_bytes`` and, in ``settled``, the token count
    of its frequent pre-tokens, taken from the broadcast lookup table.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = tokenizer.pre_tokens(batch["text"])
        rows, codes, frequencies = count_pairs(run_indices(words.counts), words.codes)
        n_pieces = lookup.value["pieces"].take(
            pc.index_in(words.distinct, lookup.value["text"])
        )
        subtotals = np.zeros(len(batch), np.int64)
        np.add.at(
            subtotals, rows, frequencies * n_pieces.fill_null(0).to_numpy()[codes]
        )
        rare = np.flatnonzero(n_pieces.is_null().to_numpy()[codes])
        doc_columns = {key: batch[key] for key in ROW_KEY}
        doc_columns |= {
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "settled": subtotals,
        }
        rare_columns = {key: batch[key].take(rows[rare]) for key in ROW_KEY}
        rare_columns |= {
            "text": words.distinct.take(codes[rare]),
            "frequency": frequencies[rare],
        }
        return pa.concat_tables(
            [pa.table(doc_columns), pa.table(rare_columns)], promote_options="default"
        )

    return map_texts(texts, count_batch, _FREQUENCY_SCHEMA)
