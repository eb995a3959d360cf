"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "  two  Words \n\n",
    "a<|endoftext|>b <|startoftext|>. <|endoftext|",
    "It's Zoë's; they'll say: 'tis!'s 3.14 × 2.\r\nNo\u00a0 \u3000 gap\u2028 here\x1c \x00 .",
    "e\u0301 =\u0338 ΟΔΟΣ İstanbul 한글 中文没有空格。🙂🙂 ﬁn",
    "a" * 3001,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "edition count node group ids spans shard core found host declared size _id".split()
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame whose extra columns must not affect results."""
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus duplicates, an id with two texts and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (6, EDGE_CASE_TEXTS[6]),
        (8, EDGE_CASE_TEXTS[8]),
        (3, "y z"),
        (None, "lost"),
    ]


@cache
def library_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
