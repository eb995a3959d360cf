from __future__ import annotations

import pytest

from casemart.llm.frames import read_corpus_table


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    """Path to a few hundred documents with duplicates, junk text, PII and benchmark items."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus_dir) -> dict[int, str]:
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return dict(sorted(docs.select("doc_id", "text").collect()))
