from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls, repeats, ties, long and empty texts, and a column named like an internal one."""
    words = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, words, "a"),
        (2, words, "a"),
        (3, words.replace("word59", "other"), "b"),
        (4, None, None),
        (5, "", "b"),
        (6, "Same line of text\nanother one here\nshort", "b"),
        (7, "  same LINE of text \nnew words here\nshort", "a"),
        (7, "  same LINE of text \nnew words here\nshort", "a"),
        (8, "x" * 30_000 + " " + "very long text " * 3_000, "c"),
        (9, " \n\t ", "c"),
        (None, "no id at all", "c"),
    ]
    return spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, source string, key string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("false")
