"""Small tables of documents for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, found string, size int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang, source); two columns clash with operators' own."""

    def make(*rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, r[3] if len(r) > 3 else None, "x", 1) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, short, very long, repetitive and non-ASCII texts."""
    long_text = " ".join(f"word{i * i % 997}" for i in range(30_000))
    return [None, "", " \n\t ", "one", "Ünï çödé — 漢字 🙂 text here", "a" * 5000, "same line\n" * 40, long_text, "one"]
