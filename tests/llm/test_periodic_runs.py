"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hearth.llm import periodic_runs


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(6, 4 * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng, letters, n):
    """Random words that at some place may start to repeat themselves."""
    words = [rng.choice(letters) for _ in range(n)]
    if n > 8 and rng.random() < 0.7:
        a = rng.randrange(n)
        p = rng.randint(1, max(1, (n - a) // 3))
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


def test_runs_of_random_sequences():
    rng = random.Random(3)
    for _ in range(2000):
        words = looping(rng, range(rng.choice([1, 2, 3, 6])), rng.randint(0, 80))
        assert periodic_runs.find_runs(np.array(words, np.int64)) == all_runs(words)


def test_documents(make_docs, odd_texts):
    rng = random.Random(4)
    texts = [*odd_texts, *(" \n".join(looping(rng, ["a", "b", "é"], rng.randint(0, 120))) for _ in range(60))]
    rows = periodic_runs.with_runs(make_docs(*enumerate(texts))).collect()
    assert len(rows) == len(texts) and rows[0]["found"] == "x"
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = [tuple(r) for r in row["runs"]]
        if len(words) < 1000:
            assert runs == all_runs(words)
        dropped = {i for start, n, q in runs for i in range(start + q, start + n)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_digests(make_docs):
    rows = periodic_runs.run_digests(make_docs((1, "x " + "a b c " * 5 + "a end " + "b " * 6), (2, None))).collect()
    assert [tuple(r)[1:6] for r in rows] == [(2, 1, 16, 3, 5333), (0, None, None, None, None)]
    assert periodic_runs.run_digests(make_docs((1, "x")).limit(0)).count() == 0


@pytest.mark.parametrize("period", [1, 7, 4000])
def test_long_texts(period):
    words = np.arange(200_000) % period
    assert periodic_runs.find_runs(words) == [(0, 200_000, period)]
