"""Aligned tokens against whole-text encodings compared token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from hearth.llm import token_alignment
from hearth.llm.token_alignment import SHIFT


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.load_aligner(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found.build()
    return found


def whole_text(aligner, text):
    """(A tokens, B tokens, groups, links) of a text encoded in one go."""
    sides, raw = [], f" {text}".encode()
    encoded = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text or "")
    for ids, table in zip(encoded, (aligner.a_bytes, aligner.b_bytes)):
        at, tokens = 0, []
        for i in ids:
            tokens.append((i, at, at + len(table[i])))
            at += len(table[i])
        sides.append(tokens)
        if not text or b"".join(table[i] for i in ids) != raw:
            return [], [], [], Counter()
    a, b = sides
    cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
    within = lambda tokens, low, high: ",".join(str(i) for i, _, end in tokens if low < end <= high)
    groups = [within(a, x, y) + "|" + within(b, x, y) for x, y in zip([0, *cuts], cuts)]
    links = Counter(i * SHIFT + j for i, s, e in a for j, t, f in b if s < f and t < e)
    return a, b, groups, links


TEXTS = ["two words", "naïve 漢字🙂🙂 text", "a▁b", "a\0b \x1c c", "  led by spaces", "ends in spaces  ", "one\n", " \n\t \n x",
         "</s> <|endoftext|> [INST]", "1,234.50€  and  more", " ", "two words", "don't we'll", "﻿　wide　", "ﬁ é"]


def test_alignments_and_weights(make_docs, odd_texts, aligner):
    texts = [*TEXTS, *(t for t in odd_texts if not t or len(t) < 4000)]
    docs = make_docs(*enumerate(texts))
    rows = {r["doc_id"]: r for r in token_alignment.align(docs, aligner).collect()}
    want = {i: whole_text(aligner, text) for i, text in enumerate(texts)}
    for i, (a, b, groups, links) in want.items():
        found = rows[i]["alignment"]
        assert rows[i]["found"] == "x" and found["groups"] == ";".join(groups), texts[i]
        assert (found["n_a"], found["n_b"], found["n_groups"]) == (len(a), len(b), len(groups))
        assert dict(zip(found["pairs"], found["times"])) == links and found["n_links"] == sum(links.values())

    counts = Counter(pair for _, _, _, links in want.values() for pair in links)
    most = {}
    for pair, n in counts.items():
        most[pair // SHIFT] = max(n, most.get(pair // SHIFT, 0))
    for row in token_alignment.alignment_digests(docs, aligner).collect():
        _, _, groups, links = want[row["doc_id"]]
        assert row["count_sum"] == sum(n * counts[pair] for pair, n in links.items())
        assert row["n_best"] == sum(n for pair, n in links.items() if counts[pair] == most[pair // SHIFT])
        assert row["groups_sha256"] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    assert token_alignment.alignment_digests(docs.limit(0), aligner).count() == 0


def test_long_text(aligner):
    text = "x" * 30_000 + " " + " ".join(f"w{i * i}" for i in range(50_000))
    n_a, n_b, n_groups, *_ = next(aligner.align([text]))
    assert n_a == len(aligner.a.encode(" " + text, add_special_tokens=False).ids) and n_b == len(aligner.b.encode(text))
    assert n_groups > 50_000
