"""Operators that compare, choose or learn from many documents."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm import chat, fingerprints, language, mixing, near_duplicates, repeated_passages
from hearth.llm.common import word_count


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def family():
    """Originals with exact copies, light edits and texts that share a passage."""
    rng, texts = random.Random(5), []
    passage = sentence(rng, 30)
    for _ in range(12):
        words = sentence(rng, rng.choice([3, 40, 120])).split()
        texts += [" ".join(words), " ".join(words).upper()]
        for _ in range(12):
            edited = list(words)
            for _ in range(rng.randint(1, 3)):
                edited[rng.randrange(len(edited))] = sentence(rng, 1)
            texts.append(" ".join(edited))
        texts.append(f"{sentence(rng, 6)} {passage} {sentence(rng, 6)}")
    return texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else ({tuple(words)} if words else set())


def groups(sets, percent):
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if g == high else g for i, g in label.items()}
    return label


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups_match_all_pairs(make_docs, odd_texts, family, percent):
    texts = [*family, *odd_texts]
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    want = groups(sets, percent)
    rows = near_duplicates.near_duplicates(make_docs(*enumerate(texts), (None, texts[0])), percent).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        if row.doc_id is None:
            assert row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (
                len(sets[row.doc_id]), want[row.doc_id], want[row.doc_id] == row.doc_id)


def test_contained_texts_exactly_at_the_threshold_are_linked(make_docs):
    rng, texts = random.Random(8), []
    for i in range(700):
        n = 50 + 5 * (i % 7)  # shingles of the longer text; the shorter one has 80 % of them
        words = [f"{rng.getrandbits(40):x}" for _ in range(n + 4)]
        texts += [" ".join(words), " ".join(words[:n * 4 // 5 + 4])]
    rows = near_duplicates.near_duplicates(make_docs(*enumerate(texts)), 80).collect()
    assert [r.doc_id for r in rows if r.component_id != r.doc_id - r.doc_id % 2] == []


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs((1, "a b c d e f"), (2, "A b c d e f"), (3, None), (3, None), (None, "x"))
    kept = near_duplicates.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("small", [False, True])
def test_repeated_passages_match_a_scan(make_docs, odd_texts, family, small, monkeypatch):
    if small:  # many shards, batches and levels
        monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 20_000)
        monkeypatch.setattr(repeated_passages, "BATCH_STRINGS", 500)
    texts = [*family, *odd_texts, "a" * 60]
    rows = {r.doc_id: r for r in repeated_passages.without_repeats(make_docs(*enumerate(texts))).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        starts = [k for k in range(len(data) - 49) if data[k:k + 50] in seen]
        gone = bytearray(len(data))
        for k in starts:
            gone[k:k + 50] = b"\1" * 50
        seen |= {data[k:k + 50] for k in range(len(data) - 49)}
        row = rows[i]
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
    assert repeated_passages.without_repeats(make_docs((1, "x")).limit(0)).count() == 0


def test_strings_around_a_frequent_word_are_spread_over_shards(make_docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 20_000)
    rng = np.random.default_rng(3)
    letters = rng.integers(97, 123, 400_000).astype(np.uint8)
    at = int(repeated_passages.smallest_in_string(letters, 8, 8).argmin())
    word = letters[at:at + 8].tobytes().decode()  # its hash is smaller than nearly all others
    texts = [" ".join(f"{rng.integers(2 ** 60):x} {word}" for _ in range(100)) for _ in range(300)]
    docs, total = make_docs(*enumerate(texts)).select("doc_id", "text"), sum(map(len, texts))
    shards = total // 20_000
    frequent = repeated_passages.frequent_grams(docs, total, 50)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    largest = lambda found: np.bincount(repeated_passages.string_shards(data, 50, shards, found)).max()
    assert largest({gram: np.zeros(0, np.uint32) for gram in repeated_passages.GRAMS}) > 0.9 * total
    assert largest(frequent) < 3 * 20_000


def test_budgets_share_all_words_and_stop_at_three_epochs():
    budget = mixing.source_budgets([("b", 100), ("a", 10), (None, 1000), ("c", 0)])
    assert budget["a"] == 30 and budget["c"] == 0
    assert budget["b"] == 300 and abs(budget[None] - 780) < 1e-6
    assert mixing.source_budgets([]) == {}


def test_mix_meets_every_budget(make_docs):
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(1, 50)), "en", rng.choice(["s1", "s2", "s2", "s2", None])) for i in range(300)]
    docs = make_docs(*rows, (300, None, None, "s1"), (300, None, None, "s1"), (None, "no id", None, "s2"))
    mix = mixing.mix(docs).toPandas()
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert sorted(map(str, mix.itertuples(index=False))) == sorted(map(str, again.itertuples(index=False)))
    assert len(mix) == 303 and (mix.taken <= 3 * mix["size"]).all()
    for _, part in mix.groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 1 and part["size"].sum() == part.source_size.iloc[0]
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert out.agg(F.sum(word_count(F.col("text")))).first()[0] == mix.taken.sum()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_sketches_estimate_and_merge(make_docs, odd_texts):
    rng = random.Random(9)
    base = sentence(rng, 1200).split()
    a, b = " ".join(base[:800]), " ".join(base[400:])
    sketched = fingerprints.with_sketch(make_docs((1, a), (2, b), *enumerate(odd_texts, 3)))
    x, y = [sketched.where(f"doc_id = {i}").select(F.col("sketch").alias(f"s{i}")) for i in (1, 2)]
    s1, s2 = F.col("s1"), F.col("s2")
    near, inside, distinct = x.crossJoin(y).select(
        fingerprints.resemblance(s1, s2), fingerprints.containment(s1, s2), fingerprints.distinct_shingles(s1)).first()
    assert abs(near - 396 / 1196) < 0.15 and abs(inside - 396 / 796) < 0.2 and abs(distinct - 796) < 250
    parts = fingerprints.with_sketch(make_docs((1, " ".join(base[:404])), (1, " ".join(base[400:800])), (2, None)))
    merged = {r.doc_id: r.sketch for r in fingerprints.merged_sketches(parts, "doc_id").collect()}
    assert merged == {1: x.first()[0], 2: []}
    empty = sketched.where("doc_id in (3, 4, 5)").select("sketch").distinct().collect()
    assert [r.sketch for r in empty] == [[]]


def test_language_of_held_out_texts(make_docs):
    rng = random.Random(4)
    syllables = {"aa": "the and of ing tion er", "bb": "der und sch ung ein ch", "cc": "les eau que oi ment é"}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang].split(), k=rng.randint(1, 3))) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 60)]
    network = language.train(make_docs(*rows[:120]).select("text", "lang"), steps=150)
    odd = [(900, None), (901, ""), (902, "123 !"), (903, "the " * 20_000), (904, "é")]
    found = {r.doc_id: r.language for r in language.identify(make_docs(*rows[120:], *odd), network).collect()}
    assert sum(found[i].lang == lang for i, _, lang in rows[120:]) >= 57
    assert [found[i].lang for i in (900, 901, 902)] == ["und"] * 3 and found[903].lang == "aa"
    assert all(0 <= f.score <= 1 for f in found.values())
    nothing = language.train(make_docs((1, "x")).select("text", "lang"))
    assert nothing is None and language.identify(make_docs((1, "x")), nothing).first().language.lang == "und"


def test_rare_languages_are_learnt_beside_many_copies(make_docs):
    rng = random.Random(6)
    text = lambda syllables: " ".join("".join(rng.choices(syllables.split(), k=2)) for _ in range(40))
    common, other, rare = "the and of ing tion er", "der und sch ung ein ch", "kwa zum bibi ngu yaku"
    rows = [(text(common), "aa") for _ in range(200)] + [(text(other), "bb") for _ in range(200)] + [(text(rare), "cc")]
    rows += [(copy, "aa") for copy in (text(common), text(common), text(common)) for _ in range(300)]
    network = language.train(make_docs(*[(i, *row) for i, row in enumerate(rows)]).select("text", "lang"), 20, steps=150)
    assert network.languages == ["aa", "bb", "cc"]
    found = language.identify(make_docs(*enumerate([text(common), text(other), text(rare)] * 10)), network).collect()
    assert sum(r.language.lang == ("aa", "bb", "cc")[r.doc_id % 3] for r in found) >= 28


def test_gradients_match_small_changes():
    rng = np.random.default_rng(0)
    part = language.Direction(rng, 3)
    part.bytes, part.state = part.bytes.astype(np.float64), part.state.astype(np.float64)
    x, aim = rng.integers(0, 4, (6, 5)).astype(np.uint8), rng.normal(size=(6, 3, 5)).astype(np.float32)
    loss = lambda: float((part.read(x)[1:] * aim).sum())
    tape: list = []
    states = part.read(x, tape)
    for weights, grad in zip((part.bytes, part.state), part.learn(x, states, tape, aim)):
        weights[4, 2] += 0.01
        more = loss()
        weights[4, 2] -= 0.02
        less = loss()
        weights[4, 2] += 0.01
        assert abs((more - less) / 0.02 - grad[4, 2]) < 0.01


def test_chat_windows_read_back(spark):
    # The turns are made up for the test, template marks included.
    marks = r"<s>[INST] <\/s> [/INST]\ </s>"
    turns = [(1, 0, "system", "be brief")] + [(1, i, ("assistant", "user")[i % 2], f"turn {i} {marks} " + "w " * 30) for i in range(1, 40)]
    turns += [(2, 0, "user", None), (2, 1, None, "x"), (2, 1, None, "x"), (2, None, "assistant", "first"), (3, 0, "assistant", "w " * 3000)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(frame, budget=200, history=80)
    one = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(one) > 5 and all(w.n_tokens <= 200 for w in one)
    assert all(chat.TURN.match(w.text)[1] == "system" for w in one) and all(w.n_repeated > 1 for w in one[1:])
    read = chat.read_windows(windows).orderBy("conv_id", "window").collect()
    back = [(r.conv_id, t.role, t.text) for r in read for t in r.turns]
    order = sorted(turns, key=lambda t: (t[0], -1 if t[1] is None else t[1], t[2] or "", t[3] or ""))
    assert back == [(c, role or "", text or "") for c, _, role, text in order]
    loss = "".join(r.loss_text for r in read if r.conv_id == 1)
    assert loss == "".join(t[3] for t in turns if t[0] == 1 and t[2] == "assistant")
    assert chat.chat_windows(frame.limit(0)).count() == 0


def test_conversation_digests_without_gathering_windows(spark):
    # The turns are made up for the test.
    turns = [(c, i, ("user", "assistant")[i % 2], f"é turn {i} </s> " + "w " * 90) for c in (1, 2, 3) for i in range(60 * c)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    digests = chat.conversation_digests(frame.repartition(5))
    assert "collect_" not in digests._jdf.queryExecution().toString()
    rows = {r.conv_id: r for r in digests.collect()}
    assert sorted(rows) == [1, 2, 3]
    for c, row in rows.items():
        own = [t for t in turns if t[0] == c]
        loss = "".join(t[3] for t in own if t[2] == "assistant")
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert row.turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in own).encode()).hexdigest()
        assert row.formatted_chars > sum(len(t[3]) for t in own)
    assert chat.conversation_digests(frame.limit(0)).count() == 0
