"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, forwards and backwards, and gives
every position a probability for each language; a document's probabilities are the
mean over all its positions. It is trained here, in numpy, by backpropagation through
time on windows of up to ``TEXTS_PER_LANGUAGE`` different texts of every label. Its few
kilobytes of weights go to the executors with the tasks; each reads whole texts.

Defined results: a null text, or one without a letter, is ``und`` with score 0, and so
is every text where nothing was there to learn from. Input columns of the same name as
a result are replaced; repeated rows get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import portions, read_table
from hearth.llm.texts import text_bytes

UNKNOWN = "und"
WINDOW = 96
HIDDEN = 8
TEXTS_PER_LANGUAGE = 1000
WINDOWS_PER_DOC = 4
STEPS = 500
RESULT = "struct<lang:string,score:double,agreement:double>"


def sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1.0
    x *= 0.5
    return x


class Direction:
    """One reading direction. Arrays are (unit, text), so that texts lie side by side."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.bytes = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)
        self.state = rng.normal(0, 1 / np.sqrt(hidden), (3 * hidden, hidden)).astype(np.float32)
        self.hidden = hidden

    def read(self, x: np.ndarray, tape: list | None = None) -> np.ndarray:
        """The states after each of the bytes x (position, text); ``tape`` keeps what training needs."""
        n, states = self.hidden, np.zeros((len(x) + 1, self.hidden, x.shape[1]), np.float32)
        for t, now in enumerate(x):
            h = states[t]
            a, u = self.bytes.take(now, axis=1), self.state @ h
            a[:2 * n] += u[:2 * n]
            gates = sigmoid(a[:2 * n])
            keep, reset = gates[:n], gates[n:]
            a[2 * n:] += reset * u[2 * n:]
            new = np.tanh(a[2 * n:], out=a[2 * n:])
            np.subtract(h, new, out=states[t + 1])
            states[t + 1] *= keep
            states[t + 1] += new
            if tape is not None:
                tape.append((keep, reset, new, u[2 * n:]))
        return states

    def learn(self, x: np.ndarray, states: np.ndarray, tape: list, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weight tables, from the error at each state, backwards through time."""
        n, back = self.hidden, np.zeros_like(states[0])
        to_state, at_bytes = np.zeros_like(self.state), np.empty((3 * n, *x.shape), np.float32)
        for t in range(len(x) - 1, -1, -1):
            keep, reset, new, u = tape[t]
            back = back + error[t]
            d_new = back * (1 - keep) * (1 - new * new)
            d = np.concatenate([back * (states[t] - new) * keep * (1 - keep), d_new * u * reset * (1 - reset), d_new])
            at_bytes[:, t] = d
            d[2 * n:] *= reset
            to_state += d @ states[t].T
            back = back * keep + self.state.T @ d
        flat = x.ravel()
        return [np.stack([np.bincount(flat, row.ravel(), 256) for row in at_bytes]).astype(np.float32), to_state]


class Network:
    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.behind = Direction(rng, hidden), Direction(rng, hidden)
        self.out = rng.normal(0, 0.3, (len(languages), 2 * hidden)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def probabilities(self, x: np.ndarray, tapes: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of each language at each position (position, language, text), and both states."""
        ahead, behind = self.ahead.read(x, tapes[0]), self.behind.read(x[::-1], tapes[1])
        n = self.ahead.hidden
        scores = self.out[:, :n] @ ahead[1:]
        scores += self.out[:, n:] @ behind[:0:-1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, ahead, behind

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, batch: int = 256, rate: float = 0.01) -> None:
        """Adam on batches of windows x (window, byte) with labels y."""
        rng, n = np.random.default_rng(2), self.ahead.hidden
        weights = [self.ahead.bytes, self.ahead.state, self.behind.bytes, self.behind.state, self.out, self.bias]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            now, tapes = np.ascontiguousarray(x[rows].T), ([], [])
            error, ahead, behind = self.probabilities(now, tapes)
            error[:, y[rows], np.arange(batch)] -= 1
            error /= error.shape[0] * batch
            both = np.concatenate([ahead[1:], behind[:0:-1]], axis=1)
            back = self.out.T @ error
            grads = [*self.ahead.learn(now, ahead, tapes[0], back[:, :n]),
                     *self.behind.learn(now[::-1], behind, tapes[1], back[::-1, n:]),
                     np.einsum("tlb,thb->lh", error, both, optimize=True), error.sum(axis=(0, 2))[:, None]]
            speed = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, m, s in zip(weights, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def documents(self, data: np.ndarray, ends: np.ndarray, block: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """Per document: mean probabilities, and how many positions each language leads.

        ``data`` holds the documents' bytes one after another, ``ends`` where each ends.
        """
        starts, sizes = ends[:-1], np.diff(ends)
        count = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), count)
        first = starts[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
        length = np.minimum(WINDOW, ends[1:][owner] - first)
        pooled, leads = np.zeros((2, len(sizes), len(self.languages)))
        order, steps = np.argsort(-length, kind="stable"), np.arange(WINDOW)[:, None]
        for i in range(0, len(order), block):
            some = order[i:i + block]
            inside = steps[:length[some[0]]] < length[some]
            x = np.where(inside, data.take(first[some] + steps[:len(inside)], mode="clip"), np.uint8(0))
            p = self.probabilities(x)[0]
            lead = p == p.max(axis=1, keepdims=True)
            p *= inside[:, None]
            lead &= inside[:, None]
            for into, values in ((pooled, p.sum(axis=0)), (leads, lead.sum(axis=0))):
                for k, row in enumerate(values):
                    into[:, k] += np.bincount(owner[some], row, len(sizes))
        return pooled / np.maximum(sizes, 1)[:, None], leads / np.maximum(sizes, 1)[:, None]


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, steps: int = STEPS) -> Network | None:
    """Learn from (text, lang): windows at random places of random texts, as many for each language.

    Copies of a text count once. A language with fewer texts gives all of them, more than once.
    """
    data = F.encode(F.col("text"), "UTF-8")
    reach = F.greatest(F.octet_length("text") - WINDOW, F.lit(0)) + 1
    places = [F.substring(data, (F.pmod(F.xxhash64("text", F.lit(k)), reach) + 1).cast("int"), F.lit(WINDOW))
              for k in range(WINDOWS_PER_DOC)]
    labelled = labelled.where("lang is not null").where(F.col("text").rlike("\\p{L}"))
    labelled = labelled.withColumn("draw", F.xxhash64("text"))
    sizes = dict(labelled.groupBy("lang").agg(F.approx_count_distinct("draw")).collect())
    if not sizes:
        return None
    # About twice as many texts as needed are drawn first, so that tasks send few rows.
    last = {lang: int((min(1.0, 2 * texts_per_language / max(1, n)) - 0.5) * (2 ** 64 - 2 ** 12)) for lang, n in sizes.items()}
    last = F.create_map(*[F.lit(x) for item in last.items() for x in item])
    rows = (labelled.where(F.col("draw") <= F.element_at(last, F.col("lang")))
            .select("lang", "draw", F.array(*places).alias("windows")).distinct().collect())
    drawn: dict[str, list] = {lang: [] for lang in sorted(sizes)}
    for row in sorted(rows, key=lambda r: r["draw"]):
        if len(drawn[row["lang"]]) < texts_per_language:
            drawn[row["lang"]].append(row["windows"])
    most = max(map(len, drawn.values()))
    windows = [w for texts in drawn.values() for k in range(most) for w in texts[k % len(texts)]]
    x = np.array([np.frombuffer(bytes(w).ljust(WINDOW, b" "), np.uint8) for w in windows])
    network = Network(list(drawn))
    network.fit(x, np.repeat(np.arange(len(drawn)), most * WINDOWS_PER_DOC), steps)
    return network


def identify(docs: DataFrame, network: Network | None, text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct ``into``: lang, score (pooled probability) and agreement (share of positions with that label)."""

    @F.arrow_udf(RESULT)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in portions(batches):
            data, ends = text_bytes(texts)
            pooled, leads = network.documents(data, ends)
            best, rows = pooled.argmax(axis=1), np.arange(len(texts))
            languages = pa.array(network.languages).take(pa.array(best))
            yield pa.StructArray.from_arrays(
                [languages, pa.array(np.clip(pooled[rows, best], 0, 1)), pa.array(leads[rows, best])],
                ["lang", "score", "agreement"])

    # Spark copies a deterministic function into every place that uses its result, and runs it in each.
    label = label.asNondeterministic()
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("agreement"))
    if network is None:
        return docs.withColumn(into, nothing)
    readable = F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))
    return docs.withColumn(into, F.when(readable, label(F.when(readable, F.col(text)))).otherwise(nothing))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, having learnt from three quarters of the ids only."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = train(docs.where(~held_out).select("text", "lang"))
    return identify(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.agreement").alias("agreement"))
