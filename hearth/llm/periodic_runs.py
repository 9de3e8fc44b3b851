"""Stretches of a text that say the same few words over and over, found word by word.

A run is a stretch of words with smallest period q (words q apart are equal) that no
neighbouring word extends; it counts from four periods and six words on. The search is
that of online square detection: as words are appended, a catcher is set on every
completed block of 1, 2, 4, ... words, the blocks of a size starting half their length
apart. A catcher of m words compares itself with the last m words after each of the next
m words. The first match, p words on, makes a square of period p. Runs of four periods
hold a whole block with p <= m < 2p and its repeat, so each sets off a catcher. Squares
of one period that touch merge into a run, which then grows in both directions.

Words appended together are compared together: names of all stretches of m words come from
names of their halves, and one pass over the names does the work of all catchers of a size.
Every size costs time in proportion to the number of words, however periodic they are.

Defined results: a null text, or one without words, has no runs and collapses to an empty
text. Repeated rows give equal results. Columns named like a result are replaced.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import portions

PERIODS = 4
LEAST_WORDS = 6
PORTION_ROWS = 200
RUN = "struct<start:bigint,length:bigint,period:bigint>"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def joined_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit names of stretches from the names of their halves; what they find is checked on words."""
    name = (left ^ (left >> np.uint64(31))) * MULTIPLIER + right
    return (name ^ (name >> np.uint64(29))) * MULTIPLIER


def squares(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """(block start, block length, period) of all catches, ordered by block length, period and start."""
    names, m = words.astype(np.uint64), 1
    while m < longest:
        # Blocks far enough from the end to have a repeat; the names beyond the end match nothing.
        starts = np.arange(0, len(names), max(1, m // 2))
        caught = np.zeros(len(starts), np.int64)
        step = max(1, (1 << 20) // m)
        for first in range(0, len(starts), step):
            some = starts[first:first + step]
            places = some[:, None] + np.arange(1, m + 1)
            match = names.take(places, mode="clip") == names[some][:, None]
            match &= places < len(names)
            caught[first:first + step] = np.where(match.any(axis=1), match.argmax(axis=1) + 1, 0)
        # Periods of up to half the block belong to smaller blocks.
        found = np.flatnonzero(caught > m // 2)
        for i in found[np.lexsort((found, caught[found]))]:
            yield int(starts[i]), m, int(caught[i])
        names = joined_names(names[:-m], names[m:]) if len(names) > m else names[:0]
        m *= 2


def reach(equal_to: np.ndarray, words: np.ndarray) -> int:
    """How many leading words are equal, looking at ever larger pieces."""
    n, size, at = min(len(words), len(equal_to)), 16, 0
    while at < n:
        differs = words[at:min(n, at + size)] != equal_to[at:min(n, at + size)]
        if differs.any():
            return at + int(differs.argmax())
        at, size = at + size, size * 4
    return n


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a sequence of word numbers, by start and period.

    ``longest`` is the number of words of the longest run there can be, if it is known.
    """
    runs, period, end = set(), 0, 0
    for start, m, p in squares(words, (longest or len(words)) // 2 + 1):
        if p != period:
            period, end = p, 0
        if start + p + m <= end:  # within the run found last
            continue
        right = start + p + reach(words[start:], words[start + p:])
        left = start - reach(words[:start][::-1], words[:start + p][::-1])
        if right - left >= 2 * p:
            end = right
            if right - left >= max(LEAST_WORDS, PERIODS * p):
                runs.add((left, right - left, p))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def text_runs(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Each text's runs, and its words without the repeats.

    All texts are one sequence of words, with a word between them that is equal to no other.
    """
    numbers = defaultdict(count().__next__)
    split = [text.split() for text in texts]  # at the six ASCII spaces
    sizes = np.array([len(words) + 1 for words in split])
    ends = np.cumsum(sizes)
    flat = np.fromiter((numbers[w] for words in split for w in (*words, None)), np.int64, int(ends[-1]))
    flat[ends - 1] = -1 - np.arange(len(texts))
    runs: list[list] = [[] for _ in texts]
    for start, length, period in find_runs(flat, int(sizes.max())):
        i = int(np.searchsorted(ends, start, "right"))
        runs[i].append((start - int(ends[i] - sizes[i]), length, period))
    collapsed = []
    for words, found in zip(split, runs):
        if found:
            kept = np.ones(len(words), bool)
            for start, length, period in found:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        collapsed.append(b" ".join(words))
    return runs, collapsed


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, an array of (start, length, period) counted in words, and ``collapsed``.

    ``collapsed`` has the words of the text joined by one space, and of each run only the first period.
    """

    @F.arrow_udf(f"struct<runs:array<{RUN}>,collapsed:string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in portions(batches, PORTION_ROWS):
            runs, collapsed = text_runs(batch.cast(pa.binary()).fill_null(b"").to_pylist())
            ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
            flat = np.array([run for found in runs for run in found], np.int64).reshape(-1, 3)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), fields), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["runs", "collapsed"])

    found = docs.withColumn("runs", search(F.col(text).cast("string")))
    return found.withColumns({"collapsed": F.col("runs.collapsed"), "runs": F.col("runs.runs")})


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    order = lambda r: F.struct(-r["length"], r["start"], r["period"], r["period"].alias("p"), r["length"].alias("n"))
    first = F.array_min(F.transform("runs", order))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return with_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), first["start"].alias("start"), first["n"].alias("length"),
        first["p"].alias("period"), F.floor(1000 * first["n"] / first["p"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
