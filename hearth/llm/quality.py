"""Quality rules: a threshold table compiled into one Spark projection.

Every rule names a measure of the text and the range in which it is good. The
measures are ratios of lengths, symbols, stop words and lines, built from Spark's
own functions, so a rule set runs inside the scan and needs no user function.

Defined results: a null text has no words, zero counts and fails; an empty text
likewise. Input columns of the same name as a result are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import SPACE, read_table, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Frequent function words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with",
    "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "au avec dans de des du en est et la le les ou par pas pour que qui sur un une",
    "al como con de del el en es la las los no para por que se su un una y",
)


class Rule(NamedTuple):
    """``measure`` must lie between ``least`` and ``most``."""

    measure: str
    least: float
    most: float


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", 0.0, 0.3),
    Rule("stop_word_ratio", 0.05, 1.0),
    Rule("upper_case_ratio", 0.0, 0.6),
    Rule("duplicate_line_ratio", 0.0, 0.5),
    Rule("repeated_word_ratio", 0.0, 0.3),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            *[rule.measure for rule in RULES])


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(w: Column) -> Column:
    """Number of words inside windows that occur twice or more."""
    places = F.sequence(F.lit(0), F.size(w) - WINDOW)
    windows = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def covered(h: Column) -> Column:
        # Places in the order of their windows' hashes: equal windows are neighbours.
        placed = F.array_sort(F.zip_with(h, places, lambda value, i: F.struct(value.alias("h"), i.alias("i"))))
        first = F.struct(F.lit(None).cast("bigint").alias("h"), F.lit(0).alias("i"))
        beside = lambda p: F.zip_with(p, F.concat(F.array(first), p), lambda now, before: F.struct(
            now.alias("now"), before.alias("before")))
        pairs = F.filter(bind(placed, beside), lambda p: p["now"]["h"] == p["before"]["h"])
        twice = F.array_sort(F.array_distinct(F.flatten(F.transform(
            pairs, lambda p: F.array(p["now"]["i"], p["before"]["i"])))))
        return F.aggregate(
            twice, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
            lambda s: s["n"])

    unique = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    return F.when(F.size(w) < WINDOW, 0).otherwise(bind(windows, lambda h: F.when(unique(h), 0).otherwise(covered(h))))


def measures(text: Column) -> Column:
    """All counts and ratios of a text as one struct."""
    t = F.coalesce(text, F.lit(""))
    stop_words = sorted({w for line in STOP_WORDS for w in line.split()})
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counts = lambda w: bind(lines, lambda line: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.char_length(t) - F.regexp_count(t, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda word: F.lower(word).isin(stop_words))).alias("stop_words"),
        F.regexp_count(t, F.lit("\\p{Lu}")).alias("upper"), F.regexp_count(t, F.lit("\\p{L}")).alias("letters"),
        F.size(line).alias("lines")))
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return bind(bind(words(t), counts), lambda c: F.struct(
        *[c[name].alias(name) for name in names],
        share(c["word_chars"], c["n_words"]).alias("mean_word_length"),
        share(c["n_symbols"], c["n_words"]).alias("symbols_per_word"),
        share(c["stop_words"], c["n_words"]).alias("stop_word_ratio"),
        share(c["upper"], c["letters"]).alias("upper_case_ratio"),
        share(c["n_dup_lines"], c["lines"]).alias("duplicate_line_ratio"),
        share(c["n_repeat_words"], c["n_words"]).alias("repeated_word_ratio")))


def verdict(m: Column, rules: tuple[Rule, ...]) -> Column:
    """The measures with ``base_failed`` (too short or repetitive) and ``kept``, the rule table as one condition."""
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    good = reduce(lambda a, b: a & b, [m[rule.measure].between(rule.least, rule.most) for rule in rules], ~failed)
    return F.struct(*[m[name].alias(name) for name in MEASURES], failed.alias("base_failed"), good.alias("kept"))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add all measures, ``base_failed`` and ``kept``."""
    judged = docs.withColumn("_quality", bind(measures(F.col(text)), lambda m: verdict(m, rules)))
    return judged.withColumns({name: F.col("_quality")[name] for name in (*MEASURES, "base_failed", "kept")}).drop("_quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *[rule.measure for rule in RULES])
