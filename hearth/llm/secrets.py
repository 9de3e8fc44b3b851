"""Find secrets in texts: known forms, and strings that look random.

Known forms are assignments to password-like names, cloud access keys and long
hexadecimal runs. Beyond them, every long run of key characters is a candidate: a
window slides over it, character counts are kept up to date as it moves, and the
run is reported when the Shannon entropy of some window reaches the level set for
its character class. An allow-list suppresses candidates that are known to be
harmless; so does a known form that covers half of the run or more. Everything is
built from Spark's own functions.

Spans are in code points, the end exclusive. Defined results: null and empty texts
have no secrets. Input columns of the same name as a result are replaced.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import read_table

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = "AKIA[A-Z0-9]+"
HEX_RUN = "[0-9a-f]{16,}"
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
# Least entropy in bits of a 20-character window, by the characters of the run.
LEVELS = (("^[0-9a-fA-F]+$", 3.0), ("^[A-Za-z0-9]+$", 3.7), ("", 3.9))
# Runs that are never secrets: numbers and identifiers of rows.
ALLOWED = ("^[0-9]+$", "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
# Letters in the case of words, also of several written together: plain, Capital, UPPER, camelCase, parseURL, IDs.
WORD = "[A-Z]*[a-z]*(?:[A-Z]+[a-z]{2,})*+[A-Z]*s?"
JOINED_WORDS = f"^{WORD}(?:[-_/=]{WORD})*+$"
CAMEL_CASE = "^[A-Z]*[a-z]+(?:[A-Z]+[a-z]{2,})++[A-Z]*s?$"
# The part between separators that says it is a placeholder; what stands beside it may still be a secret.
PLACEHOLDER = ("(?i)(?:^|[-+/_=]|(?<=[-+/_=]))[A-Za-z0-9]*?(?:example|placeholder|changeme)[A-Za-z0-9]*+[-+/_=]?")
KINDS = ("assign", "access", "hex", "entropy")


def entropy_peak(run: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy of a window sliding over an ASCII string; 0 for a shorter string.

    The entropy falls as the sum of c * log2(c) over the window's character counts c grows.
    """
    sums = [0.0] + [c * log2(c) for c in range(1, window + 2)]
    gain = F.array(*[F.lit(after - before) for before, after in zip(sums, sums[1:])])
    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c))
    steps = F.transform(F.array(codes), lambda c: F.zip_with(
        c, F.slice(F.concat(F.array_repeat(F.lit(-1), window), c), F.lit(1), F.size(c)),
        lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves"))))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(sums[window]).alias("least"))

    def slide(state: Column, step: Column) -> Column:
        # A character enters and, once the window is full, one leaves: two counts change.
        enters, leaves, full = step["enters"], step["leaves"], step["leaves"] >= 0
        changed = state["sum"] + F.get(gain, F.get(state["counts"], enters)) - F.when(
            full, F.get(gain, F.get(state["counts"], leaves) - 1)).otherwise(0.0)
        counts = F.transform(state["counts"], lambda c, at: F.when(at == enters, c + 1).when(at == leaves, c - 1).otherwise(c))
        return F.when(enters == leaves, F.struct(
            state["counts"].alias("counts"), state["sum"].alias("sum"), F.least(state["least"], state["sum"]).alias("least"),
        )).otherwise(F.struct(
            counts.alias("counts"), changed.alias("sum"),
            F.when(full, F.least(state["least"], state["sum"])).otherwise(state["least"]).alias("least")))

    peak = F.aggregate(F.get(steps, F.lit(0)), start, slide,
                       lambda s: F.lit(log2(window)) - F.least(s["least"], s["sum"]) / window)
    return F.when(F.char_length(run) < window, 0.0).otherwise(peak)


def looks_random(run: Column) -> Column:
    """Whether some window of a run is random, placeholders left out."""
    return F.exists(F.split(run, PLACEHOLDER), part_looks_random)


def part_looks_random(run: Column) -> Column:
    """Words that are joined have many different letters together, so each is judged by itself."""
    level = reduce(lambda rest, rule: F.when(run.rlike(rule[0]), rule[1]).otherwise(rest), reversed(LEVELS), F.lit(99.0))
    allowed = reduce(lambda a, b: a | b, [run.rlike(pattern) for pattern in ALLOWED])
    random_word = F.exists(F.split(run, "[-_/=]"), lambda w: (F.char_length(w) >= WINDOW) & ~w.rlike(CAMEL_CASE) & (
        entropy_peak(w) >= LEVELS[1][1]))
    return (F.when(allowed | (F.char_length(run) < WINDOW), False).when(run.rlike(JOINED_WORDS), random_word)
            .otherwise(entropy_peak(run) >= level))


def matches(text: Column, pattern: str, kind: str, keep=None, group: int = 0) -> Column:
    """All leftmost matches of a pattern whose ``group`` satisfies ``keep``, with places.

    The text between the matches gives the places: a match starts after all gaps
    and matches before it.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("match"), tested.alias("tested"))
    span = "array<struct<start:int,rank:int,kind:string,end:int>>"
    found = F.aggregate(
        F.filter(parts, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + F.char_length(p["gap"]) + F.char_length(p["match"])).alias("at"),
            F.when(keep(p["tested"]) if keep else F.lit(True), F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.char_length(p["gap"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                F.lit(kind).alias("kind"),
                (s["at"] + F.char_length(p["gap"]) + F.char_length(p["match"])).alias("end")))))
            .otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(span))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``known_secrets`` (known forms) and ``secrets`` (those and random-looking runs), by start."""
    t = F.coalesce(F.col(text), F.lit(""))
    known = F.array_sort(F.concat(
        matches(t, ASSIGNMENT, "assign", lambda value: F.char_length(value) >= 12, group=2),
        matches(t, ACCESS_KEY, "access", lambda key: F.char_length(key) >= 18),
        matches(t, HEX_RUN, "hex")))
    random = F.filter(matches(t, CANDIDATE, "entropy", looks_random), lambda r: ~F.exists(
        "known_secrets", lambda k: 2 * (F.least(k["end"], r["end"]) - F.greatest(k["start"], r["start"])) >= r["end"] - r["start"]))
    return docs.withColumn("known_secrets", known).withColumn(
        "secrets", F.array_sort(F.concat("known_secrets", random)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(span_text(F.col("known_secrets")), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))
