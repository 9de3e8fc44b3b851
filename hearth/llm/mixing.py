"""Mix sources to target weights: how often each document enters the training mix.

Every source gets a word budget. Its documents are put in a random but fixed
order (a hash of the row), running totals of their sizes are formed, and the
order is cut exactly where the budget ends; a budget beyond the source's size
repeats whole epochs first. The document at the cut counts with the words that
still fit.

The order is split into hash ranges, so running totals come from two small
steps (totals of ranges, then totals inside a range) and no source, however
large, is sorted in one task.

Defined results: null text has size 0 and is never repeated; a null source is a
source of its own, after all others; rows repeated in full share what they get;
an empty table gives an empty mix. Extra columns pass through ``mixed_documents``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import SPACE, read_table, word_count, written

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
RANGE_ROWS = 2_000


def source_budgets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float] = WEIGHTS,
                   share: float = 1.0, max_epochs: float = MAX_EPOCHS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order (null last) take the weights in turn. They share
    ``share`` of all words; what a source can't give within ``max_epochs`` of its
    size goes to the others by weight, until all fit.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(order)}
    size = dict(order)
    left, budget = share * sum(size.values()), {}
    open_sources = [name for name, _ in order]
    while open_sources:
        total = sum(weight[name] for name in open_sources)
        full = [name for name in open_sources if left * weight[name] / total > max_epochs * size[name]]
        if not full:
            return budget | {name: left * weight[name] / total for name in open_sources}
        budget |= {name: max_epochs * size[name] for name in full}
        left -= sum(max_epochs * size[name] for name in full)
        open_sources = [name for name in open_sources if name not in full]
    return budget


def take(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
         max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add source_size, target and taken to rows of (source, size, draw, ...).

    ``draw`` is the row's random key. The rows must not change between reads.
    """
    spark = sized.sparkSession
    # Sources are configured corpora: their list is small, unlike their documents.
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    budget = source_budgets([(r["source"], r["size"]) for r in totals], weights, share, max_epochs)
    plan = spark.createDataFrame([(r["source"], r["size"], float(budget[r["source"]])) for r in totals],
                                 "source string, source_size long, target double")
    ranges = max(1, max((r["n"] for r in totals), default=0) // RANGE_ROWS)
    high = F.shiftright("draw", 32) + F.lit(1 << 31)
    rows = sized.withColumn("slot", F.shiftright(high * F.lit(ranges), 32))
    in_order = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
              .withColumn("slot_start", F.coalesce(F.sum("slot_size").over(in_order), F.lit(0))).drop("slot_size"))
    starts = starts.join(plan, starts.source.eqNullSafe(plan.source)).drop(plan.source)
    inside = Window.partitionBy("source", "slot").orderBy("draw")
    placed = rows.withColumns({
        "before": F.coalesce(F.sum("size").over(inside.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "repeats": F.count("*").over(inside.rangeBetween(0, 0))})
    placed = placed.join(starts, placed.source.eqNullSafe(starts.source) & (placed.slot == starts.slot))
    placed = placed.drop(starts.source, starts.slot)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    fits = F.greatest(F.lit(0), F.least(F.col("size") * F.col("repeats"), rest - F.col("slot_start") - F.col("before")))
    return placed.withColumn("taken", (epochs * F.col("size") + F.floor(fits / F.col("repeats"))).cast("long")).drop(
        "slot", "slot_start", "before", "repeats")


def sized_rows(docs: DataFrame, seed: int) -> DataFrame:
    """Size and random key of every row, fixed in a table of their own."""
    return written(docs.select("doc_id", F.col("source").cast("string"), word_count(F.col("text")).alias("size"),
                               draw_key(seed).alias("draw")), "mixing-sizes")


def draw_key(seed: int) -> Column:
    """A random key that depends on the row alone, so that reruns agree."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"), F.col("text"))


def mix(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, source."""
    return take(sized_rows(docs, seed), **plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    ends = F.split(text, f"(?<=[^\\x20\\x09-\\x0D])(?={SPACE})")
    return F.array_join(F.slice(ends, 1, n), "")


def mixed_documents(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row per copy that it takes.

    The one document per source at the cut appears with its first words only.
    """
    taken = take(sized_rows(docs, seed), **plan).where("taken > 0").select("draw", "size", "taken").distinct()
    rows = docs.select(draw_key(seed).alias("draw"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    out = rows.join(taken, "draw").select("row", "size", "taken", F.explode(copies).alias("copy"))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.when(left < F.col("size"), first_words(F.col("row.text"), left.cast("int"))).otherwise(F.col("row.text"))
    return out.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn, at most three epochs of each."""
    return mix(read_table(spark, folder, "documents"))
