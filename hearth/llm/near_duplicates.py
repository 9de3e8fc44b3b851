"""Near-duplicate documents: links between texts of almost equal shingle sets, and their groups.

Every text gets a bottom-k sketch of its word shingles under one hash function. Texts
with equal sets are one class and go on as one. Inverted lists of retained values bring
classes together; the sketch of the union estimates how alike two are; what passes is
confirmed on the full sets. Groups are the connected components of the links.

Two linked texts share at least half of their retained values (at 32 values, but for a
chance of 3 in 100,000 just at 80 %, and below one in a million at 85 %). So each class enters only the lists of the rarer half of
its values: one of them must be common, and lists of passages that many texts quote stay
short. Short lists give all their pairs. In a long list every class is first compared
with one pivot, for some rounds with changing pivots. Classes of lists that still hold
several groups then enter new lists by their full sets: linked sets have all but a small
part in common, so the rarest few shingles of each suffice, and no link is lost.

Defined results: a text without words links with nothing; rows without doc_id stay
single; rows that repeat a doc_id are one document. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import read_table, written
from hearth.llm.fingerprints import resemblance
from hearth.llm.texts import blocks, shingle_sets, text_bytes

SHINGLE = 5
RETAINED = 32
SHORT_LIST = 8
PIVOT_ROUNDS = 2
BLOCK_BYTES = 1 << 20


def sketches(docs: DataFrame, k: int | None = RETAINED) -> DataFrame:
    """Per document: n_shingles, a digest of the whole set, and its k smallest hashes (all for None).

    Hashes lose their lowest bit, so that as signed numbers they keep their order.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            for first, last in blocks(ends, BLOCK_BYTES):
                sets = shingle_sets(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first], SHINGLE)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][first:last], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([(s[:k] >> np.uint64(1)).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


def inverted_lists(classes: DataFrame, common: float) -> DataFrame:
    """Rows (value, id, n, length, place, size): the lists that a class enters, and how long each is.

    Linked classes have at least the share ``common`` of their values in common, so each
    enters the lists of its rarest values only, as many as must hold one of these.
    ``place`` is the value's place among the ``size`` values of its class by rarity.
    """
    entries = classes.select("id", "n", F.explode("sketch").alias("value"))
    lengths = entries.groupBy("value").agg(F.count("*").alias("length"))
    by_rarity = F.array_sort(F.collect_list(F.struct("length", "value")))
    rare = F.slice(F.col("entries"), F.lit(1), F.size("entries") - F.ceil(F.size("entries") * common).cast("int") + 1)
    entered = (entries.join(lengths, "value").groupBy("id", "n").agg(by_rarity.alias("entries"))
               .select("id", "n", F.size("entries").alias("size"), F.posexplode(rare).alias("place", "entry"))
               .where("entry.length > 1"))
    return entered.select("entry.value", "id", "n", "entry.length", "place", "size")


def pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def same_size(x: Column, y: Column, percent: int) -> Column:
    return 100 * F.least(x, y) >= percent * F.greatest(x, y)


def pairs_within(lists: DataFrame, percent: int, needed: float) -> DataFrame:
    """Pairs of each list whose classes have different groups and can still be alike enough.

    Linked classes have at least ``needed`` of the sum of their sizes in common. From the
    first value that two have in common, by rarity, at most the rest of either is common too.
    """
    x, y = lists.alias("x"), lists.alias("y")
    alike = (F.col("x.value") == F.col("y.value")) & (F.col("x.id") < F.col("y.id")) & (
        F.col("x.label") != F.col("y.label")) & same_size(F.col("x.n"), F.col("y.n"), percent) & (
        F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
        >= needed * (F.col("x.size") + F.col("y.size")) - 1e-6)
    return x.join(y, alike).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def pairs_with_pivot(lists: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each class of a list with the list's pivot, which changes with ``turn``."""
    draw = F.struct(F.xxhash64("id", F.lit(turn)), F.col("id").alias("id"), F.col("n").alias("n"), F.col("label").alias("label"))
    pivots = lists.groupBy("value").agg(F.min(draw).alias("pivot"))
    apart = (F.col("id") != F.col("pivot.id")) & (F.col("label") != F.col("pivot.label"))
    return (lists.join(pivots, "value").where(apart & same_size(F.col("n"), F.col("pivot.n"), percent))
            .select(*pair(F.col("id"), F.col("pivot.id"))).distinct())


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs that are links: first by the sketch of the union, then on full shingle sets."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    likely = (pairs.join(side("a"), "a").join(side("b"), "b")
              .where(resemblance(F.col("sketch_a"), F.col("sketch_b"), RETAINED) >= 0.5).select("a", "b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(0, len(batch), 256):
                sets = [shingle_sets(*text_bytes(batch[c][i:i + 256]), SHINGLE) for c in ("text_a", "text_b")]
                for a, b in zip(*sets):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    text = lambda name: docs.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return likely.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        verify, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): rows (id, label), the label being the smallest id.

    Each step hangs all larger neighbours of a node, then all smaller ones, under the
    smallest; the links turn into stars in a number of steps that grows with the logarithm
    of the longest chain.
    """
    links, before = written(links.select(*pair(F.col("a"), F.col("b"))).distinct(), "links"), None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        up = both.join(least, "node").where("other > node").select(
            F.col("other").alias("a"), F.least("node", "least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a")
        down = down.select("b", "least").where("b != least").union(least.select("a", "least")).distinct()
        links = written(down.toDF("b", "a").select("a", "b"), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("label"))
        before = now


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked when their common shingles are at least ``percent`` % of
    all their shingles. ``component_id`` is the smallest doc_id of the group, and that
    document is the one kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = written(sketches(docs), "sketches")
    order = F.struct(F.col("doc_id"), F.col("n_shingles"), F.col("sketch"))
    classes = sketched.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(F.min(order).alias("first"))
    classes = written(classes.select(F.col("first.doc_id").alias("id"), F.col("first.n_shingles").alias("n"),
                                     "first.sketch", "set_key"), "classes")
    lists = written(inverted_lists(classes, 0.5), "lists")
    single = lists.withColumn("label", F.col("id"))
    short = pairs_within(single.where(F.col("length") <= SHORT_LIST), percent, 0.25)
    links = confirmed(short, classes, docs, percent)
    links = written(links, "links")
    groups = components(links)
    mixed = regrouped(single.where(F.col("length") > SHORT_LIST), groups)
    for turn in range(PIVOT_ROUNDS + 1):
        if mixed.isEmpty():
            break
        if turn < PIVOT_ROUNDS:
            pairs = pairs_with_pivot(mixed, turn, percent)
        else:
            pairs = pairs_within(full_lists(mixed, docs, percent), percent, percent / (100 + percent))
        links = links.union(written(confirmed(pairs, classes, docs, percent), "links"))
        groups = components(links)
        mixed = regrouped(mixed, groups)
    found = (classes.join(groups, "id", "left")
             .select("set_key", F.coalesce("label", "id").alias("group_id")))
    out = sketched.join(found, "set_key", "left")
    component = F.coalesce("group_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def full_lists(lists: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """New lists for the classes of ``lists``, by the rarest shingles of their full sets."""
    classes = lists.select("id", "label").distinct()
    sets = sketches(docs.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), None)
    sets = written(sets.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch"), "sets")
    return inverted_lists(sets, percent / 100).join(classes, "id")


def regrouped(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists with their classes' present groups, without lists that are of one group by now."""
    now = lists.drop("label").join(groups, "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed = now.groupBy("value").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    return written(now.join(mixed.select("value"), "value", "left_semi"), "lists")


def distinct_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    kept = near_duplicates(docs, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
