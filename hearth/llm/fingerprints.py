"""Document fingerprints: the k smallest hashes of a text's word shingles.

A sketch keeps the bottom k of all distinct shingle hashes. Sketches of parts merge
into the sketch of the whole, and two sketches estimate how much their texts have
in common. Everything is built from Spark's own functions.

Defined results: a null or empty text has an empty sketch; a text with fewer words
than a shingle has one shingle, its whole word sequence. Two empty sketches resemble
each other fully, an empty and another not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import sha256_hex, words

SHINGLE = 5
K = 128


def with_sketch(docs: DataFrame, text: str = "text", into: str = "sketch", k: int = K,
                shingle: int = SHINGLE) -> DataFrame:
    """Add the sketch of a text column as an ascending array of at most ``k`` hashes."""
    w = f"{into}_words"
    places = F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0)))
    hashes = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(shingle)]))
    sketch = F.slice(F.array_sort(F.array_distinct(hashes)), 1, k)
    empty = F.array().cast("array<bigint>")
    return docs.withColumn(w, words(F.col(text))).withColumn(
        into, F.when(F.size(w) == 0, empty).otherwise(sketch)).drop(w)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles: common values among the bottom k of both sketches."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, k)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.greatest(F.size(union), F.lit(1)))


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    reach = F.element_at(sketch, -1).cast("double") / 2.0 ** 64 + 0.5
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too."""
    alike, n_a, n_b = resemblance(a, b, k), distinct_shingles(a, k), distinct_shingles(b, k)
    return F.when(n_a == 0, 1.0).otherwise(
        F.least(F.lit(1.0), alike * (n_a + n_b) / (1 + alike) / F.greatest(n_a, F.lit(1.0))))


def merged_sketches(parts: DataFrame, key: str, sketch: str = "sketch", k: int = K) -> DataFrame:
    """The sketch of each key's parts taken together.

    Only k values of a key leave a task, however many parts the key has.
    """
    values = parts.select(key, F.explode(sketch).alias("value"))
    lowest = Window.partitionBy(key).orderBy("value")
    merged = values.withColumn("rank", F.dense_rank().over(lowest)).where(F.col("rank") <= k)
    merged = merged.groupBy(key).agg(F.array_sort(F.collect_set("value")).alias(sketch))
    empty = parts.groupBy(key).agg(F.lit(1).alias("parts"))
    return empty.join(merged, empty[key].eqNullSafe(merged[key]), "left").select(
        empty[key], F.coalesce(F.col(sketch), F.array().cast("array<bigint>")).alias(sketch))


def as_text(sketch: Column) -> Column:
    """A sketch as one string: 16 hexadecimal digits a value."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def edit_likeness(edits: DataFrame) -> DataFrame:
    """Fingerprints of texts, of edited versions, and their estimated likeness.

    ``edits`` has doc_id, text, edited_text and next_sketch, the sketch of another
    text to compare with; ``sketch`` is taken over where it is there already.
    """
    rows = edits if "sketch" in edits.columns else with_sketch(edits)
    rows = with_sketch(rows, "edited_text", "edited_sketch")
    return rows.select(
        "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        sha256_hex(F.col("edited_text")).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
