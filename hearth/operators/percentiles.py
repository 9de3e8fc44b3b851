"""Exact percentiles of large groups without holding a group's values in one task.

A mergeable summary first bounds where each percentile can lie. Values below that range
are only counted, and just the few inside it are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.sources.store import staged

# The summary's rank error is at most 1 / ACCURACY of a group; smaller groups are ordered whole.
ACCURACY = 10_000


def exact_percentiles(rows: DataFrame, key: str, value: str, shares: Sequence[float], accuracy: int = ACCURACY) -> DataFrame:
    """Per ``key`` (NULL is a key too): ``quantiles``, the values at ``shares``, interpolated between neighbours.

    NULL values don't count; a key without others has no row.
    """
    values = staged(rows.select(F.col(key).alias("key"), F.col(value).cast("double").alias("v")).where("v is not null"),
                    "percentile-values")
    ends = [min(1.0, max(0.0, share + side * 3 / accuracy)) for share in shares for side in (-1, 1)]
    summary = values.groupBy("key").agg(F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"),
                                        F.percentile_approx("v", ends, accuracy).alias("ends"))
    small = F.col("n") <= accuracy
    ranges = summary.select(F.col("key").alias("of"), F.explode(F.array(*[F.struct(
        F.lit(i).alias("i"), ((F.col("n") - 1) * F.lit(float(share))).alias("place"),
        F.when(small, F.col("least")).otherwise(F.get("ends", F.lit(2 * i))).alias("low"),
        F.when(small, F.col("most")).otherwise(F.get("ends", F.lit(2 * i + 1))).alias("high"))
        for i, share in enumerate(shares)])).alias("range")).select("of", "range.*")
    counts = values.groupBy("key", "v").agg(F.count("*").alias("n"))
    # All values below a range become one NULL row, which sorts before those inside.
    near = (counts.join(ranges, F.col("key").eqNullSafe(F.col("of"))).where("v <= high")
            .groupBy("key", "i", "place", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).agg(F.sum("n").alias("n")))
    upto = near.withColumn("upto", F.sum("n").over(Window.partitionBy("key", "i").orderBy("v")))
    at = lambda place: F.min(F.when(F.col("upto") > place, F.col("v")))
    found = upto.groupBy("key", "i", "place").agg(at(F.floor("place")).alias("a"), at(F.ceil("place")).alias("b"))
    quantile = F.col("a") + (F.col("b") - F.col("a")) * (F.col("place") - F.floor("place"))
    return (found.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("i", quantile.alias("value")))).alias("found"))
            .select(F.col("key").alias(key), F.col("found.value").alias("quantiles")))
