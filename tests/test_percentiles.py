"""Exact percentiles equal the plain ones in groups larger than the summary is accurate for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearth.operators.percentiles import exact_percentiles

SHARES = [0.0, 0.01, 0.25, 0.5, 0.999, 1.0]


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_equal_to_plain_percentiles(spark, accuracy):
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 100 == 1, "few").when(F.col("id") % 3 == 1, "ties")
    value = (F.when(F.col("id") % 7 == 0, None).when(key == "ties", F.col("id") % 5)
             .otherwise(F.pow(F.pmod(F.hash("id"), F.lit(9973)), 3)))
    rows = spark.range(20_011).select(key.alias("k"), value.cast("double").alias("x"))
    rows = rows.union(spark.sql("select 'one', 4.0D union all select 'none', cast(null as double)"))
    plain = {r.k: r.q for r in rows.groupBy("k").agg(F.percentile("x", SHARES).alias("q")).collect() if r.q}
    got = {r.k: r.quantiles for r in exact_percentiles(rows, "k", "x", SHARES, accuracy).collect()}
    assert set(got) == set(plain) == {"hot", "few", "ties", "one", None}
    assert all(got[k] == pytest.approx(plain[k], rel=1e-12) for k in plain)
