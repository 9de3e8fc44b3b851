"""Jobs whose result is defined up to a tolerance or by its properties."""

from __future__ import annotations

import pandas as pd

from hearth.plans import listings, profiling
from hearth.functions import text as tx
from pyspark.sql import functions as F


def test_town_deciles_within_rank_error(spark, sf0001):
    got = profiling.approx_town_price_quantiles(spark, sf0001).toPandas()
    clean = listings.listing_ingest_clean(spark, sf0001).where(
        F.col("sold_price").isNotNull() & F.col("address").isNotNull())
    vals = clean.select(tx.town_of(F.col("address")).alias("town"), "sold_price").toPandas()
    for town, grp in vals.groupby("town"):
        xs = sorted(grp.sold_price)
        rows = got[got.town == town]
        assert len(rows) == 9 and (rows.n == len(xs)).all()
        for _, r in rows.iterrows():
            ranks = [i + 1 for i, x in enumerate(xs) if x == r.value]
            assert ranks and min(abs(k - r.q * len(xs)) for k in ranks) <= 0.01 * len(xs) + 1
