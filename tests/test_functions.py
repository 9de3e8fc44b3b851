"""Column functions on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearth.functions import text as tx
from hearth.functions.dates import parse_history_date
from hearth.operators.history import with_price_details


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_money(spark):
    got = _one(spark, tx.parse_money, ["€450,000", "450000", " €450,000 ", "€1,250.50", "POA", "--", "", None,
                                       "1.2.3", "€", ".5"])
    assert got == [450000.0, 450000.0, 450000.0, 1250.5, None, None, None, None, None, None, 0.5]


def test_first_int(spark):
    assert _one(spark, tx.first_int, ["3 Beds", "1 Bed", "2", "--", "", None, "Beds: 10"]) == [3, 1, 2, None, None,
                                                                                                None, 10]


def test_clean_text_and_keys(spark):
    assert _one(spark, tx.clean_text, ["  a   b ", "--", "N/A", "", None]) == ["a b", None, None, None, None]
    assert _one(spark, tx.address_key, ["  1 Main  ST , Town "]) == ["1 main st, town"]
    assert _one(spark, tx.eircode, ["d02 x285", "D02X2851", None]) == ["D02 X285", None, None]
    assert _one(spark, tx.capitalise_words, ["semi-d", "END OF terrace"]) == ["Semi-D", "End Of Terrace"]
    assert _one(spark, tx.slugify, [" Cnoc na Gréine, Co. X "]) == ["cnoc-na-gréine--co--x"]


def test_history_dates(spark):
    got = _one(spark, parse_history_date, ["Mon Sep 02 2024", "Sep 2 2024", "Tue Sep 2 2024", "2024-09-02",
                                           "garbage", None])
    assert got == [dt.date(2024, 9, 2)] * 3 + [None, None, None]


def test_price_details_example(spark):
    text = ("Sold, €450,000, Mon Sep 02 2024; Sale Agreed, €440,000, Thu Aug 01 2024; "
            "Created, €430,000, Mon Jul 01 2024")
    rows = [(1, text), (2, None), (3, "junk"), (4, "sold, €300,000, Jan 5 2023;Created, €280,000, Dec 1 2022"),
            (5, "Price Drop, €200,000, Feb 01 2024; Created, €210,000, Jan 01 2024")]
    df = spark.createDataFrame(rows, "id int, price_changes string")
    got = {r.id: (r.sold_price, r.sold_date, r.asking_at_sale, r.first_list_date)
           for r in with_price_details(df).collect()}
    assert got[1] == (450000.0, dt.date(2024, 9, 2), 440000.0, dt.date(2024, 9, 2))
    assert got[2] == (None, None, None, None)
    assert got[3] == (None, None, None, None)
    assert got[4] == (300000.0, dt.date(2023, 1, 5), 280000.0, dt.date(2023, 1, 5))
    assert got[5] == (None, None, None, dt.date(2024, 1, 1))
