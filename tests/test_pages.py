"""Fields of listing pages, on pages made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from hearth.plans import fields
from hearth.sources.store import Table

LABELS = {"Asking Price": "€490,000", "Beds": "2 Beds", "Baths": "1 Bath", "Property Type": "Semi-D", "Energy Rating": "C1",
          "Eircode": "H11 0F23", "Local Property Tax": "--", "Agency Name": "Tea &amp; <b>Sons</b>", "Agency Contact": " 01 555 "}
REGISTER = '<h1 class="card-title">1 Low Road, Town</h1>' + "".join(f"<div><p>{k}</p><h4>{v}</h4></div>" for k, v in LABELS.items())
TABLE = """<table class="table table-hover table-striped"><tr><th>Change</th><th>Price</th><th></th><th>Date</th></tr>
<tr><td>Sold</td><td>€491,000</td><td><i>x</i></td><td>Sun Apr 30 2023</td></tr>
<tr><td>Created</td><td>POA</td><td></td><td>Tue Nov 22 2022</td></tr><tr><td>Created</td><td>€1"""
PORTAL = """<h1>6 High Street</h1><b class="brochure__price">€670,000</b><span>5 beds</span><span>3 baths</span>
<span>1,167.5 m²</span><p>BER: C2<br>BER No: 1</p><a href="/about">a</a><a href="https://portal.example/for-sale/6/317">b</a>
<a href="/about">c</a><a href="https://portal.example/for-sale/7/318">d</a>"""


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pages")
    texts = [(1, 200, REGISTER + TABLE), (2, 200, PORTAL), (3, 404, PORTAL), (4, 503, None), (5, 200, REGISTER[:120]), (6, 200, ""),
             (7, 200, REGISTER)]
    rows = [(i, f"https://site.example/{i}", dt.datetime(2025, 1, 1), status, html) for i, status, html in texts]
    spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string").write.parquet(
        f"{folder}/listing_pages.parquet")
    return str(folder)


def test_input_map_holds_the_fields_that_a_listing_has(spark, odd):
    rows = fields.listing_input_map(spark, odd)
    name = next(c for c, kind in rows.dtypes if kind.startswith("map"))
    assert rows.count() > 100 and rows.where(f"exists(map_values({name}), v -> v is null)").count() == 0
