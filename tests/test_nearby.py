"""Metrics around each subject against plain sums over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from hearth.operators import nearby
from hearth.operators.nearby import Metric, day_number

SCHEMA = "url string, latitude double, longitude double, price double, day date, kind string"
METRICS = {
    "n": Metric("count", 1),
    "priced": Metric("count", 3, "price"),
    "mean": Metric("mean", 3, "price"),
    "variance": Metric("variance", 3, "price"),
    "median": Metric(0.5, 3, "price"),
    "upper": Metric(0.75, 5, "price", day="sold", since="from"),
    "between": Metric("count", 5, "price", day="sold", since="from", until="to"),
    "kinds": Metric("counts", 3, by="kind"),
    "spent": Metric("sums", 5, "price", by="kind", day="sold", since="from"),
}


def haversine(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    x = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, x)))


def brute_force(rows, row):
    day = row[4] and row[4].toordinal()
    near = [(haversine(row[1:3], n[1:3]), n) for n in rows if n[1] is not None and row[1] is not None]

    def values(km, low=None, high=None):
        return [n for d, n in near if d <= km and (low is None or day and n[4] and n[4].toordinal() >= day + low)
                and (high is None or day and n[4] and n[4].toordinal() <= day + high)]

    price = lambda found: [n[3] for n in found if n[3] is not None]
    p3, since = price(values(3)), values(5, -90)
    kinds, spent = {}, {}
    for n in values(3):
        if n[5]:
            kinds[n[5]] = kinds.get(n[5], 0) + 1
    for n in since:
        if n[5] and n[3] is not None:
            spent[n[5]] = spent.get(n[5], 0) + n[3]
    return [len(values(1)), len(p3), np.mean(p3) if p3 else None, np.var(p3, ddof=1) if len(p3) > 1 else None,
            np.median(p3) if p3 else None, np.percentile(price(since), 75) if price(since) else None,
            len(price(values(5, -90, 0))), kinds, spent]


@pytest.mark.parametrize("centre", [(53.35, -6.26), (-17.0, 179.99), (89.98, 10.0)])
def test_equals_all_pairs(spark, centre, monkeypatch):
    import datetime as dt

    monkeypatch.setattr(nearby, "SUBJECTS_PER_TASK", 60)
    rng = np.random.default_rng(int(centre[0]) + 100)
    rows = []
    for i in range(400):
        lat, lon = centre[0] + rng.normal() * 0.02, centre[1] + rng.normal() * 0.03 / max(0.01, math.cos(math.radians(centre[0])))
        rows.append((f"u{i}", min(90.0, lat), (lon + 180) % 360 - 180, float(rng.integers(1, 50)) if i % 7 else None,
                     dt.date(2024, 1, 1) + dt.timedelta(int(rng.integers(0, 500))) if i % 5 else None,
                     rng.choice(["flat", "house", None])))
    rows += [("twin", *rows[0][1:]), ("nowhere", None, None, 5.0, dt.date(2024, 5, 1), "flat"), ("alone", 10.0, 10.0, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    sold = day_number(table["day"])
    got = nearby.nearby(table.select("*", (sold - 90).alias("from"), sold.alias("to")),
                        table.withColumn("sold", sold), METRICS).collect()
    assert len(got) == len(rows)
    want = {row[0]: brute_force(rows, row) for row in rows}
    for found in got:
        for name, x, y in zip(METRICS, list(found)[1:], want[found["url"]]):
            assert x == (pytest.approx(y, rel=1e-9) if y is not None else None), (found["url"], name)


def test_without_rows(spark):
    table = spark.createDataFrame([("a", 1.0, 1.0, 1.0, None, "x")], SCHEMA)
    metrics = {"n": Metric("count", 1), "mean": Metric("mean", 1, "price")}
    assert [tuple(r) for r in nearby.nearby(table, table.limit(0), metrics).collect()] == [("a", 0, None)]
    assert nearby.nearby(table.limit(0), table, metrics).count() == 0


def test_copies_of_neighbours_do_not_grow_with_the_square(spark, monkeypatch):
    monkeypatch.setattr(nearby, "SUBJECTS_PER_TASK", 1)
    places = spark.range(600).selectExpr("id as subject", "50 + id % 7 / 1e4 as latitude", "5 + id % 11 / 1e4 as longitude")

    def counted(subjects, neighbours):
        return pa.table({"subjects": [len(subjects)], "neighbours": [len(neighbours)]})

    tasks = nearby.by_cell(places, places.drop("subject"), 5, counted, "subjects bigint, neighbours bigint").collect()
    assert sum(t.subjects for t in tasks) == 600
    assert sum(t.neighbours for t in tasks) <= 40 * 600


def test_equal_values_have_their_own_mean_and_no_variance(spark):
    near = [(f"a{i}", 1.0, 1.0 + i / 1e4, 85.37, None, None) for i in range(7)]
    far = [(f"b{i}", 2.0, 1.0 + i / 1e4, 0.1, None, None) for i in range(3)] + [("c", 1.06, 1.0, 3123.77, None, None)]
    table = spark.createDataFrame(near + far, SCHEMA)
    found = nearby.nearby(table, table, {"mean": Metric("mean", 5, "price"), "variance": Metric("variance", 5, "price")}).collect()
    assert {tuple(r) for r in found if r.url != "c"} == {(row[0], row[3], 0.0) for row in near + far[:3]}


def test_parts_of_a_dense_cell_lie_close_together(spark, monkeypatch):
    monkeypatch.setattr(nearby, "SUBJECTS_PER_TASK", 50)
    rng = np.random.default_rng(3)
    rows = [(i, 53.34 + float(a), -6.26 + float(b)) for i, (a, b) in enumerate(rng.uniform(0, 0.04, (600, 2)))]
    homes = spark.createDataFrame(rows, "subject long, latitude double, longitude double")

    def work(subjects, neighbours):
        span = np.ptp(subjects["latitude"].to_numpy())
        return pa.table({"subject": subjects["subject"], "span": np.full(len(subjects), span)})

    found = nearby.by_cell(homes, homes, 5, work, "subject long, span double").collect()
    assert sorted(r["subject"] for r in found) == list(range(600))
    assert max(r["span"] for r in found) < 0.025


def test_places_on_the_circle_are_told_apart_exactly():
    rng = np.random.default_rng(5)
    angle, away = rng.uniform(0, 2 * np.pi, 3000), 5 * (1 + rng.normal(size=3000) * 1e-8)
    table = pa.table({"latitude": 53 + np.sin(angle) * away / 111.19, "longitude": -6 + np.cos(angle) * away / 66.92})
    around = nearby.Neighbours(nearby.columns(table, {"latitude", "longitude"}))
    homes = nearby.columns(pa.table({"latitude": [53.0, 53.01], "longitude": [-6.0, -6.0]}), {"latitude", "longitude"})
    area, everything = nearby.Area(homes, around, {"n": Metric("count", 5)}), np.arange(3000)
    pairs = np.stack([area.near(np.full(3000, i), everything) for i in range(2)])
    assert 0 < pairs[0].sum() < 3000
    assert (area.all_near(np.arange(2), everything) == pairs).all()


def test_kept_columns_travel_with_their_subject(spark):
    table = spark.createDataFrame([("a", 1.0, 1.0, 5.0, None, "flat"), ("b", None, None, 7.0, None, None)], SCHEMA)
    found = nearby.nearby(table, table, {"n": Metric("count", 1)}, keep=["kind", "price", "latitude"])
    assert found.columns == ["url", "kind", "price", "latitude", "n"]
    assert {tuple(r) for r in found.collect()} == {("a", "flat", 5.0, 1.0, 1), ("b", None, 7.0, None, 0)}
