"""The grid brings together exactly the pairs a brute-force scan finds."""

from __future__ import annotations

import math
import random

from hearth.functions.geo import EARTH_RADIUS_KM
from hearth.operators import nearby
from hearth.operators.nearby import Metric


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def _points(seed):
    rng = random.Random(seed)
    pts = []
    # a dense town, a spread region, the date line and high latitudes
    for i in range(150):
        pts.append((53.35 + rng.uniform(-0.05, 0.05), -6.26 + rng.uniform(-0.08, 0.08)))
    for i in range(100):
        pts.append((rng.uniform(51.0, 56.0), rng.uniform(-11.0, -5.0)))
    for i in range(60):
        pts.append((rng.uniform(-1, 1), rng.choice([179.99, -179.99]) + rng.uniform(-0.02, 0.02)))
    for i in range(60):
        pts.append((rng.uniform(88.5, 89.99), rng.uniform(-180, 180)))
    pts += [(None, 1.0), (2.0, None)]
    return pts


def pairs(spark, pts, r):
    """(subject, neighbour) within r km, read from each subject's counts by neighbour id."""
    rows = [(str(i), lat, lon) for i, (lat, lon) in enumerate(pts)]
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    found = nearby.nearby(df, df, {"ids": Metric("counts", r, by="id")}, key="id").collect()
    return {(int(x.id), int(n)) for x in found for n in x.ids}


def test_grid_join_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearby, "SUBJECTS_PER_TASK", 20)
    pts = _points(7)
    for r in (1.0, 5.0, 30.0):
        got = pairs(spark, pts, r)
        want = {(i, j) for i, a in enumerate(pts) for j, b in enumerate(pts)
                if None not in a and None not in b and _haversine(a, b) <= r - 1e-9}
        near_edge = {(i, j) for i, a in enumerate(pts) for j, b in enumerate(pts)
                     if None not in a and None not in b and abs(_haversine(a, b) - r) < 1e-9}
        assert want <= got and got - want <= near_edge


def test_pairs_do_not_depend_on_how_cells_are_split(spark, monkeypatch):
    pts = _points(11)
    whole = pairs(spark, pts, 5.0)
    monkeypatch.setattr(nearby, "SUBJECTS_PER_TASK", 7)
    assert pairs(spark, pts, 5.0) == whole


def test_plan_has_no_all_pairs_join(spark, sf0001):
    from hearth.plans import neighbourhood

    base = neighbourhood.neighbour_base(spark, sf0001)
    plan = neighbourhood.profile_metrics(base)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
