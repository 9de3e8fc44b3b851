"""Nearest vectors against the distances to all rows."""

from __future__ import annotations

import numpy as np
import pytest

from hearth.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, query_id, k):
    own = next(v for i, v in rows if i == query_id)
    apart = lambda v: float(np.sqrt(np.square(np.float64(np.float32(v)) - np.float64(np.float32(own))).sum()))
    return sorted((round(apart(v), 9), i) for i, v in rows if i != query_id)[:k]


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).round(1).tolist()) for i in range(60)]
    rows += [(100 + i, rows[7][1]) for i in range(30)] 
    odd = [(200, None), (201, [0.0] * 4), (202, [1.0, None, 1.0, 1.0]), (203, [float("nan")] * 4), (204, [1.0]),
           (205, [float("inf"), 1.0, 1.0, 1.0]), (None, [1.0] * 4), (206, []), rows[3], (3, [9.0] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    found = neighbours.nearest(table, table, k=5).collect()
    asked = {i for i, _ in rows}
    assert {r["query_id"] for r in found} == asked
    for query in asked:
        got = sorted((r["rank"], round(r["score"], 9), r["vec_id"]) for r in found if r["query_id"] == query)
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        assert [g[1:] for g in got] == brute_force(rows, query, 5)
    assert neighbours.nearest(table.limit(0), table, k=5).count() == 0
    few = table.where("vec_id in (1, 2, 3)").dropDuplicates(["vec_id"])
    assert neighbours.nearest(few, few, k=5).count() == 6


@pytest.mark.parametrize("clusters", [5, 3000])
def test_recall(spark, clusters, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(clusters, 16))
    x = (centres[rng.integers(0, clusters, 3000)] + 0.2 * rng.normal(size=(3000, 16))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], SCHEMA)
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for i in range(0, 3000, 20):
        distance = np.square(np.float64(x) - x[i]).sum(axis=1)
        distance[i] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(found[found.query_id == i].vec_id))
    assert len(found) == 1500 and hits >= 0.9 * 1500
