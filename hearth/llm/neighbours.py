"""Nearest vectors by a forest of random-projection trees.

The trees are fitted on a bounded sample of ``SAMPLE_ROWS`` vectors: each node is a plane
half way through its vectors, at right angles to the line between two random ones. All
rows are then put into the leaves. A query goes down all trees at once: one queue for the
whole forest holds the branches not taken, ordered by how far the query is from their
side, and gives the next leaf to visit. Distances to the rows of all visited leaves are
measured exactly. How many leaves to visit is learnt from the sample: as many as find
``RECALL`` of the true neighbours of sampled vectors. Vectors without structure thus get
many visits and clustered ones few.

Leaves and the queries that visit them are cut into blocks of bounded size, and each pair of
blocks is one group of work. Of equal vectors only the rows with the smallest ids can be
among the nearest, so the others leave before the search, and equal queries are searched once.

Defined results: null or zero vectors, vectors that hold null or non-finite numbers or are
of another length than most, and rows without id take no part. An id that repeats counts once,
with the smallest of its vectors. Extra columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.common import portions, read_table, written

TREES = 4
LEAF_ROWS = 1000
SAMPLE_ROWS = 16_384
SAMPLE_LEAF_ROWS = 16
SAMPLE_QUERIES = 200
RECALL = 0.96
BLOCK_ROWS = 8192
FOUND = "query bigint, found bigint, score double"


class Forest:
    """Complete binary trees; node i has the children 2i+1 and 2i+2, and leaves are numbered through all trees."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 7):
        rng, n = np.random.default_rng(seed), len(sample)
        trees = trees if depth else 1  # whole tables are one leaf
        self.depth, self.trees, self.leaves = depth, trees, 2 ** depth
        self.normals = np.zeros((trees, self.leaves - 1, sample.shape[1]))
        self.cuts = np.zeros((trees, self.leaves - 1))
        for t in range(trees):
            place = np.zeros(n, np.int64)
            for node in range(self.leaves - 1):
                here = np.flatnonzero(place == node)
                if len(here):
                    a, b = sample[rng.choice(here, 2)]
                    line = a - b if (a != b).any() else rng.normal(size=len(a))
                    self.normals[t, node] = line / np.linalg.norm(line)
                    side = sample[here] @ self.normals[t, node]
                    self.cuts[t, node] = np.median(side)
                    place[here] = 2 * node + 1 + (side > self.cuts[t, node])
        self.visits = 1

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.zeros((len(vectors), self.trees), np.int32)
        for t in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.normals[t, node])
                node = 2 * node + 1 + (side > self.cuts[t, node])
            out[:, t] = node - (self.leaves - 1) + t * self.leaves
        return out

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Leaves of all trees, nearest first: by the squared distances to the planes on whose far side they lie."""
        margins = self.normals @ query - self.cuts
        queue = [(0.0, t, 0) for t in range(self.trees)]
        while queue:
            far, t, node = heapq.heappop(queue)
            if node >= self.leaves - 1:
                yield node - (self.leaves - 1) + t * self.leaves
                continue
            margin = margins[t, node]
            near = 2 * node + 1 + int(margin > 0)
            heapq.heappush(queue, (far, t, near))
            heapq.heappush(queue, (far + margin * margin, t, 4 * node + 3 - near))

    def learn_visits(self, sample: np.ndarray, k: int, recall: float = RECALL, queries: int = SAMPLE_QUERIES) -> None:
        """Set ``visits`` so that the leaves visited hold that share of the sampled vectors' k nearest."""
        places, needed = self.places(sample), []
        for i in range(min(queries, len(sample))):
            distance = np.square(sample - sample[i]).sum(axis=1)
            distance[i] = np.inf
            nearest = places[np.argsort(distance)[:min(k, len(sample) - 1)]]
            turn = np.zeros(self.trees * self.leaves, np.int64)
            turn[np.fromiter(self.search(sample[i]), np.int64)] = np.arange(1, len(turn) + 1)
            needed.append(turn[nearest].min(axis=1))
        needed = np.sort(np.concatenate(needed)) if needed else np.zeros(0, np.int64)
        self.visits = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) if len(needed) else 1


def matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """The ids that take part in a search, each with one vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (rows.where(F.size("vector") == (sizes["size"] if sizes else 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def fit(rows: DataFrame, k: int) -> Forest | None:
    """The forest for all rows, from those with the smallest hashes of their ids."""
    n = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    if not n:
        return None
    sample = matrix(sample)
    wanted = min(n / LEAF_ROWS, len(sample) / SAMPLE_LEAF_ROWS)
    forest = Forest(sample, max(0, int(np.ceil(np.log2(max(1.0, wanted))))))
    forest.learn_visits(sample, k)
    return forest


def leaves(vector: Column, forest, visited: bool) -> Column:
    """The leaves that hold a vector, or those that it visits as a query."""

    @F.arrow_udf("array<int>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in portions(batches):
            trees, x = forest.value, matrix(batch)
            found = [[leaf for leaf, _ in zip(trees.search(q), range(trees.visits))] for q in x] if visited else list(
                trees.places(x))
            yield pa.array(found, pa.list_(pa.int32()))

    return find(vector)


def nearest_in_block(k: int):
    """For each query of a block its k nearest rows there, ties to the smaller id."""

    def measure(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query": [], "found": [], "score": []}
        if len(rows) and len(queries):
            ids, x = rows["id"].to_numpy(), matrix(rows["vector"].combine_chunks())
            wanted, squared = queries["query"].to_numpy(), np.square(x).sum(axis=1)
            y = matrix(queries["vector"].combine_chunks())
            for first in range(0, len(y), 256):
                some = y[first:first + 256]
                rough = squared - 2 * some @ x.T  # the query's own square is the same for all rows
                last = np.partition(rough, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
                slack = 1e-9 * (squared.max() + np.square(some).sum(axis=1))
                for i, query in enumerate(some):
                    near = np.flatnonzero(rough[i] <= last[i] + slack[i])
                    score = np.sqrt(np.square(x[near] - query).sum(axis=1))
                    best = np.lexsort((ids[near], score))[:k]
                    found["query"].append(np.full(len(best), wanted[first + i]))
                    found["found"].append(ids[near[best]])
                    found["score"].append(score[best])
        types = {"query": np.int64, "found": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate(v) if v else np.zeros(0, types[c]) for c, v in found.items()})

    return measure


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``: rows (query_id, rank, vec_id, score).

    The score is the Euclidean distance; a row with the query's own id is no candidate.
    """
    rows = written(usable(vectors, id, vector), "vectors")
    forest = fit(rows, k)
    if forest is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    shared = vectors.sparkSession.sparkContext.broadcast(forest)
    # A query's own row may be among the nearest, so one more is looked for.
    copies = Window.partitionBy("vector").orderBy("id")
    candidates = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    placed = written(candidates.select("id", "vector", F.explode(leaves(F.col("vector"), shared, False)).alias("leaf")), "leaves")
    asked = usable(queries, id, vector).where(F.size("vector") == forest.normals.shape[2])
    asked = written(asked.withColumn("query", F.min("id").over(Window.partitionBy("vector"))), "queries")
    visits = written(asked.where("id = query").select(
        "query", "vector", F.explode(leaves(F.col("vector"), shared, True)).alias("leaf")), "visits")

    blocks = lambda rows, name: rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    sizes = written(blocks(placed, "row_blocks").join(blocks(visits, "query_blocks"), "leaf"), "blocks")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    block = ["leaf", "row_block", "query_block"]
    left = placed.join(sizes, "leaf").select("leaf", "id", "vector", one("id", "row_blocks").alias("row_block"),
                                             every("query_blocks").alias("query_block"))
    right = visits.join(sizes, "leaf").select("leaf", "query", "vector", one("query", "query_blocks").alias("query_block"),
                                              every("row_blocks").alias("row_block"))
    found = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInArrow(nearest_in_block(k + 1), FOUND)
    best = (found.groupBy("query", "found").agg(F.min("score").alias("score")).groupBy("query")
            .agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "found"))), 1, k + 1).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["found"] != F.col("id")), 1, k)
    return asked.select("id", "query").join(best, "query").select(
        F.col("id").alias("query_id"), F.posexplode(others).alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("x.found").alias("vec_id"), F.col("x.score").alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
