"""Nearest neighbours by inner product: a forest of random-projection trees, then exact scores of its candidates."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gritstone.session import cut_lineage


class Forest:
    """Complete binary trees of one depth. Each node projects its sample on 16 differences of two random points
    and splits it at the median of the widest projection. Vectors get one more coordinate that makes all norms equal, so that near means a large inner product."""

    def __init__(self, sample: np.ndarray, norm: float, trees: int, depth: int, seed: int = 0):
        rng, self.norm, self.depth = np.random.default_rng(seed), norm, depth
        points = self.lifted(sample)
        self.normals = np.zeros((trees, 2**depth - 1, points.shape[1]), np.float32)
        self.cuts = np.zeros((trees, 2**depth - 1), np.float32)
        for tree in range(trees):
            inside = [np.arange(len(points))]
            for node in range(2**depth - 1):
                rows = inside[node]
                drawn = rng.standard_normal((16, points.shape[1]))
                if len(rows) > 1:
                    ends = points[rng.choice(rows, (16, 2))]
                    apart = ends[:, 0] - ends[:, 1]
                    drawn = np.where(np.abs(apart).max(axis=1, keepdims=True) > 1e-6, apart, drawn)
                drawn /= np.linalg.norm(drawn, axis=1, keepdims=True)
                spread = points[rows] @ drawn.T
                widest = int(spread.std(axis=0).argmax()) if len(rows) else 0
                normal, along = drawn[widest], spread[:, widest]
                self.normals[tree, node], self.cuts[tree, node] = normal, np.median(along) if len(rows) else 0
                inside += [rows[along <= self.cuts[tree, node]], rows[along > self.cuts[tree, node]]]

    def lifted(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]).astype(np.float32)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        points, out = self.lifted(vectors), np.zeros((len(vectors), len(self.normals)), np.int32)
        for tree, (normals, cuts) in enumerate(zip(self.normals, self.cuts, strict=True)):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + ((points * normals[node]).sum(axis=1) > cuts[node])
            out[:, tree] = tree * 2**self.depth + node - (2**self.depth - 1)
        return out

    def search(self, queries: np.ndarray, probes: int) -> list[list[int]]:
        """For each query ``probes`` leaves of all trees, from one queue ordered by the squares of how far each
        turn that the query would not take lies off."""
        trees, inner = self.cuts.shape
        sides = self.lifted(queries, True) @ self.normals.reshape(trees * inner, -1).T - self.cuts.ravel()
        found = []
        for side in sides:
            queue, leaves = [(0.0, tree, 0) for tree in range(trees)], []
            while queue and len(leaves) < probes:
                off, tree, node = heapq.heappop(queue)
                while node < inner:
                    d = float(side[tree * inner + node])
                    heapq.heappush(queue, (off + d * d, tree, 2 * node + 1 + (d <= 0)))
                    node = 2 * node + 1 + (d > 0)
                leaves.append(tree * (inner + 1) + node - inner)
            found.append(leaves)
        return found


def _best(k: int):
    """The ``k`` nearest rows of a cell for each query in it."""

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        asks, rows = cell[cell["asks"]], cell[~cell["asks"]].sort_values("vec_id")
        if not len(asks) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids = np.stack(rows["vector"].to_numpy()).astype(float), rows["vec_id"].to_numpy()
        out = []
        for query_id, query in zip(asks["vec_id"], asks["vector"], strict=True):
            rough = np.where(ids == query_id, -np.inf, vectors @ query)
            # The rough scores only choose; the sum below is the same for equal vectors wherever they stand.
            least = np.partition(rough, -k)[-k] - 1e-6 * (1 + np.abs(rough[ids != query_id]).max(initial=0)) if len(rough) > k else -np.inf
            near = np.flatnonzero((rough >= least) & (ids != query_id))
            score = (vectors[near] * query).sum(axis=1)
            first = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(first), query_id), ids[near][first], score[first]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return run


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, trees: int = 4, leaves: int = 128, probes: int = 110, sample: int = 20_000, cell: int = 4096) -> DataFrame:
    """For each of ``queries`` the ``k`` rows with the largest inner product found, its own vec_id excepted.

    Both tables: vec_id, embedding (array of numbers); other columns are ignored. Returns query_id, rank (from 1),
    vec_id, score; ties go to the smaller vec_id. Vectors that are null or zero, or hold a null or a non-finite number,
    take no part, nor do those without vec_id or of another length than most. Repeated rows count once.

    The trees are fitted on about ``sample`` vectors, but every row is indexed in every tree. A query looks at
    ``probes`` of the ``leaves`` in each of all ``trees``; more leaves compare fewer rows, more probes find more. A leaf that holds more than ``cell`` rows, as many equal vectors do, is
    compared in several tasks; none of its rows is left out.
    """

    def usable(table: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return table.select("vec_id", vector.alias("vector")).where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    found = usable(rows)
    shapes = found.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")
    )
    shape = shapes.orderBy(F.desc("rows"), "width").first()
    if shape is None:
        return found.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0d as score").limit(0)
    of_width = F.size("vector") == shape["width"]
    found, asking = found.where(of_width), usable(queries).where(of_width)
    share = min(1.0, sample / shape["rows"])
    chosen = found.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).orderBy("vec_id").toPandas()
    depth = max(0, int(np.ceil(np.log2(max(1, min(leaves, len(chosen) / 32))))))
    points = np.stack(chosen["vector"].to_numpy()) if len(chosen) else np.zeros((0, shape["width"]))
    forest = Forest(points, float(np.sqrt(shape["square"])), trees, depth)

    def placed(search: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    vectors = np.stack(batch["vector"].to_numpy())
                    yield batch.assign(leaves=forest.search(vectors, probes) if search else list(forest.leaves(vectors)))

        return run

    schema = "vec_id long, vector array<double>, leaves array<int>"
    index = cut_lineage(found.mapInPandas(placed(False), schema)).select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    parts = {r["leaf"]: -(-r["count"] // cell) for r in index.groupBy("leaf").count().where(F.col("count") > cell).collect()}
    split = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("leaf")), F.lit(1)) if parts else F.lit(1)
    held = index.select("leaf", F.pmod(F.xxhash64("vec_id"), split).cast("int").alias("part"), "vec_id", "vector", F.lit(False).alias("asks"))
    asked = (
        asking.mapInPandas(placed(True), schema).select("vec_id", "vector", F.explode("leaves").alias("leaf"))
        .select("leaf", F.explode(F.sequence(F.lit(0), (split - 1).cast("int"))).alias("part"), "vec_id", "vector", F.lit(True).alias("asks"))
    )
    near = held.union(asked).groupBy("leaf", "part").applyInPandas(_best(k), "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
