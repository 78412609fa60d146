"""Nearest neighbours by inner product: stable projections in a kd-tree, searched until a chi-square test holds."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Projected dimensions; even, so that the chi-square distribution is a finite sum.
DIMENSIONS = 8
# Rows that the tree's upper levels are fitted on.
SAMPLE_ROWS = 20_000
_LEAF, _QUERY_BLOCK, _CELL_ROWS = 256, 20_000, 8_192


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def chi_square_quantile(chance: float, dimensions: int = DIMENSIONS) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**k / math.factorial(k) for k in range(dimensions // 2))
        low, high = ((low + high) / 2, high) if below < chance else (low, (low + high) / 2)
    return low


def _halved(points: np.ndarray, parts: int) -> list[np.ndarray]:
    """Rows in ``parts`` (a power of two) cells, each cut at the median of its widest side."""
    cells = [np.arange(len(points))]
    while len(cells) < parts:
        cells = [half for cell in cells for half in _cut(points, cell)[2:]]
    return cells


def _cut(points: np.ndarray, cell: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
    side = int(np.argmax(np.ptp(points[cell], axis=0))) if len(cell) else 0
    at = float(np.median(points[cell, side])) if len(cell) else 0.0
    low = points[cell, side] <= at
    return side, at, cell[low], cell[~low]


@dataclass
class Index:
    """Projections and the upper levels of the tree; ``bound`` makes lengths equal, so that near means a large product."""

    directions: np.ndarray
    bound: float
    cuts: list[tuple[int, float]]
    sample: np.ndarray

    def project(self, vectors: np.ndarray, as_query: bool = False) -> np.ndarray:
        if as_query:
            return vectors @ self.directions[:-1]
        rest = np.sqrt(np.maximum(self.bound**2 - (vectors**2).sum(axis=1), 0))
        return vectors @ self.directions[:-1] + rest[:, None] * self.directions[-1]

    def cells(self, projected: np.ndarray) -> np.ndarray:
        """The cell of each row: cuts are stored level by level, as in a heap."""
        at = np.zeros(len(projected), np.int64)
        for _ in range((len(self.cuts) + 1).bit_length() - 1):
            side = np.array([c[0] for c in self.cuts])[at]
            value = np.array([c[1] for c in self.cuts])[at]
            at = 2 * at + 1 + (projected[np.arange(len(at)), side] > value)
        return at - len(self.cuts)

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        low = {0: np.full(DIMENSIONS, -np.inf)}
        high = {0: np.full(DIMENSIONS, np.inf)}
        for at, (side, value) in enumerate(self.cuts):
            for child in (2 * at + 1, 2 * at + 2):
                low[child], high[child] = low[at].copy(), high[at].copy()
            high[2 * at + 1][side] = value
            low[2 * at + 2][side] = value
        leaves = range(len(self.cuts), 2 * len(self.cuts) + 1)
        return np.array([low[k] for k in leaves]), np.array([high[k] for k in leaves])


def _from_box(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    total = np.zeros((len(points), len(low)))
    for side in range(points.shape[1]):
        x = points[:, side, None]
        total += np.maximum(np.maximum(low[:, side] - x, x - high[:, side]), 0) ** 2
    return total


def _vectors(column: pa.ListArray) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def build_index(vectors: DataFrame, rows: int, seed: int = 3) -> Index:
    """Fit the projections' bound on all vectors and the cuts on at most ``SAMPLE_ROWS`` of them."""
    bound = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0]
    # A seeded share of the vectors, chosen by their content.
    share = min(1.0, 0.9 * SAMPLE_ROWS / max(rows, 1))
    picked = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = np.array([row[0] for row in picked.select("vector").limit(SAMPLE_ROWS).collect()], np.float64)
    directions = np.random.default_rng(seed).normal(size=(sample.shape[1] + 1, DIMENSIONS))
    index = Index(directions, math.sqrt(bound), [], sample)
    projected = index.project(sample)
    level = [np.arange(len(sample))]
    while len(level) * _CELL_ROWS < rows:
        halves = [_cut(projected, cell) for cell in level]
        index.cuts += [(side, value) for side, value, *_ in halves]
        level = [half for *_, low, high in halves for half in (low, high)]
    return index


def search_cell(
    index: Index, members: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int, chance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and products of its ``k`` best members.

    ``known`` is a squared distance within which ``k`` vectors are sure to
    lie.  Leaves are verified in the order of their projected distance,
    until it is so large that a vector within the best distance found would
    have been projected nearer with the given ``chance``.
    """
    limit = chi_square_quantile(chance)
    projected = index.project(members)
    leaves = [c for c in _halved(projected, 1 << max(0, math.ceil(math.log2(len(members) / _LEAF)))) if len(c)]
    low = np.array([projected[c].min(axis=0) for c in leaves])
    high = np.array([projected[c].max(axis=0) for c in leaves])
    away = _from_box(index.project(queries, as_query=True), low, high)
    order = np.argsort(away, axis=1, kind="stable")
    for query, distances, near, best in zip(queries, away, order, known):
        places, products = np.empty(0, np.int64), np.empty(0)
        length, done, step = index.bound**2 + float(query @ query), 0, 2
        while done < len(near) and distances[near[done]] < limit * best:
            rows = np.concatenate([leaves[x] for x in near[done : done + step]])
            places, products = np.append(places, rows), np.append(products, members[rows] @ query)
            if len(products) > k:
                top = np.argpartition(-products, k - 1)
                # Equal products at the edge stay, for the caller to choose from.
                top = np.flatnonzero(products >= products[top[k - 1]])
                places, products = places[top], products[top]
            if len(products) >= k:
                best = min(best, length - 2 * products.min() + 1e-9)
            done, step = done + step, 2 * step
        yield places, products


def nearest(rows: DataFrame, is_query: Column, k: int = 20, chance: float = 0.98) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row of ``rows(vec_id, embedding)``.

    Candidates are all other rows.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties in order of ``vec_id``.  Vectors that are
    null, zero or not finite take no part, nor do those of another length
    than most; repeated rows count once.  Equal vectors are searched as one
    with its smallest ids, so any number of them costs no more.  The tree is
    cut on a bounded sample, and each cell meets only queries that the test
    could not rule out before, in blocks.
    """
    valid = rows.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    lengths = valid.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n")
    usual = lengths.first()
    empty = valid.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if usual is None:
        return empty
    valid = valid.where(F.size("vector") == usual["n"])
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    # One more than k, as a query may be among them.
    copies = valid.select("vector", "vec_id", F.dense_rank().over(by_vector).alias("place")).where(F.col("place") <= k + 1)
    distinct = copies.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    asked = valid.where(is_query).distinct()
    index = build_index(valid, usual["rows"])
    blocks = max(1, math.ceil(usual["rows"] / 20 / _QUERY_BLOCK))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(index.project(_vectors(batch.column(0))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], names=["vector", "ids", "cell"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = index.boxes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                vectors = _vectors(part.column(0))
                known = np.full(len(vectors), np.inf)
                if len(index.sample) > k:
                    products = np.partition(vectors @ index.sample.T, -(k + 1), axis=1)[:, -(k + 1)]
                    known = index.bound**2 + (vectors**2).sum(axis=1) - 2 * products + 1e-9
                away = _from_box(index.project(vectors, as_query=True), low, high)
                query, cell = np.nonzero(away < chi_square_quantile(chance) * known[:, None])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(query)), pa.array(cell), pa.array(known[query])],
                    names=["vector", "cell", "known"],
                )

    def search(members: pa.Table, queries: pa.Table) -> pa.Table:
        found: dict[str, list] = {"vector": [], "vec_id": [], "score": []}
        if members.num_rows and queries.num_rows:
            ids, asked = members.column("ids").to_pylist(), queries.column("vector").to_pylist()
            best = search_cell(
                index,
                _vectors(members.column("vector").combine_chunks()),
                np.array(asked),
                queries.column("known").to_numpy(),
                k + 1,
                chance,
            )
            for vector, (places, products) in zip(asked, best):
                pairs = sorted((-p, i) for at, p in zip(places, products) for i in ids[at])[: k + 1]
                found["vector"] += [vector] * len(pairs)
                found["vec_id"] += [i for _, i in pairs]
                found["score"] += [-p for p, _ in pairs]
        return pa.table(found, schema=pa.schema([("vector", pa.list_(pa.float64())), ("vec_id", pa.int64()), ("score", pa.float64())]))

    placed = distinct.mapInArrow(place, "vector array<double>, ids array<long>, cell long")
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    routed = asked.select("vector").distinct().mapInArrow(route, "vector array<double>, cell long, known double")
    routed = routed.withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int"))
    found = placed.groupBy("cell", "block").cogroup(routed.groupBy("cell", "block")).applyInArrow(
        search, "vector array<double>, vec_id long, score double"
    )
    order = Window.partitionBy("vector").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = asked.withColumnRenamed("vec_id", "query_id").join(top, "vector").where("query_id != vec_id")
    answers = answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", "vec_id", "score")
