"""Nearest neighbours of vectors through a few stable projections and a kd-tree.

Every vector is projected on a few Gaussian directions.  The squared distance
of two projections, over the squared distance of the vectors, follows a
chi-square distribution, whatever the vectors.  Each block of vectors keeps
its projections in a kd-tree; a query takes neighbours from it in the order of
projected distance and compares the vectors themselves, until it is improbable
that a vector not seen yet is nearer than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlens.session import WorkArea, work_area

NEIGHBOURS = 20
PROJECTIONS = 8

#: The search stops when a nearer vector would have shown up with this probability.
CONFIDENCE = 0.97

#: Vectors in a block; queries are copied once for each block.
BLOCK_ROWS = 32_768

#: Vectors in a leaf of the tree.
LEAF_ROWS = 64

FOUND = ["query_id", "found_id", "score"]

SEED = 7


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Where the chi-square distribution with an even number of degrees of freedom reaches ``probability``."""
    def reached(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))

    low, high = 0.0, 1.0
    while reached(high) < probability:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if reached(middle) < probability else (low, middle)
    return high


class ProjectionTree:
    """kd-tree over projected vectors, as leaves with their bounding boxes."""

    def __init__(self, points: np.ndarray):
        self.leaves: list[np.ndarray] = []
        open_ = [np.arange(len(points))]
        while open_:
            rows = open_.pop()
            if len(rows) <= LEAF_ROWS:
                self.leaves.append(rows)
                continue
            axis = np.argmax(np.ptp(points[rows], axis=0))
            order = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
            open_ += [order[: len(rows) // 2], order[len(rows) // 2 :]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def distances(self, query: np.ndarray) -> np.ndarray:
        """Squared distance from ``query`` to the nearest place in each leaf's box."""
        outside = np.maximum(0, np.maximum(self.low - query, query - self.high))
        return np.einsum("ij,ij->i", outside, outside)


class Block:
    """A block of vectors with its tree, built once for all queries.

    Vectors get one more component that makes all equally long, so the
    largest inner product is the smallest distance.  ``longest`` is the
    length of the longest vector of the whole table.
    """

    def __init__(self, numbers: np.ndarray, vectors: np.ndarray, longest: float):
        self.numbers, self.vectors, self.longest = numbers, vectors, longest
        squares = np.einsum("ij,ij->i", vectors, vectors)
        extended = np.column_stack((vectors, np.sqrt(np.maximum(0, longest**2 - squares))))
        self.directions = np.random.default_rng(SEED).standard_normal((extended.shape[1], PROJECTIONS))
        self.tree = ProjectionTree(extended @ self.directions)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, stop: float) -> pa.RecordBatch:
        """The ``k`` largest inner products that each query finds, the vector of its ``own`` number aside."""
        projected = queries @ self.directions[:-1]
        lengths = np.einsum("ij,ij->i", queries, queries) + self.longest**2
        out = []
        for q, query in enumerate(queries):
            reach = self.tree.distances(projected[q])
            order = np.argsort(reach)
            best_rows, best = np.zeros(0, np.int64), np.zeros(0)
            at, step = 0, 4
            while at < len(order):
                rows = np.concatenate([self.tree.leaves[leaf] for leaf in order[at : at + step]])
                rows = rows[self.numbers[rows] != own[q]]
                best_rows, best = np.append(best_rows, rows), np.append(best, self.vectors[rows] @ query)
                at += step
                if len(best) > k:
                    keep = np.lexsort((self.numbers[best_rows], -best))[:k]
                    best_rows, best = best_rows[keep], best[keep]
                if at < len(order) and len(best) == k and reach[order[at]] > stop * max(0.0, lengths[q] - 2 * best.min()):
                    break
                step *= 2
            out.append((np.full(len(best), own[q]), self.numbers[best_rows], best))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)) for part in zip(*out)], FOUND)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = NEIGHBOURS,
    confidence: float = CONFIDENCE,
    block_rows: int = BLOCK_ROWS,
    work: WorkArea | None = None,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors found with the largest inner product for each query.

    Every vector is indexed in one block, and every query meets every block.  A vector that is null, empty, zero, or holds a null or
    non-finite component takes no part, nor does a row without an id.  Rows
    that repeat an id count once, with the smallest vector; no query finds its
    own id.  Equal scores rank by id.  Only vectors with as many components as
    the query are compared with it.
    """
    work = work_area(vectors.sparkSession, work)

    def usable(rows: DataFrame, name: str) -> DataFrame:
        vector = F.col(f"`{vector_column}`").cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(finite & F.exists(vector, lambda x: x != 0))
        rows = rows.select(F.col(f"`{id_column}`").alias("id"), vector.alias("vector")).where("id is not null")
        return work.materialize(rows.groupBy("id").agg(F.min("vector").alias("vector")), name)

    indexed, asked = usable(vectors, "vectors"), usable(queries, "queries")
    blocks = -(-indexed.count() // block_rows) or 1
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = math.sqrt(indexed.agg(F.max(square)).first()[0] or 0.0)
    stop = chi_square_quantile(confidence, PROJECTIONS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each block and vector size, the vectors come first, then all queries."""
        runs = (run for batch in batches for run in runs_of(batch))
        for size, same_size in groupby(runs, key=lambda run: run[0]):
            block = None
            for asks, same_side in groupby(same_size, key=lambda run: run[1]):
                if not asks:
                    numbers, rows = zip(*(run[2:] for run in same_side))
                    block = Block(np.concatenate(numbers), np.concatenate(rows), longest)
                elif block:
                    yield from (block.search(own, rows, k, stop) for _, _, own, rows in same_side)

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sides = [rows.select("id", "vector", F.size("vector").alias("size"), F.lit(asks).alias("asks"), at.alias("block"))
             for rows, asks, at in ((indexed, False, block), (asked, True, every))]
    dealt = sides[0].unionByName(sides[1]).repartitionById(blocks, "block").sortWithinPartitions("size", "asks")
    found = dealt.select("size", "asks", "id", "vector").mapInArrow(search, "query_id long, found_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found_id").alias(id_column), "score"
    )


def runs_of(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """(size, asks, ids, vectors) of each stretch of rows alike in the first two."""
    sizes, asks, numbers = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
    cuts = np.flatnonzero((sizes[1:] != sizes[:-1]) | (asks[1:] != asks[:-1])) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(sizes)]):
        if start < stop:
            rows = batch.column(3).slice(start, stop - start).flatten().to_numpy()
            yield int(sizes[start]), bool(asks[start]), numbers[start:stop], rows.reshape(stop - start, -1)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
