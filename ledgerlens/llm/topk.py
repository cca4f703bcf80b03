"""Exact top-k search by inner product without random access.

Every vector component is a list sorted by value.  Reading the lists from the
end a query favours gives each vector a lower and an upper bound of its score;
reading stops when the vectors outside a small set can no longer qualify.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Queries and vectors that one task compares at a time.
QUERY_BLOCK = 4096
VECTOR_BLOCK = 8192


class SortedLists:
    """The components of some vectors (rows), each sorted by value."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0).astype(np.float64)

    def candidates(self, query: np.ndarray, k: int, known: float, steps: int = 8, enough: int = 16) -> np.ndarray:
        """Rows that can be among the ``k`` best for ``query`` or score at least
        ``known``, all of them and few others.

        Reads ``1 / steps`` of each list at a time and stops when at most
        ``enough * k`` rows are left, or at the end.
        """
        n = len(self.vectors)
        rising, falling = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        used = np.concatenate([rising, falling])
        weight = query[used].astype(np.float64)
        worst = weight * np.concatenate([self.values[0, rising], self.values[-1, falling]])
        seen = np.zeros((n, len(used)), np.float32)
        gathered, columns = np.zeros(n), np.arange(len(used))
        left = np.arange(n)
        for a in range(0, n, step := -(-n // steps)):
            b = min(a + step, n)
            rows = np.concatenate([self.order[n - b:n - a, rising], self.order[a:b, falling]], axis=1)
            read = np.concatenate([self.values[n - b:n - a, rising], self.values[a:b, falling]], axis=1) * weight
            gathered += np.bincount(rows.ravel(), read.ravel(), n)
            seen[rows, columns] = 1
            next_best = weight * np.concatenate([self.values[n - b, rising], self.values[b - 1, falling]])
            missing = 1 - seen
            slack = 1e-6 * (np.abs(worst).sum() + np.abs(next_best).sum())  # single-precision sums below
            lower = gathered + missing @ worst.astype(np.float32) - slack
            upper = gathered + missing @ next_best.astype(np.float32) + slack
            bound = max(known, np.partition(lower, n - k)[n - k]) if n > k else known
            left = np.flatnonzero(upper >= bound)
            if len(left) <= enough * k:
                break
        return left


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10, shard_rows: int = VECTOR_BLOCK,
                       query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id``, ``rank``
    (from 1), ``vec_id``, ``score``; ties go to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and ``vector`` (array of long).  A vector is
    never returned for the query with its own id, and rows with a null id or
    vector, or a null component, take no part; of repeated ids the greatest
    vector counts.  Short vectors are filled with zeros.  Sums must stay below
    2**53.  Queries and vectors are cut into blocks of about ``query_block``
    and ``shard_rows`` rows, and every two blocks meet in a task of their own,
    whose best ``k`` are merged; no row passes through the driver.
    Fewer vectors than ``k`` give shorter results and empty tables none.
    """
    def usable(table: DataFrame) -> DataFrame:
        whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        return table.where(whole).groupBy("vec_id").agg(F.max("vector").alias("vector"))

    def block_of(blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    queries, vectors = usable(queries), usable(vectors)
    query_blocks, shards = (max(1, -(-t.count() // rows)) for t, rows in ((queries, query_block), (vectors, shard_rows)))
    left = queries.select("vec_id", "vector", block_of(query_blocks).alias("q"), every(shards).alias("v"))
    right = vectors.select("vec_id", "vector", every(query_blocks).alias("q"), block_of(shards).alias("v"))
    found = (left.groupBy("q", "v").cogroup(right.groupBy("q", "v"))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _filled(rows: list[list[int]], width: int) -> np.ndarray:
    return np.array([r + [0] * (width - len(r)) for r in rows], np.int64).reshape(len(rows), width)


def _search(k: int):
    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        query_vectors, rows = queries["vector"].to_pylist(), shard["vector"].to_pylist()
        width = max(map(len, [*rows, *query_vectors]), default=0)
        ids, best = shard["vec_id"].to_numpy(), []
        if rows:
            lists = SortedLists(_filled(rows, width))
            for own, query in zip(queries["vec_id"].to_pylist(), _filled(query_vectors, width)):
                left = lists.candidates(query, k + 1, -np.inf)  # one more: the query itself
                left = left[ids[left] != own]
                near, scores = _best(ids[left], lists.vectors[left] @ query, k)
                best.append((np.full(len(near), own, np.int64), near, scores))
        columns = [np.concatenate(c) for c in zip(*best)] or [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def scaled_to_integers(vectors: DataFrame, column: str, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component as ``floor(scale * x)``; null
    where the vector or a component is null or not finite."""
    x = F.col(column).cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    return vectors.select("vec_id", F.when(~odd, whole).alias("vector"))
