"""Exact top-k search by inner product, with segment statistics to rule candidates out.

A vector is cut into segments, each described by its mean and deviation.  By the Cauchy-Schwarz
inequality, a segment adds at most ``length * (mean * mean' + deviation * deviation')`` to the inner
product of two vectors.  The larger the inner product, the smaller the distance, so this is a lower
bound of distance.  Few long segments are tried first, then more short ones, and only candidates
that could still enter a query's best k are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (4, 16)  # coarse to fine
# Queries broadcast at a time; more of them take more passes over the vectors.
QUERIES_AT_ONCE = 4096
_ROWS_AT_ONCE = 4096
_EXACT = 2.0**53  # whole numbers up to here are exact in floating point


def quantized(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``(vec_id, vector)`` with each component as ``floor(scale * x)``.

    Rows whose id or vector is null, or with a component that is null or not finite, are left out.
    """
    parts = F.col(vector).cast("array<double>")
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & usable).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("vector")
    )


def _segment_stats(rows: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each row's segments, times the root of the segment's length."""
    cuts = np.linspace(0, rows.shape[1], min(segments, rows.shape[1]) + 1).astype(int)
    sizes = np.diff(cuts)
    mean = np.add.reduceat(rows, cuts[:-1], axis=1) / sizes
    spread = np.add.reduceat((rows - np.repeat(mean, sizes, axis=1)) ** 2, cuts[:-1], axis=1)
    return mean * np.sqrt(sizes), np.sqrt(spread)


class _Best:
    """Each query's k best candidates so far, different ids only."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int) -> None:
        self.ids, self.rows, self._k = ids, rows.astype(np.float64), k
        self._stats = [_segment_stats(self.rows, n) for n in SEGMENTS] if rows.shape[1] else []
        self.found: list[dict[int, int]] = [{} for _ in ids]
        self._least = np.full(len(ids), -np.inf)

    def _offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        best = self.found[query]
        order = np.lexsort((ids, -scores))
        for i in order:
            score, vec_id = int(scores[i]), int(ids[i])
            if len(best) >= self._k and score < self._least[query]:
                break
            best[vec_id] = max(score, best.get(vec_id, score))
            if len(best) > self._k:
                best.pop(max(best, key=lambda v: (-best[v], v)))
            if len(best) >= self._k:
                self._least[query] = min(best.values())

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Try rows against all queries, ruling out those that can't reach a query's k-th score."""
        points = rows.astype(np.float64)
        size = max(np.abs(points).max(initial=0), np.abs(self.rows).max(initial=0)) ** 2 * max(1, rows.shape[1])
        open_ = self.ids[:, None] != ids[None, :]
        for number, (mean, spread) in zip(SEGMENTS, self._stats):
            if np.isinf(self._least).all():
                break
            their_mean, their_spread = _segment_stats(points, number)
            bound = mean @ their_mean.T + spread @ their_spread.T
            open_ &= bound + 1 + size * 1e-9 >= self._least[:, None]  # the margin covers rounding
            if not open_.any():
                return
        for query in np.flatnonzero(open_.any(axis=1)):
            at = np.flatnonzero(open_[query])
            if size < _EXACT:
                scores = points[at] @ self.rows[query]
            else:  # too large for floating point
                scores = rows[at].astype(object) @ self.rows[query].astype(np.int64).astype(object)
            self._offer(query, scores, ids[at])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the k largest inner products, exactly.

    Both tables have ``vec_id`` and whole-number ``vector``s.  A query's own id is no candidate; ties
    go to the smaller id; a query with fewer than k candidates gets all of them.  If an id repeats, its best
    score counts.  Vectors are only compared with those of equal length.
    """
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-queries.count() // QUERIES_AT_ONCE)))))
    blocks = [row["block"] for row in queries.select("block").distinct().orderBy("block").collect()]

    def searched(block: int) -> DataFrame:
        lists = queries.where(F.col("block") == block).select("vec_id", "vector").collect()
        shared = vectors.sparkSession.sparkContext.broadcast([(r["vec_id"], r["vector"]) for r in lists])

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            by_size: dict[int, _Best] = {}
            for n in {len(v) for _, v in shared.value}:
                own = [(i, v) for i, v in shared.value if len(v) == n]
                by_size[n] = _Best(np.array([i for i, _ in own]), np.array([v for _, v in own], np.int64).reshape(-1, n), k)
            for batch in batches:
                sizes = batch.column("vector").value_lengths().to_numpy()
                for n in set(sizes.tolist()) & set(by_size):
                    some = batch.filter(pa.array(sizes == n))
                    ids = some.column("vec_id").to_numpy()
                    rows = some.column("vector").flatten().to_numpy().reshape(-1, n)
                    for i in range(0, len(ids), _ROWS_AT_ONCE):
                        by_size[n].add(ids[i : i + _ROWS_AT_ONCE], rows[i : i + _ROWS_AT_ONCE])
            found = [(int(q), v, s) for b in by_size.values() for q, best in zip(b.ids, b.found) for v, s in best.items()]
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

        return vectors.select("vec_id", "vector").mapInArrow(run, "query_id long, vec_id long, score long")

    if not blocks:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = reduce(DataFrame.union, map(searched, blocks)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
