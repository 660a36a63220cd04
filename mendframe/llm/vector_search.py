"""Exact top-k search by inner product with a pivot table.

The candidates are dealt to groups and the queries to blocks; every group meets every block in
a task of its own, so neither side has to fit into one task. A group
computes each candidate's distance to a set of pivots once. For a query, the triangle
inequality over all pivots bounds each candidate's distance from below, and so its inner
product from above. Candidates are evaluated in the order of that bound until the next bound
falls below the k-th best score, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = 8192
BLOCK_QUERIES = 8192
PIVOTS = 48
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``, the components as ``floor(scale * x)``; vectors with a null or non-finite component are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select("vec_id", scaled.alias("v"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    values = rows.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(rows), len(values) // len(rows))


def choose_pivots(points: np.ndarray, number: int) -> np.ndarray:
    """Rows far from each other: each pivot is the point farthest from those before it."""
    chosen = [0]
    nearest = np.full(len(points), np.inf)
    while len(chosen) < min(number, len(points)):
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return points[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def search_group(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the group's k best candidates other than itself, each id once, ties to smaller ids.

    Components are whole numbers, so inner products are exact in double precision.
    """
    order = np.argsort(ids, kind="stable")
    ids, points = ids[order], points[order]
    pivots = choose_pivots(points, PIVOTS)
    table = distances(points, pivots).T.copy()
    norms = (points**2).sum(axis=1)
    for query_id, query, to_pivots in zip(query_ids, queries, distances(queries, pivots), strict=True):
        nearest = np.zeros(len(ids))
        for row, distance in zip(table, to_pivots, strict=True):
            np.maximum(nearest, np.abs(row - distance), out=nearest)
        # One unit of slack covers the rounding of square roots.
        bound = (norms + query @ query - np.maximum(nearest - 1e-3, 0) ** 2) / 2 + 1
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        rest, size = np.arange(len(ids)), 64
        while len(rest):
            if len(rest) > size:
                parted = np.argpartition(-bound[rest], size)
                now, rest = rest[parted[:size]], rest[parted[size:]]
            else:
                now, rest = rest, rest[:0]
            now = now[ids[now] != query_id]
            best_ids, best = np.concatenate((best_ids, ids[now])), np.concatenate((best, points[now] @ query))
            top = np.lexsort((best_ids, -best))
            top = top[np.sort(np.unique(best_ids[top], return_index=True)[1])[:k]]
            best_ids, best = best_ids[top], best[top]
            if len(best) == k:
                # Equal scores may still win by a smaller id, so equal bounds stay.
                rest = rest[bound[rest] >= best[-1]]
            size *= 4
        yield query_id, best_ids, best


def dealt(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts).cast("long"))


def every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Per query (``vec_id``, ``v``) its k best candidates: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Candidates are all rows of ``vectors`` but those with the query's own id. A query gets all
    candidates if there are fewer than k; without candidates it has no rows. Vectors only meet
    vectors of the same length. An id in several rows, on either side, is one query or candidate:
    its score is the best of any of its vectors.
    """
    groups = max(1, -(-vectors.count() // GROUP_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    length = F.size("v").alias("length")
    members = vectors.select(dealt(groups).alias("group"), every(blocks).alias("block"), length, "vec_id", "v")
    asked = queries.select(every(groups).alias("group"), dealt(blocks).alias("block"), length, "vec_id", "v")

    def search(candidates: pa.Table, questions: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(candidates) and len(questions):
            args = candidates["vec_id"].to_numpy(), matrix(candidates["v"]), questions["vec_id"].to_numpy(), matrix(questions["v"])
            found += [(np.full(len(ids), query), ids, scores) for query, ids, scores in search_group(*args, k)]
        query_ids, ids, scores = (np.concatenate(part) for part in zip(*found, strict=True))
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores.astype(np.int64)})

    found = members.groupBy("group", "block", "length").cogroup(asked.groupBy("group", "block", "length")).applyInArrow(search, FOUND)
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
