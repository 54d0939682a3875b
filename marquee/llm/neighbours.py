"""Nearest neighbours by cosine, with a vantage-point tree in each shard.

Each node of a tree splits its vectors by their distance to one of them, the vantage
point, and keeps the range of distances in either half. By the triangle inequality the
gap between a query's distance to the vantage point and a half's range is a lower bound
on its distance to everything in that half. A half is passed over if that bound, times a
factor, exceeds the distance of the farthest neighbour found so far. A factor of one
makes the search exact; a larger one saves visits at the price of some neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.vectors import unit_rows, usable

_LEAF = 256
_SLACK = 1e-6  # a rounding error of 1e-16 in a cosine near 1 moves the distance by 1e-8


class VantagePointTree:
    """A tree over unit vectors; all queries walk it together."""

    def __init__(self, units: np.ndarray, ids: np.ndarray):
        self.units, self.ids = units, ids
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> tuple:
        if len(rows) <= _LEAF:
            return (rows,)
        distances = _distance(self.units[rows] @ self.units[rows[0]])
        order = np.argsort(distances, kind="stable")
        halves = np.array_split(order, 2)
        return rows[0], *((distances[half[0]], distances[half[-1]], self._grow(rows[half])) for half in halves)

    def nearest(self, queries: np.ndarray, own: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of each query's ``count`` nearest vectors other than ``own``, ties to smaller ids.

        Places that stay empty have the cosine -inf.
        """
        best = np.full((len(queries), count), -np.inf)
        ids = np.full((len(queries), count), np.iinfo(np.int64).max)

        def visit(node: tuple, who: np.ndarray) -> None:
            if not len(who):
                return
            if len(node) == 1:
                # einsum gives equal vectors equal cosines wherever they stand, so that ties are seen
                cosines = np.einsum("ij,kj->ik", queries[who], self.units[node[0]])
                cosines[own[who][:, None] == self.ids[node[0]]] = -np.inf
                scores = np.concatenate([best[who], cosines], axis=1)
                names = np.concatenate([ids[who], np.broadcast_to(self.ids[node[0]], cosines.shape)], axis=1)
                order = np.lexsort((names, -scores), axis=1)[:, :count]
                best[who], ids[who] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
                return
            point, *halves = node
            distance = _distance(queries[who] @ self.units[point])
            near, far = (np.maximum(0, np.maximum(low - distance, distance - high)) for low, high, _ in halves)
            first = near <= far
            for half, some, bound in ((0, first, None), (1, ~first, None), (1, first, far), (0, ~first, near)):
                if bound is not None:
                    some = some & (factor * bound <= _distance(best[who, -1]) + _SLACK)
                visit(halves[half][2], who[some])

        visit(self.root, np.arange(len(queries)))
        return ids, best


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Cut batches where the length of the vectors or ``asks`` changes."""
    for batch in batches:
        lengths, asks = batch.column("length").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(lengths) != 0) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(lengths)]):
            if start < end:
                yield int(lengths[start]), bool(asks[start]), batch.slice(start, end - start)


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5, factor: float = 1.0,
                       id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = 20_000) -> DataFrame:
    """The ``count`` nearest other rows of each row for which ``is_query`` holds.

    Returns (query_id, rank, the id column, score): rank from 1, score the cosine in double
    precision, equal scores by smaller id. Rows are dealt into shards of about
    ``shard_rows``, each the work of one task. It holds its shard's vectors as a tree, through
    which the queries stream in batches, so its memory does not depend on their number. Larger
    shards need more memory and fewer copies of the queries. Only vectors of one length are
    neighbours, so each length has its own trees. Vectors without a direction and rows without
    an id take no part. Rows that share an id are never each other's neighbours.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    shards = max(1, -(-rows.count() // shard_rows))
    every = rows.select("id", "vector", F.lit(False).alias("asks"),
                        F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"))
    queries = rows.filter("asks").select("id", "vector", "asks", F.explode(F.expr(f"sequence(0, {shards - 1})")).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a length's vectors come before its queries
        current, stored, tree = None, [], None
        for length, asks, run in _runs(batches):
            if length != current:
                current, stored, tree = length, [], None
            if not asks:
                stored.append(run)
                continue
            if stored:
                table = pa.Table.from_batches(stored)
                tree = VantagePointTree(unit_rows(table.column("vector")), table.column("id").to_numpy())
                stored = []
            if tree is not None:
                own = run.column("id").to_numpy()
                found, scores = tree.nearest(unit_rows(run.column("vector")), own, count, factor)
                real = scores > -np.inf
                yield pa.RecordBatch.from_pydict({"query_id": np.repeat(own, real.sum(axis=1)), "id": found[real],
                                                  "score": scores[real]})

    found = (every.union(queries).withColumn("length", F.size("vector")).repartitionById(shards, "shard")
             .sortWithinPartitions("length", "asks").mapInArrow(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
