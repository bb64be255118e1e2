"""Approximate nearest neighbours with a forest of hash prefixes.

The rows are dealt into shards.  In each shard every tree keeps one long hash
string per row in a sorted array; similar vectors share long prefixes.  A
query descends all trees to its longest matching prefixes and then ascends
them together, one bit at a time, so that ever wider ranges of the arrays
become candidates, until there are enough.  Those are compared exactly, and
the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import by_length, groups, matrix_of, usable

TREES = 24
BITS = 24
SHARD_ROWS = 8192
#: Queries go to a shard in blocks of about this many.
QUERY_BLOCK = 4096


class PrefixForest:
    """Sorted hash strings of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors, self.centre = vectors, vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], TREES * BITS))
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        bits = ((vectors - self.centre) @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query the rows whose prefixes match, at the greatest depth with ``least`` of them."""
        strings, n = self._strings(queries), len(queries)
        low, high = np.zeros((BITS + 1, TREES, n), np.int64), np.zeros((BITS + 1, TREES, n), np.int64)
        for up in range(BITS + 1):
            for tree in range(TREES):
                start = strings[tree] >> up << up
                low[up, tree] = np.searchsorted(self.sorted[tree], start)
                high[up, tree] = np.searchsorted(self.sorted[tree], start + (1 << up))
        widths = (high - low).sum(axis=1)
        for q in range(n):
            found = np.zeros(len(self.vectors), dtype=bool)
            for up in range(int(np.searchsorted(widths[:, q], least)), BITS + 1):
                for tree in range(TREES):
                    found[self.order[tree, low[up, tree, q]:high[up, tree, q]]] = True
                if found.sum() >= least:
                    break
            yield np.flatnonzero(found)


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", share: float = 0.4) -> DataFrame:
    """The ``k`` nearest rows found for each query by Euclidean distance.

    ``queries`` has the columns of ``table``; a row is no neighbour of a query
    with its own id.  Returns ``query_id``, ``rank`` from 1, ``id_col`` and
    ``score``, the exact distance in double precision, nearest first and ties
    to the smaller id; all rows if there are fewer than ``k``.  At least
    ``share`` of each shard, and 200 rows per neighbour, is compared exactly,
    which sets recall: vectors without any structure need 0.4 for nine in ten.  Rows whose vector
    has no direction (NULL, zero, not finite) take no part.  Vectors of different
    lengths are searched apart.
    """
    parts = [_nearest(rows, asked, k, id_col, vector_col, share) for rows, asked in by_length(vector_col, table, queries)]
    return reduce(DataFrame.union, parts)


def _nearest(table: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str, share: float) -> DataFrame:
    rows, asked = usable(table, id_col, vector_col), usable(queries, id_col, vector_col)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    # Every block of queries meets every shard; a shard's rows come before its queries.
    stored = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), "id", "vector")
    stored = stored.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "shard", "id",
                           "vector", F.lit(False).alias("asks"))
    asking = asked.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"),
                          "id", "vector", F.lit(True).alias("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groups(batches, "cell"):
            asks = group["asks"].to_numpy()
            ids, vectors = group["id"].to_numpy(), matrix_of(group["vector"])
            own, own_ids = vectors[~asks], ids[~asks]
            if not len(own) or not asks.any():
                continue
            forest, found = PrefixForest(own), ([], [], [])
            least = min(len(own), max(200 * k, int(share * len(own))))
            for query, vector, near in zip(ids[asks], vectors[asks], forest.candidates(vectors[asks], least)):
                near = near[own_ids[near] != query]
                distance = np.sqrt(((own[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((own_ids[near], distance))[:k]
                for column, values in zip(found, (np.full(len(best), query), own_ids[near][best], distance[best])):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found],
                                             ["query_id", "id", "score"])

    cells = stored.union(asking).withColumn("cell", F.col("block").cast("bigint") * shards + F.col("shard"))
    best = (cells.repartition(shards * blocks, "cell").sortWithinPartitions("cell", "asks", "id")
            .mapInArrow(search, "query_id bigint, id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
