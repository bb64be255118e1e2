"""Near-duplicate embeddings found by rotated binary codes.

A random rotation spreads each unit vector evenly over its components, so
their signs are a good code.  With each code goes a correction factor, the
product of the vector with its own code.  Divided by it, the product of a code
with another vector estimates the cosine without bias, and the factor also
bounds the error (Gao and Long, "RaBitQ", SIGMOD 2024).  Only pairs whose
bound reaches the threshold are recomputed exactly.

Pairs are formed within buckets of vectors that share some sign bits; there
are enough bucket tables to miss almost no pair.  Equal vectors are merged
first, and large buckets are split into blocks that meet pair by pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import written
from ledgerlens.llm.vectors import by_length, groups, matrix_of, rotation, usable
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.lookup import lookup

BUCKET_ROWS = 256
BLOCK_ROWS = 1024
#: Share of the pairs at the threshold that no bucket table may bring together.
MISSED = 1e-4
#: Width of the error bound in standard deviations.
SURE = 5.0


def _tables(rows: int, threshold: float) -> tuple[int, int]:
    """Sign bits per bucket, and bucket tables, for so many vectors of one label."""
    bits = max(0, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if same == 1 else math.ceil(math.log(MISSED) / math.log(1 - same))


def _coded(rows: DataFrame, bits: int, tables: int) -> DataFrame:
    """Add the buckets of each vector, one per table."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix_of(batch["vector"])
            planes = np.random.default_rng(5).normal(size=(vectors.shape[1], max(1, bits * tables)))
            signs = (vectors @ planes > 0)[:, :bits * tables].reshape(len(vectors), tables, bits)
            found = signs @ (1 << np.arange(bits, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int64()))],
                                             [*batch.schema.names, "buckets"])

    return rows.mapInArrow(code, "id bigint, n bigint, label string, vector array<double>, buckets array<bigint>")


def _linked(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of rows have a cosine of at least ``threshold``."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    size = unit.shape[1]
    turned = unit @ rotation(size, 3)
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (codes * turned).sum(axis=1)
    estimate = (codes @ turned.T) / factor[:, None]
    bound = SURE * np.sqrt((1 - factor ** 2) / factor ** 2 / max(1, size - 1))
    a, b = np.nonzero(np.triu(estimate + bound[:, None] >= threshold, 1))
    exact = np.zeros(len(a))
    for lo in range(0, len(a), 1 << 16):
        part = slice(lo, lo + (1 << 16))
        exact[part] = np.einsum("ij,ij->i", unit[a[part]], unit[b[part]])
    links = np.zeros((len(unit), len(unit)), dtype=bool)
    links[a[exact >= threshold], b[exact >= threshold]] = True
    return links | links.T


def _compared(cells: DataFrame, threshold: float) -> DataFrame:
    """Links of each vector within its cells, and one neighbour that joins it to their group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groups(batches, "cell"):
            if group.num_rows < 2:
                continue
            ids, n, block = (group[c].to_numpy() for c in ("id", "n", "block"))
            links = _linked(matrix_of(group["vector"]), threshold)
            if group["crossed"][0].as_py():
                links &= block[:, None] != block
            if not links.any():
                continue
            root = np.arange(len(ids))
            while True:  # the smallest row that can be reached over links
                nearest = np.minimum(root, np.where(links, root, len(ids)).min(axis=1))
                if (nearest == root).all():
                    break
                root = nearest
            # A pair counts in the first table that brings it together.
            buckets, table = matrix_of(group["buckets"]), group["table"][0].as_py()
            a, b = np.nonzero(links)
            new = np.ones(len(a), dtype=bool)
            for earlier in range(table):
                new &= buckets[a, earlier] != buckets[b, earlier]
            counts = np.bincount(a[new], n[b[new]], minlength=len(ids)).astype(np.int64)
            keep = links.any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(counts[keep]),
                                              pa.array(ids[root][keep])], ["id", "links", "root"])

    return (cells.repartition("cell").sortWithinPartitions("cell", "id")
            .mapInArrow(compare, "id bigint, links bigint, root bigint"))


def embedding_duplicate_groups(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                               label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """Group vectors of equal labels whose cosine is at least ``threshold``.

    Returns ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is the vector itself), one row per row of ``table``.  Rows with a NULL
    label, or a vector that is NULL, zero or not finite, link with nothing, and
    vectors of different lengths do not link.
    """
    return reduce(DataFrame.union, [_groups(rows, id_col, vector_col, label_col, threshold)
                                    for rows, in by_length(vector_col, table)])


def _groups(table: DataFrame, id_col: str, vector_col: str, label_col: str, threshold: float) -> DataFrame:

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [hashlib.blake2b(v.tobytes() + label.encode(), digest_size=16).digest()
                    for v, label in zip(matrix_of(batch["vector"]) + 0.0, batch["label"].to_pylist())]
            yield batch.append_column("digest", pa.array(keys, pa.binary()))

    labelled = table.where(F.col(label_col).isNotNull()).withColumn("label", F.col(label_col).cast("string"))
    rows = written(usable(labelled, id_col, vector_col, "label").select(F.col("id").cast("bigint"), "vector", "label")
                   .mapInArrow(digest, "id bigint, vector array<double>, label string, digest binary"), "vectors")
    distinct = written(rows.groupBy("digest").agg(F.min(F.struct("id", "vector", "label")).alias("first"),
                                                  F.count(F.lit(1)).alias("n")).select("digest", "n", "first.*"),
                       "distinct")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = _tables(largest, threshold)
    coded = _coded(distinct.select("id", "n", "label", "vector"), bits, tables)
    spread = written(coded.select("id", "n", "vector", "buckets", F.posexplode("buckets").alias("table", "bucket"), "label")
                     .withColumn("cell", F.xxhash64("label", "table", "bucket")).drop("label", "bucket"), "cells")
    sizes = written(spread.groupBy("cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
                    .withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS).cast("int")), "sizes")
    placed = lookup(spread, sizes, "cell", "size", "id", "inner")
    # A large cell's blocks meet pair by pair: each row goes along with every other block.
    met = (placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("crossed", F.col("block") != F.col("other")))
    pairs = met.withColumn("cell", F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")))
    found = written(_compared(pairs.select("cell", "id", "n", "vector", "buckets", "table", "block", "crossed"),
                              threshold), "links")
    joined = connected_components(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    classes = written(distinct.select("digest", "n", "id")
                      .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                      .join(joined.withColumnRenamed("node", "id"), "id", "left")
                      .select("digest", "n", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                              F.coalesce("component", "id").alias("component")), "classes")
    members = lookup(rows.select("id", "digest"), classes, "digest", "n", "id").select("id", "n_links", "component")
    others = table.select(F.col(id_col).cast("bigint").alias("id")).exceptAll(rows.select("id"))
    every = members.unionByName(others.select("id", F.lit(0).cast("bigint").alias("n_links"),
                                              F.col("id").alias("component")))
    return every.select(F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
