"""Embedding columns as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import numbers, runs


def by_length(vector_col: str, *tables: DataFrame) -> list[tuple[DataFrame, ...]]:
    """The tables cut by the length of their vectors; only vectors of one length are comparable.

    Rows without a vector come together.  The lengths are those of the first table.
    """
    length = F.coalesce(F.size(vector_col), F.lit(-1))
    lengths = [r[0] for r in tables[0].select(length.alias("n")).distinct().orderBy("n").collect()]
    return [tuple(t.where(length == n) for t in tables) for n in lengths] if len(lengths) > 1 else [tables]


def usable(table: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """(id, vector, others) for rows with an id and a vector that has a direction.

    Leaves out vectors that are NULL or zero, that hold a NULL, NaN or infinite
    component, or whose length is not the most frequent one.
    """
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    rows = table.select(F.col(id_col).alias("id"), vector.alias("vector"), *others).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (sizes["n"] if sizes else 0))


def matrix_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """Whole groups of batches that are sorted by ``key``, one at a time."""
    for table, bounds in runs(batches, key):
        keys = numbers(table[key], np.int64)
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield int(keys[lo]), table.slice(lo, hi - lo)
