"""Small helpers for functions that Spark runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def numbers(column: pa.Array, dtype) -> np.ndarray:
    """A column without NULLs as a numpy array."""
    return column.to_numpy(zero_copy_only=False).astype(dtype, copy=False)


def matrix(column: pa.Array, dtype) -> np.ndarray:
    """A binary column whose values are all equally long, one row per value."""
    if not len(column):
        return np.zeros((0, 0), dtype=dtype)
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]].reshape(len(column), -1).view(dtype)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches between two values of ``key``.

    Yields tables that hold only whole groups, and the bounds of their groups.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = numbers(batch[key], np.int64)
        if held and numbers(held[-1][key], np.int64)[-1] != keys[0]:
            yield _grouped(held, key)
            held = []
        last = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
        if last:
            yield _grouped([*held, batch.slice(0, last)], key)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _grouped(held, key)


def _grouped(held: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    keys = numbers(table[key], np.int64)
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def pieces(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` holds about ``limit`` bytes in each piece, one row at least."""
    sizes = numbers(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        start = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, start + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last
