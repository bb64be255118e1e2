"""Removal of long passages that repeat earlier text, by a family of suffix arrays.

A passage repeats if some ``length`` bytes of it also start earlier, in a
document with a smaller id or further up in the same one.  All windows of
``length`` bytes are judged, but not all are stored.  Each window picks the
suffix inside it whose first ``GRAM`` bytes hash lowest, so equal windows pick
the same suffix, and neighbouring windows mostly share one.  The suffix array
of a batch lists the picked suffixes, sorted by the hash of their first bytes
and then by that of the whole block that their windows cover.

Batches come in the order of ids.  The array of a new batch is scanned
together with the levels of older ones: a block that is there already repeats
as a whole.  The rest becomes a new level, and levels of about equal size are
merged, so their number grows with the logarithm of the batches.  At the end
only suffixes that begin alike but lie in different blocks are open.  Their
blocks are fetched, and their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import numbers, runs
from ledgerlens.llm.near_duplicates import written
from ledgerlens.llm.words import _BASE, _UNBASE, _powers, mix
from ledgerlens.operators.lookup import lookup
from ledgerlens.session import free_shuffle_files, remove_scratch, scratch_dir, shuffle_width

GRAM = 24
#: Bytes of text that are hashed at a time.
PIECE = 1 << 20
#: Sampled suffixes that a task sorts before it hands them on.
TASK_ROWS = 4_000_000
#: Open suffixes that begin alike and are compared in one task; the windows of larger groups are dealt out.
GROUP_ROWS = 20_000
#: Text in one bucket of the working table.
BUCKET_BYTES = 32 << 20

_PLACE = np.uint64((1 << 22) - 1)


class _Hasher:
    """Hashes of spans of a byte buffer."""

    def __init__(self, size: int):
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.up, self.down = _powers(_BASE, size), _powers(_UNBASE, size)

    def load(self, raw: np.ndarray) -> None:
        if len(raw) >= len(self.up):
            self.up, self.down = _powers(_BASE, len(raw) + 1), _powers(_UNBASE, len(raw) + 1)
        self.total = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(self.values[raw] * self.up[:len(raw)], out=self.total[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts])


def _sample(hasher: _Hasher, raw: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first window, last window, gram, block) of the suffixes picked in a buffer of texts."""
    hasher.load(raw)
    grams = mix((hasher.total[GRAM:] - hasher.total[:-GRAM]) * hasher.down[:len(raw) - GRAM + 1])
    least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    # Windows that would cross the end of a text do not count.
    inside = np.ones(len(least) + 1, dtype=np.int8)
    inside[-1] = 0
    for end in ends[:-1]:
        inside[max(0, end - length + 1):end] = 0
    cut = np.flatnonzero((least[1:] != least[:-1]) | (inside[1:-1] != inside[:-2])) + 1
    first = np.r_[0, cut]
    last = np.r_[cut, len(least)] - 1
    first, last = first[inside[first] == 1], last[inside[first] == 1]
    place = (least[first] & _PLACE).astype(np.int64)
    shape = ((place - first) * length + last - first).astype(np.uint64)
    block = mix(hasher.spans(first, last + length) + shape)
    return np.searchsorted(ends, first, side="right"), first, last, grams[place], block


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], np.ndarray, np.ndarray]]:
    """Join texts into buffers: (row, offset) of each part, the bytes and where the parts end.

    A very long text is cut into parts that overlap, so that every window is in one of them.
    """
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(0, len(text) - length + 1), PIECE):
            part = text[at:at + PIECE + length - 1]
            if size and size + len(part) > PIECE:
                yield rows, offsets, np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])
                rows, offsets, parts, size = [], [], [], 0
            rows.append(row), offsets.append(at), parts.append(part)
            size += len(part)
    if parts:
        yield rows, offsets, np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """(gram, block, id, row, first, last, known): the picked suffixes of a batch.

    Each stands for the windows that start at the bytes ``first`` to ``last``.  Of equal
    blocks in a task only the earliest is left to compare; the others are ``known`` to repeat.
    """

    def settled(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(held, axis=1)
        rows = rows[:, np.lexsort(rows[[4, 3, 2, 1, 0]])]
        known = np.r_[False, (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])]
        # Nothing is compared with these any more; other keys keep a frequent block from filling one task.
        rows[0, known] = mix(rows[3, known].astype(np.uint64) + rows[4, known].astype(np.uint64)).view(np.int64)
        rows[1, known] = 0
        return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(known)],
                                          ["gram", "block", "id", "row", "first", "last", "known"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, n = _Hasher(PIECE + 2 * length), [], 0
        for batch in batches:
            ids, keys = numbers(batch["id"], np.int64), numbers(batch["row"], np.int64)
            for rows, offsets, raw, ends in _pieces(batch["text"].to_pylist(), length):
                part, first, last, gram, block = _sample(hasher, raw, ends, length)
                owner = np.array(rows)[part]
                shift = np.array(offsets)[part] - np.r_[0, ends][part]
                held.append(np.stack([gram.view(np.int64), block.view(np.int64), ids[owner], keys[owner],
                                      first + shift, last + shift]))
                n += len(part)
                if n >= TASK_ROWS:
                    yield settled(held)
                    held, n = [], 0
        if held:
            yield settled(held)

    return texts.select("id", "row", "text").mapInArrow(
        sample, "gram bigint, block bigint, id bigint, row bigint, first bigint, last bigint, known boolean")


class _Level:
    """A table of sampled suffixes that can be dropped once it is merged into another."""

    def __init__(self, rows: DataFrame):
        self.spark, self.path = rows.sparkSession, scratch_dir(rows.sparkSession, "level")
        rows.write.mode("overwrite").parquet(self.path, compression="zstd")
        self.rows = self.spark.read.schema(rows.schema).parquet(self.path)
        self.size = self.rows.count()

    def drop(self) -> None:
        remove_scratch(self.spark, self.path)


class SuffixFamily:
    """Levels of sampled suffixes whose blocks all differ."""

    def __init__(self, length: int):
        self.length, self.levels = length, []

    def add(self, texts: DataFrame) -> DataFrame:
        """Scan a batch of later texts against all levels and keep what is new.

        Returns (row, first, last) of the suffixes whose windows all repeat.
        """
        while len(self.levels) > 1 and self.levels[-2].size <= 2 * self.levels[-1].size:
            older, newer = self.levels[-2:]
            self.levels[-2:] = [_Level(older.rows.union(newer.rows))]
            older.drop(), newer.drop()
        batch = _suffixes(texts, self.length).withColumn("fresh", F.lit(True))
        older = [F.lit(0).cast("bigint").alias(c) for c in ("id", "row", "first", "last")]
        for level in self.levels:
            batch = batch.union(level.rows.select("gram", "block", *older, F.lit(False), F.lit(False)))
        earlier = F.row_number().over(Window.partitionBy("gram", "block").orderBy("fresh", "id", "row", "first"))
        scanned = _Level(batch.withColumn("repeats", F.col("known") | (earlier > 1)).where("fresh").select(
            "gram", "block", "row", "first", "last", "repeats"))
        free_shuffle_files(texts.sparkSession)
        repeats = written(scanned.rows.where("repeats").select("row", "first", "last"), "repeats", "zstd")
        self.levels.append(_Level(scanned.rows.where("not repeats").drop("repeats")))
        scanned.drop()
        return repeats

    def drop(self) -> None:
        """Delete all levels."""
        while self.levels:
            self.levels.pop().drop()

    def open_suffixes(self, parts: int = 4) -> DataFrame:
        """(gram, row, first, last) of suffixes that begin like another one in a different block.

        The family is sorted in ``parts`` steps, so that only a part of it is on its way
        between executors at a time.
        """

        def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                grams = numbers(batch["gram"], np.int64)
                same = np.r_[held is None or held["gram"][0].as_py() == grams[0], grams[1:] == grams[:-1], True]
                if held is not None and (held_open or same[0]):
                    yield held
                # Rows at the edge of a partition may have neighbours beyond it.
                yield batch.slice(0, batch.num_rows - 1).filter(pa.array((same[:-1] | same[1:])[:-1]))
                held, held_open = batch.slice(batch.num_rows - 1), bool(same[-2])
            if held is not None:
                yield held

        family = reduce(DataFrame.union, [level.rows for level in self.levels])
        found = []
        for part in range(parts):
            # Hashes are spread evenly, so their remainders are too.
            ordered = (family.where(F.pmod("gram", F.lit(parts)) == part)
                       .repartitionByRange("gram", "block").sortWithinPartitions("gram", "block"))
            found.append(written(ordered.select("gram", "row", "first", "last").mapInArrow(
                neighbours, "gram bigint, row bigint, first bigint, last bigint"), "open"))
            free_shuffle_files(family.sparkSession)
        return reduce(DataFrame.union, found)


def _blocks(found: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """(gram, id, row, first, bytes): the text that the windows of each suffix cover."""
    per_text = found.groupBy("row").agg(F.collect_list(F.struct("gram", "first", "last")).alias("found"))
    return (texts.join(per_text, "row").select("id", "row", "text", F.explode("found").alias("s"))
            .select("s.gram", "id", "row", "s.first",
                    F.substring("text", F.col("s.first").cast("int") + 1,
                                (F.col("s.last") - F.col("s.first") + length).cast("int")).alias("bytes")))


def _windows(table: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(block, start, hash) of every window in a column of blocks."""
    raw = table["bytes"].to_pylist()
    sizes = np.array([len(b) for b in raw], dtype=np.int64)
    hasher = _Hasher(int(sizes.sum()) + 1)
    hasher.load(np.frombuffer(b"".join(raw), np.uint8))
    counts, begins = sizes - length + 1, np.cumsum(sizes) - sizes
    block = np.repeat(np.arange(len(raw)), counts)
    within = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[block] + within
    return block, numbers(table["first"], np.int64)[block] + within, hasher.spans(at, at + length)


def _repeated_windows(blocks: DataFrame, length: int) -> DataFrame:
    """(row, first, last) of the windows that also occur earlier in another open block."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "gram"):
            if len(table) == len(bounds) - 1:
                continue
            block, start, hashes = _windows(table, length)
            group = np.searchsorted(bounds, block, side="right")
            # Blocks are sorted, and a stable sort leaves the earliest of equal windows first.
            order = np.lexsort((hashes, group))
            again = np.zeros(len(order), dtype=bool)
            again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
            block, start = block[again], start[again]
            if not len(block):
                continue
            cut = np.flatnonzero((block[1:] != block[:-1]) | (start[1:] != start[:-1] + 1)) + 1
            lo, hi = np.r_[0, cut], np.r_[cut, len(block)] - 1
            yield pa.RecordBatch.from_arrays([pa.array(numbers(table["row"], np.int64)[block[lo]]), pa.array(start[lo]),
                                              pa.array(start[hi])], ["row", "first", "last"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, GROUP_ROWS):
                part = batch.slice(lo, GROUP_ROWS)
                block, start, hashes = _windows(part, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers(part[c], np.int64)[block]) for c in ("gram", "id", "row")]
                    + [pa.array(start), pa.array(hashes.view(np.int64))], ["gram", "id", "row", "start", "hash"])

    large = F.broadcast(blocks.groupBy("gram").count().where(F.col("count") > GROUP_ROWS).select("gram"))
    apart = (blocks.join(large, "gram", "left_anti").repartition("gram")
             .sortWithinPartitions("gram", "id", "row", "first").mapInArrow(compare, "row bigint, first bigint, last bigint"))
    dealt = blocks.join(large, "gram", "left_semi").select("gram", "id", "row", "first", "bytes").mapInArrow(
        expand, "gram bigint, id bigint, row bigint, start bigint, hash bigint").select(
        F.struct("gram", "hash").alias("window"), F.struct("id", "row", "start").alias("place"))
    earliest = dealt.groupBy("window").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    again = lookup(dealt, written(earliest, "windows"), "window", "n", "place", how="inner").where("place != earliest")
    return apart.union(again.select("place.row", "place.start", "place.start"))


def _bucketed(texts: DataFrame, n: int) -> DataFrame:
    """Write a table in ``n`` buckets of ``row``, so that joins on it do not move the texts again."""
    spark, path = texts.sparkSession, scratch_dir(texts.sparkSession, "texts")
    name = "texts_" + path.rsplit("-", 1)[1]
    texts.repartition(n, "row").write.bucketBy(n, "row").option("path", path).option("compression", "zstd").saveAsTable(name)
    table = spark.table(name)
    table.schema
    spark.sql(f"DROP TABLE {name}")
    return table


def without_repeated_passages(docs: DataFrame, length: int = 100, batches: int = 4, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in ``length`` bytes which also start earlier.

    Earlier means a smaller id, or the same document and a smaller offset.  Passages are
    judged on the texts as given and never cross documents.  Returns ``id_col``, ``kept``
    (the other bytes; a cut may fall within a character), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs), one row per row of ``docs``.

    NULL counts as an empty text; texts under ``length`` bytes stay whole.  Rows without an
    id come after all others.  Rows that share an id are documents of their own, in any order.
    ``batches`` is the number of steps in which the family of suffix arrays grows.
    """
    source = docs.select(F.col(id_col).alias("given"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(2 ** 63 - 1)).alias("id"),
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, -(-size // BUCKET_BYTES))
    texts = _bucketed(source.withColumn("row", F.monotonically_increasing_id()), buckets)
    free_shuffle_files(docs.sparkSession)
    borders = texts.approxQuantile("id", [k / batches for k in range(1, batches)], 0.01) if size else []
    borders = [-float("inf"), *sorted(set(borders)), float("inf")]
    family = SuffixFamily(length)
    found = [family.add(texts.where((F.col("id") > F.lit(lo)) & (F.col("id") <= F.lit(hi))))
             for lo, hi in zip(borders, borders[1:])]
    found_open = family.open_suffixes()
    family.drop()
    # As many partitions as buckets, or Spark would move the texts after all.
    with shuffle_width(docs.sparkSession, buckets):
        blocks = written(_blocks(found_open, texts, length), "blocks")
    free_shuffle_files(docs.sparkSession)
    repeated = reduce(DataFrame.union, [*found, _repeated_windows(blocks, length)])
    spans = repeated.groupBy("row").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def trim(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            kept, removed, n_spans = [], [], []
            for text, firsts, lasts in zip(*(part[c].to_pylist() for c in ("text", "firsts", "lasts"))):
                change = np.zeros(len(text) + 1, dtype=np.int64)
                if firsts:
                    np.add.at(change, firsts, 1)
                    np.add.at(change, np.array(lasts) + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                n_spans.append(int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if len(text) else 0)
            yield pa.RecordBatch.from_arrays(
                [part["given"], pa.array(kept, pa.binary()), pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64())],
                ["given", "kept", "n_bytes", "n_removed", "n_spans"])

    id_type = source.schema["given"].dataType.simpleString()
    return texts.join(spans, "row", "left").select("given", "text", "firsts", "lasts").mapInArrow(
        trim, f"given {id_type}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint").withColumnRenamed("given", id_col)
