"""Ranked lexical search by blocked matrix products.

A block of search items has a compact vocabulary: the distinct terms of its
texts.  The documents are read once to count those terms.  Then tiles of item
weights are multiplied with tiles of document impacts.  Weights and impacts are
whole numbers, and tiles are cut so that no partial sum reaches 2^53, where
doubles stop being exact; sums of tiles are kept as 64-bit integers.  Each tile
of documents leaves its best rows for every item, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import numbers, pieces
from ledgerlens.llm.near_duplicates import written
from ledgerlens.llm.words import PUNCTUATION, WordHasher

#: Items that are searched in one pass over the documents.
ITEM_BLOCK = 1024
#: Terms and documents of one matrix tile.
TERMS_TILE, DOCS_TILE = 1024, 2048
#: No impact reaches this, so a tile whose weights stay under the share of 2^53 below is exact.
IMPACT_LIMIT = 10 ** 6
WEIGHT_LIMIT = 2 ** 53 // (IMPACT_LIMIT * TERMS_TILE)

_LAST = np.iinfo(np.int64).max


def _item_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct term hashes of the texts, and how often each text has each."""
    found = [(first + i, hashes[bounds[i]:bounds[i + 1], 0])
             for first, last, hashes, bounds, _ in WordHasher(PUNCTUATION).texts(pa.array(texts, pa.string()))
             for i in range(last - first)]
    vocabulary = np.unique(np.concatenate([h for _, h in found])) if found else np.zeros(0, np.uint64)
    counts = np.zeros((len(texts), len(vocabulary)), dtype=np.int64)
    for row, hashes in found:
        np.add.at(counts[row], np.searchsorted(vocabulary, hashes), 1)
    return vocabulary, counts


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n_terms, terms, counts) per document; ``terms`` holds positions in the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, size = WordHasher(PUNCTUATION), len(vocabulary)
        for batch in batches:
            for part in pieces(batch, "text"):
                lengths, terms, counts = [], [], []
                for first, last, hashes, bounds, _ in hasher.texts(part["text"]):
                    place = np.minimum(np.searchsorted(vocabulary, hashes[:, 0]), size - 1)
                    known = np.flatnonzero(vocabulary[place] == hashes[:, 0])
                    owner = np.searchsorted(bounds, known, side="right") - 1
                    pairs, often = np.unique(owner * size + place[known], return_counts=True)
                    cuts = np.searchsorted(pairs, np.arange(last - first + 1) * size)
                    lengths.extend(np.diff(bounds).tolist())
                    for lo, hi in zip(cuts[:-1], cuts[1:]):
                        terms.append((pairs[lo:hi] % size).astype(np.int32).tobytes())
                        counts.append(often[lo:hi].astype(np.int64).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()),
                     pa.array(counts, pa.binary())], ["id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(count, "id bigint, n_terms bigint, terms binary, counts binary")


def _document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch["terms"], np.int32), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    out = np.zeros(size, dtype=np.int64)
    for term, n in counted.mapInArrow(partial, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _flat(column: pa.Array, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def _tiles(weights: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Cut item weights into (first term, tile) whose products with impacts are exact in doubles."""
    for first in range(0, weights.shape[1], TERMS_TILE):
        left = weights[:, first:first + TERMS_TILE]
        while left.any():
            tile = np.minimum(left, WEIGHT_LIMIT)
            yield first, tile.astype(np.float64)
            left = left - tile


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """Of rows (item, score, id order, id known) the ``k`` first of each item."""
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]]) if len(rows) else np.zeros(0, int)
    rank = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
    return rows[rank < k]


def _ranked(counted: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(item, id, score): the best documents of each partition for every item."""
    tiles = list(_tiles(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, 4), dtype=np.int64)
        for batch in batches:
            for lo in range(0, batch.num_rows, DOCS_TILE):
                part = batch.slice(lo, DOCS_TILE)
                size = numbers(pc.binary_length(part["terms"]), np.int64) // 4
                doc = np.repeat(np.arange(len(size)), size)
                term, often = _flat(part["terms"], np.int32), _flat(part["counts"], np.int64)
                norm = np.array([25 + 75 * n * n_docs // n_terms for n in part["n_terms"].to_pylist()], np.int64)
                impact = 10 ** 9 * often // (1000 * often + 8 * norm[doc])
                scores = np.zeros((len(weights), len(size)), dtype=np.int64)
                for first, tile in tiles:
                    here = (term >= first) & (term < first + TERMS_TILE)
                    if here.any():
                        impacts = np.zeros((tile.shape[1], len(size)))
                        impacts[term[here] - first, doc[here]] = impact[here]
                        scores += (tile @ impacts).astype(np.int64)
                least = np.partition(scores, -k, axis=1)[:, -k] if len(size) > k else np.zeros(len(scores), np.int64)
                item, column = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                known = numbers(part["id"].is_valid(), np.int64)
                order = numbers(part["id"].fill_null(_LAST), np.int64)
                found = np.stack([item, scores[item, column], order[column], known[column]], axis=1)
                best = _best(np.concatenate([best, found]), k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[:, 0]), pa.array(best[:, 2], mask=best[:, 3] == 0), pa.array(best[:, 1])],
            ["item", "id", "score"])

    return counted.mapInArrow(search, "item bigint, id bigint, score bigint")


def _term_weights(n_docs: int, frequencies: np.ndarray) -> np.ndarray:
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequencies + 1))).astype(np.int64)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best.

    Terms are runs of ASCII letters, ASCII digits and all characters beyond
    ASCII; only A-Z are lower-cased.  Rare terms weigh more, repeats in a
    document count less and less, and long documents are damped.  Scores are
    integers, so they do not depend on how the documents are dealt.

    Returns ``item_col``, ``rank`` from 1, ``id_col`` and ``score``.  Equal
    scores are ranked by ascending id, rows without an id last.  Documents and
    items that are NULL, empty or without terms match nothing.  Rows that share
    an item id are one item with the terms of all; documents that share an id
    are ranked one by one.  ``items`` are searched ``ITEM_BLOCK`` at a time,
    each block in one pass over the documents.
    """
    asked = items.select(F.col(item_col).alias("item_id"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    blocks = max(1, -(-asked.select("item_id").distinct().count() // ITEM_BLOCK))
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = [_search_block(source, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k)
             for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_block(source: DataFrame, block: DataFrame, k: int) -> DataFrame:
    texts: dict = {}
    for item, text in block.collect():
        texts.setdefault(item, []).append(text)
    vocabulary, counts = _item_terms(["\n".join(parts) for parts in texts.values()])
    names = source.sparkSession.createDataFrame(list(enumerate(texts)),
                                                f"item bigint, item_id {block.schema['item_id'].dataType.simpleString()}")
    if not len(vocabulary):
        return names.select("item_id", F.lit(0).cast("bigint").alias("id"), F.col("item").alias("score")).limit(0)
    counted = written(_term_counts(source, vocabulary), "term-counts")
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    weights = counts * _term_weights(n_docs, _document_frequencies(counted, len(vocabulary)))
    ranked = _ranked(counted, weights, n_docs, n_terms, k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "id", "score")
