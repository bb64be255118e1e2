"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and the first bytes of words, so that inflected forms share a
term.  The machine learns a weight for each term and for each pair of terms
(as the product of two short vectors), and so can tell an insult beside the
mention of a group from either alone, which added weights cannot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import pieces
from ledgerlens.llm.words import PUNCTUATION, WordHasher

SLOT_BITS = 20
HEADS = (4, 5, 6)
TERMS = 2048
FACTORS = 6
#: Documents that the machine learns from, at most, of either label.
ROWS_PER_LABEL = 4000


@dataclass
class FactorizationMachine:
    """``terms`` are the slots with a weight; the rest counts as absent."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, present: np.ndarray) -> np.ndarray:
        """Scores for rows of 0/1 columns, one column per term."""
        pairs = 0.5 * ((present @ self.factors) ** 2 - present @ self.factors ** 2).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + present @ self.weights + pairs, -30, 30)))


def _slots(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Term slots of runs of texts, with the bounds of each text."""
    for first, last, hashes, bounds, lengths in WordHasher(PUNCTUATION, HEADS).texts(column):
        yield first, last, (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32), bounds


def _sample(labelled: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct term slots and labels of at most ``ROWS_PER_LABEL`` documents of each label."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                found = [np.unique(slots[bounds[i]:bounds[i + 1]]).tobytes()
                         for first, last, slots, bounds in _slots(part["text"]) for i in range(last - first)]
                yield pa.RecordBatch.from_arrays([part["label"], pa.array(found, pa.binary())], ["label", "slots"])

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("label") == label, min(1.0, ROWS_PER_LABEL / n)).otherwise(share)
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) / float(1 << 20)
    rows = labelled.where(dealt < share).select("text", "label").mapInArrow(
        distinct, "label int, slots binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["slots"])))
    return [np.frombuffer(r["slots"], dtype=np.int32) for r in rows], np.array([r["label"] for r in rows], float)


def _telling_terms(docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The terms whose frequencies under the two labels differ most surely."""
    counts = [np.bincount(np.concatenate([d for d, y in zip(docs, labels) if y == want] or [np.zeros(0, np.int32)]),
                          minlength=1 << SLOT_BITS) + 0.5 for want in (0, 1)]
    totals = [max(1, (labels == want).sum()) + 1 for want in (0, 1)]
    distance = np.abs(np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0]))
    surety = distance / np.sqrt(1 / counts[0] + 1 / counts[1])
    surety[(counts[0] + counts[1]) < 4] = 0
    best = np.argsort(-surety, kind="stable")[:TERMS]
    return np.sort(best[surety[best] > 1.5]).astype(np.int32)


def learn(labelled: DataFrame, steps: int = 300, rate: float = 0.05, decay: float = 1e-4,
          seed: int = 7) -> FactorizationMachine:
    """Fit the machine to rows with ``text`` and ``label`` (0 or 1).

    It learns from a bounded sample, see ``ROWS_PER_LABEL``; rows with a NULL
    are left out.  With no row, or one label only, every score is the share of
    that label.
    """
    docs, labels = _sample(labelled.where("text is not null and label is not null"))
    terms = _telling_terms(docs, labels)
    present = np.zeros((len(docs), len(terms)), dtype=np.float32)
    for row, slots in enumerate(docs):
        present[row, np.flatnonzero(np.isin(terms, slots, assume_unique=True))] = 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = np.random.default_rng(seed)
    model = [np.array([np.log(share / (1 - share))], np.float32), np.zeros(len(terms), np.float32),
             start.normal(0, 0.02, (len(terms), FACTORS)).astype(np.float32)]
    first, second = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model]
    weight = np.where(labels == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3)) / max(1, len(labels))
    for step in range(1, steps + 1 if len(terms) else 1):
        machine = FactorizationMachine(terms, float(model[0][0]), model[1], model[2])
        error = ((machine.probability(present) - labels) * weight).astype(np.float32)
        summed = present @ model[2]
        gradients = [np.array([error.sum()]), present.T @ error + decay * model[1],
                     present.T @ (error[:, None] * summed) - (present.T @ error)[:, None] * model[2]
                     + decay * model[2]]
        for k, g in enumerate(gradients):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            model[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(terms, float(model[0][0]), model[1], model[2])


def score(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` from 0 to 1 for each whole text; NULL counts as empty."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        columns[model.terms] = np.arange(len(model.terms))
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                scores = np.empty(part.num_rows)
                for first, last, slots, bounds in _slots(part["text"]):
                    present = np.zeros((last - first, len(model.terms)), dtype=np.float32)
                    column = columns[slots]
                    word, which = np.nonzero(column >= 0)
                    present[np.searchsorted(bounds, word, side="right") - 1, column[word, which]] = 1
                    scores[first:last] = model.probability(present)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(scores)], ["id", "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(apply, f"id {kind}, score double").withColumnRenamed("id", id_col))
