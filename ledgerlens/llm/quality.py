"""Text quality by positive-unlabelled learning.

Good examples are easy to collect, trustworthy bad ones are not.  So the
classifier learns from trusted texts and from unlabelled web text, which is a
mixture of both.  It first estimates how much of the web text is good (the
class prior) and then minimises the non-negative unbiased risk of Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

The model sees the style of a text, not its topic: shares of symbols, capitals
and digits, repetition, and word lengths, each cut at its quantiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import pieces
from ledgerlens.llm.words import BLANKS, WordHasher

STYLE = ("log_words", "word_bytes", "common_word", "repeated_runs", "symbols", "capitals", "digits",
         "doubled_symbols", "lines", "single_letters")
BINS = 24
#: Trusted texts and unlabelled texts that the model learns from, at most.
TRUSTED_ROWS, WEB_ROWS = 10_000, 20_000


def _style(column: pa.Array) -> np.ndarray:
    """One row of ``STYLE`` measures per text; an empty text has zeros."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    ends = ends - ends[0]

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return (total[ends[1:]] - total[ends[:-1]]) / np.maximum(1, ends[1:] - ends[:-1])

    plain = np.zeros(256, dtype=bool)
    plain[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *b" \t\r\n.,'-"]] = True
    symbol = ~plain[raw]
    doubled = symbol.copy()
    doubled[1:] &= raw[1:] == raw[:-1]
    doubled[:1] = False
    out = np.zeros((len(column), len(STYLE)))
    for k, mask in enumerate((symbol, (raw >= 65) & (raw < 91), (raw >= 48) & (raw < 58), doubled, raw == 10), 4):
        out[:, k] = share(mask)
    for first, last, hashes, bounds, lengths in WordHasher(BLANKS).texts(column):
        words = hashes[:, 0]
        runs = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
        for i in range(last - first):
            lo, hi = bounds[i], bounds[i + 1]
            n = hi - lo
            if n:
                _, counts = np.unique(words[lo:hi], return_counts=True)
                repeated = 1 - len(np.unique(runs[lo:hi - 2])) / (n - 2) if n > 2 else 0
                out[first + i, :4] = np.log(n), lengths[lo:hi].mean(), counts.max() / (n + 5), repeated
                out[first + i, 9] = (lengths[lo:hi] == 1).mean()
    return out


@dataclass
class QualityModel:
    """A weight for each bin of each style measure, and the estimated share of good web text."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def bins(self, style: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(self.edges[k], style[:, k], side="left") + k * (BINS + 1)
                         for k in range(style.shape[1])], axis=1)

    def probability(self, style: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weights[self.bins(style)].sum(axis=1) + self.weights[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sample(texts: DataFrame, rows: int) -> np.ndarray:
    """Style of at most about ``rows`` texts, chosen by row, so that copies are no cluster."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(list(_style(part["text"])))], ["style"])

    texts = texts.where("text is not null").select("text")
    share = min(1.0, rows / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)) < share * (1 << 20))
    found = sorted(tuple(r["style"]) for r in chosen.mapInArrow(measure, "style array<double>").collect())
    return np.array(found).reshape(-1, len(STYLE))


def _descend(model: QualityModel, good: np.ndarray, web: np.ndarray, prior: float | None,
             steps: int, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Minimise by Adam the logistic loss of ``good`` against ``web`` if ``prior`` is None, else
    the non-negative risk with the sigmoid loss."""
    w, first, second = np.zeros_like(model.weights), np.zeros_like(model.weights), np.zeros_like(model.weights)

    def gradient(bins: np.ndarray, slope: np.ndarray) -> np.ndarray:
        g = np.bincount(bins.ravel(), np.repeat(slope, bins.shape[1]), minlength=len(w)) / len(bins)
        g[-1] = slope.mean()
        return g

    for step in range(1, steps + 1):
        p, u = (_sigmoid(w[b].sum(axis=1) + w[-1]) for b in (good, web))
        if prior is None:
            g = gradient(good, p - 1) + gradient(web, u)
        else:
            # Loss of calling a text bad is 1 - p, of calling it good p.
            bad_slope = gradient(web, u * (1 - u)) - prior * gradient(good, p * (1 - p))
            good_slope = prior * gradient(good, -p * (1 - p))
            g = -bad_slope if u.mean() - prior * p.mean() < 0 else good_slope + bad_slope
        g = g + decay * w
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def _good_share(good: np.ndarray, web: np.ndarray) -> float:
    """Share of good texts in the web text: the least ratio of the two shares above any score.

    No set of scores can hold more good web text than web text, so each ratio is an
    upper bound; thresholds with under a tenth of the trusted texts are too uncertain.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.9, 45))
    return float(np.clip(min((web >= c).mean() / (good >= c).mean() for c in cuts), 0.05, 0.98))


def learn(trusted: DataFrame, web: DataFrame, steps: int = 400) -> QualityModel:
    """Fit the model to trusted good texts and unlabelled texts, both in a column ``text``.

    It learns from bounded samples, see ``TRUSTED_ROWS`` and ``WEB_ROWS``.
    With no row on either side it keeps every text.
    """
    good, mixed = _sample(trusted, TRUSTED_ROWS), _sample(web, WEB_ROWS)
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros((len(STYLE), BINS)), np.ones(len(STYLE) * (BINS + 1) + 1), 1.0)
    # Half of the cuts follow the trusted texts and half the web text, whose tails hold the junk.
    edges = np.sort(np.concatenate([np.quantile(good, np.linspace(0.001, 0.999, BINS // 2), axis=0),
                                    np.quantile(mixed, np.linspace(0.01, 0.99, BINS // 2), axis=0)]), axis=0).T
    model = QualityModel(edges, np.zeros(len(STYLE) * (BINS + 1) + 1), 0.5)
    good_bins, web_bins = model.bins(good), model.bins(mixed)
    # One half fits a plain good-or-web score and the other half estimates the prior with it.
    w = _descend(model, good_bins[::2], web_bins[::2], None, steps // 2)
    model.prior = _good_share(*(w[b[1::2]].sum(axis=1) for b in (good_bins, web_bins)))
    model.weights = _descend(model, good_bins, web_bins, model.prior, steps)
    return model


def with_score(docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each whole text is good; a NULL text counts as empty."""

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        parts = pieces(pa.RecordBatch.from_arrays([column], ["text"]), "text")
        return pd.Series(np.concatenate([model.probability(_style(p["text"])) for p in parts] or [[]]))

    return docs.withColumn(name, rate(text_col))
