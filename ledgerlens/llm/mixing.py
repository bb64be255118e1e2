"""Sampling documents so that their tokens meet target shares.

Targets are given per source, language and topic, as shares or as an exponent
that evens out the shares the corpus has.  Iterative proportional
fitting rakes the token totals of all combinations until each margin has its
target; the ratio of a raked total to the original is the weight of every
document in that cell.  Documents are then kept with a probability
proportional to their weight, decided by a hash of the id.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import written
from ledgerlens.operators.lookup import lookup

#: Stands in a target for every value that it does not list.
OTHERS = "*"

#: Share of all tokens in cells that may be too scarce for their target.  These are kept
#: whole, so that a rare value cannot shrink the sample to a fraction.
SCARCE = 0.05

#: How firmly shares that no weights can meet together are pursued; 1 would never settle.
FIRMNESS = 0.9

Targets = dict[str, dict[str, float] | float]


def with_topic(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``topic``, the kind of content by its marks: legal, tabular, contact or prose."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("topic", F.when(text.contains(" | "), "tabular")
                           .when(text.rlike("(?i)licen[sc]e|all rights reserved|copyright"), "legal")
                           .when(text.contains("@") | text.contains("://"), "contact").otherwise("prose"))


def rake_factors(totals: np.ndarray, codes: list[np.ndarray], margins: list[np.ndarray],
                 firmness: list[float] | None = None, tolerance: float = 1e-9, sweeps: int = 1000) -> list[np.ndarray]:
    """Factors per axis that scale the shares of ``totals`` until they sum to ``margins[axis]`` on each.

    ``codes[axis]`` is the place of each total in that margin.  Targets of
    values without any tokens are shared among the other values of their
    margin.  Raises RuntimeError if targets contradict the empty cells.  Axes
    with a ``firmness`` below 1 give way instead and settle on a compromise.
    """
    factors = [np.ones(len(m)) for m in margins]
    if not totals.any():
        return factors
    fitted = totals / totals.sum()
    sums = lambda axis: np.bincount(codes[axis], fitted, len(margins[axis]))
    margins = [np.where(sums(k) > 0, m, 0) for k, m in enumerate(margins)]
    margins = [m / max(m.sum(), 1e-300) for m in margins]
    for _ in range(sweeps):
        before = fitted
        for axis, margin in enumerate(margins):
            now = sums(axis)
            change = np.divide(margin, now, out=np.ones_like(now), where=now > 0)
            with np.errstate(over="ignore"):  # only targets that contradict each other get there
                if firmness:
                    old = np.where(factors[axis] > 0, factors[axis], 1)
                    change = np.where(now > 0, change ** firmness[axis] * old ** (firmness[axis] - 1), 1)
                factors[axis] = factors[axis] * change
            fitted = fitted * change[codes[axis]]
        off = [fitted - before] if firmness else [sums(k) - m for k, m in enumerate(margins)]
        if max(np.abs(x).max() for x in off) < tolerance:
            return factors
    raise RuntimeError("the targets cannot be met together by any weights")


def _product(factors: list[np.ndarray], codes: list[np.ndarray]) -> np.ndarray:
    return reduce(mul, (f[c] for f, c in zip(factors, codes)))


def rake(totals: np.ndarray, margins: list[np.ndarray]) -> np.ndarray:
    """The shares of the table ``totals``, scaled by :func:`rake_factors`."""
    codes = [c.ravel() for c in np.indices(totals.shape)]
    weights = _product(rake_factors(totals.ravel(), codes, margins), codes)
    return totals / max(totals.sum(), 1e-300) * weights.reshape(totals.shape)


def evened_shares(tokens: np.ndarray, exponent: float) -> np.ndarray:
    """Shares of ``tokens``, raised to ``exponent`` and scaled to 1.

    An exponent of 1 keeps the shares and 0 makes all values equal; values
    without tokens stay at 0.
    """
    raised = np.where(tokens > 0, (tokens / max(tokens.sum(), 1)) ** exponent, 0.0)
    return raised / max(raised.sum(), 1e-300)


def _value(column: str, target: dict[str, float] | float) -> F.Column:
    """A number for the value of ``column``: its place among listed shares, or a hash."""
    text = F.col(column).cast("string")
    if not isinstance(target, dict):
        return F.xxhash64(text.isNull(), text)
    places = [F.when(text == v, F.lit(k)) for k, v in enumerate(target) if v != OTHERS]
    return F.coalesce(*places, F.lit(len(target))).cast("bigint")


def _margin(values: np.ndarray, totals: np.ndarray, target: dict[str, float] | float) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in a margin, and the wanted shares there."""
    if isinstance(target, dict):
        return values, np.array([0.0 if v == OTHERS else share for v, share in target.items()] + [target.get(OTHERS, 0.0)])
    names, codes = np.unique(values, return_inverse=True)
    return codes, evened_shares(np.bincount(codes, totals, len(names)), target)


def _weights(totals: np.ndarray, values: list[np.ndarray], targets: list[dict[str, float] | float]) -> np.ndarray:
    """The weight of each cell; shares given as numbers are met as far as the cells allow."""
    codes, margins = zip(*(_margin(v, totals, t) for v, t in zip(values, targets)))
    try:
        factors = rake_factors(totals, codes, margins)
    except RuntimeError:
        if all(isinstance(t, dict) for t in targets):
            raise
        factors = rake_factors(totals, codes, margins, [1.0 if isinstance(t, dict) else FIRMNESS for t in targets])
    return _product(factors, codes)


def mix(docs: DataFrame, targets: Targets, id_col: str = "doc_id", text_col: str = "text",
        tokens: int | None = None, seed: int = 1) -> DataFrame:
    """Sample documents so that tokens meet ``targets``.

    ``targets`` maps columns of ``docs`` to the wanted share of each value;
    ``"*"`` stands for all values not listed, NULL included, and is 0 if
    absent.  A number instead of shares is the exponent of
    :func:`evened_shares`, which gives every value, NULL included, a share of
    its own.  If no weights meet all those shares together, as when each source
    has one language, they are met as nearly as possible.  Tokens are words between blanks.  The sample holds
    about ``tokens`` tokens, or as many as the weights allow if that is None or
    too many; cells with up to ``SCARCE`` of all tokens may then miss their
    target.  Adds ``n_tokens``, ``weight`` (raked over original share) and
    ``probability`` to the kept rows.  Documents without words are kept like
    others of their cell; rows without an id are drawn by their text.
    """
    counted = docs.withColumn("n_tokens", F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"\S+")).cast("bigint"))
    names = [f"v{k}" for k in range(len(targets))]
    values = [_value(c, t) for c, t in targets.items()]
    # One row per combination of values that occurs, with numbers only.
    cells = (counted.groupBy(*[v.alias(n) for v, n in zip(values, names)])
             .agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
             .withColumn("cell", F.xxhash64(*names)).toArrow())
    if not cells.num_rows:
        return counted.withColumns({"weight": F.lit(1.0), "probability": F.lit(1.0)})
    totals = cells["tokens"].to_numpy().astype(float)
    factors = _weights(totals, [cells[n].to_numpy() for n in names], list(targets.values()))
    weights = np.where(totals > 0, factors, 0)
    # The scarcest cells are taken whole; the next weight then sets the size of the sample.
    order = np.argsort(-weights)
    above = np.cumsum(totals[order]) - SCARCE * totals.sum()
    scale = 1 / max(weights[order][int(np.argmax(above >= 0))], 1e-300)
    if tokens is not None:
        scale = min(scale, tokens / max(1, (weights * totals).sum()))
    weighed = written(docs.sparkSession.createDataFrame(pa.table(
        {"_cell": cells["cell"], "_rows": cells["rows"], "_weight": pa.array(factors)})), "cell-weights")
    found = lookup(counted.withColumn("_cell", F.xxhash64(*values)), weighed, "_cell", "_rows", id_col)
    own = F.when(F.col(id_col).isNull(), F.xxhash64(text_col, F.lit(seed))).otherwise(F.xxhash64(id_col, F.lit(seed)))
    draw = F.pmod(own, F.lit(1 << 40)) / float(1 << 40)
    return (found.withColumn("weight", F.col("_weight"))
            .withColumn("probability", F.least(F.lit(1.0), F.col("weight") * float(scale)))
            .where(draw < F.col("probability")).drop("_cell", "_weight"))
