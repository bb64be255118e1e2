"""Exact order statistics against sorting in plain Python."""

import math
import random

import pytest

from ledgerlens.operators.quantiles import lower_quantile


@pytest.mark.parametrize("q", [0.01, 0.5, 0.9, 1.0])
def test_lower_quantile_matches_sorting(spark, q):
    rng = random.Random(11)
    rows = []
    for g in range(6):
        size = rng.choice([1, 2, 7, 300, 2000])
        for _ in range(size):
            kind = rng.random()
            if kind < 0.3:
                v = 20_000_000_000          # a heavily repeated price
            elif kind < 0.4:
                v = -rng.randint(0, 10 ** 6)
            elif kind < 0.45:
                v = None
            else:
                v = rng.randint(0, 10 ** 15)
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: (r.n, r.quantile) for r in lower_quantile(df, ["g"], "v", q).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        values = sorted(v for h, v in rows if h == g and v is not None)
        if values:
            expected[g] = (len(values), values[math.ceil(q * len(values)) - 1])
    assert got == expected


def test_gini_matches_plain_python(spark):
    from ledgerlens.operators.quantiles import gini
    rng = random.Random(19)
    rows = []
    for g in range(5):
        size = rng.choice([1, 3, 50, 1500])
        for _ in range(size):
            v = rng.choice([5, 5, 5, rng.randint(1, 10 ** 6), rng.randint(1, 10 ** 18), 0])
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: (r.n, r.gini) for r in gini(df, ["g"], "v").collect()}
    for g in {g for g, _ in rows}:
        xs = sorted(float(v) for h, v in rows if h == g)
        n, total = len(xs), sum(xs)
        expected = 2 * sum((i + 1) * x for i, x in enumerate(xs)) / (n * total) - (n + 1) / n
        assert got[g][0] == n
        assert got[g][1] == pytest.approx(expected, rel=1e-9, abs=1e-12)
