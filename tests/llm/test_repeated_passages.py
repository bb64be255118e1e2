"""Removal of repeated passages against a plain scan of all windows."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm import repeated_passages
from ledgerlens.llm.repeated_passages import without_repeated_passages


def by_brute_force(rows, length=100):
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = b"\x01" * length
            seen.add(window)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return sorted(out, key=str)


# Made-up texts: passages of 60 to 400 characters in changing surroundings, copies, runs of one
# character, letters beyond ASCII, NULL and a very long text.
def texts():
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdeéß日") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(rng.choice([12, 18, 25, 70])) for _ in range(12)]
    out = [None, "", "short", "=" * 350, prose(20) + "=" * 130 + prose(20), prose(9000)]
    for _ in range(150):
        out.append("".join(rng.choice([prose(rng.randrange(1, 25)), rng.choice(shared), rng.choice(shared)[rng.randrange(30):]])
                           for _ in range(rng.randrange(1, 5))))
    copies = [list(rng.choice(out[6:])) for _ in range(40)]
    for copy in copies:
        copy[rng.randrange(len(copy))] = "X"
    return out + ["".join(c) for c in copies] + rng.sample(out[6:], 20)


def check(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id bigint, text string, row int, id string")
    got = without_repeated_passages(docs.repartition(5), **options).collect()
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in got), key=str) == by_brute_force(rows)


def test_equals_brute_force(spark):
    rows = list(enumerate(texts()))
    random.Random(1).shuffle(rows)
    check(spark, rows)


def test_many_batches_small_pieces_and_large_groups_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 700)
    monkeypatch.setattr(repeated_passages, "TASK_ROWS", 50)
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", 3)
    check(spark, list(enumerate(texts())), batches=7)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a" * 99)],
                                  [(None, "Repeated passage. " * 8), (5, "Repeated passage. " * 8)],
                                  [(3, "Once and for all. " * 7), (3, "Once and for all. " * 7)]])
def test_odd_tables(spark, rows):
    check(spark, rows)
