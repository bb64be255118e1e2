"""Ranked lexical search against a plain Python scorer."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import lexical_search
from ledgerlens.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(docs, items, k=10):
    bags = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs = sum(1 for _, bag in bags if bag)
    total = sum(sum(bag.values()) for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        asked = [t for i, text in items if i == item for t in terms(text)]
        scored = []
        for doc, bag in bags:
            if bag:
                norm = 100 - 75 + 75 * sum(bag.values()) * n_docs // total
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                            * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * norm)) for t in asked)
                if score > 0:
                    scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


# Made-up texts with many ties: copies, letters beyond ASCII, blanks only, NULL and a very long text.
def texts(n=300, seed=3):
    rng = random.Random(seed)
    stems = "Fluß río ÉTÉ etE river STONE 42 x9 日本 cloud paper light".split()
    made = [" ".join(rng.choice(stems) + str(rng.randrange(9)) for _ in range(rng.choice([1, 5, 40])))
            for _ in range(n // 3)]
    return [None, "", " .,;", " ".join(rng.choice(stems) for _ in range(50_000)), *(rng.choice(made) for _ in range(n))]


def check(spark, docs, items, k=10):
    d = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, score string, item bigint")
    q = spark.createDataFrame([(i, t, "y") for i, t in items], "item_id bigint, text string, id string")
    got = best_documents(d.repartition(3), q, k).collect()
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(map(tuple, got), key=key) == sorted(by_brute_force(docs, items, k), key=key)
    return got


def test_search_equals_brute_force(spark):
    docs = list(enumerate(texts()))
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice(docs[4:])[1].split()[:6])) for i in range(40)]
    assert check(spark, docs, [*items, (90, None), (91, ""), (92, "nowhere"), (3, "river1 river1"), (None, "cloud2")])


def test_small_tiles_and_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "DOCS_TILE", 16)
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 4)
    monkeypatch.setattr(lexical_search, "TERMS_TILE", 5)
    monkeypatch.setattr(lexical_search, "WEIGHT_LIMIT", 3000)
    docs = list(enumerate(texts(80)))
    check(spark, docs, [(i, docs[4 + i][1] + " river1" * i) for i in range(12)], k=3)


def test_rows_without_an_id_and_repeated_ids(spark):
    check(spark, [(2, "a b"), (None, "a b"), (1, "a b"), (4, "c"), (4, "a a"), (7, "z")], [(1, "a"), (2, "c")])


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_search(spark, docs, items):
    assert check(spark, docs, items) == []
