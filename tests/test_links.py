"""Shared payers, payment loops and core numbers against plain Python on made-up graphs."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from ledgerlens.plans import links

SCHEMA = "tx_hash string, from_address string, to_address string, value string, block_ts bigint"


def payments(spark, pairs):
    return spark.createDataFrame([(str(i), a, b, "2", i) for i, (a, b) in enumerate(pairs)], SCHEMA)


def hub_graph(seed=3):
    """A hub that deals with everyone, a dense ring, chains, self-payments and missing payees."""
    rng = random.Random(seed)
    pairs = [("hub", f"n{k:02}") for k in range(60)] + [(f"n{k:02}", "hub") for k in range(0, 60, 3)]
    pairs += [(f"n{a:02}", f"n{b:02}") for a in range(9) for b in range(9) if rng.random() < 0.7]
    pairs += [(f"n{rng.randrange(60):02}", f"n{rng.randrange(60):02}") for _ in range(60)]
    return pairs + [("n01", None), ("n02", ""), ("x", "y"), ("x", "y")]


def test_core_numbers_equal_peeling(spark):
    near = defaultdict(set)
    for a, b in hub_graph():
        if b and a != b:
            near[a].add(b), near[b].add(a)
    left, core, k = {a: set(n) for a, n in near.items()}, {}, 0
    while left:
        a = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[a]))
        core[a] = k
        for b in left.pop(a):
            left[b].discard(a)
    got = {r.address: (r.links, r.core) for r in links.address_core_numbers(payments(spark, hub_graph())).collect()}
    assert got == {a: (len(near[a]), core[a]) for a in near}


def test_unfinished_cores_fail(spark):
    with pytest.raises(RuntimeError):
        links.address_core_numbers(payments(spark, hub_graph()), max_rounds=1)


def test_loops_equal_brute_force(spark):
    paid = {(a, b) for a, b in hub_graph() if b and a != b}
    names = sorted({x for pair in paid for x in pair})
    loops = {(a, *rest) for a, b, c in combinations(names, 3) for rest in ((b, c), (c, b))
             if {(a, rest[0]), rest, (rest[1], a)} <= paid}
    got = [tuple(r)[:3] for r in links.circular_payments(payments(spark, hub_graph())).collect()]
    assert len(loops) > 20 and sorted(got) == sorted(loops)


def test_a_payer_of_all_scams_links_every_pair_once(spark, monkeypatch):
    monkeypatch.setattr(links, "PAIR_BLOCK", 4)
    pairs = [("whale", f"s{k:02}") for k in range(30)] + [("small", "s01"), ("small", "s02"), ("small", "s02")]
    scams = spark.createDataFrame([(f"s{k:02}",) for k in range(30)] * 2, "address string")
    got = {(r.address_a, r.address_b): (r.shared, r.payers_a, r.payers_b)
           for r in links.linked_scam_addresses(payments(spark, pairs), scams).collect()}
    assert len(got) == 30 * 29 // 2
    assert got["s01", "s02"] == (2, 2, 2) and got["s00", "s01"] == (1, 1, 2) and got["s03", "s29"] == (1, 1, 1)


def test_later_core_rounds_read_fewer_links(spark, monkeypatch):
    read, lookup = [], links.lookup
    monkeypatch.setattr(links, "lookup", lambda left, *a, **k: read.append(left.count()) or lookup(left, *a, **k))
    links.address_core_numbers(payments(spark, hub_graph()))
    assert len(read) > 1 and max(read[1:]) < read[0]
