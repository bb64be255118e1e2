"""The trie of conversation prefixes against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from ledgerlens.llm import conversation_trie
from ledgerlens.llm.conversation_trie import SpillingQueue, prefix_trie


def by_brute_force(turns, silent=()):
    talks = {c: [] for c in silent}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(rows)] for c, rows in talks.items()}
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children, out = defaultdict(list), {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
        out[node] = (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                     len(below), sum(b[5] for b in below) or 1,
                     (len(members[node]) - 1) * words + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


# Made-up chat turns: shared openings, copies, one very long talk, NULLs and repeated turn numbers.
def talks():
    rng = random.Random(6)
    rows = [(500, k, "user" if k % 2 else None, f"turn {k % 3}") for k in range(90)]
    rows += [(501, k, "user" if k % 2 else None, f"turn {k % 3}" if k < 70 else "other end") for k in range(80)]
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 6])):
            rows.append((conv, rng.choice([turn, turn, None]), rng.choice(["user", "user", None]),
                         "hello  there\n" if turn == 0 else rng.choice(["yes", "no thanks", "", None])))
    return rows + [(None, 1, "user", "lost")]


def check(spark, turns, silent=None):
    rows = spark.createDataFrame([(*r, "x", 1) for r in turns], "conv_id bigint, turn bigint, role string, text string, x string, depth int")
    more = None if silent is None else spark.createDataFrame([(c,) for c in silent], "conv_id bigint")
    got = prefix_trie(rows.repartition(3), more).collect()
    assert sorted(map(tuple, got), key=str) == by_brute_force(turns, silent or ())


def test_trie_equals_plain_python(spark):
    check(spark, talks(), [3, 700, 701])


def test_shards_bands_and_spills_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BUSY_SHARE", 0.1)
    monkeypatch.setattr(conversation_trie, "BAND", 7)
    monkeypatch.setattr(conversation_trie, "QUEUE_ROWS", 2)
    check(spark, talks())


def test_without_turns(spark):
    check(spark, [], [4, 2])


def test_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie(none).count() == 0


def test_spilled_totals_come_back_in_order():
    queue = SpillingQueue(3)
    for k in range(50):
        queue.push((k % 5, 0), (1, k, 0))
    assert [queue.take((key, 0)) for key in range(6)] == [(10, sum(range(key, 50, 5)), 0) for key in range(5)] + [(0, 0, 0)]
