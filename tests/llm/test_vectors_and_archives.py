"""Corpus operators on embeddings and web pages, against brute force and round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import warc
from ledgerlens.llm.embedding_duplicates import embedding_duplicate_groups
from ledgerlens.llm.nearest import nearest_neighbours
from ledgerlens.session import scratch_dir

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, block int"


def embeddings(spark, n=1500, copies=300):
    """Made-up vectors: random ones, groups of near copies, equal ones, and unusable ones."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(n, 32))
    for k in range(copies):
        vectors[k] = vectors[k % 3] + rng.normal(size=32) * rng.choice([0, 0.05, 0.35])
    rows = [(k, [float(x) for x in v], int(k % 7 == 6), "x", None) for k, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0]]
    rows += [(n + k, v, 0, None, 1) for k, v in enumerate(odd)] + [(n + 9, rows[0][1], None, None, 1)]
    return spark.createDataFrame(rows, SCHEMA), np.array([np.float32(r[1]).astype(float) for r in rows[:n]])


def test_embedding_groups_equal_brute_force(spark):
    table, vectors = embeddings(spark)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.arange(len(unit)) % 7 == 6
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(unit))
    while True:
        lower = np.minimum(group, np.where(linked, group, len(unit)).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    got = {r.vec_id: r for r in embedding_duplicate_groups(table).collect()}
    assert len(got) == table.count()
    assert [got[k].n_links for k in range(len(unit))] == linked.sum(axis=1).tolist()
    assert [got[k].component_id for k in range(len(unit))] == group.tolist()
    assert all(r.n_links == 0 and r.kept for k, r in got.items() if k >= len(unit))
    assert embedding_duplicate_groups(table.limit(0)).count() == 0


def test_nearest_neighbours_recall(spark):
    table, vectors = embeddings(spark, n=9000)
    found: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert sorted(found) == list(range(0, 9000, 100))
    hits = 0
    for query, rows in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert rows == sorted(rows) and len(rows) == 10 and query not in [v for _, v in rows]
        assert np.allclose([s for s, _ in rows], [distance[v] for _, v in rows])
        hits += len({v for _, v in rows} & set(np.argsort(distance)[:10].tolist()))
    assert hits / (10 * len(found)) >= 0.9


def test_few_rows_are_all_neighbours(spark):
    table = embeddings(spark, n=4, copies=0)[0]
    assert nearest_neighbours(table.where("vec_id < 4"), table.where("vec_id = 0")).count() == 3
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_archives_round_trip(spark):
    # Made-up pages; some payloads look like record borders.
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\ny"
    pages = [(k, f"http://WWW.site{k % 5}.example.org/Page/{k % 3}", ["same", "é" * k, tricky, "", None][k % 5])
             for k in range(60)] + [(60, None, "\r\n\r\n"), (61, "http://[broken", "z" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn(
        "captured_at", F.concat(F.lit("2024-01-01T00:00:"), F.lpad((60 - F.col("page_id") % 50).cast("string"), 2, "0"),
                                F.lit("Z"))).withColumn("digest", F.lit("extra"))
    folder = scratch_dir(spark, "test-warc") + "/archives"
    warc.write_archives(table, folder)
    rows = warc.capture_history(spark, folder).collect()
    assert [tuple(r)[:3] for r in rows] == sorted(tuple(r)[:3] for r in rows)
    payloads = {k: (html or "").encode() for k, _, html in pages}
    first = {p: min(k for k in payloads if payloads[k] == p) for p in payloads.values()}
    assert len(rows) == len(pages)
    for r in rows:
        payload = payloads[r.page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first[payload] == r.page_id
                                                else ("revisit", first[payload]))
    empty = scratch_dir(spark, "test-warc") + "/empty"
    warc.write_archives(table.limit(0), empty)
    assert warc.capture_history(spark, empty).count() == 0


def test_loser_tree_merges_sorted_lists():
    rng = random.Random(9)
    for n in (0, 1, 2, 3, 7, 16):
        lists = [sorted((rng.randrange(50), 0, 0, k) for _ in range(rng.randrange(9))) for k in range(n)]
        assert list(warc.LoserTree(lists)) == sorted(x for part in lists for x in part)


def test_vectors_of_each_length_meet_their_own(spark):
    rows = [(k, [1.0, k / 100] if k % 3 else [1.0, k / 100, 2.0], 0, "x", None) for k in range(12)]
    table = spark.createDataFrame(rows, SCHEMA)
    near = nearest_neighbours(table, table.where("vec_id in (0, 1)"), k=20).collect()
    assert {q: sorted(r.vec_id for r in near if r.query_id == q) for q in (0, 1)} == {
        0: [3, 6, 9], 1: [2, 4, 5, 7, 8, 10, 11]}
    groups = {r.vec_id: r.component_id for r in embedding_duplicate_groups(table).collect()}
    assert groups == {k: 1 if k % 3 else 0 for k in range(12)}


def test_pages_without_an_id_large_ids_and_repeated_pages_are_archived(spark):
    rows = [(2 ** 62, "http://a.example/", "same"), (None, None, "same"), (None, None, "same"), (5, None, "other"), (5, None, "other")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn(
        "captured_at", F.lit("2024-01-01T00:00:00Z"))
    folder = scratch_dir(spark, "odd-pages") + "/archives"
    warc.write_archives(pages, folder)
    got = sorted(((r.page_id, r.record_type) for r in warc.capture_history(spark, folder).collect()), key=str)
    assert got == [(2 ** 62, "response"), (5, "response"), (5, "response"), (None, "response"), (None, "response")]
