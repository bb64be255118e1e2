"""Corpus operators on documents, against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import bpe, jobs, line_duplicates, mixing, near_duplicates, personal_data, quality, toxicity
from ledgerlens.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, word string"


def table(spark, texts):
    """Documents with these texts, and with extra columns whose names the operators use too."""
    rows = [(k, t, None if k % 7 == 3 else "en", None if k % 5 == 2 else "s", None, "x", None)
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))


def words(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta river stone cloud paper light green".split()) +
                    str(rng.randrange(400)) for _ in range(n))


# Made-up texts: copies with changed words, ties, one word, blanks only, NULL, and a very long text.
def near_copies():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "ONE", "two words", "Two\x0bwords", words(rng, 60_000)]
    for _ in range(25):
        base = words(rng, rng.choice([6, 30, 120])).split(" ")
        for changes in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    return texts


def groups_by_brute_force(texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g, g == k) for k, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_equal_brute_force(spark):
    texts = near_copies()
    got = near_duplicate_groups(table(spark, texts)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == groups_by_brute_force(texts)


def test_near_duplicates_of_nothing_and_of_repeated_ids(spark):
    assert near_duplicate_groups(table(spark, ["a"]).limit(0)).count() == 0
    twice = spark.createDataFrame([(4, "a b"), (4, "c d"), (5, "c d"), (None, "c d")], "doc_id bigint, text string")
    got = sorted((r[0] or -1, r[2] or -1) for r in near_duplicate_groups(twice).collect())
    assert got[1:] == [(4, 4), (4, 4), (5, 4)]


def test_documents_without_an_id_stay_in_the_corpus(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (None, "a b"), (None, "c d")], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a b"), (0, "c d"), (1, "a b")]


def test_a_large_group_of_near_copies_is_one_group(spark):
    rng = random.Random(8)
    base, texts = words(rng, 150).split(" "), []
    for k in range(400):
        copy = list(base)
        copy[rng.randrange(150)] = f"own{k}"
        texts.append(" ".join(copy))
    assert {r.component_id for r in near_duplicate_groups(table(spark, texts)).collect()} == {0}


def test_a_link_within_a_large_family_is_found(spark, monkeypatch):
    """Filled-in forms alike by 0.72 to 0.74, and two by 0.756, in nodes that stay large."""
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 64, raising=False)
    form = " ".join(f"form{k}" for k in range(128))
    texts = [" ".join([form, *(f"own{k}x{i}" for i in range(20 if k in (150, 170) else 24))]) for k in range(300)]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {k: 150 if k == 170 else k for k in range(300)}


def area_under_curve(rows):
    rows = sorted((r["score"], r["label"]) for r in rows)
    ranks = [k + 1 for k, (_, y) in enumerate(rows) if y == 1]
    bad = len(rows) - len(ranks)
    return (sum(ranks) - len(ranks) * (len(ranks) + 1) / 2) / (len(ranks) * bad)


@pytest.mark.parametrize("job, label, least", [(jobs.toxicity_scores, "toxic", 0.95),
                                               (jobs.quality_scores, "quality", 0.98)])
def test_held_out_labels_are_predicted(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", F.col(label).alias("label"))
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert area_under_curve(rows) > least
    good = [r for r in rows if r.label == (0 if label == "toxic" else 1)]
    assert np.mean([r.predicted == r.label for r in good]) > 0.97


def test_classifiers_with_odd_rows(spark):
    docs = table(spark, [None, "", "x" * 300_000, "fine words here"])
    for model in (toxicity.learn(docs.select("text", F.lit(1).alias("label")).limit(0)),
                  toxicity.learn(docs.select("text", F.lit(1).alias("label")))):
        assert all(0 <= r.score <= 1 for r in toxicity.score(docs, model).collect())
    model = quality.learn(docs.limit(0), docs)
    rated = quality.with_score(docs, model, name="rated")
    assert rated.columns == [*docs.columns, "rated"] and all(0.5 <= r.rated <= 1 for r in rated.collect())


def test_token_pairs_need_each_other():
    """Only the two terms together are labelled, which no sum of weights can express."""
    rng = np.random.default_rng(1)
    machine = toxicity.FactorizationMachine(np.arange(2), -6.0, np.array([1.0, 1.0]), np.array([[3.0], [3.0]]))
    present = rng.integers(0, 2, (50, 2)).astype(float)
    assert ((machine.probability(present) > 0.5) == present.all(axis=1)).all()


def test_edit_distance_equals_the_built_in_one(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(500):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(5, 30)))
        b = list(a)
        for _ in range(rng.randrange(5)):
            b[rng.randrange(len(b))] = rng.choice(["", "a", "bé"])
        pairs.append((a, "".join(b)))
    df = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        near = df.where((F.abs(F.length("a") - F.length("b")) <= edits) & (F.length("b") >= edits))
        ours = line_duplicates.edit_distance_within(F.split("a", ""), F.split("b", ""), edits)
        true = F.levenshtein("a", "b")
        assert near.where(F.least(ours, F.lit(edits + 1)) != F.least(true, F.lit(edits + 1))).count() == 0


@pytest.mark.parametrize("edits", [1, 2])
def test_similar_lines_equal_brute_force(spark, edits):
    rng, lines = random.Random(4), set()
    for _ in range(30):
        base = "".join(rng.choice("abcdefgh ") for _ in range(rng.choice([20, 21, 40, 100, 300])))
        for _ in range(5):
            lines.add(base)
            at = rng.randrange(len(base))
            base = base[:at] + rng.choice(["", "x", "yz"]) + base[at + rng.randrange(2):]
    df = spark.createDataFrame(list(enumerate(sorted(lines))), "key bigint, line string")
    want = df.toDF("a", "x").join(df.toDF("b", "y"), F.levenshtein("x", "y") <= edits).where("a < b")
    found = {(min(r), max(r)) for r in line_duplicates.similar_lines(df, edits).collect()}
    assert found == {(r.a, r.b) for r in want.collect()}


def test_repeated_lines_go_and_whole_copies_stay(spark):
    first, other = "a line that appears in several documents", "some line that only this document has"
    near = first.replace("several", "severa1")
    docs = table(spark, [f"{first}\nshort\n{first}", f"{near}\n{other}", first, None, "", f"{other}!\nshort\nnew text of its own"])
    got = line_duplicates.remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    rows = {r.doc_id: (r.text, r.removed_lines) for r in got.collect()}
    assert rows == {0: (f"{first}\nshort", 1), 1: (other, 1), 2: (first, 0), 3: (None, 0), 4: ("", 0),
                    5: ("short\nnew text of its own", 1)}
    assert line_duplicates.remove_repeated_lines(docs.limit(0)).count() == 0


def test_numbered_lines_and_chains_of_small_changes(spark):
    numbered = [f"Net revenue of shop number {k:03}" for k in range(300)]
    word = "abcdefghijklmnopqrstuvwxyz"
    chain = [word[:k].upper() + word[k:] for k in range(5)]  # each one letter from the next
    docs = table(spark, ["\n".join(numbered), "\n".join([numbered[7], *chain])])
    got = {r.doc_id: r.text for r in line_duplicates.remove_repeated_lines(docs).collect()}
    assert got == {0: "\n".join(numbered), 1: "\n".join([chain[0], chain[2], chain[4]])}


def test_samples_stay_bounded_with_many_equal_texts(spark):
    # Made-up labelled texts: nearly all are copies of one.
    rows = spark.range(40_000).select(F.lit("the same nice words again").alias("text"), F.lit(0).alias("label")).union(
        spark.range(50).select(F.concat(F.lit("foul words number "), "id"), F.lit(1)))
    found, labels = toxicity._sample(rows)
    assert 3000 < (labels == 0).sum() < 5000 and (labels == 1).sum() == 50
    assert 7000 < len(quality._sample(rows, 8000)) < 9000


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.range(1000).select(F.lit(None).cast("bigint").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                    F.when(F.col("id") < 900, "a").otherwise("b").alias("source"))
    kept = mixing.mix(docs, {"source": {"a": 0.5, "b": 0.5}}).groupBy("source").count().collect()
    kept = {r["source"]: r["count"] for r in kept}
    assert kept["b"] == 100 and 60 < kept["a"] < 150


def test_pipeline_stages_keep_columns_and_one_row_of_each_id(spark):
    schema = "doc_id bigint, text string, lang string, source string, score string, weight string, topic int, removed_lines int"
    text = "some line that is long enough to count\nanother line that is long enough too"
    docs = spark.createDataFrame([(1, text, "en", "s", "mine", "w", 4, 5), (1, text, "en", "s", "mine", "w", 4, 5),
                                  (2, "other words", None, None, "mine", "w", 4, 5)], schema)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.balance_sources):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert {tuple(r)[4:] for r in out.collect()} == {("mine", "w", 4, 5)}
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 2]


def test_character_table_takes_little_memory():
    code = """if True:
        import resource
        from ledgerlens.llm import bpe
        peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        before = peak()
        kinds = bpe.character_kinds()
        assert [int(kinds[ord(c)]) for c in " a1-"] == [0, 1, 2, 3] and len(kinds) == 0x110000
        print((peak() - before) // 1024)"""
    took = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout
    assert int(took) < 60


def test_tokens_equal_the_tokenizers_library(spark, documents):
    path = jobs.vocabulary_path()
    reference = Tokenizer.from_file(path)
    reference.no_truncation()
    reference.no_padding()
    # Made-up texts with clitics, special tokens, runs that merge in steps, and other scripts.
    odd = table(spark, [None, "", "Don't I'LL 's ''s '''re", "a<|endoftext|>B<|startoftext|>", "a" * 70, "-" * 99,
                        "ΑΣ Σ ﬁ İ é é 日本語 ١٢ 🎉🎉", "   x\x85y", "word " * 30_000])
    docs = odd.select("doc_id", "text").union(documents.select("doc_id", "text"))
    both = bpe.decode_documents(bpe.encode_documents(docs, path).withColumn("text", F.lit(None).cast("string")), path)
    want = {}
    for r in docs.collect():
        ids = reference.encode(r.text or "", add_special_tokens=False).ids
        want.setdefault(r.doc_id, []).append((ids, reference.decode(ids, skip_special_tokens=False)))
    rows = both.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) in want[r.doc_id] and r.n_tokens * 4 == len(r.ids)


def test_personal_data_of_made_up_texts(spark, documents):
    # Made-up addresses and numbers; the card and account numbers are published test values.
    text = ("Mail jo.x@mail.example.org or call +1 (555) 010-9999 now; card 4111 1111 1111 1111, not 4111 1111 1111 1112; "
            "host 10.0.0.255 but 10.0.0.256; IBAN GB82 WEST 1234 5698 7654 32 is his bank account.")
    kinds = {(s["kind"], text[s["start"]:s["end"]]) for s in personal_data.find_spans(text)}
    assert kinds == {("email", "jo.x@mail.example.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32")}
    assert personal_data.find_spans(None) == personal_data.find_spans("") == []
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(documents).collect()}
    for r in documents.where("text is not null").collect():
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r.text)]
        assert [(s.start, s.end) for s in spans[r.doc_id] if s.kind == "email"] == mails


def test_personal_data_digests(spark, data_root):
    row = jobs.personal_data_spans(spark, os.path.join(data_root, "sf0.01")).where("n_email > 0").first()
    base = ",".join(s for s in row.spans.split(",") if s.split(":")[0] in personal_data.KINDS[:4])
    assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert row.spans.count("email:") == row.n_email


def test_raking_meets_all_margins():
    totals = np.random.default_rng(2).integers(0, 50, (4, 3, 5)).astype(float)
    margins = [np.array([.4, .3, .2, .1]), np.array([.5, .25, .25]), np.full(5, .2)]
    fitted = mixing.rake(totals, margins)
    for axis, margin in enumerate(margins):
        assert np.allclose(fitted.sum(axis=tuple({0, 1, 2} - {axis})), margin)
    assert (fitted[totals == 0] == 0).all() and mixing.rake(np.zeros((2, 2)), [np.ones(2) / 2] * 2).sum() == 0
    with pytest.raises(RuntimeError):
        mixing.rake(np.eye(2), [np.array([.9, .1]), np.array([.1, .9])])


def test_mixing_meets_targets(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(k, "w " * rng.randrange(1, 40), rng.choice(["a", "a", "a", "b", None]),
                                   rng.choice(["en", "de"])) for k in range(6000)],
                                 "doc_id bigint, text string, source string, lang string")
    targets = {"source": {"a": 0.4, "*": 0.6}, "lang": {"en": 0.7, "de": 0.3}}
    kept = mixing.mix(docs, targets).cache()
    total = kept.agg(F.sum("n_tokens")).first()[0]
    assert abs(kept.where("source = 'a'").agg(F.sum("n_tokens")).first()[0] / total - 0.4) < 0.03
    assert abs(kept.where("lang = 'en'").agg(F.sum("n_tokens")).first()[0] / total - 0.7) < 0.03
    small = mixing.mix(docs, targets, tokens=5000).agg(F.sum("n_tokens")).first()[0]
    assert 3500 < small < 6500
    assert mixing.mix(docs.limit(0), targets).count() == 0


def test_mixing_evens_out_shares(spark):
    """A source with most tokens shrinks, and rare sources grow."""
    sources = ["big"] * 700 + ["mid"] * 200 + [f"rare{k}" for k in range(99)] + [None]
    docs = spark.createDataFrame([(k, "a b c d", s, None) for k, s in enumerate(sources * 4)],
                                 "doc_id bigint, text string, source string, lang string")
    parts_of = {"big": 0.7, "mid": 0.2}
    shares = mixing.evened_shares(np.array([0.7, 0.2, *[0.001] * 100]) * 16000, 0.5)
    whole = 0.7 ** 0.5 + 0.2 ** 0.5 + 100 * 0.001 ** 0.5
    assert shares == pytest.approx(np.array([0.7, 0.2, *[0.001] * 100]) ** 0.5 / whole)
    kept = mixing.mix(docs, {"source": 0.5, "lang": 0.5}).groupBy("source").agg(
        F.count("*").alias("n"), F.max("weight").alias("weight"), F.max("probability").alias("p")).collect()
    for r in kept:
        assert r.weight == pytest.approx(parts_of.get(r.source, 0.001) ** -0.5 / whole)
    assert sum(r.n for r in kept if r.source not in ("big", "mid")) == 400
    for r in kept:
        rows = 4000 * parts_of.get(r.source, 0.001)
        assert abs(r.n - rows * r.p) <= 4 * (rows * r.p * (1 - r.p)) ** 0.5 + 1e-6
    assert mixing.mix(docs.withColumn("text", F.lit("")), {"source": 0.5}).count() == docs.count()


def test_each_of_many_small_sources_has_its_own_target(spark):
    """Three hundred sources below 1 % each, where every fourth has four times the tokens."""
    rows = [(s * 4 + k, "a b", f"site{s}", f"lang{s % 3}") for s in range(300) for k in range(1 if s % 4 else 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    weight = {r.source: r.weight for r in mixing.mix(docs, {"source": 0.5}).collect()}
    assert weight["site1"] == pytest.approx(2 * weight["site0"])
    # Each source has one language, so that both margins cannot be met exactly.
    both = {r.source: r.weight for r in mixing.mix(docs, {"source": 0.5, "lang": 0.0}).collect()}
    assert both["site1"] > 1.5 * both["site0"]
