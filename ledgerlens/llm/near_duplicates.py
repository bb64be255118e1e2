"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles.  Equal sets are merged first, so copies
cost nothing.  Each distinct set gets a signature of minwise tokens: token
``i`` is its smallest shingle under the ``i``-th hash function, and two sets
share it with a probability equal to their similarity.

A tree starts with all sets and branches by a token that the node chooses:
sets with the same token go to the same child.  Nodes with few sets are
compared exhaustively; larger ones choose further tokens and branch again.
The trees are independent, and together they miss hardly any pair above the
threshold.  Within a node the comparison keeps a maximum spanning forest of
estimated similarities instead of all pairs, so a group of n near copies gives
n - 1 candidates.  These are confirmed on the full shingle sets.  Then all sets
of a node that still lie apart are compared, whatever its size, and the
connected components are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow import matrix, numbers, pieces, runs
from ledgerlens.llm.words import BLANKS, WordHasher, mix, shingle_sets
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.lookup import lookup
from ledgerlens.session import scratch_dir

#: Minwise tokens that nodes can branch by, and tokens that pairs are compared by,
#: of which a signature keeps one byte each.
TOKENS, COMPARED = 32, 256
TREES = 10
#: Nodes with more sets branch again, as long as the depth allows.
SMALL_NODE = 100
#: Larger nodes are split into blocks of about so many sets, which meet pair by pair.
BLOCK_ROWS = 1024
#: Children that a set enters at each branching below the root.
BRANCHES = 2
MAX_DEPTH = 4
#: A token parts a node if no child keeps more than this share of it.
PARTED = 0.5
#: Estimates scatter by about 0.027 around the similarity; candidates may lie
#: four times that below the threshold.
MARGIN = 0.11


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write an intermediate table to the shared folder and read it again."""
    path = scratch_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """id, n_shingles, a 16-byte digest of the shingle set and the signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BLANKS)
        factors = mix(np.arange(1, COMPARED + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for found in shingle_sets(batch["text"], hasher, width):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                least = np.full(COMPARED, 0xFFFFFFFF, dtype=np.uint32)
                for lo in range(0, len(found), 1024):
                    part = (found[lo:lo + 1024] >> np.uint64(32)).astype(np.uint32)
                    np.minimum(least, (factors[:, None] * part).min(axis=1), out=least)
                signatures.append(least[:TOKENS].tobytes() + least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary())], ["id", "n_shingles", "digest", "signature"])

    return docs.mapInArrow(sketch, "id bigint, n_shingles bigint, digest binary, signature binary")


def _token(depth: int, branch: int) -> F.Column:
    """The token that a node at ``depth`` has chosen for one of its branchings."""
    place = F.pmod(F.xxhash64("node", F.lit(depth), F.lit(branch)), F.lit(TOKENS))
    return F.substring("signature", (place * 4 + 1).cast("int"), F.lit(4))


def _children(rows: DataFrame, depth: int, tokens: list[str]) -> DataFrame:
    """(node, id): the nodes that each set enters below its ``node``, one for each token."""
    below = [F.xxhash64("node", F.lit(depth), F.lit(branch), F.col(token)) for branch, token in enumerate(tokens)]
    return rows.select(F.explode(F.array(*below)).alias("node"), "id")


def _leaves(sets: DataFrame) -> DataFrame:
    """(node, id, size, first) of the nodes that branch no further and have two sets or more.

    Sets that are nearly the same share nearly every token, so branching would only copy
    them.  A node whose token leaves more than ``PARTED`` of it together stays as it is.
    """
    roots = sets.select("id", "signature", F.explode(F.array(*[F.lit(t).cast("bigint") for t in range(TREES)]))
                        .alias("node"))
    rows, leaves = _children(roots.withColumn("t0", _token(0, 0)), 0, ["t0"]), []
    tokens = [f"t{branch}" for branch in range(BRANCHES)]
    for depth in range(1, MAX_DEPTH + 1):
        nodes = written(rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
                         .where("n > 1").withColumn("size", F.col("n")), "nodes")
        shared = written(lookup(rows, nodes, "node", "n", "id", "inner"), "shared")
        large = shared.where(F.col("size") > SMALL_NODE)
        if depth == MAX_DEPTH or large.isEmpty():
            leaves.append(shared)
            break
        leaves.append(shared.where(F.col("size") <= SMALL_NODE))
        chosen = written(large.join(sets.select("id", "signature"), "id").select(
            "node", "id", "size", "first", *[_token(depth, branch).alias(t) for branch, t in enumerate(tokens)]), "chosen")
        largest = chosen.groupBy("node", "t0").agg(F.count(F.lit(1)).alias("c")).groupBy("node").agg(
            F.sum("c").alias("n"), (F.max("c") > PARTED * F.sum("c")).alias("stuck"))
        judged = written(lookup(chosen, written(largest, "parted"), "node", "n", "id", "inner"), "judged")
        leaves.append(judged.where("stuck").select(*shared.columns))
        rows = _children(judged.where("not stuck"), depth, tokens)
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out.select("node", "id", "size", "first")


def _dealt(leaves: DataFrame) -> DataFrame:
    """(node, id) with large nodes dealt into small blocks.

    Sets that many tokens could not part are mostly alike.  Each block also
    holds the node's first set, which links most of them at little cost.
    """
    large = leaves.where(F.col("size") > SMALL_NODE)
    blocks = F.ceil(F.col("size") / (SMALL_NODE // 2)).cast("bigint")
    block = F.xxhash64("node", F.pmod(F.xxhash64("id", "node"), blocks))
    dealt = large.select(block.alias("node"), "id", "first")
    return (leaves.where(F.col("size") <= SMALL_NODE).select("node", "id").union(dealt.select("node", "id"))
            .union(dealt.select("node", F.col("first").alias("id")).distinct()))


def _met(rows: DataFrame) -> DataFrame:
    """(node, id) in which all sets of a node meet that lie in different groups.

    ``rows`` has the node's size ``all``, and the group ``main`` that most of it, ``most``
    sets, belong to.  Those need not meet each other, so their blocks meet the others' only.
    """
    blocks = lambda n: F.greatest(F.ceil(n / BLOCK_ROWS), F.lit(1)).cast("int")
    mains, others = blocks(F.col("most")), blocks(F.col("all") - F.col("most"))
    placed = rows.withColumns({"mains": mains, "others": others, "in_main": F.col("component") == F.col("main")})
    placed = placed.withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("in_main"), F.col("mains")).otherwise(
        F.col("others"))).cast("int"))
    cell = lambda kind, a, b: F.xxhash64("node", F.lit(kind), a, b)
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    across = F.when(F.col("in_main"), F.transform(every("others"), lambda k: cell(0, k, F.col("own")))).otherwise(
        F.transform(every("mains"), lambda k: cell(0, F.col("own"), k)))
    among = F.when(~F.col("in_main"), F.transform(F.filter(every("others"), lambda k: k != F.col("own")),
                                                  lambda k: cell(1, F.least(k, F.col("own")), F.greatest(k, F.col("own")))))
    cells = F.concat(across, F.coalesce(among, F.array().cast("array<bigint>")))
    return placed.select(F.explode(cells).alias("node"), "id", "component")


def _alike(signatures: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Share of the tokens that each signature has in common with ``one``."""
    # Equal bytes are ones; eight columns of them are added at a time and stay below 256.
    sums = (signatures == one).view(np.uint64).sum(axis=1)
    return sums.view(np.uint8).reshape(-1, 8).sum(axis=1) / signatures.shape[1]


def _forest(signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Maximum spanning forest over pairs that share at least ``least`` of their tokens."""
    n = len(signatures)
    if n == 2:
        return [(0, 1)] if (signatures[0] == signatures[1]).mean() >= least else []
    best, parent = np.full(n, -1.0), np.zeros(n, dtype=np.int64)
    waiting, edges, at = np.ones(n, dtype=bool), [], 0
    for _ in range(n - 1):
        waiting[at] = False
        best[at] = -2.0
        alike = _alike(signatures, signatures[at])
        nearer = waiting & (alike > best)
        best[nearer], parent[nearer] = alike[nearer], at
        at = int(best.argmax())
        if best[at] >= least:
            edges.append((int(parent[at]), at))
    return edges


def _largest_last(groups: np.ndarray) -> tuple[np.ndarray, int]:
    """An order with the largest group at the end, and where it starts.

    Every pair of different groups has an end before that place.
    """
    names, counts = np.unique(groups, return_counts=True)
    largest = groups == names[counts.argmax()]
    return np.argsort(largest, kind="stable"), int((~largest).sum())


def _apart(signatures: np.ndarray, groups: np.ndarray, least: float) -> list[np.ndarray]:
    """Clusters of rows linked by pairs of different groups that share at least ``least`` of their tokens."""
    order, others = _largest_last(groups)
    signatures, groups = signatures[order], groups[order]
    cluster, met = np.arange(len(order)), np.zeros(len(order), dtype=bool)
    for i in range(others):
        near = np.flatnonzero((_alike(signatures[i + 1:], signatures[i]) >= least) & (groups[i + 1:] != groups[i])) + i + 1
        if len(near):
            met[i] = met[near] = True
            joined = np.unique(cluster[near])
            if len(joined) > 1 or joined[0] != cluster[i]:
                cluster[np.isin(cluster, joined)] = cluster[i]
    return [order[met & (cluster == c)] for c in np.unique(cluster[met])]


def _links(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of shingle sets that are similar enough and join all groups that such pairs can join."""
    order, others = _largest_last(groups)
    groups, sizes = groups[order], np.array([len(sets[k]) for k in order])
    names, codes = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    ends, present, links = np.cumsum(sizes), np.zeros(len(names), dtype=np.uint8), []
    for i in range(min(others, len(order) - 1)):
        if (groups[i + 1:] == groups[i]).all():
            continue
        own = codes[ends[i] - sizes[i]:ends[i]]
        present[own] = 1
        both = np.add.reduceat(present[codes[ends[i]:]], ends[i:-1] - ends[i], dtype=np.int64)
        present[own] = 0
        for j in np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[i + 1:] - both)) + i + 1:
            if groups[j] != groups[i]:
                groups[groups == groups[j]] = groups[i]
                links.append((int(order[i]), int(order[j])))
    return links


def _candidates(leaves: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b), a < b, of the spanning forests of all small nodes."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "node"):
            ids = numbers(table["id"], np.int64)
            signatures = matrix(table["signature"].combine_chunks(), np.uint8)[:, 4 * TOKENS:]
            a, b = [], []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                for i, j in _forest(signatures[lo:hi], threshold - MARGIN):
                    a.append(ids[lo + i])
                    b.append(ids[lo + j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = _dealt(leaves).join(sets.select("id", "signature"), "id").repartition("node")
    pairs = rows.sortWithinPartitions("node", "id").mapInArrow(compare, "a bigint, b bigint")
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _undecided(leaves: DataFrame, grouped: DataFrame, threshold: float) -> DataFrame:
    """(cluster, id) of the sets that look similar to one of another group in their node.

    A cluster is named by its members, so one that several trees find is listed once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "node"):
            ids, found = numbers(table["id"], np.int64), numbers(table["component"], np.int64)
            signatures = matrix(table["signature"].combine_chunks(), np.uint8)[:, 4 * TOKENS:]
            names, members = [], []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                for cluster in _apart(signatures[lo:hi], found[lo:hi], threshold - MARGIN):
                    own = np.sort(ids[lo:hi][cluster])
                    digest = hashlib.blake2b(own.tobytes(), digest_size=8).digest()
                    names.append(np.full(len(own), np.frombuffer(digest, np.int64)[0]))
                    members.append(own)
            none = [np.zeros(0, dtype=np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names or none)),
                                              pa.array(np.concatenate(members or none))], ["cluster", "id"])

    placed = written(leaves.select("node", "id").join(grouped.select("id", "component"), "id"), "placed")
    nodes = written(placed.groupBy("node", "component").agg(F.count(F.lit(1)).alias("c")).groupBy("node").agg(
        F.sum("c").alias("n"), F.max("c").alias("most"), F.max_by("component", F.struct("c", "component")).alias("main"))
        .where("most < n").withColumn("all", F.col("n")), "nodes")
    met = _met(lookup(placed, nodes, "node", "n", "id", "inner"))
    rows = met.join(grouped.select("id", "signature"), "id").repartition("node")
    return rows.sortWithinPartitions("node", "id").mapInArrow(compare, "cluster bigint, id bigint").distinct()


def _joined(clusters: DataFrame, grouped: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the groups of each cluster, found on the full shingle sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in runs(batches, "cluster"):
            ids, found = numbers(table["id"], np.int64), numbers(table["component"], np.int64)
            sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table["shingles"]]
            links = [(ids[lo + i], ids[lo + j]) for lo, hi in zip(bounds[:-1], bounds[1:])
                     for i, j in _links(sets[lo:hi], found[lo:hi], percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    rows = clusters.join(grouped.select("id", "component"), "id").join(shingles, "id").repartition("cluster")
    return rows.sortWithinPartitions("cluster", "id").mapInArrow(compare, "a bigint, b bigint")


def _groups(sets: DataFrame, source: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of the sets that are linked to others.

    The forests link nearly all groups.  An edge of a forest can fail on the
    full sets where a slightly weaker one would hold, and the blocks of a large
    node have not met, so all sets that still lie in different groups are
    compared after that.
    """
    leaves = written(_leaves(sets), "leaves")
    pairs = written(_candidates(leaves, sets, percent / 100), "pairs")
    shingles = written(_full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), source, width), "shingles")
    links = written(_confirmed(pairs, shingles, percent), "links")
    found = connected_components(links.toDF("u", "v"))
    grouped = sets.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    clusters = written(_undecided(leaves, grouped, percent / 100), "clusters")
    if clusters.isEmpty():
        return found
    # Sets that resemble none of their own small block were in no forest.
    missing = written(clusters.select("id").distinct().join(shingles.select("id"), "id", "left_anti"), "missing")
    if not missing.isEmpty():
        shingles = shingles.union(written(_full_sets(missing, source, width), "shingles"))
    more = written(_joined(clusters, grouped, shingles, percent), "links")
    return found if more.isEmpty() else connected_components(links.union(more).toDF("u", "v"))


def _full_sets(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of the documents in ``ids``."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BLANKS)
        for batch in batches:
            for part in pieces(batch, "text"):
                found = [s.tobytes() for s in shingle_sets(part["text"], hasher, width)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(found, pa.binary())], ["id", "shingles"])

    return docs.join(ids.distinct(), "id", "left_semi").mapInArrow(full_sets, "id bigint, shingles binary")


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose full shingle sets are similar enough."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(shingles.toDF("a", "x"), "a").join(shingles.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(alike, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that share at least ``percent`` % of their word shingles.

    Words are separated by blanks and compared without regard to A-Z case.
    Returns ``id_col``, ``n_shingles`` (size of the shingle set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is the document itself), one row per row of ``docs``.

    NULL, empty and blank texts have no shingles and link with nothing.  Texts
    with fewer than ``width`` words have one, the whole text.  Rows that share
    an id are one document whose texts are all linked.  Rows without an id
    take no part: their component is NULL and they are kept.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = written(_sketches(source, width), "sketches")
    known = sketches.where("n_shingles > 0 and id is not null")
    classes = written(known.groupBy("digest").agg(
        F.min(F.struct("id", "signature")).alias("least"), F.count(F.lit(1)).alias("n"))
        .select("digest", "least.*", "n"), "classes")
    # Classes that share their first id (rows with a repeated id) stay one node.
    # Written, because every use would shuffle the signatures again.
    sets = written(classes.select("id", "signature").dropDuplicates(["id"]), "sets")
    joined = _groups(sets, source, width, percent)
    labelled = written(classes.select("digest", "n", "id").join(
        joined.select(F.col("node").alias("id"), "component"), "id", "left")
        .select("digest", "n", F.coalesce("component", "id").alias("component")), "labels")
    out = lookup(sketches.select("id", "n_shingles", "digest"), labelled, "digest", "n", "id")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
