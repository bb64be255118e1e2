"""Trie of conversation prefixes.

Conversations that start with the same turns share the nodes of those turns, so
a model that has read a shared prefix once need not read it again.  A node is
named by a 120-bit hash of its turns, which every turn finds from the running
combination of the hashes before it.

Subtree totals move upwards in time-forward order: the deepest nodes come
first, and each leaves its total in a priority queue until its parent's turn
comes.  The trie is cut into shards, rooted pieces of bounded size.  Each
shard's total passes to its root, the roots pass theirs on across shards, and
then every shard works out its own nodes.  Busy nodes, through which many
conversations go, are shards of their own, so a common first turn cannot
gather its conversations in one task.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import written
from ledgerlens.operators.lookup import lookup

#: A node is busy if more turns than this share of all turns end there. So there are fewer busy
#: nodes than its inverse, and each is a shard of its own.
BUSY_SHARE = 1 / 10_000
#: A shard covers so many depths at most.
BAND = 1024
#: Totals that a priority queue holds in memory before it spills them.
QUEUE_ROWS = 200_000

_TOTALS = ["children", "leaves", "saved"]


class SpillingQueue:
    """Priority queue of (key, totals) that spills sorted runs to unnamed temporary files.

    The files belong to one task attempt and vanish with it.
    """

    def __init__(self, limit: int):
        self.limit, self.heap, self.runs, self.spills = limit, [], [], 0

    def push(self, key: tuple, totals: tuple) -> None:
        heapq.heappush(self.heap, (key, totals))
        if len(self.heap) > self.limit:
            run = tempfile.TemporaryFile()
            for entry in sorted(self.heap):
                pickle.dump(entry, run)
            run.seek(0)
            self.heap = []
            self.spills += 1
            heapq.heappush(self.runs, (*pickle.load(run), self.spills, run))

    def take(self, key: tuple) -> tuple[int, ...]:
        """Remove the totals of ``key``, which is the smallest one, and add them up."""
        children = leaves = saved = 0
        while self.heap and self.heap[0][0] == key:
            _, (c, n, s) = heapq.heappop(self.heap)
            children, leaves, saved = children + c, leaves + n, saved + s
        while self.runs and self.runs[0][0] == key:
            _, (c, n, s), number, run = self.runs[0]
            children, leaves, saved = children + c, leaves + n, saved + s
            try:
                heapq.heapreplace(self.runs, (*pickle.load(run), number, run))
            except EOFError:
                heapq.heappop(self.runs)
                run.close()
        return children, leaves, saved


def _pass_up(nodes: DataFrame) -> DataFrame:
    """Add to the totals of every node those of the nodes below it.

    ``nodes`` has (x, y, depth, px, py, parent_depth, inside, children, leaves, saved);
    ``inside`` tells whether the parent is in the same partition.  Partitions must be
    sorted by falling depth, then x and y.
    """

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(QUEUE_ROWS)
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("depth", "x", "y", "parent_depth", "px", "py", "inside", *_TOTALS)]
            out = []
            for depth, x, y, parent_depth, px, py, inside, children, leaves, saved in zip(*columns):
                c, n, s = queue.take((-depth, x, y))
                out.append((x, y, children + c, leaves + n, saved + s))
                if inside:
                    queue.push((-parent_depth, px, py), (1, leaves + n, saved + s))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["x", "y", *_TOTALS])

    return nodes.mapInArrow(forward, "x bigint, y bigint, children bigint, leaves bigint, saved bigint")


def _in_order(turns: DataFrame) -> DataFrame:
    """(conv, chunk, seq, content, words): every turn's digest, in the order of the conversations.

    The rows are cut into ranges of conversations and turns, so a conversation of any
    length may span several chunks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    dealt = (turns.select("conv", "turn", role.alias("role"), text.alias("text"))
             .repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text"))
    content = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    numbered = dealt.select("conv", F.monotonically_increasing_id().alias("seq"), content.alias("content"),
                            F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    return written(numbered, "turns").withColumn("chunk", F.shiftright("seq", 33))


def _prefixes(ordered: DataFrame) -> DataFrame:
    """(conv, depth, x, y, px, py, words, ends): each turn's node and the node before it."""
    chunk, by_chunk = Window.partitionBy("conv", "chunk").orderBy("seq"), Window.partitionBy("conv").orderBy("chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    counts = ordered.groupBy("conv", "chunk").agg(F.count("*").alias("n"))
    # Only conversations that were cut between two ranges are here, at most one for each range.
    cut = counts.select("conv", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"),
                        F.lead("chunk").over(by_chunk).isNull().alias("final")).where("skipped > 0 or not final")
    placed = ordered.join(F.broadcast(cut), ["conv", "chunk"], "left").withColumn(
        "depth", F.row_number().over(chunk) + F.coalesce("skipped", F.lit(0)))
    hashed = placed.withColumns({h: F.xxhash64(F.lit(k), "depth", "content") for k, h in enumerate(("hx", "hy"))})
    sums = hashed.where("final is not null").groupBy("conv", "chunk").agg(
        F.bit_xor("hx").alias("tx"), F.bit_xor("hy").alias("ty"))
    carried = sums.select("conv", "chunk", F.bit_xor("tx").over(before).alias("cx"), F.bit_xor("ty").over(before).alias("cy"))
    node = {c: F.bit_xor(f"h{c}").over(chunk).bitwiseXOR(F.coalesce(f"c{c}", F.lit(0))) for c in "xy"}
    ends = F.lead("seq").over(chunk).isNull() & F.coalesce("final", F.lit(True))
    return hashed.join(F.broadcast(carried), ["conv", "chunk"], "left").withColumns({**node, "ends": ends}).select(
        "conv", "depth", "x", "y", F.col("x").bitwiseXOR(F.col("hx")).alias("px"),
        F.col("y").bitwiseXOR(F.col("hy")).alias("py"), "words", "ends")


def _sharded(prefixes: DataFrame, n_turns: int) -> DataFrame:
    """One row per node below the root, with its shard (sx, sy, sd) and, for the root of a shard,
    the shard above (ux, uy, ud)."""
    busy = (prefixes.groupBy("x", "y").agg(F.count("*").alias("n")).where(F.col("n") > n_turns * BUSY_SHARE)
            .select("x", "y", F.lit(True).alias("busy")))
    path = Window.partitionBy("conv", F.floor((F.col("depth") - 1) / BAND)).orderBy("depth")
    rows = prefixes.join(F.broadcast(busy), ["x", "y"], "left").withColumn(
        "top", F.col("busy").isNotNull() | F.lag("busy").over(path).isNotNull() | (F.row_number().over(path) == 1))
    rows = rows.withColumns({s: F.last(F.when(F.col("top"), F.col(c)), ignorenulls=True).over(path)
                             for s, c in (("sx", "x"), ("sy", "y"), ("sd", "depth"))})
    rows = rows.withColumns({u: F.when(F.col("depth") == 1, 0).otherwise(F.lag(s).over(path))
                             for u, s in (("ux", "sx"), ("uy", "sy"), ("ud", "sd"))})
    same = [F.max(c).alias(c) for c in ("depth", "px", "py", "sx", "sy", "sd", "ux", "uy", "ud", "words")]
    return rows.groupBy("x", "y").agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"),
                                      F.sum(F.col("ends").cast("bigint")).alias("n_ends"), *same)


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """(x, y, children, leaves, saved) for every node of the trie."""
    own = nodes.select("x", "y", "depth", "px", "py", "sx", "sy", "sd", "ux", "uy", "ud",
                       (F.col("n_convs") == F.col("n_ends")).cast("bigint").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    # The root of a shard that starts at a new band does not know the shard above yet.
    top = own.where("x = sx and y = sy")
    above = own.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("sx").alias("ax"),
                       F.col("sy").alias("ay"), F.col("sd").alias("ad"))
    lost = top.where("ud is null and depth > 0").join(above, ["px", "py"]).select(
        "x", "y", "depth", "px", "py", F.col("ax").alias("ux"), F.col("ay").alias("uy"), F.col("ad").alias("ud"))
    tops = top.where("ud is not null or depth = 0").select(*lost.columns).union(lost)
    shards = written(tops.join(own.groupBy(F.col("sx").alias("x"), F.col("sy").alias("y")).agg(*sums), ["x", "y"]), "shards")
    inner = shards.select(F.col("ux").alias("x"), F.col("uy").alias("y")).where("x is not null").distinct()
    outer = shards.join(inner, ["x", "y"], "left_anti")
    given = outer.groupBy(F.col("ux").alias("x"), F.col("uy").alias("y")).agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    tree = shards.join(inner, ["x", "y"], "left_semi").join(given, ["x", "y"], "left").select(
        "x", "y", "depth", F.col("ux").alias("px"), F.col("uy").alias("py"), F.col("ud").alias("parent_depth"),
        (F.col("depth") > 0).alias("inside"), F.lit(0).cast("bigint").alias("children"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
    across = _pass_up(tree.coalesce(1).sortWithinPartitions(F.desc("depth"), "x", "y")).select("x", "y", "leaves", "saved")
    whole = outer.select("x", "y", "leaves", "saved").union(across).join(shards.select("x", "y", "px", "py"), ["x", "y"])
    arrived = whole.where("px is not null").groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(
        F.count("*").alias("children"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    within = own.join(arrived, ["x", "y"], "left").select(
        "x", "y", "depth", "px", "py", (F.col("depth") - 1).alias("parent_depth"),
        ((F.col("x") != F.col("sx")) | (F.col("y") != F.col("sy"))).alias("inside"), "sx", "sy",
        F.coalesce("children", F.lit(0)).alias("children"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
    return _pass_up(within.repartition("sx", "sy").sortWithinPartitions(F.desc("depth"), "x", "y"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """(x, y, digest): SHA-256 of the ascending, comma-joined ``conv`` of each node."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, conv = (batch[c].to_pylist() for c in ("x", "y", "conv"))
            starts = [i for i in range(len(x)) if not i or (x[i], y[i]) != (x[i - 1], y[i - 1])] + [len(x)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([column[i] for i in starts[:-1]], pa.int64()) for column in (x, y, conv)]
                + [pa.array([",".join(map(str, conv[i:j])) for i, j in zip(starts, starts[1:])], pa.string())],
                ["x", "y", "conv", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            out = []
            for x, y, ids in zip(*(batch[c].to_pylist() for c in ("x", "y", "ids"))):
                if node == (x, y):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (x, y), hashlib.sha256(ids.encode())
            yield _digest_rows(out)
        yield _digest_rows([(*node, state.hexdigest())] if node else [])

    pieces = (ends.repartitionByRange("x", "y", "conv").sortWithinPartitions("x", "y", "conv")
              .mapInArrow(joined, "x bigint, y bigint, conv bigint, ids string"))
    return (pieces.repartition("x", "y").sortWithinPartitions("x", "y", "conv")
            .mapInArrow(digested, "x bigint, y bigint, digest string"))


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["x", "y", "digest"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for every distinct beginning of a conversation.

    A node stands for a sequence of turns (role and text), and the conversations that start
    with it are its members; the root stands for no turn at all.  Turns are ordered by
    ``turn_col``, NULL first, equal ones by role and text.  A NULL role or text is empty.
    Rows without ``conv_col`` belong to no conversation.  ``conversations`` may name further
    ones that have no turns.

    Returns ``conv_id`` (smallest member), ``depth`` (number of turns), ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself
    included), ``saved_tokens`` (words that need not be read again because the subtree shares
    them) and ``ends_sha256`` (SHA-256 of the comma-joined ids of the members that end here).
    Without any conversation there is no node.
    """
    source = turns.select(F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn"),
                          F.col(role_col).alias("role"), F.col(text_col).alias("text")).where("conv is not null")
    prefixes = written(_prefixes(_in_order(source)), "prefixes")
    n_turns = prefixes.count()
    ends = prefixes.where("ends").select("x", "y", "conv")
    if conversations is not None:
        silent = (conversations.select(F.col(conv_col).cast("bigint").alias("conv")).where("conv is not null").distinct()
                  .join(ends.select("conv"), "conv", "left_anti"))
        ends = ends.union(silent.select(F.lit(0), F.lit(0), "conv"))
    ends = written(ends, "ends")
    first, members, silent = ends.agg(F.min("conv"), F.count("*"), F.count_if(F.expr("x = 0 and y = 0"))).first()
    below = _sharded(prefixes, n_turns)
    root = ends.sparkSession.createDataFrame(
        [] if first is None else [{"x": 0, "y": 0, "conv": first, "n_convs": members, "n_ends": silent, "words": 0,
                                   "depth": 0, "sx": 0, "sy": 0, "sd": 0}], below.schema)
    nodes = written(below.union(root), "nodes")
    totals = written(_subtree_totals(nodes), "totals")
    known = nodes.join(totals, ["x", "y"]).join(_end_digests(ends), ["x", "y"], "left").select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("bigint"), F.struct("px", "py").alias("above"),
        F.struct("x", "y").alias("node"), "n_convs", F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
    known = written(known, "trie")
    parents = known.select(F.col("node").alias("above"), "n_children", F.col("conv_id").alias("parent_conv_id"))
    return lookup(known, parents, "above", "n_children", "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
