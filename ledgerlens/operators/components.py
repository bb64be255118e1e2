"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.lookup import lookup
from ledgerlens.operators.sequence import dense_index
from ledgerlens.session import checkpoint_root, cut_lineage, shuffle_width

EDGES_PER_PARTITION = 1_000_000


def graph_width(edge_rows: int) -> int:
    """Shuffle partitions for graph rounds: about a million edges in each."""
    return max(8, -(-edge_rows // EDGES_PER_PARTITION))


def numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the nodes of ``edges`` (``u``, ``v``, no NULLs) 1..n in ascending order.

    Returns the nodes (``node``, ``id``) and the edges with numbers in place of names, which
    graph rounds move at a fraction of the bytes.  Other columns of ``edges`` stay.
    """
    edges = cut_lineage(edges)
    total = edges.count()
    with shuffle_width(edges.sparkSession, graph_width(total)):
        ends = cut_lineage(edges.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(
            F.count(F.lit(1)).alias("n")))
        nodes = cut_lineage(dense_index(ends, "node", "id").join(ends, "node"))
        out = edges
        for end, other in (("u", "v"), ("v", "u")):
            ids = nodes.select(F.col("node").alias(end), "n", F.col("id").alias("_id"))
            out = lookup(out, ids, end, "n", other, total=total).withColumn(end, F.col("_id")).drop("_id")
        return nodes.select("node", "id"), cut_lineage(out)


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("u"), F.greatest(a, b).alias("v")]


def _to_smallest(pairs: DataFrame, keep_larger: bool, rows: int) -> DataFrame:
    """Connect the neighbours ``v`` of each ``u`` to the smallest node among them and ``u``."""
    smallest = cut_lineage(pairs.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"),
                                                  F.count(F.lit(1)).alias("n")))
    near = lookup(pairs, smallest, "u", "n", "v", total=rows)
    if keep_larger:
        moved = near.where(F.col("v") > F.col("u")).select(*_ordered("v", "m"))
    else:
        moved = near.select(*_ordered("v", "m")).union(smallest.select(*_ordered("u", "m")))
    return moved.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest reachable node for every node that has an edge to another.

    ``edges`` has columns ``u`` and ``v``; rows with a NULL or with equal ends
    are ignored.  Returns ``node`` and ``component``.  Rounds alternate the
    large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (SoCC 2014), until the edges no longer change.
    Raises RuntimeError if they still do after ``max_rounds``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = cut_lineage(edges.where(F.col("u") != F.col("v")).select(*_ordered("u", "v")).distinct())
    digest = (F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")))
    before = tuple(e.agg(*digest).first())
    with shuffle_width(spark, graph_width(before[0])):
        for _ in range(max_rounds if before[0] else 0):
            both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
            large = cut_lineage(_to_smallest(both, True, 2 * before[0]))
            e = cut_lineage(_to_smallest(large.select(F.col("v").alias("u"), F.col("u").alias("v")),
                                         False, before[0]))
            after = tuple(e.agg(*digest).first())
            if after == before:
                break
            before = after
        else:
            if before[0]:
                raise RuntimeError(f"components still change after {max_rounds} rounds")
    labels = e.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return cut_lineage(labels.union(roots))
