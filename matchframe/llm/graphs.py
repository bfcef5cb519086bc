"""Links between rows: connected components, and pairs within buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two columns of node ids.  Returns node and component.
    Alternates two steps that hang each node's neighbours, then its smaller
    neighbours, under the smallest one, until the edges are stars; the number
    of steps grows with the logarithm of the graph, and no step gathers the
    neighbours of a node.
    """
    a, b = edges.columns
    edges = cut_lineage(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")).distinct()
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(small.union(least).distinct())


def leader_pairs(rows: DataFrame, leaders: int, seed: int, wanted: Column) -> tuple[DataFrame, DataFrame]:
    """Pair some leaders of each bucket with all its other members.

    ``rows`` has bucket, node and any further columns.  About ``leaders``
    members of each bucket lead, one at least; the choice follows a hash of
    node and ``seed``, so a node tends to lead in all its buckets.  ``wanted``
    is a condition on the columns of leader ``l`` and member ``m``.  Returns
    the distinct pairs (a < b) and the rows left for later rounds, in which
    every pair without a leader is still to come.
    """
    rank = F.xxhash64(F.lit(seed), "node")
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("members"), F.min(F.struct(rank, "node")).alias("first"))
    # Share of the hash range below which a member leads.
    unit = F.pmod(rank, F.lit(1 << 30)) / float(1 << 30)
    ranked = rows.join(sizes.where("members > 1"), "bucket").withColumn(
        "leads", (F.col("node") == F.col("first.node")) | (unit < leaders / F.col("members"))).drop("first", "members")
    ranked = cut_lineage(ranked)
    pairs = ranked.where("leads").alias("l").join(ranked.alias("m"), "bucket").where(
        (F.col("l.node") != F.col("m.node")) & wanted).select(
        F.least("l.node", "m.node").alias("a"), F.greatest("l.node", "m.node").alias("b")).distinct()
    return pairs, ranked.where(~F.col("leads")).drop("leads")
