"""Connected components of a large undirected graph, as DataFrame iterations.

Uses the alternating large-star / small-star method (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014): each round is a
few aggregations and joins over the edge list, and after O(log n) rounds
every component is a star around its smallest node.  Only edges travel; no
neighbourhood is ever collected into one row, so a node with millions of
neighbours costs partial aggregates and a skew-split join, not a hot task.
Each round's edges are written to the work folder and read back, which cuts
the lineage so a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, self-loops and repeats removed."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(d.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"),
                                                                            F.col("m").alias("b")))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    spokes = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centre))


def connected_components(spark: SparkSession, edges: DataFrame, work_folder: str) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the smallest node.

    ``edges`` has columns ``a`` and ``b`` of one type.
    """
    current = _canonical(edges)
    current.write.parquet(f"{work_folder}/round-0")
    current = spark.read.parquet(f"{work_folder}/round-0")
    for i in count(1):
        nxt = small_star(large_star(current))
        path = f"{work_folder}/round-{i}"
        nxt.write.parquet(path)
        nxt = spark.read.parquet(path)
        # Edge sets are distinct pairs, so they are equal when the full outer
        # join has no row missing on either side.
        diff = (nxt.withColumn("_n", F.lit(True)).join(current.withColumn("_c", F.lit(True)), ["hi", "lo"], "full_outer")
                .where(F.col("_n").isNull() | F.col("_c").isNull()))
        same = diff.limit(1).count() == 0
        current = nxt
        if same:
            break
    d = _both_ways(current)
    return d.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("component"))
