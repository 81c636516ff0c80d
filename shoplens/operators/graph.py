"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating Large-Star / Small-Star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014), which converges
in O(log^2 n) rounds.  Each round is two joins and two min-aggregations over
edges; no node's neighbourhood is ever collected into one row, so a node with
millions of edges (a hot device) is handled by ordinary shuffles and AQE's
skew-join splitting.  Every round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.min("v").alias("_mv")).select(
        "u", F.least(F.col("u"), F.col("_mv")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(mins, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v")).distinct()
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    leaves = oriented.join(mins, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    centres = mins.select("u", F.col("m").alias("v"))
    return leaves.unionByName(centres).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every node has at most one edge to a smaller node, and that node has none."""
    fan_out = edges.groupBy("u").count().where(F.col("count") > 1).select(F.lit(1).alias("x"))
    chained = edges.join(edges.select(F.col("u").alias("v")).distinct(), "v").select(
        F.lit(1).alias("x"))
    return fan_out.unionByName(chained).limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; component is the smallest node.

    Each round reads the previous edges twice, so its plan would double every
    round; checkpointing each round keeps plans small and bounds recomputation
    after a lost executor to one round.
    """
    initial = checkpointed(edges.select(F.col("u"), F.col("v")).distinct())
    current = initial.where(F.col("u") != F.col("v"))
    while True:
        current = checkpointed(_small_star(_large_star(current)))
        if _is_star_forest(current):
            break
    children = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node")).distinct().select(
        "node", F.col("node").alias("component"))
    loners = initial.select(F.col("u").alias("node")).unionByName(
        initial.select(F.col("v").alias("node"))).distinct()
    known = children.unionByName(roots)
    singles = loners.join(known, "node", "left_anti").select("node", F.col("node").alias("component"))
    return known.unionByName(singles)
