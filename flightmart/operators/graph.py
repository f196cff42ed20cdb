"""Iterative graph operators over edge DataFrames.

Every iteration is a join of the edges with the current node values followed
by an aggregation; lineage is cut with reliable checkpoints in the cluster's
shared folder, so a lost executor recomputes at most a few iterations.
Nothing is collected but single numbers (a change count, a convergence gap).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.sources.writers import materialize


def undirected_nodes(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct node ids appearing at either end of an edge."""
    return edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Direction is ignored.  Links are kept as (node, smaller node) and rewired in
    rounds: first every node hands the smallest node it knows to its larger
    neighbours, then to its smaller ones and itself.  This about halves the
    distances, so the rounds grow with the logarithm of the longest chain; they
    end when every node is linked only to the smallest of its component.
    Returns (node, component).
    """
    a, b = F.col(src), F.col(dst)
    links = materialize(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    while not _are_stars(links):
        links = materialize(_link_smaller(materialize(_link_larger(links))))
    return (undirected_nodes(edges, src, dst).join(links, "node", "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def _link_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest it knows, itself included."""
    both = links.select("node", F.col("low").alias("other")).union(links.select("low", "node"))
    least = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("low"))
    return links.select(F.col("low").alias("node"), F.col("node").alias("other")).join(least, "node").select(
        F.col("other").alias("node"), "low").distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    return (links.join(least, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(least).distinct())


def pagerank(weights: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 2e-6,
             check_every: int = 5) -> DataFrame:
    """PageRank with dangling nodes spreading their rank evenly over all nodes.

    ``weights`` holds (src, dst, w) edge weights, ``nodes`` a ``node`` column
    with every node.  The fixed point r = (1-d)/N + d (M r + D/N), where D is
    the rank held by nodes without out-links, equals x / sum(x) for the
    solution x of x = (1-d)/N + d M x.  Iterating that linear system needs no
    global number per step, so several steps run as one plan between
    checkpoints; the largest relative change is checked at each checkpoint
    (the remaining error is within about d / (1 - d) times that change).
    Returns (node, rank) with ranks summing to 1.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    base = (1.0 - damping) / n
    out_w = weights.groupBy("src").agg(F.sum("w").alias("_wsum"))
    share = materialize(weights.join(out_w, "src").select(
        "src", (F.col("w") / F.col("_wsum") * F.lit(damping)).alias("p"), "dst"))
    teleport = materialize(nodes.select("node", F.lit(base).alias("x")))
    x = teleport
    while True:
        prev = x
        for _ in range(check_every):
            ranks = x.withColumnRenamed("node", "src")
            spread = share.join(ranks, "src").select(
                F.col("dst").alias("node"), (F.col("p") * F.col("x")).alias("x"))
            x = teleport.union(spread).groupBy("node").agg(F.sum("x").alias("x"))
        x = materialize(x)
        gap = (x.alias("a").join(prev.alias("b"), "node")
               .agg(F.max(F.abs(F.col("a.x") - F.col("b.x")) / F.col("a.x")).alias("g"))
               .first()["g"])
        if gap is not None and gap < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def hops_from(edges: DataFrame, start, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest edges from ``start`` to every reachable node (breadth first).

    Returns (node, hops); ``start`` has 0.  Each round expands the frontier
    by one edge and drops nodes already reached.
    """
    spark = edges.sparkSession
    links = materialize(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                        .where(F.col("u") != F.col("v")).distinct())
    reached = materialize(spark.createDataFrame([(start, 0)], "node string, hops int"))
    frontier = reached
    for step in count(1):
        nxt = (links.join(frontier.select(F.col("node").alias("u")), "u")
               .select(F.col("v").alias("node")).distinct()
               .join(reached, "node", "left_anti")
               .select("node", F.lit(step).alias("hops")))
        nxt = materialize(nxt)
        if nxt.count() == 0:
            return reached
        reached = materialize(reached.union(nxt))
        frontier = nxt
