"""Iterative graph algorithms over edge DataFrames.

Ranks and labels live in DataFrames and are updated with joins and
aggregations; the plan is cut with ``checkpoint()`` (written to the session's
shared checkpoint folder) every few iterations so lineage stays short and a
lost executor only recomputes from the last checkpoint.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.operators.joins import size_checked_broadcast
from ridegrid.session import shared_dir


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             check_every: int = 10) -> DataFrame:
    """PageRank of a weighted directed graph ``(src, dst, weight)``.

    Returns ``(node, rank)`` summing to 1, the fixed point of
    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_{W(u)=0} r(u)/N)``.
    Power iteration stops once no rank changes by more than ``tolerance`` of
    itself in one step; the distance to the fixed point shrinks by ``damping``
    per step, so this always happens.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    out_weight = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_w"))
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
                  .distinct().join(out_weight, "node", "left")
                  .select("node", F.coalesce("out_w", F.lit(0.0)).cast("double").alias("out_w"))
                  .checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node long, rank double")
    links = (edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
                  .join(nodes.select(F.col("node").alias("src"), "out_w"), "src")
                  .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
                  .checkpoint())
    dangling = nodes.where(F.col("out_w") == 0).select("node")
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    for i in count(1):
        # ``ranks`` is read twice per step (dangling mass and link flow), so it
        # is checkpointed every step; otherwise the plan would double in size.
        dangling_mass = ranks.join(dangling, "node").select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = (links.join(ranks.withColumnRenamed("node", "src"), "src")
                     .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("inflow")))
        new = (nodes.select("node").join(flow, "node", "left")
                    .select("node", (F.lit((1 - damping) / n)
                                     + damping * (F.coalesce("inflow", F.lit(0.0)) + dangling_mass / n)).alias("rank"))
                    .checkpoint())
        if i % check_every == 0:
            change = (new.join(ranks.withColumnRenamed("rank", "old"), "node")
                         .agg(F.max(F.abs(F.col("rank") / F.col("old") - 1))).first()[0])
            ranks = new
            if change is not None and change < tolerance:
                break
        else:
            ranks = new
    return ranks


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One contraction step on edges ``(u, v)`` with ``u > v``.

    Every node finds the smallest node ``m`` among itself and its neighbours
    (all neighbours when ``larger_only``, else only its smaller ones).  Its
    larger (respectively smaller) neighbours are then linked to ``m`` instead.
    """
    if larger_only:
        around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = around.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = (edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(least.select("u", F.col("m").alias("v"))))
    return moved.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph ``(a, b)``.

    Alternates two contractions that hang a node's larger neighbours, then its
    smaller ones, under the smallest node it knows.  Paths shorten by about
    half per round, so the number of rounds grows with the logarithm of the
    longest path.  The loop ends when a round changes no edge; each node then
    hangs directly under the smallest node of its component.

    Returns ``(node, component)``, with ``component`` the smallest node id.
    A self-loop makes its node a component of its own; edges with a null end
    are ignored.
    """
    shared_dir(edges.sparkSession)
    given = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    stars = (given.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint())
    print_of = F.struct(F.count("*"), F.bit_xor(F.xxhash64("u", "v")))
    before = stars.select(print_of).first()[0]
    while True:
        stars = _stars(_stars(stars, larger_only=True), larger_only=False).checkpoint()
        now = stars.select(print_of).first()[0]
        if now == before:
            break
        before = now
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    return (nodes.join(stars.select(F.col("u").alias("node"), F.col("v").alias("root")), "node", "left")
                 .select("node", F.coalesce("root", "node").alias("component")))


def extended_paths(paths: DataFrame, onward: DataFrame) -> DataFrame:
    """The shortest of the paths ``(src, dst, length)`` made longer by one link of ``onward`` ``(via, next, more)``.

    Few paths become many rows in the join, so they are spread by number, not by size.
    """
    return (paths.repartition(paths.sparkSession.sparkContext.defaultParallelism, "src")
                 .join(onward, (F.col("dst") == F.col("via")) & (F.col("src") != F.col("next")))
                 .groupBy("src", F.col("next").alias("dst")).agg(F.min(F.col("length") + F.col("more")).alias("length")))


def shortest_paths(links: DataFrame) -> DataFrame:
    """Shortest path between any two nodes of a directed graph ``(src, dst, cost)`` with integer costs above 0.

    Returns ``(src, dst, cost, steps)`` for each ordered pair of different nodes that
    a path connects; of equally short paths the one with the fewest links counts.
    Each round extends only the paths that the round before has improved, so it
    handles (improved pairs x links of a node) rows, and the number of rounds is the
    largest number of links in any shortest path.  Paths from different nodes are
    searched by different tasks, each of which keeps one row per pair in memory.
    """
    shared_dir(links.sparkSession)
    links = links.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("cost").alias("cost")).checkpoint()
    nodes = links.select("src").union(links.select("dst")).distinct().count()
    # A shortest path has fewer links than there are nodes, so cost * nodes + links orders
    # paths by cost, then links.  As one number, its minimum needs no sorting of the rows.
    best = improved = links.select("src", "dst", (F.col("cost") * nodes + 1).alias("length"))
    onward, _ = size_checked_broadcast(best.select(F.col("src").alias("via"), F.col("dst").alias("next"), F.col("length").alias("more")))
    while not improved.isEmpty():
        improved = (extended_paths(improved, onward).join(best.withColumnRenamed("length", "old"), ["src", "dst"], "left")
                          .where(F.col("old").isNull() | (F.col("length") < F.col("old")))
                          .select("src", "dst", "length").checkpoint())
        best = best.join(improved, ["src", "dst"], "left_anti").unionByName(improved).checkpoint()
    return best.select("src", "dst", F.expr(f"length div {nodes}").alias("cost"), F.expr(f"int(length % {nodes})").alias("steps"))
