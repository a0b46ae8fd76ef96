"""Graph walks and link ranks over a bipartite link table (e.g. actor–film) without building node pairs.

Two actors are linked when a film lists both. Instead of materialising every pair of actors per film
(quadratic in the film's cast), the walks alternate over the link table itself: node → film → node.
Each round is two joins and two aggregations; lineage is cut with a reliable checkpoint every round.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per node of any link between ``a`` and ``b``: ``node`` and ``component``, the smallest node it reaches.

    Stars are contracted in turns: every node hands its larger neighbours to its smallest one, then its smaller
    neighbours. A path of n nodes shrinks to one star in O(log n) rounds or few more, whatever its length, and the
    number of links never grows. Minimums are checkpointed before they are joined, so that adaptive execution can
    split the links of a node that has very many.
    """
    def merged(pairs: DataFrame) -> DataFrame:
        return pairs.distinct().checkpoint()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    pairs = merged(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")))
    before, now = None, state(pairs)
    while now != before:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn(
            "least", F.least("node", "least")).checkpoint()
        pairs = merged(both.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.col("least").alias("low")))
        least = pairs.groupBy("high").agg(F.min("low").alias("least")).checkpoint()
        pairs = merged(pairs.join(least, "high").where("low > least").select(F.col("low").alias("high"), "least")
                       .union(least).toDF("high", "low"))
        before, now = now, state(pairs)
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct())


def connected_components(links: DataFrame, node: str, group: str) -> DataFrame:
    """Per node: ``component`` = smallest node id reachable through shared groups, and ``size``.

    A group links all its nodes to its smallest one, which joins the same nodes as all pairs would.
    """
    edges = links.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull()).distinct().checkpoint()
    least = edges.groupBy(group).agg(F.min(node).alias("_least")).checkpoint()
    joined = linked_components(edges.join(least, group), node, "_least").withColumnRenamed("node", node)
    labels = edges.select(node).distinct().join(joined, node, "left").select(
        node, F.coalesce("component", node).alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return labels.join(sizes, "component").select(node, "component", "size")


def hop_distances(links: DataFrame, node: str, group: str, sources: DataFrame) -> DataFrame:
    """Breadth-first hops from the nodes in ``sources`` (one column ``node``) to every reachable node.

    One hop = node → shared group → node. Each round expands only the frontier (nodes first reached in
    the previous round) and drops groups already visited.
    """
    edges = links.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull()).distinct()
    edges = edges.checkpoint()
    seen = sources.select(node).distinct().withColumn("hops", F.lit(0)).checkpoint()
    frontier = seen
    seen_groups = edges.limit(0).select(group)
    for hop in count(1):
        groups = (edges.join(frontier.select(node), node).select(group).distinct()
                  .join(seen_groups, group, "left_anti"))
        groups = groups.checkpoint()
        reached = (edges.join(groups, group).select(node).distinct()
                   .join(seen.select(node), node, "left_anti").withColumn("hops", F.lit(hop)))
        reached = reached.checkpoint()
        if reached.isEmpty():
            break
        seen = seen.unionByName(reached).checkpoint()
        seen_groups = seen_groups.unionByName(groups).checkpoint()
        frontier = reached
    return seen.select(node, F.col("hops").cast("int").alias("hops"))


def shared_group_rank(links: DataFrame, node: str, group: str, damping: float = 0.85,
                      tol: float = 1e-10) -> DataFrame:
    """PageRank of the nodes linked through shared groups, each link weighted by its shared groups.

    Two nodes are linked with weight w(u, v) = number of groups listing both; only nodes with at least
    one link take part (N of them). The score is the fixed point of

        score(v) = (1 - damping) / N + damping * sum_u w(u, v) * score(u) / wdeg(u),

    with wdeg(u) = sum_v w(u, v) = sum over u's groups of (group size - 1). Every node has a link, so
    no score leaks and the scores stay positive with sum 1.

    The weighted sum is taken over the link table itself: with x(u) = score(u) / wdeg(u) and S_g the
    sum of x over group g, sum_u w(u, v) * x(u) = sum over v's groups of S_g, minus x(v) once per group.
    A group of k nodes costs k rows per round, never k * k node pairs. Each round is two aggregations
    (partial sums per task first, so a huge group or a node in many groups is not one task's work) and a
    scalar change check. Adaptive execution picks each join from the measured sizes: small score tables are
    broadcast to the link table, large ones shuffled. Each round shrinks the change by ``damping``. Scores are checkpointed every round to keep the lineage short.
    """
    edges = links.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull()).distinct()
    sizes = edges.groupBy(group).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1).checkpoint()
    edges = edges.join(sizes, group).checkpoint()
    nodes = (edges.groupBy(node)
             .agg(F.sum(F.col("_k") - 1).cast("double").alias("_wdeg"), F.count(F.lit(1)).alias("_groups"))
             .checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select(node, F.lit(None).cast("double").alias("score"))
    edges = edges.select(node, group)
    scores = nodes.withColumn("score", F.lit(1.0 / n))
    change = math.inf
    while change >= tol:
        # Each link row carries its node's score and degrees, so the per-node sum below yields the new
        # score directly, with no join back to the score table.
        linked = edges.join(scores, node).withColumn("_x", F.col("score") / F.col("_wdeg"))
        group_sum = linked.groupBy(group).agg(F.sum("_x").alias("_s"))
        reach = (linked.join(group_sum, group).groupBy(node)
                 .agg(F.sum("_s").alias("_reach"), F.first("_wdeg").alias("_wdeg"),
                      F.first("_groups").alias("_groups"), F.first("score").alias("_old")))
        new_score = ((1.0 - damping) / n
                     + damping * (F.col("_reach") - F.col("_groups") * F.col("_old") / F.col("_wdeg")))
        new = (reach.select(node, "_wdeg", "_groups", new_score.alias("score"), "_old")
               .withColumn("_change", F.abs(F.col("score") - F.col("_old"))).drop("_old")
               .checkpoint())
        change = new.agg(F.sum("_change")).first()[0]
        scores = new.drop("_change")
    return scores.select(node, "score")
