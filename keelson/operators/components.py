"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import stage_table


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node that occurs in an edge with the least node of its component.

    Each round every node picks, among itself and its neighbours, the node with the smallest
    seeded hash; edges are rewritten between the picked nodes, and loops and repeats drop out.
    The picks differ from round to round, so a chain shrinks by a constant share each time and
    the number of rounds grows with the logarithm of the longest chain. Rounds go on until no
    edge is left. Every round is written to the shared folder, so a lost executor costs one
    round at most. Edges with a null end are ignored. Output: ``node, component``.
    """
    spark = edges.sparkSession
    left = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    left = stage_table(left, "edges")
    every = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    picks: list[DataFrame] = []
    while not left.isEmpty():
        seed = F.lit(len(picks))
        ends = left.union(left.select("b", "a"))
        best = ends.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", seed).alias("h"), "b")).alias("near"))
        own = F.struct(F.xxhash64("a", seed).alias("h"), F.col("a").alias("b"))
        pick = stage_table(best.select("a", F.least("near", own)["b"].alias("to")), "picks")
        picks.append(pick)
        left = (
            left.join(pick, "a")
            .select("b", F.col("to").alias("x"))
            .join(pick.withColumnRenamed("a", "b"), "b")
            .select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
            .where("a <> b")
            .distinct()
        )
        left = stage_table(left, "edges")
    if not picks:
        return spark.createDataFrame([], every.schema).select("node", F.col("node").alias("component"))
    roots = picks[-1].withColumnRenamed("to", "root")
    for pick in reversed(picks[:-1]):
        later = roots.withColumnRenamed("a", "to")
        roots = pick.join(later, "to", "left").select("a", F.coalesce("root", "to").alias("root"))
    roots = stage_table(roots, "roots")
    least = roots.groupBy("root").agg(F.min("a").alias("component"))
    return roots.join(least, "root").select(F.col("a").alias("node"), "component")


def link_components(edges: DataFrame, node: str, via: str, nodes: DataFrame | None = None) -> DataFrame:
    """Label each ``node`` with the least node of its connected group.

    ``edges`` holds ``(node, via)`` pairs; two nodes are linked when they share a ``via``
    value, transitively. ``nodes`` adds isolated nodes, which label themselves; null nodes and
    null ``via`` values link nothing. Output: ``node, cluster``.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).where("n IS NOT NULL")
    every = pairs.select("n")
    if nodes is not None:
        every = every.union(nodes.select(F.col(node).alias("n")).where("n IS NOT NULL"))
    first = pairs.groupBy("v").agg(F.min("n").alias("first"))
    labels = connected_components(pairs.join(first, "v"), "n", "first")
    return (
        every.distinct()
        .join(labels.withColumnRenamed("node", "n"), "n", "left")
        .select(F.col("n").alias(node), F.coalesce("component", "n").alias("cluster"))
    )
