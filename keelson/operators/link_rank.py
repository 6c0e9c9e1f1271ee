"""Authority of the nodes of a directed graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import stage_table

#: Steps between two written results, after each of which convergence is tested.
STEPS = 5


def link_authority(
    links: DataFrame, source: str, target: str, damping: float = 0.85, tolerance: float = 2e-5, max_steps: int = 300
) -> DataFrame:
    """Rank nodes by the rank of the nodes that link to them. Output: ``node, authority``.

    A node passes the share ``damping`` of its authority on, in equal parts to the nodes it links
    to; the rest, and all that nodes without links would pass on, goes to every node in equal
    parts. Repeated links count once. Both even parts only scale the result, so the steps leave
    them out: each node starts with 1 and gets 1 plus what its sources pass on, and the sums are
    divided by their total in the end. Sums only grow on the way. Steps go on until no sum grows
    by more than ``tolerance`` of itself in one step; what is missing then is about six times as
    much. ``ArithmeticError`` says that ``max_steps`` did not suffice.

    A step is one join and one aggregation, which combines what a node gets before the shuffle. Joins
    are by shuffle: sent to every machine, the authorities of each step would all pass the Spark driver.
    Every few steps are written to the shared folder, so a lost executor costs no more than those.
    Links with a null end are ignored; without links there are no rows.
    """
    ends = links.select(F.col(source).alias("source"), F.col(target).alias("target")).dropna().distinct()
    ends = stage_table(ends, "links")
    fan_out = ends.groupBy("source").agg((F.lit(damping) / F.count("*")).alias("share"))
    ends = stage_table(ends.join(fan_out.hint("shuffle_merge"), "source"), "weighted-links")
    nodes = ends.select(F.col("source").alias("node")).union(ends.select("target")).distinct()
    base = stage_table(nodes.withColumn("sum", F.lit(1.0)), "linked-nodes")

    def step(sums: DataFrame) -> DataFrame:
        passed = ends.join(sums.withColumnRenamed("node", "source").hint("shuffle_merge"), "source")
        received = passed.select(F.col("target").alias("node"), (F.col("sum") * F.col("share")).alias("sum"))
        return received.union(base).groupBy("node").agg(F.sum("sum").alias("sum"))

    sums = base
    for _ in range(0, max_steps, STEPS):
        for _ in range(STEPS - 1):
            sums = step(sums)
        before = stage_table(sums, "authority")
        sums = stage_table(step(before), "authority")
        grown = sums.join(before.withColumnRenamed("sum", "old").hint("shuffle_merge"), "node").agg(F.max(1 - F.col("old") / F.col("sum")), F.sum("sum"))
        growth, total = grown.first()
        if growth is None or growth <= tolerance:
            return sums.select("node", (F.col("sum") / (total or 1.0)).alias("authority"))
    raise ArithmeticError(f"authorities still grow by {growth:.1e} after {max_steps} steps")
