"""Top-k reports and total orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps its local top
    ``k`` and only those rows meet in one place, so ranking the final ``k`` rows is cheap.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_k_distinct_scores(
    df: DataFrame, score: str, tie_break: str, k: int, distinct_scores: bool = True, rank_name: str = "rank"
) -> DataFrame:
    """The rows with the ``k`` highest scores, one row per score (greatest ``tie_break`` wins).

    With ``distinct_scores=False`` it is an ordinary top-k by score, then ``tie_break``
    descending. Rows with a null score or tie-break are skipped.
    """
    rows = df.filter(F.col(score).isNotNull() & F.col(tie_break).isNotNull())
    if distinct_scores:
        best = F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.col(tie_break))
        rows = rows.groupBy(score).agg(best.alias("_r")).select("_r.*")
    return top_k(rows, [F.col(score).desc(), F.col(tie_break).desc()], k, rank_name)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= k)


def range_sorted(df: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """Totally order rows on ``keys`` across ``partitions`` range partitions.

    Range boundaries come from a sample of the keys; each partition is then sorted locally,
    so partition i holds keys no greater than those of partition i + 1.
    """
    return df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def order_limit(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of a sorted relation."""
    return df.orderBy(*order).limit(n)


def dense_index(df: DataFrame, order: str, name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in the global order of ``order``, without one task seeing all
    rows.

    Rows are range-partitioned and sorted on ``order``; each range partition numbers its own
    rows, and a partition's offset is the number of rows in the partitions before it (a table
    with one row per partition). Rows equal in ``order`` may take their indexes in any order
    among themselves.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(order)) - 1)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    indexed = local.join(F.broadcast(offsets), "_pid")
    return indexed.withColumn(name, F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")
