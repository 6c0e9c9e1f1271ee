"""Loading the raw input tables (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``{data_dir}/{name}.parquet``.

    With ``spread``, a table stored in fewer file splits than the cluster has task slots (a
    single large file, or one row group) is spread round-robin over all slots, so the parsing
    that follows runs in parallel. Column pruning and filters still reach the scan. Tables
    stored as many files already arrive in enough splits and are left as they are.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if spread:
        slots = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < slots:
            df = df.repartition(slots)
    return df
