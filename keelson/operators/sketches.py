"""Approximate heavy hitters with mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters while it reads its partition in Arrow batches: a batch's
value counts are added to the counters, and when more than ``k`` keys are held, the
``(k+1)``-th largest count is subtracted from all and the keys at or below zero are dropped.
A task's counts then undercount by at most its rows divided by ``k + 1``. The per-task
summaries (at most ``k`` rows each) are summed per key in one small aggregation, so the total
undercount of any key is at most ``N / (k + 1)`` for ``N`` rows. One pass over the data, fixed
memory per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(key: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            keys = pdf[key].dropna()
            rows += len(keys)
            counts = counts.add(keys.value_counts(), fill_value=0).astype("int64")
            counts = _prune(counts, k)
        out = pd.DataFrame({"key": counts.index.values, "count": counts.values.astype("int64")})
        # One extra row with a null key carries the number of rows the task read.
        yield pd.concat([out, pd.DataFrame({"key": [None], "count": [rows]})], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, key: str, share: float, error: float) -> DataFrame:
    """Keys holding at least ``share`` of the non-null ``key`` rows, with estimated counts.

    Counts undercount by at most ``error * N``. Every key with at least ``share * N`` rows is
    reported, and no key with fewer than ``(share - error) * N`` rows is. Output: ``key,
    estimate`` (key keeps its type).
    """
    if not 0 < error < share:
        raise ValueError("need 0 < error < share")
    k = math.ceil(1 / error)
    key_type = dict(df.dtypes)[key]
    rows = df.select(F.col(key).alias("key")).filter(F.col("key").isNotNull())
    # The summaries are small (at most k + 1 rows per task); checkpointing them keeps the data
    # to a single pass while both the total and the merged counts are read from them.
    summaries = rows.mapInPandas(_summaries("key", k), f"key {key_type}, count long").checkpoint()
    total = summaries.filter(F.col("key").isNull()).select(F.sum("count")).scalar()
    merged = summaries.filter(F.col("key").isNotNull()).groupBy("key").agg(F.sum("count").alias("estimate"))
    return merged.filter(F.col("estimate") >= total * F.lit(share - error)).withColumnRenamed("key", key)
