"""Keeping one current row per key out of repeated and re-exported rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Order columns compare left to right, and a null compares below every value, so rows
    with a missing order value lose. Implemented as ``max_by`` over a struct, a declarative
    aggregate: duplicates of a hot key are reduced before the shuffle, and no window has to
    sort all rows of one key.
    """
    cols = df.columns
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering)
    return df.groupBy(key).agg(best.alias("_best")).select("_best.*")


def union_latest(stored: DataFrame, batch: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Merge a batch into a stored table keyed by ``key`` keeping the latest row per key.

    Because the choice only depends on the rows' values, merging is idempotent and
    order-independent: any split of the input into batches gives the same table.
    """
    return latest_per_key(stored.unionByName(batch), key, order)
