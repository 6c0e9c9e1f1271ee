"""Equi-joins of two record sets: shuffle, checked broadcast and bucketed forms.

Join results keep both sides' columns with a prefix each (``u_``, ``c_``, ...). Rows with a
null key never join and never appear as unmatched rows, in every join type.

Skew: a hot key on the large (preserved) side is split by adaptive execution's skew-join
handling, which needs that side to be the left input of a left outer join or either input of
an inner join. The unmatched-row parts of outer joins are therefore written as anti joins
against the *distinct* keys of the other side, which are pre-aggregated and small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = ("inner", "left", "right", "full", "unmatched")

# Largest reduced dimension table (estimated bytes) the broadcast joins ship to every task.
DEFAULT_BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column ``c`` to ``prefix + c``."""
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _null_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` extended with the columns of ``like`` as typed nulls."""
    return df.select(*df.columns, *[F.lit(None).cast(t).alias(n) for n, t in like.dtypes])


def join_pairs(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str, strategy: str | None = "shuffle_merge"
) -> DataFrame:
    """Join two prefixed record sets on ``left_key = right_key``.

    ``how`` is ``inner``, ``left``, ``right``, ``full`` or ``unmatched``; the last keeps only the
    rows of both sides that have no partner (a symmetric anti join, not ``left_anti``).
    Output columns are the left columns then the right columns. ``strategy`` is a join hint
    for the pairing join; the default shuffles both sides on the key (a reduce-side join),
    whose hot keys adaptive execution can split. Pass None to let the optimizer choose.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; expected one of {JOIN_TYPES}")
    left = left.filter(F.col(left_key).isNotNull())
    right = right.filter(F.col(right_key).isNotNull())
    cols = left.columns + right.columns

    def hinted(df: DataFrame) -> DataFrame:
        return df.hint(strategy) if strategy else df

    def right_keys():
        return right.select(F.col(right_key).alias("_k")).distinct()

    def left_keys():
        return left.select(F.col(left_key).alias("_k")).distinct()

    def left_only():
        lone = left.join(right_keys(), F.col(left_key) == F.col("_k"), "left_anti")
        return _null_columns(lone, right).select(*cols)

    def right_only():
        lone = right.join(left_keys(), F.col(right_key) == F.col("_k"), "left_anti")
        return lone.select(*[F.lit(None).cast(t).alias(n) for n, t in left.dtypes], *right.columns).select(*cols)

    if how == "inner":
        return left.join(hinted(right), F.col(left_key) == F.col(right_key), "inner").select(*cols)
    if how == "unmatched":
        return left_only().unionByName(right_only())
    # The preserved large side goes first in a left outer join so its hot keys can be split.
    right_outer = right.join(hinted(left), F.col(left_key) == F.col(right_key), "left").select(*cols)
    if how == "right":
        return right_outer
    if how == "full":
        return right_outer.unionByName(left_only())
    inner = left.join(hinted(right), F.col(left_key) == F.col(right_key), "inner").select(*cols)
    return inner.unionByName(left_only())


def _row_bytes(df: DataFrame):
    """An upper estimate of a row's in-memory size: 8 bytes per fixed-width field plus the
    UTF-8 length of each string field."""
    size = F.lit(16)
    for name, typ in df.dtypes:
        if typ == "string":
            size = size + F.coalesce(F.octet_length(F.col(name)), F.lit(0)) + 8
        elif typ.startswith(("array", "map", "struct")):
            size = size + F.coalesce(F.octet_length(F.to_json(F.col(name))), F.lit(0)) + 8
        else:
            size = size + 8
    return size


def join_on_expression(left: DataFrame, right: DataFrame, left_expr, right_expr, how: str = "inner") -> DataFrame:
    """Equi-join on computed keys, such as the day of month of two dates."""
    return left.join(right, left_expr == right_expr, how)


def join_multiway(dfs: list[DataFrame], key: str) -> DataFrame:
    """Inner join of several relations on one key column, keeping every combination of rows
    (a key on n rows in each of m relations gives n to the power m rows)."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.join(df, key)
    return out


def table_size(df: DataFrame) -> tuple[int, int]:
    """Rows and an upper estimate of the bytes of ``df``, measured by one aggregate."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("bytes")
    ).first()
    return int(row["rows"]), int(row["bytes"])


def broadcast_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Join each fact row to its dimension row by shipping the dimension to every task.

    The dimension's size is checked first; within ``limit_bytes`` it is broadcast, so the fact
    side is never shuffled. A larger dimension falls back to a shuffle join (with skew
    splitting). ``bound`` may name a table the dimension is derived from by dropping rows
    (such as the raw rows a deduplicated dimension is reduced from): measuring it is a plain
    scan and bounds the dimension's size, so the reduction is not computed twice. ``how`` is
    ``inner`` or ``left`` (fact rows kept). Output: dimension columns, then fact columns.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"broadcast joins support inner and left, not {how!r}")
    fact = fact.filter(F.col(fact_key).isNotNull())
    fits = bound is not None and table_size(bound)[1] <= limit_bytes
    if not fits:
        fits = table_size(dim)[1] <= limit_bytes
    side = F.broadcast(dim) if fits else dim
    joined = fact.join(side, F.col(fact_key) == F.col(dim_key), how)
    return joined.select(*dim.columns, *fact.columns)


def bucketed_tables(
    spark,
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    buckets: int,
    location: str,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Store both sides bucketed and sorted by their keys into the same number of buckets.

    Rows are dealt by bucket before the write, so each bucket is one file. All rows of a key share
    a bucket, which no later step can split. Tables are written under ``location`` and registered under unique names; the returned
    DataFrames read them back, ready for a join that needs no exchange.
    """
    names = []
    for side, df, key in (("l", left, left_key), ("r", right, right_key)):
        table = f"{name}_{side}"
        (
            df.filter(F.col(key).isNotNull())
            .repartition(buckets, key)
            .write
            .bucketBy(buckets, key)
            .sortBy(key)
            .option("path", f"{location}/{table}")
            .format("parquet")
            .saveAsTable(table)
        )
        names.append(table)
    return spark.table(names[0]), spark.table(names[1])


def bucketed_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str) -> DataFrame:
    """Sort-merge join of two tables bucketed alike on their keys (``inner`` or ``full``).

    The merge hint keeps small test tables from being broadcast, so the plan is a bucketed
    scan on each side and a merge join without any exchange.
    """
    if how not in ("inner", "full"):
        raise ValueError(f"bucketed joins support inner and full, not {how!r}")
    cols = left.columns + right.columns
    joined = left.hint("merge").join(right, F.col(left_key) == F.col(right_key), how)
    return joined.select(*cols)
