"""Grouped statistics: ranges and counts, means, exact medians, distinct counts and bags.

All of these are declarative aggregates, so Spark runs a partial aggregate before the shuffle
(the map-side combine) and a hot key never sends all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import WHITESPACE_CLASS

# The fifty US state codes, in alphabetical order of state name.
US_STATE_CODES = (
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO "
    "MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY"
).split()


def _keys(keys) -> list:
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def min_max_count(df: DataFrame, keys, value: str, names=("first", "last", "count")) -> DataFrame:
    """Least and greatest ``value`` and the row count per key."""
    lo, hi, n = names
    return df.groupBy(*_keys(keys)).agg(
        F.min(value).alias(lo), F.max(value).alias(hi), F.count(F.lit(1)).alias(n)
    )


def count_and_average(df: DataFrame, keys, value, names=("count", "average")) -> DataFrame:
    """Row count (a long) and mean of ``value`` (a double) per key."""
    n, avg = names
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(n), F.avg(value).cast("double").alias(avg))


def median_stddev(df: DataFrame, keys, value, names=("median", "stddev")) -> DataFrame:
    """Exact median and sample standard deviation per key.

    ``median`` keeps a map of value counts per group, so memory follows the number of distinct
    values; :func:`median_stddev_from_counts` gives the same result through a shuffle that
    never holds a group in memory.
    """
    med, sd = names
    return df.groupBy(*_keys(keys)).agg(
        F.median(value).cast("double").alias(med), F.stddev_samp(value).alias(sd)
    )


def median_stddev_from_counts(df: DataFrame, keys, value, names=("median", "stddev")) -> DataFrame:
    """Exact median and sample standard deviation per key, computed from value counts.

    Rows are first reduced to ``(keys, value, count)``. A running count over each key's
    distinct values locates the middle one or two values, and the deviation comes from
    weighted sums around the mean, so a very large group only costs its distinct values.
    """
    med, sd = names
    ks = _keys(keys)
    counts = df.groupBy(*ks, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    key_names = [c for c in counts.columns if c not in ("_v", "_c")]
    w_all = Window.partitionBy(*key_names)
    w_run = w_all.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counts.withColumn("_n", F.sum("_c").over(w_all))
        .withColumn("_cum", F.sum("_c").over(w_run))
        .withColumn("_mean", F.sum(F.col("_v") * F.col("_c")).over(w_all) / F.col("_n"))
    )
    lower_rank = F.floor((F.col("_n") - 1) / 2)
    upper_rank = F.floor(F.col("_n") / 2)
    prev = F.col("_cum") - F.col("_c")
    # A value covers ranks prev .. cum-1 (0-based) of the sorted group.
    covers_lower = (prev <= lower_rank) & (lower_rank < F.col("_cum"))
    covers_upper = (prev <= upper_rank) & (upper_rank < F.col("_cum"))
    out = ranked.groupBy(*key_names).agg(
        F.max(F.when(covers_lower, F.col("_v"))).alias("_lo"),
        F.max(F.when(covers_upper, F.col("_v"))).alias("_hi"),
        F.first("_n").alias("_n"),
        F.sum(F.col("_c") * (F.col("_v") - F.col("_mean")) ** 2).alias("_ss"),
    )
    return out.select(
        *key_names,
        ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(med),
        F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - 1))).alias(sd),
    )


def state_label(location, codes: Sequence[str] = US_STATE_CODES) -> Column:
    """Label a free-text location with the first token that is a state code.

    The location is upper-cased and split at every single whitespace character; tokens keep
    their punctuation. Null or empty text gives ``NullOrEmpty``, no code gives ``Unknown``.
    """
    loc = F.col(location) if isinstance(location, str) else location
    # Each whitespace character becomes one space (a cached regex), then a plain split at
    # spaces keeps the empty tokens between neighbouring whitespace characters.
    tokens = F.split(F.regexp_replace(F.upper(loc), WHITESPACE_CLASS, " "), " ")
    code_array = F.array(*[F.lit(c) for c in codes])
    hit = F.get(F.filter(tokens, lambda t: F.array_contains(code_array, t)), 0)
    return (
        F.when(loc.isNull() | (loc == ""), F.lit("NullOrEmpty"))
        .when(hit.isNotNull(), hit)
        .otherwise(F.lit("Unknown"))
    )


def count_by_label(df: DataFrame, label: Column, name: str = "label", count_name: str = "count") -> DataFrame:
    """Row count per computed label."""
    return df.groupBy(label.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def distinct_keys(df: DataFrame, cols) -> DataFrame:
    """The distinct combinations of ``cols`` with no null member."""
    cs = _keys(cols)
    return df.select(*cs).dropna().distinct()


def count_distinct(df: DataFrame, col: str, name: str = "total") -> DataFrame:
    """The exact number of distinct non-null values of ``col``, as one row."""
    return df.agg(F.count_distinct(col).alias(name))


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """The number of rows, as one row."""
    return df.agg(F.count(F.lit(1)).alias(name))


def collect_by_key(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """The sorted bag of ``value`` per key, nulls kept (first).

    ``collect_list`` drops nulls, so each value is wrapped in a struct first. The whole bag of
    a key becomes one row; use :func:`collect_by_key_chunked` when a key can be huge.
    """
    bag = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.transform(bag, lambda s: s["v"]).alias(name))


def collect_by_key_chunked(df: DataFrame, key: str, value: str, chunk_rows: int, name: str = "values") -> DataFrame:
    """The bag of ``value`` per key in ordered chunks of at most ``chunk_rows`` values.

    Rows are numbered within their key by a sort (which spills), so no chunk exceeds the
    bound however many rows one key holds. Output: ``key, chunk, values``.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).asc_nulls_first())
    numbered = df.select(key, value).withColumn("chunk", F.floor((F.row_number().over(w) - 1) / chunk_rows))
    bag = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"))))
    return numbered.groupBy(key, "chunk").agg(F.transform(bag, lambda s: s["v"]).alias(name))
