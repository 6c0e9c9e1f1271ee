"""Row filters: whole-text regex, phrases, thresholds, Boolean search and seeded sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import contains_spaced_any, full_match, to_int_strict


def project_columns(df: DataFrame, *cols: str, **renames: str) -> DataFrame:
    """Keep ``cols`` and add renamed columns given as ``new_name=old_name``."""
    return df.select(*cols, *[F.col(old).alias(new) for new, old in renames.items()])


def validate_regex(spark, pattern: str) -> None:
    """Fail at plan time, not while rows flow, when ``pattern`` is not a valid Java regex."""
    spark.range(1).select(F.lit("").rlike(pattern)).collect()


def grep_full_match(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose whole ``col`` text matches ``pattern`` (Java syntax); null never matches."""
    return df.filter(F.coalesce(full_match(col, pattern), F.lit(False)))


def filter_phrases(df: DataFrame, phrases_by_col: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows where some column holds one of its phrases with a space on each side."""
    cond = F.lit(False)
    for col, phrases in phrases_by_col.items():
        cond = cond | contains_spaced_any(col, phrases)
    return df.filter(cond)


def filter_thresholds(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Rows where every column is strictly greater than its limit."""
    cond = F.lit(True)
    for col, limit in limits.items():
        cond = cond & (F.col(col) > F.lit(limit))
    return df.filter(F.coalesce(cond, F.lit(False)))


def boolean_search(
    df: DataFrame,
    cols: Sequence[str],
    groups: Sequence[Sequence[str]],
    year_col: str,
    years: tuple[int, int],
) -> DataFrame:
    """Rows matching a term of every synonym group (case-insensitive substring) in some column,
    with an integer year in the inclusive range."""
    cond = F.lit(True)
    for group in groups:
        any_term = F.lit(False)
        for c in cols:
            low = F.lower(F.col(c))
            for term in group:
                any_term = any_term | F.coalesce(low.contains(term.lower()), F.lit(False))
        cond = cond & any_term
    year = to_int_strict(year_col)
    cond = cond & F.coalesce(year.between(years[0], years[1]), F.lit(False))
    return df.filter(cond)


def sample_bernoulli(df: DataFrame, percent: float, seed: int, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``percent / 100`` (so 0.5 means half a percent).

    The draw is a hash of the seed and the row's values, so the sample does not depend on
    partitioning. Equal rows are counted first and each draws with its own number, a thousand to
    a group so that no row holds a long list. With ``key_cols``, only these columns are hashed:
    rows equal in them stay or go together, in one narrow filter without a shuffle.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie in [0, 100]")
    if not key_cols:
        counted = df.select(F.struct(*df.columns).alias("row")).groupBy("row").agg(F.count("*").alias("n"))
        grouped = counted.select("row", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(n - 1) div 1000"))).alias("group"))
        numbers = F.sequence(F.col("group") * 1000, F.least(F.col("group") * 1000 + 999, F.col("n") - 1))
        numbered = grouped.select("row", F.explode(numbers).alias("number"))
        return sample_bernoulli(numbered, percent, seed, ["row", "number"]).select("row.*")
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(c) for c in key_cols])
    # 53 random bits mapped to [0, 1).
    u = F.shiftrightunsigned(h, 11).cast("double") / float(2**53)
    return df.filter(u < F.lit(percent / 100.0))
