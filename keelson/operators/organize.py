"""Routing rows to outputs: tag bins and topic splits, in one scan with ``explode``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import contains_spaced_any

# The tags that get a bin of their own, and the body keyword with a bin of its own.
BIN_TAGS = ["hadoop", "pig", "hive", "hbase"]
BODY_KEYWORDS = ["hadoop"]


def bin_labels(tags_col: str, body_col: str, tags: Sequence[str] = BIN_TAGS, keywords: Sequence[str] = BODY_KEYWORDS):
    """The bins a post belongs to, as an array (a tag repeated on a post gives its bin twice).

    Tags are the names between ``<`` and ``>``, compared ignoring case; a bin is named
    ``<tag>-tag``. A post whose body contains a keyword (ignoring case) also goes to
    ``<keyword>-post``. A post without tags goes nowhere.
    """
    names = F.regexp_extract_all(F.col(tags_col), F.lit("<([^>]*)>"), 1)
    wanted = F.array(*[F.lit(t) for t in tags])
    tag_bins = F.transform(
        F.filter(names, lambda t: F.array_contains(wanted, F.lower(t))), lambda t: F.concat(F.lower(t), F.lit("-tag"))
    )
    body = F.lower(F.col(body_col))
    keyword_bins = F.array_compact(
        F.array(*[F.when(F.coalesce(body.contains(k), F.lit(False)), F.lit(f"{k}-post")) for k in keywords])
    )
    return F.when(F.col(tags_col).isNotNull(), F.concat(tag_bins, keyword_bins))


def bin_rows(df: DataFrame, tags_col: str, body_col: str, keep: Sequence[str], **kw) -> DataFrame:
    """One row per (post, bin): the columns ``keep`` plus ``bin``."""
    return df.select(F.explode(bin_labels(tags_col, body_col, **kw)).alias("bin"), *keep)


def topic_labels(col: str, topics: Mapping[str, Sequence[str]]):
    """The topics whose phrases ``col`` contains (each with a space before and after)."""
    return F.array_compact(F.array(*[F.when(contains_spaced_any(col, ps), F.lit(t)) for t, ps in topics.items()]))


def split_by_topic(df: DataFrame, col: str, topics: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per row and matching topic; rows matching no topic vanish."""
    return df.select(F.explode(topic_labels(col, topics)).alias("topic"), *df.columns)


def in_all_topics(col: str, topics: Mapping[str, Sequence[str]]):
    """True when ``col`` belongs to every topic."""
    cond = F.lit(True)
    for ps in topics.values():
        cond = cond & contains_spaced_any(col, ps)
    return cond
