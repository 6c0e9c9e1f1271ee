"""Sessionization: visits that end after a gap without events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sessions(df: DataFrame, part: list[str], start: str, end: str, weight: str, gap_seconds: int) -> DataFrame:
    """Merge ordered intervals of each partition when the gap to the previous end is small."""
    w = Window.partitionBy(*part).orderBy(start, end)
    prev_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros(F.col(start)) - F.unix_micros(prev_end)
    new = F.when(prev_end.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    numbered = df.withColumn("_new", new).withColumn("_sid", F.sum("_new").over(w))
    return numbered.groupBy(*part, "_sid").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.sum(weight).alias(weight)
    )


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800, bucket_seconds: int = 86400) -> DataFrame:
    """Sessions per ``key``: a new session starts after more than ``gap_seconds`` without events.

    Output: ``key, session_start, session_end, requests``.

    A very active key never puts all its events in one task. Events of one instant are counted
    first, on the map side too, so a log with times in seconds leaves at most 86,400 rows per key
    and day. These are grouped into sessions within (key, time bucket) partitions, and the partial
    sessions are merged across bucket edges per key with the same gap rule.
    """
    counted = df.groupBy(F.col(key).alias("_key"), F.col(ts).alias("session_start")).agg(F.count("*").alias("requests"))
    events = counted.filter(F.col("session_start").isNotNull()).select(
        "_key", "session_start", F.col("session_start").alias("session_end"), "requests",
        F.floor(F.unix_seconds("session_start") / bucket_seconds).alias("_bucket"),
    )
    partial = _sessions(events, ["_key", "_bucket"], "session_start", "session_end", "requests", gap_seconds)
    merged = _sessions(
        partial.select("_key", "session_start", "session_end", "requests"),
        ["_key"],
        "session_start",
        "session_end",
        "requests",
        gap_seconds,
    )
    return merged.select(F.col("_key").alias(key), "session_start", "session_end", "requests")


def count_transitions(
    df: DataFrame, key: str, ts: str, item: str, gap_seconds: int = 1800, bucket_seconds: int = 3600
) -> DataFrame:
    """How often ``item`` is followed by another one within a session of :func:`sessionize`.

    Output: ``from_item, to_item, transitions``. Events of one instant are ordered by item.

    Equal events are counted first: ``n`` of them follow each other ``n - 1`` times. The others are
    paired within (key, time bucket) partitions; a second, small window per key, with one row per
    bucket, pairs the last event of a bucket with the first of the next one. So the events of a
    very active key are spread over many tasks.
    """
    counted = df.where(F.col(ts).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(ts).alias("ts"), F.col(item).alias("item")).agg(F.count("*").alias("n"))
    event = F.struct("ts", "item")
    events = counted.select("_key", F.floor(F.unix_seconds("ts") / bucket_seconds).alias("_bucket"), event.alias("event"), "n")

    def pairs(rows: DataFrame, last: str, following: Column) -> DataFrame:
        near = F.unix_micros("next.ts") - F.unix_micros(f"{last}.ts") <= gap_seconds * 1_000_000
        found = rows.withColumn("next", following).where(near)
        return found.select(F.col(f"{last}.item").alias("from_item"), F.col("next.item").alias("to_item"), F.lit(1).cast("long").alias("n"))

    again = events.where("n > 1").select(F.col("event.item").alias("from_item"), F.col("event.item").alias("to_item"), (F.col("n") - 1).alias("n"))
    inside = pairs(events, "event", F.lead("event").over(Window.partitionBy("_key", "_bucket").orderBy("event")))
    edges = events.groupBy("_key", "_bucket").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    across = pairs(edges, "last", F.lead("first").over(Window.partitionBy("_key").orderBy("_bucket")))
    return again.union(inside).union(across).groupBy("from_item", "to_item").agg(F.sum("n").alias("transitions"))
