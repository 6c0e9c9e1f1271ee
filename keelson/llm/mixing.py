"""Mixing sources to target weights by repeating and leaving out documents.

Words are counted per source, targets follow from the weights, and a source's rate is its target
over its size. A document appears ``floor(rate)`` times, and once more with the rate's fraction
as probability, drawn from a seeded hash of the document, so that reruns agree.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.tables import broadcast_if_small, packed
from keelson.session import stage_table

WEIGHTS = (5, 2, 1)
#: The mix has this share of all words.
BUDGET = 1.5
#: A source's words are repeated this many times at most.
MAX_RATE = 2

_SPACES = " \t\n\x0b\f\r"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(_SPACES))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(F.size(F.split(trimmed, "[ \\t-\\r]+"))).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET, max_rate: float = MAX_RATE
) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (``source``, ``source_size``; one row per source).

    Sources in code point order, null last, take the weights in turn and share ``budget`` times
    all words. No target exceeds ``max_rate`` times its source's size: what is over goes to the
    other sources by weight. Sources fill up in order of size per weight, so one pass over them in
    that order tells which ones are full. The table has one row per source, never per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighted = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    weighted = weighted.withColumn("cap", F.lit(float(max_rate)) * F.col("source_size"))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.lit(float(budget)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    filled = weighted.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("weight") * F.col("level"))
    # The first source that does not fill up sets the level for all after it.
    common = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return filled.withColumn("target", F.least("cap", F.coalesce(F.col("weight") * common, F.col("cap")))).select(
        "source", "source_size", "target"
    )


def plan_mix(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET, max_rate: float = MAX_RATE, seed: int = 0
) -> DataFrame:
    """How often each row of ``docs`` (``doc_id``, ``text``, ``source``) appears in the mix.

    Output: struct ``doc`` of the row, ``size`` in words, ``source_size``, ``target`` and
    ``copies``. Null sources form one source. A source without words has target 0 and no copies.
    Rows equal in id, source and text draw the same number.
    """
    sized = docs.select(packed(docs), count_words(F.col("text")).alias("size"))
    sizes = sized.groupBy(F.col("doc.source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = stage_table(source_targets(sizes, weights, budget, max_rate), "source-targets")
    targets = broadcast_if_small(targets.withColumnRenamed("source", "name"))
    planned = sized.join(targets, F.col("doc.source").eqNullSafe(F.col("name")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64("doc.doc_id", "doc.source", "doc.text", F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")
    return planned.select("doc", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, in the same columns."""
    planned = plan_mix(docs, **options).where("copies > 0")
    repeated = planned.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*(F.col(f"doc.`{c}`").alias(c) for c in docs.columns))
