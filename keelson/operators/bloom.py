"""A blocked Bloom filter kept as a small table of 64-bit words.

One hash of a key picks a word; ``hashes`` further hashes pick bits inside it. Building is a
``groupBy(word).agg(bit_or(mask))`` over the keys, so the filter is made in parallel and
merges like any aggregate. For probing, the table becomes one dense array of ``words`` longs
(a scalar subquery whose size is fixed by the parameters, not by the data), and the test is a
filter expression: an array lookup and a mask comparison.
Keys are cast to ``long`` first because ``xxhash64`` depends on the input type.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
# Largest filter (in 64-bit words, 16 MB) probed as an array shipped with every task; larger
# filters are probed with a join on the word index instead.
DENSE_PROBE_MAX_WORDS = 2 * 1024 * 1024
_SEED_WORD = 42
_SEED_BITS = 7


def filter_size(expected_keys: int, fpp: float) -> tuple[int, int]:
    """Number of 64-bit words and bits per key for a target false-positive rate.

    Blocking all of a key's bits into one word costs accuracy, so the textbook size is
    doubled.
    """
    n = max(1, int(expected_keys))
    bits = math.ceil(-n * math.log(fpp) / (math.log(2) ** 2)) * 2
    words = max(1, math.ceil(bits / WORD_BITS))
    hashes = max(1, round(bits / n * math.log(2) / 2))
    return words, min(hashes, 16)


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key.cast("long"), F.lit(_SEED_WORD)), F.lit(words))


def _mask(key: Column, hashes: int) -> Column:
    k = key.cast("long")
    mask = F.lit(0).cast("long")
    for i in range(hashes):
        bit = F.pmod(F.xxhash64(k, F.lit(_SEED_BITS + i)), F.lit(WORD_BITS))
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int")))
    return mask


def build_filter(keys: DataFrame, key: str, words: int, hashes: int) -> DataFrame:
    """Build the filter table ``(word, bits)`` from the non-null values of ``key``."""
    k = F.col(key)
    return (
        keys.filter(k.isNotNull())
        .select(_word(k, words).alias("word"), _mask(k, hashes).alias("mask"))
        .groupBy("word")
        .agg(F.bit_or("mask").alias("bits"))
    )


def dense_bits(bloom: DataFrame, words: int) -> Column:
    """The filter as one array of ``words`` longs, evaluated once as a scalar subquery.

    Its size is fixed by the filter parameters, so it can be shipped with every task.
    """
    index = bloom.sparkSession.range(words).join(bloom, F.col("id") == F.col("word"), "left")
    filled = F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    dense = F.transform(F.array_sort(F.collect_list(filled)), lambda w: w["bits"])
    return index.agg(dense.alias("bits")).scalar()


def might_contain_expr(key, bits: Column, words: int, hashes: int) -> Column:
    """True when ``key`` may be in the filter whose dense bit array is ``bits``."""
    k = F.col(key) if isinstance(key, str) else key
    mask = _mask(k, hashes)
    word = F.try_element_at(bits, (_word(k, words) + 1).cast("int"))
    return k.isNotNull() & (word.bitwiseAND(mask) == mask)


def might_contain(
    df: DataFrame, key: str, bloom: DataFrame, words: int, hashes: int, dense_max_words: int = DENSE_PROBE_MAX_WORDS
) -> DataFrame:
    """Rows of ``df`` whose key may be in the filter (no false negatives).

    A filter of up to ``dense_max_words`` words is probed as a plain filter, which Catalyst
    keeps next to the scan, ahead of any join. A larger filter is joined on the word index:
    broadcast is left to the optimizer's size estimate, otherwise it is a shuffle join.
    """
    if words <= dense_max_words:
        return df.filter(might_contain_expr(key, dense_bits(bloom, words), words, hashes))
    k = F.col(key)
    probed = df.filter(k.isNotNull()).withColumn("_w", _word(k, words)).withColumn("_m", _mask(k, hashes))
    hit = probed.join(bloom, F.col("_w") == F.col("word"), "inner")
    return hit.filter(F.col("bits").bitwiseAND(F.col("_m")) == F.col("_m")).select(*df.columns)
