"""Near-copy groups of documents by SimHash fingerprints.

A fingerprint has 64 bits. Each is set if it is set in more than half of the XXH64 hashes of the
document's word shingles. Documents whose fingerprints differ in at most four bits are linked,
and groups are the connected components of those links.

The search works on the different fingerprints only. Their 64 bits form a ring of five segments.
If two fingerprints differ in four bits or fewer, some chain of segments keeps to its share of
that budget all along: its first segment is equal, two segments together differ in one bit at
most, three in two, four in three. So one half of the second segment is equal as well, and
fingerprints meet in buckets keyed by a segment and half of the next one. Within a bucket, the
budgets of longer and longer chains prune candidates before all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keelson.llm.tables import broadcast_if_small, packed
from keelson.operators.components import connected_components
from keelson.session import stage_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Lowest bit and width of each segment, around the ring.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Buckets with more fingerprints are compared in blocks by several tasks.
BUCKET_ROWS = 20_000
#: Hashes that are held as bits at one time, for very long texts.
_CHUNK = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text, as a signed 64-bit number; 0 if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(SHINGLE_WORDS, len(words)) - 1 :]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends)
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _mask(segment: int) -> int:
    low, width = SEGMENTS[segment % len(SEGMENTS)]
    return ((1 << width) - 1) << low


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _bucket_masks() -> list[int]:
    """For each segment and half of the next one: the bits that must be equal."""
    masks = []
    for i in range(len(SEGMENTS)):
        low, width = SEGMENTS[(i + 1) % len(SEGMENTS)]
        half = ((1 << width // 2) - 1) << low
        masks += [_mask(i) | half, _mask(i) | _mask(i + 1) & ~half]
    return masks


def _chain_masks(start: int) -> list[tuple[int, int]]:
    """Bits of the chains of two, three, ... segments from ``start``, and how many may differ."""
    chains, bits = [], _mask(start)
    for more in range(1, len(SEGMENTS)):
        bits |= _mask(start + more)
        chains.append((bits, MAX_BITS * (more + 1) // len(SEGMENTS)))
    return chains


def _near(one: np.uint64, others: np.ndarray, start: int) -> np.ndarray:
    """Positions in ``others`` within the budgets of all chains from segment ``start``."""
    left = np.arange(len(others))
    differ = others ^ one
    for bits, budget in _chain_masks(start):
        passed = np.bitwise_count(differ & np.uint64(bits)) <= budget
        left, differ = left[passed], differ[passed]
    return left


def _tree(prints: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected within one bucket: fewer than fingerprints."""
    links, rest = [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _near(one, rest, start)
            if len(near):
                found = rest[near]
                links += [(int(one), int(x)) for x in found]
                reached += list(found)
                rest = np.delete(rest, near)
    return links


def _link_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within the buckets of a sorted partition; the last one may go on in the next batch."""
    held = np.empty((0, 4), np.int64)

    def links(rows: np.ndarray, edges: np.ndarray) -> pd.DataFrame:
        found, prints = [], np.ascontiguousarray(rows[:, 3]).view(np.uint64)
        for i in np.flatnonzero(np.diff(edges) > 1):
            found += _tree(prints[edges[i] : edges[i + 1]], int(rows[edges[i], 0]) // 2)
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    for batch in batches:
        rows = np.concatenate([held, batch.to_numpy()])
        edges = np.concatenate([[0], np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1])
        held = rows[edges[-1] :]
        yield links(rows, edges)
    yield links(held, np.array([0, len(held)]))


def _buckets(prints: DataFrame) -> DataFrame:
    """``segment, bucket, cell, fingerprint``: where fingerprints meet.

    A bucket with more than ``BUCKET_ROWS`` fingerprints is dealt into blocks, and each pair of
    blocks has a cell of its own, so any two fingerprints still meet while no cell is large.
    """
    keys = [F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in _bucket_masks()]
    rows = prints.select(F.posexplode(F.array(*keys)).alias("segment", "bucket"), "fingerprint")
    large = rows.groupBy("segment", "bucket").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("blocks"))
    large = stage_table(large.where("blocks > 1"), "large-buckets")
    if large.isEmpty():
        return rows.select("segment", "bucket", F.lit(0).cast("long").alias("cell"), "fingerprint")
    rows = rows.join(broadcast_if_small(large), ["segment", "bucket"], "left").fillna(1, ["blocks"])
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.least("own", "other").cast("long") * F.col("blocks") + F.greatest("own", "other")
    return rows.select("segment", "bucket", cell.alias("cell"), "fingerprint")


def _group(marked: DataFrame, first: Column) -> DataFrame:
    """``fingerprint, first``: the least ``first`` in the group of each fingerprint of ``marked``."""
    prints = stage_table(marked.groupBy("fingerprint").agg(F.min(first).alias("first")), "different-fingerprints")
    keys = ["segment", "bucket", "cell"]
    buckets = _buckets(prints).repartition(*keys).sortWithinPartitions(*keys)
    links = connected_components(buckets.mapInPandas(_link_buckets, "a long, b long"), "a", "b")
    grouped = prints.join(links.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = stage_table(grouped.withColumn("group", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    firsts = grouped.groupBy("group").agg(F.min("first").alias("first"))
    return grouped.select("group", "fingerprint").join(firsts, "group").select("fingerprint", "first")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``fingerprint`` has 16 hex digits; texts without a word (null ones too) have fingerprint 0.
    ``component_id`` is the smallest ``doc_id`` of the group (null if none has one). Repeated
    rows each keep a row.
    """
    marked = stage_table(docs.select("doc_id", _fingerprint("text").alias("fingerprint")), "fingerprints")
    groups = _group(marked, F.col("doc_id")).withColumnRenamed("first", "component_id")
    shown = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return marked.join(groups, "fingerprint").select("doc_id", shown, "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, in the columns of ``docs``.

    The row with the smallest ``doc_id`` stays, rows without one coming last; rows that share it
    are told apart by their place in the table, so of repeated rows one stays. The rows that go are
    looked up, as they are few, and the texts stay where they are.
    """
    marked = docs.select(packed(docs), _fingerprint("text").alias("fingerprint"))
    marked = stage_table(marked.withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    place = F.struct(F.col("doc.doc_id").isNull().alias("last"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = _group(marked, place).select("fingerprint", F.col("first.row").alias("first"))
    gone = marked.select("row", "fingerprint").join(groups, "fingerprint").where("row <> first").select("row")
    gone = broadcast_if_small(stage_table(gone, "rows-to-drop"), 1)
    return marked.join(gone, "row", "left_anti").select("doc.*")
