"""Removing passages that an earlier document holds already.

A passage is any window of 13 consecutive words. Most windows occur once, so a count-min sketch
sorts them out first. A window counts in the cell of the smallest hash among its nine-word runs;
neighbouring windows often share that run, so a document touches a third as many cells as it has
windows, yet runs of that length hardly repeat by chance. Equal windows share
a cell, hence a cell's count is never below a window's own. Each partition lists the cells of its
documents, the lists are merged, and a second pass over the texts groups exactly those windows
whose cell counts two documents or more. Documents read together settle their common windows among
themselves, so a window that many documents share reaches its group once per thousand documents. No repeated window is lost; a crowded sketch only sends
more windows to the exact grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from keelson.llm.tables import broadcast_if_small
from keelson.session import stage_table

WINDOW_WORDS = 13
_RUN_WORDS = 9
#: The sketch has 2**29 cells, in segments whose cells two bytes can number. Merged, it takes one
#: bit per cell: 64 MB.
CELL_BITS, SEGMENT_BITS = 29, 16
#: Documents whose windows are held, and settled, together.
_DOCUMENTS = 1000
_FACTORS = np.random.default_rng(0).integers(0, 1 << 63, WINDOW_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _roll(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, mixed so that all its bits are usable."""
    total = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for i in range(n if len(total) else 0):
        total += words[i : i + len(total)] * _FACTORS[i]
    total ^= total >> np.uint64(32)
    return total * _FACTORS[0]


def _word_hashes(text: str | None) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, (text or "").encode().split()), np.uint64)


def _window_cells(words: np.ndarray) -> np.ndarray:
    """The sketch cell of each window."""
    runs = _roll(words, _RUN_WORDS)
    least = runs[: max(len(words) - WINDOW_WORDS + 1, 0)]
    for i in range(1, WINDOW_WORDS - _RUN_WORDS + 1):
        least = np.minimum(least, runs[i : i + len(least)])
    # The smallest of several hashes is seldom large, so it is mixed again before its bits are cut.
    return (least * _FACTORS[1] >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _list_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cells of each document once, sorted and cut by segment."""
    for batch in batches:
        cells = [np.unique(_window_cells(_word_hashes(t))) for t in batch["text"]]
        cells = np.sort(np.concatenate([*cells, np.empty(0, np.uint32)]))
        segments, starts = np.unique(cells >> SEGMENT_BITS, return_index=True)
        parts = np.split(cells.astype(np.uint16), starts[1:])
        yield pd.DataFrame({"segment": segments.astype("int32"), "cells": [p.tobytes() for p, _ in zip(parts, segments)]})


def _merge_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One bit per cell of each segment: whether two documents or more list it.

    Rows come sorted by segment, so only one segment is held at a time.
    """
    current, seen, repeated = None, np.zeros(1 << SEGMENT_BITS, bool), np.zeros(1 << SEGMENT_BITS, bool)
    for batch in batches:
        merged = []
        for segment, listed in zip(batch["segment"], batch["cells"]):
            if segment != current:
                merged += [] if current is None else [(current, np.packbits(repeated).tobytes())]
                current, seen[:], repeated[:] = segment, False, False
            cells = np.frombuffer(listed, np.uint16)
            repeated[cells[seen[cells]]] = True
            repeated[cells[1:][cells[1:] == cells[:-1]]] = True
            seen[cells] = True
        yield pd.DataFrame(merged, columns=["segment", "bits"])
    if current is not None:
        yield pd.DataFrame({"segment": [current], "bits": [np.packbits(repeated).tobytes()]})


def repeated_cells(docs: DataFrame) -> np.ndarray:
    """The merged sketch: a bit for each cell that two documents or more touch."""
    lists = docs.select("text").mapInPandas(_list_cells, "segment int, cells binary")
    merged = lists.repartition("segment").sortWithinPartitions("segment").mapInPandas(_merge_cells, "segment int, bits binary")
    sketch = np.zeros((1 << CELL_BITS - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for row in merged.collect():
        sketch[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return sketch.reshape(-1)


@F.pandas_udf(ArrayType(IntegerType()))
def _passages(spans: pd.Series) -> pd.Series:
    """First word and end of each passage that spans cover without a gap.

    A span is a long with its first word in the upper half and its end in the lower half.
    """

    def of(spans: np.ndarray) -> np.ndarray:
        spans = np.sort(spans)
        starts, ends = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        return np.column_stack([starts[np.r_[0, gaps + 1]], ends[np.r_[gaps, -1]]]).reshape(-1).astype(np.int32)

    return spans.map(of)


def _settle(found: pd.DataFrame) -> pd.DataFrame:
    """Windows (``doc_id, copy, row, start, window``) of documents read together, less those that one of
    these documents has with a smaller ``doc_id``; those become spans with an ``end``."""
    if found.empty:
        return pd.DataFrame({"doc_id": [], "copy": [], "start": [], "end": [], "window": []}, dtype="int64")
    ids, windows = found["doc_id"].to_numpy(), found["window"].to_numpy()
    order = np.argsort(windows)
    heads = np.flatnonzero(np.r_[True, np.diff(windows[order]) != 0])
    repeated = np.empty(len(ids), bool)
    repeated[order] = ids[order] > np.repeat(np.minimum.reduceat(ids[order], heads), np.diff(np.r_[heads, len(ids)]))
    known, open_ = found[repeated], found[~repeated]
    breaks = (known["row"].diff() != 0) | (known["start"].diff() > WINDOW_WORDS)
    spans = known[breaks].assign(end=known["start"][breaks.shift(-1, fill_value=True)].to_numpy() + WINDOW_WORDS)
    # Spans need no group, so any key that spreads them will do.
    spans["window"] = spans["copy"] ^ spans["start"]
    return pd.concat([open_.assign(end=0), spans])[["doc_id", "copy", "start", "end", "window"]]


def _measure(text: str | None, passages: np.ndarray | None, everything: bool) -> tuple[int, int, str, str]:
    """Words, removed words, and the kept words joined by a space with their SHA-256."""
    words = (text or "").encode().split()
    covered = np.zeros(len(words) + 1, np.int64)
    if everything and len(words) >= WINDOW_WORDS:
        covered[0], covered[-1] = 1, -1
    elif passages is not None:
        np.add.at(covered, passages[::2], 1)
        np.add.at(covered, passages[1::2], -1)
    gone = np.cumsum(covered[:-1]) > 0
    kept = b" ".join([w for w, g in zip(words, gone) if not g] if gone.any() else words)
    return len(words), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()


_RESULT = StructType(
    [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType()), StructField("kept_sha256", StringType())]
)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without words that a window repeats from a smaller ``doc_id``.

    Output, one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the kept words as
    ``text`` and ``kept_sha256``. Windows are judged on the input texts. A null text has no words.
    Rows without a ``doc_id`` keep all words and take none from others; rows that share one don't
    take words from each other.
    """
    # Later copies of a whole text lose all of it, so their windows count nowhere.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"), F.length("text").alias("size"))
    copies = keyed.where("doc_id IS NOT NULL").groupBy("copy", "size").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = broadcast_if_small(stage_table(copies.where("first < last").drop("last"), "copied-texts"))
    marked = keyed.join(copies, ["copy", "size"], "left").withColumn("is_copy", F.coalesce(F.expr("doc_id > first"), F.lit(False)))
    own = marked.where("NOT is_copy AND doc_id IS NOT NULL")
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(own))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The windows of each document whose cell is repeated, settled some documents at a time."""
        for batch in batches:
            for at in range(0, len(batch), _DOCUMENTS):
                docs = batch.iloc[at : at + _DOCUMENTS]
                starts, windows = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
                for text in docs["text"]:
                    words = _word_hashes(text)
                    cells = _window_cells(words)
                    found = np.flatnonzero(sketch.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1)
                    starts.append(found.astype(np.int32))
                    windows.append(_roll(words, WINDOW_WORDS)[found].view(np.int64))
                rows = np.repeat(np.arange(len(docs), dtype=np.int32), [len(s) for s in starts[1:]])
                columns = {"start": np.concatenate(starts), "window": np.concatenate(windows)}
                yield _settle(pd.DataFrame({"doc_id": docs["doc_id"].to_numpy()[rows], "copy": docs["copy"].to_numpy()[rows], "row": rows, **columns}))

    windows = own.select("doc_id", "copy", "text").mapInPandas(suspects, "doc_id long, copy long, start int, end int, window long")
    # The running minimum over ascending ids is a window's first holder; it needs no buffer.
    same = Window.partitionBy("window", F.col("end") > 0).orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = windows.withColumn("first", F.min("doc_id").over(same)).where("end > 0 OR doc_id > first")
    span = F.expr(f"shiftleft(CAST(start AS BIGINT), 32) | IF(end > 0, end, start + {WINDOW_WORDS})")
    spans = later.groupBy("doc_id", "copy").agg(F.collect_set(span).alias("spans"))
    found = stage_table(spans.select("doc_id", "copy", _passages("spans").alias("passages")), "repeated-passages")

    @F.pandas_udf(_RESULT)
    def cut(texts: pd.Series, passages: pd.Series, everything: pd.Series) -> pd.DataFrame:
        rows = [_measure(t, s, e) for t, s, e in zip(texts, passages, everything)]
        return pd.DataFrame(rows, columns=_RESULT.names)

    joined = marked.join(broadcast_if_small(found, F.size("passages") + 4), ["doc_id", "copy"], "left")
    return joined.select("doc_id", cut("text", "passages", "is_copy").alias("r")).select("doc_id", "r.*")
