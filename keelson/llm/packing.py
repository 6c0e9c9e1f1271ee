"""Packing documents into training sequences with similar documents side by side.

Each document is a vector of counts of hashed letter triples, projected to three dimensions. Its place on a
Hilbert curve through that space is the sort key, so neighbours along the curve use similar
words. Documents are range-partitioned by that key; each partition is encoded in order and cut
into sequences of full length without gaps. What is left at a partition's end is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from keelson.llm.tokens import encode, load_encoding, tokenizer_json

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DIMENSIONS, BITS = 3, 10
BUCKETS = 256
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of unsigned ``bits``-bit coordinates.

    The coordinates' bits are read from the top. At every level the sub-cube a point lies in
    decides how the curve inside it is turned: coordinates are exchanged or mirrored to match.
    """
    x = points.astype(np.int64).copy()
    n = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            up = (x[:, i] >> level & 1).astype(bool)
            swapped = np.where(up, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(up, low, swapped)
            x[:, i] ^= swapped
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    flips = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[:, n - 1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[:, i] >> level & 1)
    return key


def _projection() -> np.ndarray:
    return np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))


def curve_keys(texts: pd.Series) -> pd.Series:
    """The Hilbert key of every text; texts of under three bytes share one key."""
    # A thousand texts at a time, as each takes 2 KB of counts, several times over.
    return pd.Series(np.concatenate([_curve_keys(texts.iloc[at : at + 1000]) for at in range(0, max(len(texts), 1), 1000)]))


def _curve_keys(texts: pd.Series) -> np.ndarray:
    counts = np.zeros((len(texts), BUCKETS))
    for row, text in enumerate(texts):
        signs = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        hashes = (signs[:-2] * 961 + signs[1:-1] * 31 + signs[2:]) * np.uint32(2654435769) >> np.uint32(24)
        counts[row] = np.bincount(hashes, minlength=BUCKETS)
    length = np.linalg.norm(counts, axis=1, keepdims=True)
    # Unit vectors give coordinates of variance 1; four deviations either way fill the cube.
    spread = (counts / np.maximum(length, 1)) @ _projection() / 8 + 0.5
    return hilbert_key(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1))


def _cut(tokens: int, size: int) -> list[int]:
    """Lengths of the sequences that hold ``tokens``: full ones, then powers of two."""
    lengths = [size] * (tokens // size)
    return lengths + [1 << b for b in range(size.bit_length() - 1, -1, -1) if tokens % size >> b & 1]


def _packer(content: str, size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Encodes and cuts a sorted partition; ids of at most one open sequence and document are held."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, sequence = load_encoding(content), TaskContext.get().partitionId() << 40
        held, filled = [], 0  # (doc_id, start, doc_tokens, ids) of the open sequence

        def close(lengths: list[int]) -> list[tuple]:
            nonlocal held, sequence
            rows = []
            for length in lengths:
                offset = 0
                while offset < length:
                    doc_id, start, total, ids = held.pop(0)
                    part, rest = ids[: length - offset], ids[length - offset :]
                    rows.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), total, sequence, offset))
                    offset += len(part)
                    if len(rest):
                        held.insert(0, (doc_id, start + len(part), total, rest))
                sequence += 1
            return rows

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(encoding, text), np.uint32(END_OF_DOCUMENT)).astype("<u4", copy=False)
                held.append((doc_id, 0, len(ids), ids))
                filled += len(ids)
                rows += close([size] * (filled // size))
                filled %= size
            yield _pieces(rows)
        yield _pieces(close(_cut(filled, size)))

    return pack


def _pieces(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut all rows of ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    ``size`` is a power of two; ``tokenizer`` is the path of a byte-level BPE file. Every document
    ends with the token 1; a null or empty text is that token only. Output, one row per piece:
    ``doc_id``, ``start`` and ``length`` in the document's tokens, ``ids_crc32`` of the piece's ids
    as little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in it. Repeated
    rows are packed each; null ids stay null. Copies of one text may spread over partitions.
    """
    key = F.pandas_udf(curve_keys, LongType())
    keyed = docs.select(F.col("doc_id").cast("long"), "text", key("text").alias("key"))
    keyed = keyed.withColumn("tie", F.xxhash64("doc_id", "text"))
    ordered = keyed.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("doc_id", "text")
    return ordered.mapInPandas(_packer(tokenizer_json(tokenizer), size), PIECES)
