"""Exact copies of texts, found by an exchange of compressed fingerprints.

Texts are equal if only white space sets them apart. Each block of documents sends the sorted
fingerprints of its texts to their owners, each of whom has a range of the fingerprints. Short
fingerprints will do, and the gaps between sorted ones are small, so Golomb codes (of the kind
whose parameter is a power of two) take some two bytes a document. An owner answers each message
with a bitmap that tells which of its fingerprints occur elsewhere too. Only the texts behind
those are shuffled and compared as a whole; one in a few hundred of them turns out to be alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from keelson.llm.tables import broadcast_if_small
from keelson.session import stage_table

WHITE_SPACE = b"\t\n\x0b\x0c\r "
#: Bits of a fingerprint beyond those that number the documents: 1 in 256 documents is a false suspect.
SPARE_BITS = 8
#: Documents whose fingerprints go into one message per owner, and fingerprints that an owner has about.
BLOCK_ROWS, OWNER_ROWS = 1 << 17, 1 << 20

_MESSAGE = "sender long, owner int, n int, remainder_bits int, gaps binary, remainders binary, repeated binary"


@F.pandas_udf(BinaryType())
def _digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of each text without white space; null counts as empty."""
    return texts.map(lambda t: hashlib.sha256((t or "").encode().translate(None, WHITE_SPACE)).digest())


def _fingerprint(digest: str, bits: int) -> Column:
    """The first ``bits`` bits of a digest as a number."""
    first = F.conv(F.hex(F.substring(digest, 1, 7)), 16, 10).cast("long")
    return F.shiftrightunsigned(first, 56 - bits)


def encode_sorted(numbers: np.ndarray, limit: int) -> tuple[int, bytes, bytes]:
    """Golomb codes of ascending different ``numbers`` below ``limit``: remainder bits, gaps and remainders.

    The unary and the binary parts of the codes lie apart, so that either is read in one go.
    """
    bits = max(int(np.log2(max(limit / max(len(numbers), 1), 1))), 0)
    steps = np.diff(numbers, prepend=0)
    ends = np.cumsum((steps >> bits) + 1) - 1
    unary = np.zeros(ends[-1] + 1 if len(ends) else 0, bool)
    unary[ends] = True
    binary = steps[:, None] >> np.arange(bits) & 1
    return bits, np.packbits(unary).tobytes(), np.packbits(binary.astype(bool)).tobytes()


def decode_sorted(n: int, bits: int, gaps: bytes, remainders: bytes) -> np.ndarray:
    """The ``n`` numbers that ``encode_sorted`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(gaps, np.uint8)))[:n]
    binary = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * bits).reshape(n, bits)
    steps = (np.diff(ends, prepend=-1) - 1 << bits) + (binary.astype(np.int64) << np.arange(bits)).sum(axis=1)
    return np.cumsum(steps)


def _send(bits: int, owner_bits: int):
    """Makes messages to the owners out of the fingerprints of a partition, a block at a time."""
    width = bits - owner_bits

    def messages(prints: np.ndarray, sender: int) -> pd.DataFrame:
        different, counts = np.unique(prints, return_counts=True)
        owners, starts = np.unique(different >> width, return_index=True)
        rows = []
        for owner, own, times in zip(owners, np.split(different, starts[1:]), np.split(counts, starts[1:])):
            code = encode_sorted(own - (int(owner) << width), 1 << width)
            rows.append((sender, owner, len(own), *code, np.packbits(times > 1).tobytes()))
        return pd.DataFrame(rows, columns=["sender", "owner", "n", "remainder_bits", "gaps", "remainders", "repeated"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender, held = TaskContext.get().partitionId() << 32, [np.empty(0, np.int64)]
        for batch in batches:
            held.append(batch["fingerprint"].to_numpy())
            if sum(map(len, held)) >= BLOCK_ROWS:
                yield messages(np.concatenate(held), sender)
                sender, held = sender + 1, [np.empty(0, np.int64)]
        if sum(map(len, held)):
            yield messages(np.concatenate(held), sender)

    return send


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmap for each message: which of its fingerprints occur more than once overall."""
    codes = messages[["n", "remainder_bits", "gaps", "remainders"]].itertuples(index=False)
    prints = [decode_sorted(*code) for code in codes]
    different, place, counts = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    ends = np.cumsum(messages["n"].to_numpy())
    elsewhere = np.split(counts[place] > 1, ends[:-1])
    local = [np.unpackbits(np.frombuffer(r, np.uint8), count=n).astype(bool) for r, n in zip(messages["repeated"], messages["n"])]
    everywhere = np.zeros(len(different), bool)
    everywhere[place[np.concatenate(local)]] = True
    bitmaps = [np.packbits(e | s).tobytes() for e, s in zip(elsewhere, np.split(everywhere[place], ends[:-1]))]
    return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"], "bitmap": bitmaps})


def suspected_fingerprints(prints: DataFrame, bits: int, owner_bits: int) -> DataFrame:
    """The different values of ``fingerprint`` (of ``bits`` bits) that occur more than once in ``prints``."""
    messages = stage_table(prints.select("fingerprint").mapInPandas(_send(bits, owner_bits), _MESSAGE), "fingerprint-messages")
    answers = messages.groupBy("owner").applyInPandas(_answer, "sender long, owner int, bitmap binary")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.itertuples():
                chosen = np.unpackbits(np.frombuffer(m.bitmap, np.uint8), count=m.n).astype(bool)
                own = decode_sorted(m.n, m.remainder_bits, m.gaps, m.remainders)[chosen]
                yield pd.DataFrame({"fingerprint": own + (m.owner << bits - owner_bits)})

    answered = messages.drop("repeated").join(answers, ["sender", "owner"])
    return answered.mapInPandas(read, "fingerprint long").distinct()


def group_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), dropped copies included.

    Output: ``doc_id``, ``keep_id`` (the document that stays of all with an equal text: the one with
    the most characters, then the smallest ``doc_id``, null last), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space. A null text counts as empty. Rows that share
    id and length are one document to this job: they are counted each, and all kept or none.
    """
    digests = stage_table(docs.select("doc_id", F.length("text").alias("n_chars"), _digest("text").alias("digest")), "text-digests")
    rows = digests.count()
    bits = min(max(rows, 1).bit_length() + SPARE_BITS, 56)
    owner_bits = (rows // OWNER_ROWS).bit_length()
    prints = digests.select(_fingerprint("digest", bits).alias("fingerprint"))
    suspects = stage_table(suspected_fingerprints(prints, bits, owner_bits), "suspected-fingerprints")

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _digest("text").alias("digest"))
    texts = texts.withColumn("fingerprint", _fingerprint("digest", bits))
    texts = texts.join(broadcast_if_small(suspects, 1), "fingerprint", "left_semi")
    first = F.min(F.struct((-F.length("text")).alias("order"), F.col("doc_id").isNull().alias("last"), "doc_id"))
    # Equal texts are combined before the shuffle, so a text with many copies is sent once per task.
    same = texts.groupBy("digest", F.regexp_replace("text", "[ \t-\r]+", "").alias("bare")).agg(first.alias("first"), F.count("*").alias("n"))
    groups = same.where("n > 1").select("digest", F.col("first.doc_id").alias("first_id"), (-F.col("first.order")).alias("first_chars"), "n")
    groups = broadcast_if_small(stage_table(groups, "copied-texts"), 8)

    joined = digests.join(groups, "digest", "left")
    alone = F.col("n").isNull()
    stays = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.coalesce("n_chars", F.lit(0)) == F.col("first_chars"))
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | stays).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
