"""Quality rules for documents, with boilerplate lines found across the documents of a host.

A line that many otherwise different documents of one host carry is boilerplate. Lines are
compared by the hash of a normal form (lower case, digits as 0, no ASCII punctuation, single
spaces). Such lines are removed, and a document that keeps too few of its words is rejected, as
is one that fails the rules on its own text: too short, or made of repeated phrases.

Copies of one document are not boilerplate. A document is known by a fingerprint of its text, and a
line counts as often as documents with different fingerprints carry it.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from keelson.llm.tables import broadcast_if_small, packed, replaced_text
from keelson.session import stage_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A line in more documents of a host than this is boilerplate.
MAX_LINE_DOCUMENTS = 20
#: A document must keep this share of its words once boilerplate lines are gone.
MIN_KEPT_SHARE = 0.3

_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_DIGITS = bytes.maketrans(b"123456789", b"0" * 9)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def count_repeat_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def measure_text(text: str | None) -> tuple:
    """The counts of one text, and the key and number of words of each of its lines.

    A line without a word has a null key.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    keys, sizes = [], []
    for line in text.lower().encode().translate(_DIGITS, _PUNCTUATION).split(b"\n"):
        parts = line.split()
        keys.append(xxhash.xxh64_intdigest(b" ".join(parts)) - (1 << 63) if parts else None)
        sizes.append(len(parts))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(raw.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        count_repeat_words(words),
        keys,
        sizes,
    )


_MEASURES = StructType(
    [StructField(c, LongType()) for c in COUNTS]
    + [StructField("line_keys", ArrayType(LongType())), StructField("line_words", ArrayType(IntegerType()))]
)


@F.pandas_udf(_MEASURES)
def _measure(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=[*COUNTS, "line_keys", "line_words"])


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, positions: pd.Series) -> pd.Series:
    def cut(text, gone):
        if text is None or gone is None:
            return text
        gone = set(gone)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([cut(t, p) for t, p in zip(texts, positions)], dtype=object)


def _judge(docs: DataFrame, keep: Column, host: str, max_line_documents: int, min_kept_share: float) -> DataFrame:
    """One row per document: the struct ``keep`` as ``doc``, struct ``m`` of counts,
    ``positions`` of boilerplate lines (null: none), ``base_failed`` and ``kept``."""
    measured = docs.select(
        keep,
        F.xxhash64(F.col(host), F.col(host).isNull()).alias("host"),
        F.xxhash64("text").alias("document"),
        _measure("text").alias("m"),
    )
    measured = stage_table(measured.withColumn("row", F.monotonically_increasing_id()), "measured")
    lines = measured.select(
        "row", "host", "document",
        F.posexplode(F.arrays_zip("m.line_keys", "m.line_words")).alias("position", "line"),
    ).where("line.line_keys IS NOT NULL")
    lines = lines.select("row", "document", "line", "position", F.xxhash64("host", "line.line_keys").alias("line_key"))
    carried = lines.select("line_key", "document").distinct()
    common = carried.groupBy("line_key").count().where(F.col("count") > max_line_documents)
    gone = (
        lines.join(stage_table(common.select("line_key"), "common-lines"), "line_key")
        .groupBy("row")
        .agg(F.sum("line.line_words").alias("words"), F.collect_list("position").alias("positions"))
    )
    gone = broadcast_if_small(stage_table(gone, "removed-lines"), F.size("positions") + 4)
    n, repeats = F.col("m.n_words"), F.col("m.n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)
    full = F.coalesce("words", F.lit(0)) <= (1 - min_kept_share) * n
    return measured.join(gone, "row", "left").select(
        "doc", "m", "positions", failed.alias("base_failed"), (~failed & full).alias("kept")
    )


def score_documents(
    docs: DataFrame, host: str = "source",
    max_line_documents: int = MAX_LINE_DOCUMENTS, min_kept_share: float = MIN_KEPT_SHARE,
) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text`` and a host column; others are ignored).

    Output, one row per input row: ``doc_id``, the counts of the text, ``n_common_lines``,
    ``base_failed`` and ``kept``. A null or empty text has no words and fails. Null hosts form one
    host. Repeated rows are judged alike, each with a row of its own.
    """
    judged = _judge(docs, F.struct("doc_id").alias("doc"), host, max_line_documents, min_kept_share)
    common = F.coalesce(F.size("positions"), F.lit(0)).cast("long")
    return judged.select(
        "doc.doc_id", *(f"m.{c}" for c in COUNTS), "base_failed", "kept",
        F.when(F.col("positions").isNull(), 0).otherwise(common).alias("n_common_lines"),
    )


def keep_good_documents(
    docs: DataFrame, host: str = "source",
    max_line_documents: int = MAX_LINE_DOCUMENTS, min_kept_share: float = MIN_KEPT_SHARE,
) -> DataFrame:
    """The documents that pass, without their boilerplate lines, in the columns of ``docs``."""
    judged = _judge(docs, packed(docs), host, max_line_documents, min_kept_share)
    cleaned = judged.where("kept").select("doc", _without_lines("doc.text", "positions").alias("cleaned"))
    return cleaned.select(*replaced_text(docs, "cleaned"))
