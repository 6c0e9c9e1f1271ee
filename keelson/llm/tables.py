"""Small helpers for tables of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers that may go to every executor: 8 to 32 MB.
BROADCAST_VALUES = 4_000_000


def broadcast_if_small(df: DataFrame, values: Column | int = 4) -> DataFrame:
    """``df``, a staged table, marked for broadcast if it is small enough for every executor.

    ``values`` bounds the numbers in a row; a column where rows hold arrays.
    """
    held = df.agg(F.coalesce(F.sum(F.lit(values) if isinstance(values, int) else values), F.lit(0))).first()[0]
    return F.broadcast(df) if held <= BROADCAST_VALUES else df


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct ``doc``, so that helper columns clash with none."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")


def replaced_text(docs: DataFrame, text: str) -> list[Column]:
    """The columns of ``docs``, read from a struct ``doc``, with column ``text`` as their text.

    ``n_chars``, if there, follows the new text.
    """
    new = {"text": F.col(text), "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return [new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
