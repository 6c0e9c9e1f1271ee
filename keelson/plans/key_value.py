"""Joins of two key/value text inputs, one ``key<TAB>value`` pair per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.joins import join_pairs
from keelson.session import work_dir
from keelson.sinks import read_tsv, write_tsv
from keelson.sources.text import read_text_lines, split_key_value
from keelson.tables import read_table

JOIN_TYPES = {"inner": "inner", "outer": "full"}


def key_value_text_join(
    spark: SparkSession,
    data_dir: str,
    how: str = "outer",
    left_path: str | None = None,
    right_path: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Pair the values of user lines and comment lines that have equal keys.

    ``how`` is ``inner`` or ``outer``; the latter adds the lines without a partner, with a null
    for the missing value. Keys and values are compared and kept verbatim; a line without a tab
    is a key with an empty value. The paths name text files to read instead of the tables. Pairs
    are written as tab-separated text and read back from it.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; expected one of {tuple(JOIN_TYPES)}")

    def side(path: str | None, table: str, name: str) -> DataFrame:
        lines = read_text_lines(spark, path) if path else read_table(spark, data_dir, table)
        value = F.coalesce("value", F.lit("")).alias(f"{name}_value")
        return split_key_value(lines).select(F.col("key").alias(f"{name}_key"), value)

    left, right = side(left_path, "keyed_user_lines", "left"), side(right_path, "keyed_comment_lines", "right")
    pairs = join_pairs(left, right, "left_key", "right_key", JOIN_TYPES[how])
    pairs = pairs.select(F.coalesce("left_key", "right_key").alias("key"), "left_value", "right_value")
    out = out_dir or work_dir(spark, "key-value-pairs")
    write_tsv(pairs, out)
    return read_tsv(spark, out, "key string, left_value string, right_value string")


def _side_sql(table: str) -> str:
    return f"""SELECT CASE WHEN instr(line, chr(9)) > 0 THEN substr(line, 1, instr(line, chr(9)) - 1) ELSE line END AS key,
  CASE WHEN instr(line, chr(9)) > 0 THEN substr(line, instr(line, chr(9)) + 1) ELSE '' END AS value
FROM {table} WHERE line IS NOT NULL"""


KEY_VALUE_TEXT_JOIN_SQL = f"""
SELECT coalesce(l.key, r.key) AS key, l.value AS left_value, r.value AS right_value
FROM ({_side_sql("keyed_user_lines")}) l FULL JOIN ({_side_sql("keyed_comment_lines")}) r ON l.key = r.key
"""
