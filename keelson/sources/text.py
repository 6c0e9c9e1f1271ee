"""Generic file readers: text lines, gzip text, key/value text, CSV globs and XML records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    """One row per line of a file or of every file in a folder."""
    return spark.read.text(path).withColumnRenamed("value", name)


def read_gzip_text(spark: SparkSession, path: str, partitions: int | None = None, name: str = "line") -> DataFrame:
    """Lines of gzip-compressed files. A ``.gz`` file cannot be split, so each file is read by
    one task; the rows are then spread over ``partitions`` (default: the cluster's parallelism)."""
    lines = read_text_lines(spark, path, name)
    return lines.repartition(partitions or spark.sparkContext.defaultParallelism)


def read_key_value_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Key/value text: each line splits at its first ``sep``; a line without one has a null value."""
    return split_key_value(read_text_lines(spark, path), sep)


def split_key_value(lines: DataFrame, sep: str = "\t", line_col: str = "line") -> DataFrame:
    """``key, value`` of each line, verbatim; null lines are skipped."""
    parts = F.split(F.col(line_col), _quote_regex(sep), 2)
    return lines.where(F.col(line_col).isNotNull()).select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def read_csv_glob(spark: SparkSession, glob: str, schema: str, header: bool = False, sep: str = ",") -> DataFrame:
    """Every CSV file matching ``glob`` with a declared schema; quotes may hold separators and
    ``""`` stands for a quote. Text stays verbatim (no trimming, empty fields kept empty)."""
    return (
        spark.read.option("header", str(header).lower())
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(glob)
    )


def read_xml_records(
    spark: SparkSession, path: str, row_tag: str = "record", name: str = "record", file: str | None = None
) -> DataFrame:
    """The raw text of each ``<row_tag>...</row_tag>`` element of XML files, one row per element.

    Files are read as records separated by the closing tag, so an element may span lines and
    a file is still split across tasks; an element across a split is read once, by the task whose
    part it starts in. The prologue and anything after the last element are dropped. ``file``
    names a column for the name of the element's file.
    """
    closing = f"</{row_tag}>"
    chunks = spark.read.option("lineSep", closing).text(path)
    start = F.locate(f"<{row_tag}>", F.col("value"))
    element = F.concat(F.substring(F.col("value"), start, 1 << 30), F.lit(closing))
    # Spark gives the name as in a URL, where a plus sign stands for itself.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    source = [decoded.alias(file)] if file else []
    return chunks.filter(start > 0).select(*source, element.alias(name))
