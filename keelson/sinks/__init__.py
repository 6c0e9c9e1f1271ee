"""Writers (and matching readers) for the jobs' outputs: delimited text, documents, key/value
sequence files, partitioned folders and a fixed number of ordered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write rows as tab-separated text part files.

    Leading and trailing spaces are kept; a field holding a tab, quote or line break is
    quoted, with its quotes doubled. A null is written as nothing and an empty text as two
    quotes. Callers format timestamps and arrays as text first.
    """
    writer = (
        df.write.mode(mode)
        .option("sep", "\t")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


# What the reader takes an absent field for. Were it the empty text, as by default, quoted empty
# fields would turn into nulls too.
_ABSENT = "\u0000"


def read_tsv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read tab-separated part files written by :func:`write_tsv` with a declared schema."""
    return (
        spark.read.option("sep", "\t")
        .option("escape", '"')
        .option("nullValue", _ABSENT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )


def write_lines(df: DataFrame, col: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text column untouched, one value per line."""
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)


def write_documents(df: DataFrame, target: str, fmt: str = "json", mode: str = "errorifexists", **options) -> None:
    """Export one document per row. JSON Lines by default; null fields are written as null."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.options(**options).save(target)


def write_sequence_file(df: DataFrame, key: str, value: str | None, path: str) -> None:
    """Write ``(key, value)`` pairs as a Hadoop SequenceFile of text keys and values.

    Keys and values are written as text so every record has the same writable class; the
    value defaults to ``1``.
    """
    val = F.col(value).cast("string") if value else F.lit("1")
    pairs = df.select(F.col(key).cast("string"), val).rdd.map(tuple)
    pairs.saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read a SequenceFile of simple writables back as a two-column DataFrame."""
    return spark.sparkContext.sequenceFile(path).toDF([key, value])


def write_ordered_files(df: DataFrame, path: str, files: int, fmt: str = "parquet") -> None:
    """Write each partition of an already range-partitioned, sorted DataFrame as one file.

    Keys may be too few to fill ``files`` partitions; files without rows make up the number.
    """
    df.write.format(fmt).save(path)
    spark = df.sparkSession
    written = len(spark.read.schema(df.schema).format(fmt).load(path).inputFiles())
    for _ in range(files - written):
        spark.createDataFrame([], df.schema).coalesce(1).write.format(fmt).mode("append").save(path)


def read_with_part_index(spark: SparkSession, path: str, fmt: str = "parquet", name: str = "part") -> DataFrame:
    """Read ordered part files back, adding the 0-based partition index from each file name."""
    df = spark.read.format(fmt).load(path)
    idx = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    return df.withColumn(name, idx)
