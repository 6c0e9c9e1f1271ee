"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    clusters,
    exact_copies,
    fuzzy_lines,
    grid,
    main_text,
    mixing,
    neighbours,
    packing,
    passages,
    quality,
    simhash,
    token_lengths,
    warc,
    whitening,
)
from keelson.session import stage_table
from keelson.tables import read_table


def token_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens for every encoded length, taken as a context limit."""
    histogram = token_lengths.length_histogram(read_table(spark, data_dir, "documents"))
    return token_lengths.length_report(stage_table(histogram, "token-lengths"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size, its source's size and target, and the words the mix takes from it."""
    planned = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select("doc.doc_id", "size", "source_size", "target", taken, "copies")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.group_near_copies(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages as read back from WARC archives written from the page table."""
    folder = warc.archive_folder(spark)
    files = stage_table(warc.write_archives(read_table(spark, data_dir, "pages"), folder), "archives")
    records = warc.read_archives(files, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the passage, and a digest of the rest."""
    cut = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.score_documents(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text once lines that repeat across the corpus are left in one place only."""
    marked = fuzzy_lines.mark_repeated_lines(read_table(spark, data_dir, "documents"))
    return marked.selectExpr("doc.doc_id", "n_lines", "n_removed", "cleaned AS text")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen strongest uncorrelated components of every embedding, at unit variance."""
    points = grid.grid_points(read_table(spark, data_dir, "embeddings"), scale=64, offset=1_000_000)
    return whitening.whiten(points)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding with 64 entries, and how tight the clusters are.

    The vectors that start as centroids are drawn by the hash of a seed and their ids.
    """
    points = grid.grid_points(read_table(spark, data_dir, "embeddings").where("size(embedding) = 64"), scale=64)
    return clusters.cluster_vectors(points, F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one stays of all whose texts differ in white space at most."""
    return exact_copies.group_exact_copies(read_table(spark, data_dir, "documents"))
