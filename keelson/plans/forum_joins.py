"""Joins of forum users and comments: shuffle, broadcast and bucketed forms.

User columns get the prefix ``u_`` and comment columns ``c_``. Comments without an author
never join and never appear as unmatched rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.joins import bucketed_join, bucketed_tables, broadcast_join, join_pairs, prefixed
from keelson.plans.forum import CURRENT_USERS_SQL, comments, reduce_current_users, users
from keelson.session import work_dir
from keelson.sources.forum import USER_COLUMNS


USER_SCHEMA = (
    "id long, reputation int, display_name string, location string, creation_date string, "
    "last_access_date string, about_me string"
)


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return prefixed(users(spark, data_dir), "u_"), prefixed(comments(spark, data_dir), "c_")


def users_comments_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    u, c = _sides(spark, data_dir)
    return join_pairs(u, c, "u_id", "c_user_id", how)


def users_comments_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user row and comment row pair with the same user id (shuffle join)."""
    return users_comments_join(spark, data_dir, "inner")


def users_comments_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs plus user rows without comments."""
    return users_comments_join(spark, data_dir, "left")


def users_comments_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs plus authored comments whose user is unknown."""
    return users_comments_join(spark, data_dir, "right")


def users_comments_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs plus the unmatched rows of both sides."""
    return users_comments_join(spark, data_dir, "full")


def users_comments_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only user rows without comments and authored comments without a known user."""
    return users_comments_join(spark, data_dir, "unmatched")


_PAIR_COLUMNS = (
    "u.id AS u_id, u.reputation AS u_reputation, u.display_name AS u_display_name, u.location AS u_location, "
    "u.creation_date AS u_creation_date, u.last_access_date AS u_last_access_date, u.about_me AS u_about_me, "
    "c.id AS c_id, c.post_id AS c_post_id, c.score AS c_score, c.text AS c_text, "
    "c.creation_date AS c_creation_date, c.user_id AS c_user_id"
)

USERS_COMMENTS_INNER_JOIN_SQL = f"""
SELECT {_PAIR_COLUMNS} FROM forum_users u JOIN forum_comments c ON u.id = c.user_id
"""

USERS_COMMENTS_LEFT_JOIN_SQL = f"""
SELECT {_PAIR_COLUMNS} FROM forum_users u
LEFT JOIN (SELECT * FROM forum_comments WHERE user_id IS NOT NULL) c ON u.id = c.user_id
WHERE u.id IS NOT NULL
"""

USERS_COMMENTS_RIGHT_JOIN_SQL = f"""
SELECT {_PAIR_COLUMNS} FROM (SELECT * FROM forum_users WHERE id IS NOT NULL) u
RIGHT JOIN forum_comments c ON u.id = c.user_id
WHERE c.user_id IS NOT NULL
"""

USERS_COMMENTS_FULL_JOIN_SQL = f"""
SELECT {_PAIR_COLUMNS} FROM (SELECT * FROM forum_users WHERE id IS NOT NULL) u
FULL JOIN (SELECT * FROM forum_comments WHERE user_id IS NOT NULL) c ON u.id = c.user_id
"""

USERS_COMMENTS_UNMATCHED_SQL = f"""
SELECT * FROM ({USERS_COMMENTS_FULL_JOIN_SQL}) WHERE u_id IS NULL OR c_user_id IS NULL
"""


def _broadcast_side(
    spark: SparkSession, data_dir: str, users_df: DataFrame | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    raw = users_df if users_df is not None else users(spark, data_dir)
    u = reduce_current_users(raw)
    return prefixed(u, "u_"), prefixed(comments(spark, data_dir), "c_"), prefixed(raw, "u_")


def read_users_gzip_json(spark: SparkSession, path: str) -> DataFrame:
    """Read user rows from gzip-compressed JSON Lines (``.gz`` files do not split, so the
    rows are spread over the cluster with a round-robin repartition after the read)."""
    raw = spark.read.schema(USER_SCHEMA).json(path)
    return raw.repartition(max(1, spark.sparkContext.defaultParallelism)).select(*USER_COLUMNS)


def comments_with_user_broadcast(
    spark: SparkSession, data_dir: str, users_df: DataFrame | None = None, users_gzip_path: str | None = None
) -> DataFrame:
    """Each authored comment with the current row of its author; comments are not shuffled.

    The user side (from ``data_dir``, a given DataFrame, or gzip JSON text at
    ``users_gzip_path``) is reduced to one row per id, measured, and broadcast when it fits.
    """
    if users_gzip_path is not None:
        users_df = read_users_gzip_json(spark, users_gzip_path)
    u, c, raw = _broadcast_side(spark, data_dir, users_df)
    return broadcast_join(c, u, "c_user_id", "u_id", "inner", bound=raw)


def comments_with_optional_user_broadcast(spark: SparkSession, data_dir: str, users_df: DataFrame | None = None) -> DataFrame:
    """Each authored comment with its author's current row, or null user columns."""
    u, c, raw = _broadcast_side(spark, data_dir, users_df)
    return broadcast_join(c, u, "c_user_id", "u_id", "left", bound=raw)


COMMENTS_WITH_USER_BROADCAST_SQL = f"""
SELECT {_PAIR_COLUMNS} FROM forum_comments c JOIN ({CURRENT_USERS_SQL}) u ON u.id = c.user_id
"""

COMMENTS_WITH_OPTIONAL_USER_BROADCAST_SQL = f"""
SELECT {_PAIR_COLUMNS} FROM forum_comments c LEFT JOIN ({CURRENT_USERS_SQL}) u ON u.id = c.user_id
WHERE c.user_id IS NOT NULL
"""


def bucket_count(spark: SparkSession, *tables: DataFrame) -> int:
    """Buckets for co-partitioned tables: one per input split of the larger table (file splits
    are about ``spark.sql.files.maxPartitionBytes`` each), and at least the cluster's
    parallelism, so buckets stay a few hundred MB however large the tables grow."""
    splits = max(t.rdd.getNumPartitions() for t in tables)
    return max(spark.sparkContext.defaultParallelism, splits)


def users_comments_bucketed(spark: SparkSession, data_dir: str, how: str, buckets: int | None = None) -> DataFrame:
    """Store users and comments bucketed and sorted by user id into the same number of buckets,
    then merge-join the stored tables without an exchange on either side."""
    location = work_dir(spark, "bucketed-join")
    name = f"keelson_bucketed_{uuid.uuid4().hex[:10]}"
    u, c = _sides(spark, data_dir)
    n = buckets or bucket_count(spark, u, c)
    left, right = bucketed_tables(spark, u, c, "u_id", "c_user_id", n, location, name)
    return bucketed_join(left, right, "u_id", "c_user_id", how)


def users_comments_bucketed_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of the bucketed user and comment tables."""
    return users_comments_bucketed(spark, data_dir, "inner")


def users_comments_bucketed_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of the bucketed user and comment tables."""
    return users_comments_bucketed(spark, data_dir, "full")
