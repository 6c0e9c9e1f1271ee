"""Jobs over all contributions to the forum: activity per account, retention and a reference check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import parse_iso_millis
from keelson.plans.forum import CURRENT_USERS_SQL, VALIDATE_COMMENTS_SQL, _iso, comments, reduce_current_users, users
from keelson.plans.posts import PARSE_POST_DUMP_SQL, posts
from keelson.plans.questions import ANSWER, QUESTION
from keelson.session import stage_table, work_dir
from keelson.sinks import write_tsv
from keelson.sources.forum import dated_comments, read_comment_files, read_user_files


def user_activity_summary(
    spark: SparkSession,
    data_dir: str,
    dump_files: str | None = None,
    comment_files: str | None = None,
    user_files: str | None = None,
) -> DataFrame:
    """Reputation, questions, answers, comments and first and last contribution of every account.

    Posts, comments and users come from the tables or, if given, from raw XML row files, which may
    be gzip-compressed. Repeated rows are reduced to one per contribution before they are counted
    per account, so an account with very many rows doesn't end up in one task.
    """
    p = posts(spark, data_dir, dump_files=dump_files).where(F.col("post_type_id").isin(QUESTION, ANSWER))
    c = read_comment_files(spark, comment_files) if comment_files else comments(spark, data_dir)
    u = read_user_files(spark, user_files) if user_files else users(spark, data_dir)
    written = p.select(F.col("owner_user_id").alias("user_id"), F.col("post_type_id").alias("kind"), "id", "creation_date").unionByName(
        c.select("user_id", F.lit(0).alias("kind"), "id", parse_iso_millis("creation_date").alias("creation_date"))
    )
    once = written.where("user_id IS NOT NULL AND id IS NOT NULL").groupBy("user_id", "kind", "id")
    once = once.agg(F.min("creation_date").alias("first"), F.max("creation_date").alias("last"))
    count = lambda kind: F.count_if(F.col("kind") == kind)
    by_user = once.groupBy(F.col("user_id").alias("id")).agg(
        count(QUESTION).alias("questions"), count(ANSWER).alias("answers"), count(0).alias("comments"),
        F.min("first").alias("first_active"), F.max("last").alias("last_active"),
    )
    counts = [F.coalesce(n, F.lit(0)).alias(n) for n in ("questions", "answers", "comments")]
    accounts = reduce_current_users(u).select("id", "reputation")
    return accounts.join(by_user, "id", "left").select("id", "reputation", *counts, "first_active", "last_active")


def contributor_retention(spark: SparkSession, data_dir: str, dump_files: str | None = None) -> DataFrame:
    """Of the users who first wrote in a month, how many write in each later month.

    Contributions shrink to one row per user and month first; a user has no more of those than the
    forum has months.
    """
    p = posts(spark, data_dir, dump_files=dump_files).where("owner_user_id IS NOT NULL AND creation_date IS NOT NULL")
    written = dated_comments(comments(spark, data_dir)).select("user_id", "creation_date").union(p.select("owner_user_id", "creation_date"))
    month = F.year("creation_date") * 12 + F.month("creation_date") - 1
    active = written.select("user_id", month.alias("month")).distinct()
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later")).agg(F.count("*").alias("active_users"))
    # In their first month all users of a cohort are active.
    return counts.select(
        F.format_string("%04d-%02d", F.expr("cast(cohort div 12 as int)"), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_later", "active_users", F.max("active_users").over(Window.partitionBy("cohort")).alias("cohort_users"),
    )


REFERENCES = ["comment_user", "comment_post", "post_user", "answer_question"]


def check_forum_references(
    spark: SparkSession, data_dir: str, dump_files: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """How many comments and posts refer to users, posts or questions that the forum's tables lack.

    The referring rows with a missing target are written as tab-separated ``reference, id,
    missing_id`` under ``out_dir``. References are counted per target before they are looked up, so
    a target that many rows name is looked up once.
    """
    p = stage_table(posts(spark, data_dir, dump_files=dump_files).select("id", "post_type_id", "parent_id", "owner_user_id"), "post-references")
    c, answers = comments(spark, data_dir), p.where(F.col("post_type_id") == ANSWER)
    named = [(c, "user_id"), (c, "post_id"), (p, "owner_user_id"), (answers, "parent_id")]
    known = [users(spark, data_dir), p, users(spark, data_dir), p.where(F.col("post_type_id") == QUESTION)]

    def union(parts):
        first, *others = parts
        for other in others:
            first = first.union(other)
        return first

    rows = union(t.select(F.lit(r).alias("reference"), "id", F.col(target).cast("long").alias("target")) for r, (t, target) in zip(REFERENCES, named))
    targets = union(t.select(F.lit(r).alias("reference"), F.col("id").cast("long").alias("target")) for r, t in zip(REFERENCES, known))
    rows = rows.where("target IS NOT NULL")
    counted = rows.groupBy("reference", "target").agg(F.count("*").alias("n"))
    looked_up = counted.join(targets.distinct().withColumn("found", F.lit(True)), ["reference", "target"], "left")
    looked_up = stage_table(looked_up.select("reference", "target", "n", F.isnull("found").alias("missing")), "looked-up-references")
    broken = rows.join(looked_up.where("missing"), ["reference", "target"], "left_semi")
    write_tsv(broken.select("reference", "id", F.col("target").alias("missing_id")), out_dir or work_dir(spark, "broken-references"))
    sums = looked_up.groupBy("reference").agg(
        F.sum("n").alias("checked"), F.sum(F.when(F.col("missing"), F.col("n"))).alias("broken"), F.count_if("missing").alias("missing_ids")
    )
    every = spark.createDataFrame([(r,) for r in REFERENCES], "reference string")
    return every.join(sums, "reference", "left").na.fill(0)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw forum tables.

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH w AS (
  SELECT owner_user_id AS user_id, post_type_id AS kind, id, creation_date AS moment FROM ({PARSE_POST_DUMP_SQL}) WHERE post_type_id IN (1, 2)
  UNION ALL SELECT user_id, 0, id, {_iso('creation_date')} FROM forum_comments)
SELECT u.id, any_value(u.reputation) AS reputation, count(DISTINCT w.id) FILTER (WHERE kind = 1) AS questions,
  count(DISTINCT w.id) FILTER (WHERE kind = 2) AS answers, count(DISTINCT w.id) FILTER (WHERE kind = 0) AS comments,
  min(moment) AS first_active, max(moment) AS last_active
FROM ({CURRENT_USERS_SQL}) AS u LEFT JOIN w ON w.user_id = u.id AND w.id IS NOT NULL GROUP BY u.id
"""

CONTRIBUTOR_RETENTION_SQL = f"""
WITH w AS (
  SELECT user_id, date_trunc('month', creation_date) AS month FROM ({VALIDATE_COMMENTS_SQL})
  UNION SELECT owner_user_id, date_trunc('month', creation_date) FROM ({PARSE_POST_DUMP_SQL})
  WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL),
f AS (SELECT user_id, min(month) AS cohort FROM w GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_users FROM f GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
  count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM w JOIN f USING (user_id) JOIN s USING (cohort) GROUP BY cohort, month
"""


def _reference_sql(name: str, rows: str, target: str, known: str) -> str:
    missing = f"{target} NOT IN (SELECT id FROM {known} WHERE id IS NOT NULL)"
    return (
        f"SELECT '{name}' AS reference, count({target}) AS checked, count({target}) FILTER (WHERE {missing}) AS broken, "
        f"count(DISTINCT {target}) FILTER (WHERE {missing}) AS missing_ids FROM {rows}"
    )


CHECK_FORUM_REFERENCES_SQL = f"""
WITH p AS ({PARSE_POST_DUMP_SQL}), a AS (SELECT * FROM p WHERE post_type_id = 2), q AS (SELECT * FROM p WHERE post_type_id = 1)
{_reference_sql('comment_user', 'forum_comments', 'user_id', 'forum_users')}
UNION ALL {_reference_sql('comment_post', 'forum_comments', 'post_id', 'p')}
UNION ALL {_reference_sql('post_user', 'p', 'owner_user_id', 'forum_users')}
UNION ALL {_reference_sql('answer_question', 'a', 'parent_id', 'q')}
"""
