"""Jobs over questions and their answers: nested threads, answer times per tag and expert ranking.

All of them read the posts dump from the ``post_dump`` table, or from raw dump files when given
their path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.dates import wall_clock_millis
from keelson.operators.link_rank import link_authority
from keelson.operators.summarize import median_stddev_from_counts
from keelson.plans.posts import PARSE_POST_DUMP_SQL, posts
from keelson.session import work_dir
from keelson.sinks import write_documents
from keelson.tables import read_table

QUESTION, ANSWER = 1, 2


def _thread_posts(spark: SparkSession, data_dir: str, dump_files: str | None) -> DataFrame:
    """Questions and answers with the id of their question as ``question_id``."""
    p = posts(spark, data_dir, dump_files=dump_files)
    question_id = F.when(F.col("post_type_id") == QUESTION, F.col("id")).when(F.col("post_type_id") == ANSWER, F.col("parent_id"))
    return p.where("id IS NOT NULL").withColumn("question_id", question_id).where("question_id IS NOT NULL")


def nest_threads(thread_posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per different question, with comments, answers and the answers' comments inside.

    Comments are gathered per post once, for questions and answers alike; then each post joins
    its own comments, and the posts of a question meet in one aggregation. Sets drop repeated
    entries, and sorting them makes the result independent of the input's order.
    """
    entry = F.struct("id", "user_id", "creation_date", "score", "text")
    by_post = comments.groupBy(F.col("post_id").alias("id")).agg(F.sort_array(F.collect_set(entry)).alias("comments"))
    none = F.array().cast(by_post.schema["comments"].dataType)
    full = thread_posts.join(by_post, "id", "left").withColumn("comments", F.coalesce("comments", none))
    question = F.when(F.col("post_type_id") == QUESTION, F.struct("title", "body", "comments"))
    answer = F.when(F.col("post_type_id") == ANSWER, F.struct("id", "owner_user_id", "creation_date", "score", "body", "comments"))
    threads = full.groupBy("question_id").agg(
        F.collect_set(question).alias("questions"), F.sort_array(F.collect_set(answer)).alias("answers")
    )
    return threads.select("question_id", F.explode("questions").alias("q"), "answers").select(
        "question_id", "q.title", "q.body", "q.comments", "answers"
    )


def export_question_threads(
    spark: SparkSession, data_dir: str, dump_files: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Every question with its comments, its answers and their comments as one JSON document.

    The documents are written under ``out_dir``, one to a line, and read back from there.
    """
    threads = nest_threads(_thread_posts(spark, data_dir, dump_files), read_table(spark, data_dir, "forum_comments"))
    out = out_dir or work_dir(spark, "question-threads")
    write_documents(threads, out)
    return spark.read.schema(threads.schema).json(out)


def answer_times_by_tag(spark: SparkSession, data_dir: str, dump_files: str | None = None) -> DataFrame:
    """Questions, answered questions and the median seconds to the first answer, for each tag.

    The first times are found in one aggregation over the posts of a question. Repeated rows of a
    question add their tags to it.
    """
    is_question, when = F.col("post_type_id") == QUESTION, wall_clock_millis("creation_date")
    names = F.regexp_extract_all(F.lower("tags"), F.lit("<([^>]*)>"), 1)
    questions = (
        _thread_posts(spark, data_dir, dump_files)
        .groupBy("question_id")
        .agg(
            F.min(F.when(is_question, when)).alias("asked"),
            F.min(F.when(~is_question, when)).alias("answered"),
            F.count_if(is_question).alias("n_questions"),
            F.count_if(~is_question).alias("n_answers"),
            F.flatten(F.collect_set(F.when(is_question, names))).alias("tags"),
        )
        .where("n_questions > 0")
    )
    tagged = questions.select(
        F.explode(F.array_remove(F.array_distinct("tags"), "")).alias("tag"),
        (F.col("n_answers") > 0).alias("has_answer"),
        (F.col("answered") - F.col("asked")).alias("millis"),
    )
    counts = tagged.groupBy("tag").agg(F.count("*").alias("questions"), F.count_if("has_answer").alias("answered"))
    medians = median_stddev_from_counts(tagged.where("millis IS NOT NULL"), "tag", "millis")
    return counts.join(medians, "tag", "left").select(
        "tag", "questions", "answered", (F.col("median") / 1000).alias("median_seconds")
    )


def answer_links(spark: SparkSession, data_dir: str, dump_files: str | None = None) -> DataFrame:
    """``source, target``: each different pair of a user who asked and another one who answered."""
    p = posts(spark, data_dir, dump_files=dump_files).where("owner_user_id IS NOT NULL")
    asked = p.where(F.col("post_type_id") == QUESTION).select(F.col("id").alias("question"), F.col("owner_user_id").alias("source"))
    answered = p.where(F.col("post_type_id") == ANSWER).select(F.col("parent_id").alias("question"), F.col("owner_user_id").alias("target"))
    links = answered.distinct().join(asked.distinct(), "question").where("source <> target")
    return links.select("source", "target").distinct()


def rank_answering_users(spark: SparkSession, data_dir: str, dump_files: str | None = None) -> DataFrame:
    """The authority of every user who answered somebody or was answered.

    Users gain authority by answering those who have it. All authority sums to 1.
    """
    ranked = link_authority(answer_links(spark, data_dir, dump_files), "source", "target")
    return ranked.select(F.col("node").alias("user_id"), "authority")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw ``post_dump`` and ``forum_comments`` tables.

_COMMENT_FIELDS = ["id", "user_id", "creation_date", "score", "text"]
_ANSWER_FIELDS = ["id", "owner_user_id", "creation_date", "score", "body"]


def _entries_sql(fields: list[str], more: str = "") -> str:
    packed = ", ".join(f"{f} := {f}" for f in fields)
    return f"list(struct_pack({packed}{more}) ORDER BY {', '.join(f'{f} NULLS FIRST' for f in fields)})"


EXPORT_QUESTION_THREADS_SQL = f"""
WITH p AS ({PARSE_POST_DUMP_SQL} ),
c AS (SELECT post_id, {_entries_sql(_COMMENT_FIELDS)} AS comments
      FROM (SELECT DISTINCT post_id, {', '.join(_COMMENT_FIELDS)} FROM forum_comments) GROUP BY post_id),
a AS (SELECT parent_id, {_entries_sql(_ANSWER_FIELDS, ', comments := coalesce(comments, [])')} AS answers
      FROM (SELECT DISTINCT parent_id, {', '.join(_ANSWER_FIELDS)} FROM p WHERE post_type_id = 2 AND id IS NOT NULL) AS d
      LEFT JOIN c ON c.post_id = d.id GROUP BY parent_id)
SELECT q.id AS question_id, title, body, coalesce(comments, []) AS comments, coalesce(answers, []) AS answers
FROM (SELECT DISTINCT id, title, body FROM p WHERE post_type_id = 1 AND id IS NOT NULL) AS q
LEFT JOIN c ON c.post_id = q.id LEFT JOIN a ON a.parent_id = q.id
"""

ANSWER_TIMES_BY_TAG_SQL = f"""
WITH p AS (SELECT * FROM ({PARSE_POST_DUMP_SQL}) WHERE id IS NOT NULL),
q AS (SELECT id, min(creation_date) AS asked FROM p WHERE post_type_id = 1 GROUP BY id),
a AS (SELECT parent_id AS id, count(*) AS n, min(creation_date) AS answered FROM p WHERE post_type_id = 2 GROUP BY parent_id),
t AS (SELECT DISTINCT id, unnest(regexp_extract_all(lower(tags), '<([^>]*)>', 1)) AS tag FROM p WHERE post_type_id = 1)
SELECT tag, count(*) AS questions, count(n) AS answered,
  median(epoch_ms(answered) - epoch_ms(asked)) / 1000 AS median_seconds
FROM t JOIN q USING (id) LEFT JOIN a USING (id) WHERE tag <> '' GROUP BY tag
"""
