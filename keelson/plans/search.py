"""Full-text search over the forum's posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.ranking import top_k_per_group
from keelson.plans.posts import PARSE_POST_DUMP_SQL, posts
from keelson.session import stage_table

PHRASES = ("hadoop error", "why query table", "café")
#: Weights of the BM25 formula: how soon further occurrences stop to count, and how much a text's length does.
K1, B = 1.2, 0.75


def _words(text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(found, lambda w: F.lower(w))


def search_posts(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = PHRASES, k: int = 10, dump_files: str | None = None
) -> DataFrame:
    """The ``k`` posts that match each phrase best, by BM25 over title and body without markup.

    Each text is read once and keeps only its length and how often it has the words asked for.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.explode(F.array_distinct(_words(F.col("phrase")))).alias("word"))
    terms = F.array(*(F.lit(r["word"]) for r in asked.select("word").distinct().collect())).cast("array<string>")

    texts = posts(spark, data_dir, dump_files=dump_files).where("id IS NOT NULL").select("id", "title", "body").distinct()
    plain = [F.regexp_replace(F.coalesce(c, F.lit("")), "<[^>]*>", " ") for c in ("title", "body")]
    worded = texts.select("id", F.xxhash64("title", "body").alias("text"), _words(F.concat_ws(" ", *plain)).alias("words"))
    times = lambda t: F.struct(t.alias("word"), F.size(F.filter("words", lambda w: w == t)).alias("f"))
    counts = F.filter(F.transform(terms, times), lambda c: c["f"] > 0)
    index = stage_table(worded.select("id", "text", F.size("words").alias("length"), counts.alias("counts")), "searched-posts")

    documents, mean = index.agg(F.count("*"), F.avg("length")).first()
    hits = index.select("id", "text", "length", F.inline("counts"))
    holders = hits.groupBy("word").agg(F.count("*").alias("n"))
    weighed = hits.join(F.broadcast(asked.join(holders, "word")), "word")  # one row per phrase and word of it
    rarity = F.log(1 + (documents - F.col("n") + 0.5) / (F.col("n") + 0.5))
    score = rarity * (K1 + 1) * F.col("f") / (F.col("f") + K1 * (1 - B) + K1 * B * F.col("length") / F.lit(mean))
    scored = weighed.groupBy("phrase", "id", "text").agg(F.round(F.sum(score), 6).alias("score"))
    best = top_k_per_group(scored, ["phrase"], [F.col("score").desc(), F.col("id"), F.col("text")], k)
    return best.select("phrase", "rank", F.col("id").alias("post_id"), "score")


SEARCH_POSTS_SQL = f"""
WITH d AS (
  SELECT id, row_number() OVER () AS doc, list_transform(regexp_extract_all(
    regexp_replace(coalesce(title, ''), '<[^>]*>', ' ', 'g') || ' ' || regexp_replace(coalesce(body, ''), '<[^>]*>', ' ', 'g'),
    '[\\p{{L}}\\p{{Nd}}]+'), lambda x: lower(x)) AS words
  FROM (SELECT DISTINCT id, title, body FROM ({PARSE_POST_DUMP_SQL}) WHERE id IS NOT NULL)),
t AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean FROM d),
q AS (SELECT DISTINCT phrase, unnest(string_split(phrase, ' ')) AS word FROM (SELECT unnest({list(PHRASES)}) AS phrase)),
h AS (SELECT id, doc, len(words) AS length, word, len(list_filter(words, lambda x: x = word)) AS f
      FROM d, (SELECT DISTINCT word FROM q) WHERE list_contains(words, word)),
n AS (SELECT word, count(*) AS n FROM h GROUP BY word),
s AS (SELECT phrase, id, doc, round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
      FROM h JOIN n USING (word) JOIN q USING (word), t GROUP BY phrase, id, doc)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, id) AS INTEGER) AS rank, id AS post_id, score
FROM s QUALIFY rank <= 10
"""
