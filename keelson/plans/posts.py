"""Jobs over the XML posts dump: typed posts, Wikipedia link index and tag bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelson.functions import char_length
from keelson.operators.organize import BIN_TAGS, BODY_KEYWORDS, bin_rows
from keelson.operators.ranking import top_k
from keelson.operators.sketches import heavy_hitters
from keelson.operators.summarize import collect_by_key
from keelson.session import work_dir
from keelson.sinks import read_tsv, write_tsv
from keelson.sources.forum import parse_post_dump as parse_dump
from keelson.sources.text import read_text_lines
from keelson.tables import read_table

# Links of interest start with this text (matched on the lower-cased body, inside quotes).
WIKIPEDIA_PREFIX = "http://en.wikipedia.org"


def posts(spark: SparkSession, data_dir: str, keep_line: bool = False, dump_files: str | None = None) -> DataFrame:
    """The posts of the ``post_dump`` table or, if given, of the raw XML text files at ``dump_files``
    (a file, folder or pattern)."""
    if dump_files:
        return parse_dump(read_text_lines(spark, dump_files), keep_line=keep_line)
    # Parsing a dump line is costly, so a dump stored in few splits is spread over all slots.
    return parse_dump(read_table(spark, data_dir, "post_dump", spread=True), keep_line=keep_line)


def parse_post_dump(spark: SparkSession, data_dir: str, dump_files: str | None = None) -> DataFrame:
    """The posts dump as a typed table: one row per ``<row/>`` line, values unescaped."""
    return posts(spark, data_dir, dump_files=dump_files)


def first_link(body_col: str = "body", prefix: str = WIKIPEDIA_PREFIX):
    """The first double-quoted link starting with ``prefix`` in the lower-cased body, cut before
    its first ``#``; null when there is none."""
    pattern = '"(' + prefix.replace(".", "\\.") + '[^"]*)"'
    link = F.regexp_extract(F.lower(F.col(body_col)), pattern, 1)
    return F.when(link != "", F.substring_index(link, "#", 1))


def with_first_link(df: DataFrame) -> DataFrame:
    return df.withColumn("link", first_link()).filter(F.col("link").isNotNull())


def first_wikipedia_link(spark: SparkSession, data_dir: str, dump_files: str | None = None) -> DataFrame:
    """For every post with one, its first quoted Wikipedia link without fragment."""
    return with_first_link(posts(spark, data_dir, dump_files=dump_files)).select("id", "link")


def _index_postings(spark: SparkSession, data_dir: str, dump_files: str | None = None) -> DataFrame:
    """``(link, id)`` of each non-question post with an id and a first Wikipedia link."""
    p = posts(spark, data_dir, dump_files=dump_files)
    p = p.filter(F.col("id").isNotNull() & ~F.coalesce(F.col("post_type_id") == 1, F.lit(False)))
    return with_first_link(p).select("link", "id")


def wikipedia_link_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, dump_files: str | None = None
) -> DataFrame:
    """Inverted index: each Wikipedia link and the ascending ids of the answer posts citing it.

    The index is also written as tab-separated text, ``link<TAB>id id id``.
    """
    index = collect_by_key(_index_postings(spark, data_dir, dump_files), "link", "id", "post_ids")
    out = out_dir or work_dir(spark, "wikipedia-link-index")
    write_tsv(index.select("link", F.array_join(F.col("post_ids").cast("array<string>"), " ").alias("ids")), out)
    # The result is read back from the written text, so the index is computed once.
    text = read_tsv(spark, out, "link string, ids string")
    return text.select("link", F.split("ids", " ").cast("array<bigint>").alias("post_ids"))


def top_wikipedia_links(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` links cited by most answer posts (ties by link)."""
    counts = _index_postings(spark, data_dir).groupBy("link").agg(F.count(F.lit(1)).alias("posts"))
    return top_k(counts, [F.col("posts").desc(), F.col("link").asc()], k).select("rank", "link", "posts")


def approx_wikipedia_link_counts(
    spark: SparkSession, data_dir: str, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Links cited by at least ``share`` of all linking posts, with estimated citing-post counts
    from one pass with a fixed number of counters per task (mergeable Misra-Gries summaries)."""
    hitters = heavy_hitters(_index_postings(spark, data_dir), "link", share, error)
    return hitters.select("link", F.col("estimate").alias("approx_posts"))


def binned_posts(spark: SparkSession, data_dir: str, dump_files: str | None = None) -> DataFrame:
    """``(bin, id, line)`` for each post line and each of its bins."""
    return bin_rows(posts(spark, data_dir, keep_line=True, dump_files=dump_files), "tags", "body", ["id", "line"]).select("bin", "id", "line")


def bin_posts_job(binned: DataFrame, out_dir: str, bins=None) -> dict[str, int]:
    """Write each bin as its own folder (``bin=<name>``) and return the rows written per bin.

    The counts are gathered during the single write with ``observe``, so the input is read
    once.
    """
    names = bins or [f"{t}-tag" for t in BIN_TAGS] + [f"{k}-post" for k in BODY_KEYWORDS]
    obs = Observation("bin_counts")
    observed = binned.observe(obs, *[F.count_if(F.col("bin") == n).alias(n) for n in names])
    observed.write.partitionBy("bin").parquet(out_dir)
    return {k: int(v) for k, v in obs.get.items()}


def read_bins(spark: SparkSession, out_dir: str) -> DataFrame:
    """The routed posts; none if no post fell into a bin, which leaves a folder without files."""
    return spark.read.schema("id long, line string, bin string").parquet(out_dir).select("bin", "id", "line")


def bin_posts_by_tag(spark: SparkSession, data_dir: str, dump_files: str | None = None) -> DataFrame:
    """Post lines copied into one folder per matching tag bin and the hadoop-post bin."""
    out = work_dir(spark, "post-bins")
    bin_posts_job(binned_posts(spark, data_dir, dump_files), out)
    return read_bins(spark, out)


def post_bin_counts(spark: SparkSession, data_dir: str, dump_files: str | None = None) -> DataFrame:
    """Rows written to each bin folder by the binning job."""
    out = work_dir(spark, "post-bins")
    bin_posts_job(binned_posts(spark, data_dir, dump_files), out)
    return read_bins(spark, out).groupBy("bin").agg(F.count(F.lit(1)).alias("row_count"))


def comment_stats_by_post_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment count and mean comment length for the posts of each bin.

    Comments are summed per post first (one row per post), then joined with the distinct
    (bin, post) pairs; a post in two bins counts in both.
    """
    bins = binned_posts(spark, data_dir).select("bin", F.col("id").alias("post_id")).distinct()
    per_post = (
        read_table(spark, data_dir, "forum_comments")
        .filter(F.col("text").isNotNull())
        .groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(char_length("text")).alias("chars"))
    )
    joined = bins.join(per_post, "post_id", "left")
    return joined.groupBy("bin").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("comment_count"),
        (F.sum("chars") / F.sum("n")).cast("double").alias("avg_length"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw ``post_dump`` table. The SQL decodes the named entities
# and the line-break references, which are the ones the dumps use.


def _attr_sql(name: str) -> str:
    return f"regexp_extract_all(line, '[ \\t\\n\\x0B\\f\\r]{name}=\"([^\"]*)\"', 1)[-1]"


# Entities and their SQL replacement text; &amp; comes last so text is decoded only once.
_ENTITIES_SQL = [
    ("&lt;", "'<'"),
    ("&gt;", "'>'"),
    ("&quot;", "chr(34)"),
    ("&apos;", "chr(39)"),
    ("&#xA;", "chr(10)"),
    ("&#xD;", "chr(13)"),
    ("&#x9;", "chr(9)"),
    ("&amp;", "'&'"),
]


def unescape_sql(expr: str) -> str:
    out = expr
    for entity, replacement in _ENTITIES_SQL:
        out = f"replace({out}, '{entity}', {replacement})"
    return out


def _int_sql(name: str, typ: str) -> str:
    a = _attr_sql(name)
    return f"CASE WHEN regexp_full_match({a}, '[+-]?[0-9]+') THEN TRY_CAST({a} AS {typ}) END"


PARSE_POST_DUMP_SQL = f"""
SELECT {_int_sql('Id', 'BIGINT')} AS id, {_int_sql('PostTypeId', 'INTEGER')} AS post_type_id,
  {_int_sql('ParentId', 'BIGINT')} AS parent_id,
  CASE WHEN regexp_full_match({_attr_sql('CreationDate')}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:[0-5]\\d\\.\\d{{3}}')
       AND NOT starts_with({_attr_sql('CreationDate')}, '0000')
       THEN try_strptime({_attr_sql('CreationDate')}, '%Y-%m-%dT%H:%M:%S.%g') END AS creation_date,
  {_int_sql('Score', 'INTEGER')} AS score, {unescape_sql(_attr_sql('Body'))} AS body,
  {_int_sql('OwnerUserId', 'BIGINT')} AS owner_user_id, {unescape_sql(_attr_sql('Title'))} AS title,
  {unescape_sql(_attr_sql('Tags'))} AS tags
FROM post_dump WHERE starts_with(trim(line), '<row') AND ends_with(trim(line), '/>')
"""
_POSTS_WITH_LINE_SQL = PARSE_POST_DUMP_SQL.replace(" AS tags\n", " AS tags, line\n")

_LINKED_SQL = f"""
SELECT *, split_part(NULLIF(regexp_extract(lower(body), '"(http://en\\.wikipedia\\.org[^"]*)"', 1), ''), '#', 1) AS link
FROM ({_POSTS_WITH_LINE_SQL})
"""

FIRST_WIKIPEDIA_LINK_SQL = f"SELECT id, link FROM ({_LINKED_SQL}) WHERE link IS NOT NULL"

_POSTINGS_SQL = f"""
SELECT link, id FROM ({_LINKED_SQL})
WHERE link IS NOT NULL AND id IS NOT NULL AND post_type_id IS DISTINCT FROM 1
"""

WIKIPEDIA_LINK_INDEX_SQL = f"SELECT link, list(id ORDER BY id) AS post_ids FROM ({_POSTINGS_SQL}) GROUP BY link"

TOP_WIKIPEDIA_LINKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY posts DESC, link) AS INTEGER) AS rank, link, posts
FROM (SELECT link, count(*) AS posts FROM ({_POSTINGS_SQL}) GROUP BY link)
ORDER BY posts DESC, link LIMIT 20
"""

BIN_POSTS_BY_TAG_SQL = f"""
WITH p AS ({_POSTS_WITH_LINE_SQL} AND {_attr_sql('Tags')} IS NOT NULL)
SELECT lower(t) || '-tag' AS bin, id, line
FROM (SELECT id, line, unnest(regexp_extract_all(tags, '<([^>]*)>', 1)) AS t FROM p)
WHERE lower(t) IN ({", ".join(f"'{t}'" for t in BIN_TAGS)})
UNION ALL
SELECT 'hadoop-post' AS bin, id, line FROM p WHERE coalesce(contains(lower(body), 'hadoop'), false)
"""

POST_BIN_COUNTS_SQL = f"SELECT bin, count(*) AS row_count FROM ({BIN_POSTS_BY_TAG_SQL}) GROUP BY bin"

COMMENT_STATS_BY_POST_BIN_SQL = f"""
WITH b AS (SELECT DISTINCT bin, id AS post_id FROM ({BIN_POSTS_BY_TAG_SQL})),
c AS (SELECT post_id, count(*) AS n, sum(length(text)) AS chars FROM forum_comments WHERE text IS NOT NULL GROUP BY post_id)
SELECT bin, CAST(coalesce(sum(n), 0) AS BIGINT) AS comment_count, sum(chars) / sum(n) AS avg_length
FROM b LEFT JOIN c USING (post_id) GROUP BY bin
"""
