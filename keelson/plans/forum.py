"""Jobs over the forum export: comment summaries, user reductions, rankings and samples.

Every job takes ``(spark, data_dir)`` and reads the raw tables ``forum_comments`` and
``forum_users`` from ``data_dir``. Jobs that write files put them in a fresh folder under the
shared checkpoint folder (see :mod:`keelson.session`) and return the written result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import char_length, format_iso_millis, parse_iso_millis
from keelson.operators import bloom
from keelson.operators.dedupe import latest_per_key
from keelson.operators.joins import DEFAULT_BROADCAST_LIMIT_BYTES, table_size
from keelson.operators.filters import grep_full_match, sample_bernoulli, validate_regex
from keelson.operators.ranking import dense_index, top_k, top_k_distinct_scores
from keelson.operators.sketches import heavy_hitters
from keelson.operators.summarize import (
    count_and_average,
    count_by_label,
    count_distinct,
    distinct_keys,
    median_stddev,
    median_stddev_from_counts,
    min_max_count,
    state_label,
)
from keelson.session import work_dir
from keelson.sinks import read_sequence_file, read_tsv, write_sequence_file, write_tsv
from keelson.sources.forum import (
    USER_COLUMNS,
    USER_SCHEMA,
    classify_comments,
    dated_comments,
    rejected_comments,
    typed_comments,
)
from keelson.streaming.store import read_log
from keelson.tables import read_table

# Reputation at or above which an author counts as reputable.
REPUTABLE_MIN = 1500
# Parts that the stored user table is kept in.
USER_BUCKETS = 32
# Pattern of the comment grep job (Java regex, matched against the whole text).
GREP_PATTERN = r".*\berror\b.*"

# A timestamp is valid when its text has exactly this shape and names a real date-time.
SQL_ISO_MILLIS = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:[0-5]\\d\\.\\d{{3}}') "
    "AND NOT starts_with({c}, '0000') "
    "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g') END"
)


def _iso(col: str) -> str:
    return SQL_ISO_MILLIS.format(c=col)


# ---------------------------------------------------------------------------------------------
# Shared reductions


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_users")


def reduce_current_users(users_df: DataFrame) -> DataFrame:
    """One current row per account id: latest parseable last access, then highest reputation."""
    return latest_per_key(users_df, "id", [parse_iso_millis("last_access_date"), F.col("reputation")])


def reputable_ids(users_df: DataFrame, min_reputation: int = REPUTABLE_MIN) -> DataFrame:
    """Ids whose current row has a reputation of at least ``min_reputation``."""
    return reduce_current_users(users_df).filter(F.col("reputation") >= min_reputation).select("id")


# ---------------------------------------------------------------------------------------------
# Validation and time ranges


def validate_comments_job(comments_df: DataFrame, out_dir: str) -> None:
    """Write valid comments as a typed table and rejected ones, with a reason, to quarantine.

    One pass: every row is classified once and written to ``outcome=valid`` or
    ``outcome=quarantine`` under ``out_dir``; in both, ``creation_date`` holds the parsed time
    (null when invalid) and ``raw_creation_date`` the original text.
    """
    classified = classify_comments(comments_df).withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    classified.write.partitionBy("outcome").parquet(out_dir)


def read_validated(spark: SparkSession, out_dir: str, outcome: str = "valid") -> DataFrame:
    """The typed valid comments (``outcome="valid"``) or the quarantined rows with their reason."""
    stored = spark.read.parquet(out_dir).filter(F.col("outcome") == outcome)
    return typed_comments(stored) if outcome == "valid" else rejected_comments(stored)


def validate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed comment table of rows with an author and a strictly valid creation date."""
    out = work_dir(spark, "validated-comments")
    validate_comments_job(comments(spark, data_dir), out)
    return read_validated(spark, out)


VALIDATE_COMMENTS_SQL = f"""
SELECT id, post_id, score, text, {_iso('creation_date')} AS creation_date, user_id
FROM forum_comments
WHERE user_id IS NOT NULL AND {_iso('creation_date')} IS NOT NULL
"""


def comment_time_range(comments_df: DataFrame) -> DataFrame:
    """First and last comment time and comment count per author (valid rows only)."""
    valid = dated_comments(comments_df, require_author=True)
    return min_max_count(valid, "user_id", "creation_date", ("first_comment", "last_comment", "comment_count"))


TIME_RANGE_SCHEMA = "user_id long, first_comment string, last_comment string, comment_count long"


def comment_time_range_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: first and last comment time and comment count, written as tab-separated text
    with dates in the export format, and read back typed."""
    out = work_dir(spark, "comment-time-range")
    ranges = comment_time_range(comments(spark, data_dir))
    write_tsv(
        ranges.select(
            "user_id", format_iso_millis("first_comment").alias("first_comment"),
            format_iso_millis("last_comment").alias("last_comment"), "comment_count",
        ),
        out,
    )
    text = read_tsv(spark, out, TIME_RANGE_SCHEMA)
    return text.select(
        "user_id",
        parse_iso_millis("first_comment").alias("first_comment"),
        parse_iso_millis("last_comment").alias("last_comment"),
        "comment_count",
    )


COMMENT_TIME_RANGE_BY_USER_SQL = f"""
SELECT user_id, min(ts) AS first_comment, max(ts) AS last_comment, count(*) AS comment_count
FROM (SELECT user_id, {_iso('creation_date')} AS ts FROM forum_comments)
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
"""


def reputable_commenter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time range rows of authors whose current reputation is at least 1500.

    Comments are aggregated per author first, so the semi join only sees one row per author.
    """
    ranges = comment_time_range(comments(spark, data_dir))
    ids = reputable_ids(users(spark, data_dir))
    return ranges.join(ids, ranges["user_id"] == ids["id"], "left_semi")


CURRENT_USERS_SQL = f"""
SELECT id, reputation, display_name, location, creation_date, last_access_date, about_me
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY {_iso('last_access_date')} DESC NULLS LAST, reputation DESC NULLS LAST
  ) AS rn
  FROM forum_users
) WHERE rn = 1
"""

REPUTABLE_COMMENTER_TIME_RANGE_SQL = f"""
SELECT r.* FROM ({COMMENT_TIME_RANGE_BY_USER_SQL}) r
WHERE r.user_id IN (SELECT id FROM ({CURRENT_USERS_SQL}) WHERE reputation >= {REPUTABLE_MIN})
"""


def comment_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and distinct authors per calendar month of the (strictly valid) creation date;
    comments without an author count as comments but not as authors."""
    valid = dated_comments(comments(spark, data_dir), require_author=False)
    return valid.groupBy(F.date_format("creation_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("user_id").alias("authors")
    )


COMMENT_ACTIVITY_BY_MONTH_SQL = f"""
SELECT strftime(ts, '%Y-%m') AS month, count(*) AS comments, count(DISTINCT user_id) AS authors
FROM (SELECT user_id, {_iso('creation_date')} AS ts FROM forum_comments) WHERE ts IS NOT NULL
GROUP BY 1
"""


# ---------------------------------------------------------------------------------------------
# Comment length statistics per hour


def _hourly_lengths(comments_df: DataFrame) -> DataFrame:
    valid = dated_comments(comments_df, require_author=False, require_text=True)
    return valid.select(F.hour("creation_date").alias("hour"), char_length("text").alias("length"))


def comment_length_avg_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment count and mean text length (code points) per hour of day."""
    return count_and_average(_hourly_lengths(comments(spark, data_dir)), "hour", "length", ("comment_count", "avg_length"))


def comment_length_median_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and sample standard deviation of comment length per hour of day."""
    return median_stddev(_hourly_lengths(comments(spark, data_dir)), "hour", "length", ("median_length", "stddev_length"))


def comment_length_median_by_hour_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per-hour median and deviation computed from (hour, length) counts."""
    return median_stddev_from_counts(
        _hourly_lengths(comments(spark, data_dir)), "hour", "length", ("median_length", "stddev_length")
    )


_HOURLY_LENGTHS_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, length(text) AS len
FROM (SELECT text, {_iso('creation_date')} AS ts FROM forum_comments)
WHERE text IS NOT NULL AND ts IS NOT NULL
"""

COMMENT_LENGTH_AVG_BY_HOUR_SQL = f"""
SELECT hour, count(*) AS comment_count, avg(len) AS avg_length FROM ({_HOURLY_LENGTHS_SQL}) GROUP BY hour
"""

COMMENT_LENGTH_MEDIAN_BY_HOUR_SQL = f"""
SELECT hour, CAST(median(len) AS DOUBLE) AS median_length, stddev_samp(len) AS stddev_length
FROM ({_HOURLY_LENGTHS_SQL}) GROUP BY hour
"""


def approx_comment_length_quantiles_by_hour(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of comment length per hour of day.

    ``percentile_approx`` keeps a bounded quantile summary per hour (rank error about
    ``1 / accuracy``) and merges partial summaries, and always returns observed lengths.
    """
    lengths = _hourly_lengths(comments(spark, data_dir))
    q = F.percentile_approx("length", [0.5, 0.9], accuracy)
    return lengths.groupBy("hour").agg(q.alias("_q")).select(
        "hour", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


# ---------------------------------------------------------------------------------------------
# Users by state


def users_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rows per US state code found in the free-text location."""
    return count_by_label(users(spark, data_dir), state_label("location"), "state", "user_count")


def comments_by_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per state of their author's current row.

    Comments are counted per author before the join, so a prolific author is one row.
    """
    per_author = (
        comments(spark, data_dir).filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    )
    labels = reduce_current_users(users(spark, data_dir)).select("id", state_label("location").alias("state"))
    joined = per_author.join(labels, per_author["user_id"] == labels["id"], "inner")
    return joined.groupBy("state").agg(F.sum("n").cast("long").alias("comment_count"))


_STATE_CODES_SQL = (
    "['AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD',"
    "'MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC',"
    "'SD','TN','TX','UT','VT','VA','WA','WV','WI','WY']"
)
_STATE_LABEL_SQL = (
    "CASE WHEN location IS NULL OR location = '' THEN 'NullOrEmpty' ELSE coalesce("
    "list_filter(string_split_regex(upper(location), '[ \\t\\n\\x0B\\f\\r]'), "
    f"lambda x: list_contains({_STATE_CODES_SQL}, x))[1], 'Unknown') END"
)

USERS_BY_STATE_SQL = f"""
SELECT {_STATE_LABEL_SQL} AS state, count(*) AS user_count FROM forum_users GROUP BY 1
"""

COMMENTS_BY_USER_STATE_SQL = f"""
SELECT u.state, count(*) AS comment_count
FROM forum_comments c
JOIN (SELECT id, {_STATE_LABEL_SQL} AS state FROM ({CURRENT_USERS_SQL})) u ON c.user_id = u.id
GROUP BY u.state
"""


# ---------------------------------------------------------------------------------------------
# Rankings


def top_commenters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most comments (ties by smaller id)."""
    counts = comments(spark, data_dir).filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("comments")
    )
    ranked = top_k(counts, [F.col("comments").desc(), F.col("user_id").asc()], k)
    return ranked.select("rank", "user_id", "comments")


TOP_COMMENTERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY comments DESC, user_id) AS INTEGER) AS rank, user_id, comments
FROM (SELECT user_id, count(*) AS comments FROM forum_comments WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY comments DESC, user_id LIMIT 10
"""


def top_ten_reputation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The user rows with the ``k`` highest reputations, one per reputation (greatest id)."""
    ranked = top_k_distinct_scores(users(spark, data_dir), "reputation", "id", k)
    return ranked.select("rank", "id", "reputation", "display_name", "location")


TOP_TEN_REPUTATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reputation DESC) AS INTEGER) AS rank, id, reputation, display_name, location
FROM (
  SELECT *, row_number() OVER (PARTITION BY reputation ORDER BY id DESC) AS rn
  FROM forum_users WHERE reputation IS NOT NULL AND id IS NOT NULL
) WHERE rn = 1
ORDER BY reputation DESC LIMIT 10
"""


# ---------------------------------------------------------------------------------------------
# Distinct authors


def distinct_commenter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-null author ids of all comments."""
    return distinct_keys(comments(spark, data_dir), "user_id")


DISTINCT_COMMENTER_IDS_SQL = "SELECT DISTINCT user_id FROM forum_comments WHERE user_id IS NOT NULL"


def unique_commenter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct authors, via a key/value SequenceFile of the distinct ids.

    The first stage writes the distinct ids as ``(id, 1)`` pairs; the second reads them back
    and counts them.
    """
    out = work_dir(spark, "distinct-commenters")
    write_sequence_file(distinct_commenter_ids(spark, data_dir), "user_id", None, out)
    ids = read_sequence_file(spark, out, "user_id", "one").select(F.col("user_id").cast("long").alias("user_id"))
    return count_distinct(ids, "user_id", "total")


UNIQUE_COMMENTER_COUNT_SQL = "SELECT count(DISTINCT user_id) AS total FROM forum_comments"


def approx_unique_commenters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct authors (HyperLogLog++, fixed memory per task)."""
    return comments(spark, data_dir).agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_total"))


def approx_top_commenters(spark: SparkSession, data_dir: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Authors holding at least ``share`` of all authored comments, with estimated counts.

    One pass with a fixed number of counters per task (mergeable Misra-Gries summaries);
    estimates undercount by at most ``error`` of the authored rows.
    """
    hitters = heavy_hitters(comments(spark, data_dir), "user_id", share, error)
    return hitters.select("user_id", F.col("estimate").alias("approx_comments"))


# ---------------------------------------------------------------------------------------------
# Grep and sampling


def distributed_grep_comments(spark: SparkSession, data_dir: str, pattern: str = GREP_PATTERN) -> DataFrame:
    """Comments whose whole text matches ``pattern``: a map-only filter."""
    validate_regex(spark, pattern)
    return grep_full_match(comments(spark, data_dir), "text", pattern).select("id", "text")


DISTRIBUTED_GREP_COMMENTS_SQL = """
SELECT id, text FROM forum_comments
WHERE text IS NOT NULL AND regexp_full_match(text, '[^\\n\\r\\x{85}\\x{2028}\\x{2029}]*\\berror\\b[^\\n\\r\\x{85}\\x{2028}\\x{2029}]*')
"""


def sample_comments(spark: SparkSession, data_dir: str, percent: float = 10.0, seed: int = 7) -> DataFrame:
    """A seeded Bernoulli sample of comment rows, each kept with probability ``percent / 100``."""
    return sample_bernoulli(comments(spark, data_dir), percent, seed)


# ---------------------------------------------------------------------------------------------
# Users partitioned by year


def users_with_year(users_df: DataFrame) -> DataFrame:
    """User rows with a valid last access date, plus that date's year."""
    return users_df.withColumn("year", F.year(parse_iso_millis("last_access_date"))).filter(F.col("year").isNotNull())


def partition_users_by_year_job(users_df: DataFrame, out_dir: str) -> None:
    """Write every valid user row unchanged into the folder ``year=YYYY`` of its last access.

    ``rebalance`` on the year evens out file sizes without a global sort.
    """
    users_with_year(users_df).hint("rebalance", "year").write.partitionBy("year").parquet(out_dir)


def partition_users_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users routed to one output partition per last-access year, read back from the folders."""
    out = work_dir(spark, "users-by-year")
    table = users(spark, data_dir)
    partition_users_by_year_job(table, out)
    return spark.read.schema(users_with_year(table).schema).parquet(out).select(*USER_COLUMNS, F.col("year").cast("int").alias("year"))


def users_by_last_access_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year folder written by the year partitioning job."""
    return partition_users_by_year(spark, data_dir).groupBy("year").agg(F.count(F.lit(1)).alias("users"))


PARTITION_USERS_BY_YEAR_SQL = f"""
SELECT *, CAST(year({_iso('last_access_date')}) AS INTEGER) AS year
FROM forum_users WHERE {_iso('last_access_date')} IS NOT NULL
"""

USERS_BY_LAST_ACCESS_YEAR_SQL = f"""
SELECT year, count(*) AS users FROM ({PARTITION_USERS_BY_YEAR_SQL}) GROUP BY year
"""


# ---------------------------------------------------------------------------------------------
# Current users and merging exports


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per account out of repeated and re-exported rows."""
    return reduce_current_users(users(spark, data_dir))


def merge_user_batch(
    spark: SparkSession, store_dir: str, batch: DataFrame, batch_id: str, buckets: int = USER_BUCKETS
) -> list[int]:
    """Merge one export batch into the stored user table. Returns the buckets that it rewrote.

    The table is stored in buckets by id, and a batch rewrites only those that its accounts fall
    into; a small batch leaves most files as they are. The rewritten buckets go to a fresh folder,
    and once they are complete an entry in the ``_applied`` log makes them current. A stop before
    that leaves the previous ones current, and the batch is simply merged again. Merging keeps the
    latest row per id, so re-applying a batch changes nothing and any batch order gives the same
    table. ``buckets`` counts when the first batch is stored; about one per 500 MB of users is right.
    """
    log = _applied_log(spark, store_dir)
    applied = log.where(F.col("batch_id") == batch_id).first()
    if applied:
        return applied["touched"]
    last = log.orderBy(F.col("version").desc()).first()
    version, buckets = (last["version"] + 1, last["buckets"]) if last else (1, buckets)
    bucket = F.pmod(F.hash("id"), F.lit(buckets))
    batch = batch.select(*USER_COLUMNS)
    touched = sorted(r[0] for r in batch.select(bucket).distinct().collect())
    merged = reduce_current_users(_stored_users(spark, log, touched).unionByName(batch))
    target = f"{store_dir}/v={version:05d}-{uuid.uuid4().hex[:8]}"
    # Partitioned by id into as many parts as there are buckets, each bucket is one file.
    merged.repartition(buckets, "id").withColumn("bucket", bucket).write.partitionBy("bucket").parquet(target)
    entry = spark.createDataFrame([(batch_id, version, target, buckets, touched)], log.schema)
    entry.write.mode("append").json(f"{store_dir}/_applied")
    return touched


def _applied_log(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_log(spark, f"{store_dir}/_applied", "batch_id string, version int, path string, buckets int, touched array<int>")


def _stored_users(spark: SparkSession, log: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """The current rows of the ``wanted`` buckets (default: all) of a store with this log."""
    written = log.select("version", "path", F.explode("touched").alias("bucket"))
    if wanted is not None:
        written = written.where(F.col("bucket").isin(wanted))
    current = written.groupBy("bucket").agg(F.max_by("path", "version").alias("path")).collect()
    if not current:
        return spark.createDataFrame([], USER_SCHEMA)
    return spark.read.schema(USER_SCHEMA).parquet(*[f"{r['path']}/bucket={r['bucket']}" for r in current])


def read_user_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current rows of a stored user table; none before the first batch."""
    return _stored_users(spark, _applied_log(spark, store_dir))


# ---------------------------------------------------------------------------------------------
# Bloom filter and the reputable-author lookup


def build_reputation_bloom_filter(
    spark: SparkSession, data_dir: str, fpp: float = 0.01, expected_keys: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Build and store a Bloom filter of ids whose current reputation is at least 1500.

    The filter is a table of ``(word, bits)`` plus its parameters, written as Parquet so later
    jobs can reuse it. Its size follows ``expected_keys`` (by default the number of qualifying
    ids) and ``fpp``.
    """
    ids = reputable_ids(users(spark, data_dir))
    n = expected_keys if expected_keys is not None else ids.count()
    words, hashes = bloom.filter_size(n, fpp)
    table = bloom.build_filter(ids, "id", words, hashes).select(
        "word", "bits", F.lit(words).alias("words"), F.lit(hashes).alias("hashes")
    )
    out = out_dir or work_dir(spark, "reputation-bloom")
    table.write.parquet(out)
    return spark.read.parquet(out)


def reputable_user_comments(spark: SparkSession, data_dir: str, fpp: float = 0.01) -> DataFrame:
    """Comments whose author's current reputation is at least 1500.

    The qualifying ids are computed once and checkpointed to the shared folder. Comments first
    pass a Bloom filter of those ids, probed as a filter next to the scan (its size is fixed by
    the number of ids and the false-positive rate); survivors then meet the exact id set in a
    semi join, which removes the false positives.
    """
    ids = reputable_ids(users(spark, data_dir)).checkpoint()
    words, hashes = bloom.filter_size(ids.count(), fpp)
    table = bloom.build_filter(ids, "id", words, hashes)
    c = comments(spark, data_dir)
    maybe = bloom.might_contain(c, "user_id", table, words, hashes)
    return maybe.join(ids, maybe["user_id"] == ids["id"], "left_semi")


REPUTABLE_USER_COMMENTS_SQL = f"""
SELECT * FROM forum_comments
WHERE user_id IN (SELECT id FROM ({CURRENT_USERS_SQL}) WHERE reputation >= {REPUTABLE_MIN})
"""


# ---------------------------------------------------------------------------------------------
# Random comments


# Comments that one task generates.
ROWS_PER_TASK = 10_000


def generate_comments(words: DataFrame, tasks: int, rows_per_task: int, seed: int, word_col: str = "word") -> DataFrame:
    """Generate ``tasks * rows_per_task`` random comments from a word list.

    Every value is a hash of ``(seed, row number, field)``, so the rows depend only on the
    inputs and the seed, never on the cluster. Rows are spread over ``tasks`` partitions.
    Each comment has 1 to 30 words picked uniformly from the list's rows; the word list is
    numbered in sorted order and joined to the picks (broadcast when its measured size is
    small), then the words of each comment are put back in order. The numbering depends only
    on the sorted list, not on how it is partitioned.
    """
    indexed = words.select(F.col(word_col).alias("word")).filter(F.col("word").isNotNull())
    indexed = dense_index(indexed, "word", "widx")
    n_words, size = table_size(indexed)
    if n_words == 0:
        raise ValueError("the word list is empty")

    def h(field: str, *extra):
        return F.xxhash64(F.lit(seed).cast("long"), F.col("gid"), F.lit(field), *extra)

    total = tasks * rows_per_task
    base = spark_range(words, total, tasks)
    epoch_2008_ms = 1199145600000
    span_ms = 1388534400000 - epoch_2008_ms
    rows = base.select(
        "gid",
        F.pmod(h("id"), F.lit(10**9)).alias("id"),
        F.pmod(h("post"), F.lit(10**8)).alias("post_id"),
        F.pmod(h("score"), F.lit(15000)).cast("int").alias("score"),
        _wall_clock_from_millis(F.lit(epoch_2008_ms) + F.pmod(h("date"), F.lit(span_ms))).alias("creation_date"),
        F.pmod(h("user"), F.lit(10**6)).alias("user_id"),
        (F.pmod(h("len"), F.lit(30)) + 1).cast("int").alias("n_words"),
    )
    fields = ["gid", "id", "post_id", "score", "creation_date", "user_id"]
    slots = rows.select(*fields, F.explode(F.sequence(F.lit(0), F.col("n_words") - 1)).alias("pos")).withColumn(
        "widx", F.pmod(h("word", F.col("pos")), F.lit(n_words))
    )
    side = F.broadcast(indexed) if size <= DEFAULT_BROADCAST_LIMIT_BYTES else indexed
    # All fields are functions of gid, so grouping by them all is grouping by gid.
    picked = slots.join(side, "widx").groupBy(*fields).agg(
        F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("_w")
    )
    text = F.array_join(F.transform("_w", lambda s: s["word"]), " ").alias("text")
    return picked.select("id", "post_id", "score", text, "creation_date", "user_id")


def _wall_clock_from_millis(ms):
    """A ``timestamp_ntz`` from milliseconds since 1970-01-01 00:00, without any time zone."""
    day = F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int"))
    rest = F.pmod(ms, F.lit(86_400_000))
    secs = (F.pmod(rest, F.lit(60_000)) / 1000).cast("decimal(16,6)")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.floor(rest / 3_600_000).cast("int"),
        F.floor(F.pmod(rest, F.lit(3_600_000)) / 60_000).cast("int"), secs,
    )


def spark_range(like: DataFrame, total: int, partitions: int) -> DataFrame:
    return like.sparkSession.range(0, total, 1, partitions).withColumnRenamed("id", "gid")


def generate_random_comments(
    spark: SparkSession, data_dir: str, tasks: int = 4, rows_per_task: int = ROWS_PER_TASK, seed: int = 2024
) -> DataFrame:
    """Random comments from the word list, generated by ``tasks`` parallel tasks.

    The rows depend on the word list and the parameters alone, not on the cluster."""
    return generate_comments(read_table(spark, data_dir, "word_list"), tasks, rows_per_task, seed)
