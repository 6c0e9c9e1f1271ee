"""Jobs over web server and service bus logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import utc_date, utc_hour
from keelson.operators.filters import filter_thresholds
from keelson.operators.joins import join_on_expression
from keelson.operators.ranking import order_limit, range_sorted, top_k_per_group
from keelson.operators.sessions import count_transitions, sessionize
from keelson.session import stage_table, work_dir
from keelson.sinks import read_tsv, read_with_part_index, write_ordered_files, write_tsv
from keelson.sources import logs as logsrc
from keelson.sources.text import read_text_lines
from keelson.tables import read_table

# Visitor threshold and number of paired days of the monthly traffic comparison.
TRAFFIC_THRESHOLD = 2600
TRAFFIC_PAIRS = 5
# Number of ordered output files of the log sort.
SORT_FILES = 5
# A visit ends after this many seconds without requests.
SESSION_GAP_SECONDS = 30 * 60


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Parsing log lines is costly, so a log stored in few splits is spread over all slots.
    return read_table(spark, data_dir, "access_log", spread=True)


def service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_log", spread=True)


def common_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logsrc.load_common_log(access_lines(spark, data_dir))


def load_common_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common Log Format lines as nine typed columns; malformed lines are skipped."""
    return common_log(spark, data_dir)


def load_common_log_counted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Observation]:
    """The parsed log and an observation that holds the number of skipped lines once an action
    has run on the returned DataFrame."""
    obs = Observation("common_log")
    raw = access_lines(spark, data_dir)
    lines = raw.observe(obs, F.count(F.lit(1)).alias("lines"), logsrc.count_rejected(raw))
    return logsrc.load_common_log(lines), obs


def access_log_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, parsed and skipped by the Common Log Format loader, as one row."""
    lines = access_lines(spark, data_dir)
    skipped = logsrc.count_rejected(lines)
    return lines.agg(F.count(F.lit(1)).alias("lines"), skipped.alias("skipped_lines")).select(
        "lines", (F.col("lines") - F.col("skipped_lines")).alias("parsed_lines"), "skipped_lines"
    )


COMBINED_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
COMBINED_TSV_SCHEMA = (
    "addr string, logname string, user string, ts string, method string, uri string, proto string, "
    "status int, bytes int, referer string, useragent string"
)


def load_combined_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combined Log Format lines as eleven columns, stored as tab-separated text; the result is
    read back from that text, so the lines are parsed once."""
    rows = logsrc.load_combined_log(access_lines(spark, data_dir))
    out = out_dir or work_dir(spark, "combined-log")
    # The instant is written with its offset (and read back the same way), so the text does
    # not depend on the session time zone.
    write_tsv(rows.withColumn("ts", F.date_format("ts", COMBINED_TS_FORMAT)), out)
    text = read_tsv(spark, out, COMBINED_TSV_SCHEMA)
    return text.withColumn("ts", F.to_timestamp("ts", COMBINED_TS_FORMAT))


def daily_visitors(log: DataFrame) -> DataFrame:
    """Distinct client addresses per UTC day. Spark plans the distinct count as a
    (day, addr) de-duplication with map-side combine, then a count per day."""
    return log.groupBy(utc_date("ts").alias("day")).agg(F.count_distinct("addr").alias("visitors"))


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct client addresses per UTC calendar day."""
    return daily_visitors(common_log(spark, data_dir))


def peak_active_visitors(spark: SparkSession, data_dir: str, active_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per UTC day, the most addresses active at one moment and the first moment with that many.

    An address is active for ``active_seconds`` from each request. These stretches are cut at
    midnight and joined per address and day. A day then has one row per moment at which somebody
    comes or goes, so no task holds more than a day's seconds, however busy the site or an address.
    """
    day_length, length = 86_400_000_000, active_seconds * 1_000_000
    seen = common_log(spark, data_dir).select("addr", F.unix_micros("ts").alias("begin")).distinct()
    days = F.expr(f"sequence(floor(begin / {day_length}), floor((begin + {length} - 1) / {day_length}))")
    parts = seen.select("addr", "begin", F.explode(days).alias("day")).select(
        "addr", "day", F.greatest("begin", F.col("day") * day_length).alias("begin"),
        F.least(F.col("begin") + length, (F.col("day") + 1) * day_length).alias("end"),
    )
    by_visitor = Window.partitionBy("addr", "day").orderBy("begin", "end")
    edges = parts.select(
        "day", "begin", "end", F.lag("end").over(by_visitor).alias("before"), F.lead("begin").over(by_visitor).alias("next")
    )
    comes = F.when(F.col("before").isNull() | (F.col("before") < F.col("begin")), F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")))
    goes = F.when(F.col("next").isNull() | (F.col("next") > F.col("end")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = edges.select("day", F.inline(F.array_compact(F.array(comes, goes)))).groupBy("day", "at").agg(F.sum("change").alias("change"))
    active = changes.withColumn("active", F.sum("change").over(Window.partitionBy("day").orderBy("at")))
    best = active.groupBy("day").agg(F.max(F.struct("active", (-F.col("at")).alias("before"))).alias("peak"))
    return best.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.active").alias("peak"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_ts"),
    )


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses per UTC day with a fixed-size HyperLogLog++ sketch per day."""
    log = common_log(spark, data_dir)
    return log.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("addr", rsd).cast("double").alias("approx_visitors")
    )


def compare_monthly_traffic(
    spark: SparkSession,
    data_dir: str,
    month_a: str = "2023-07",
    month_b: str = "2023-08",
    threshold: int = TRAFFIC_THRESHOLD,
    n: int = TRAFFIC_PAIRS,
    out_dir: str | None = None,
) -> DataFrame:
    """The first ``n`` days of the month on which both months had more than ``threshold``
    distinct visitors, paired by day of month; written in order as tab-separated text and read
    back from it."""
    month = F.date_format("day", "yyyy-MM")
    # One row per day, written once, so the log is parsed once for both months.
    daily = stage_table(daily_visitors(common_log(spark, data_dir)).filter(month.isin(month_a, month_b)), "daily-visitors")
    a = daily.filter(month == month_a).select(F.col("day").alias("day_a"), F.col("visitors").alias("visitors_a"))
    b = daily.filter(month == month_b).select(F.col("day").alias("day_b"), F.col("visitors").alias("visitors_b"))
    pairs = join_on_expression(a, b, F.dayofmonth("day_a"), F.dayofmonth("day_b"))
    kept = filter_thresholds(pairs, {"visitors_a": threshold, "visitors_b": threshold})
    first = order_limit(kept, [F.col("day_a"), F.col("day_b")], n)
    out = out_dir or work_dir(spark, "monthly-traffic")
    write_tsv(first.coalesce(1).sortWithinPartitions("day_a", "day_b"), out)
    return read_tsv(spark, out, first.schema)


def sort_access_log_by_time(spark: SparkSession, data_dir: str, files: int = SORT_FILES) -> DataFrame:
    """Parsed log rows totally ordered by (ts, addr) across ``files`` output files.

    Range partitioning places keys, sorting within partitions orders each file; ``part`` is
    the file index read back from the written file names.
    """
    out = work_dir(spark, "sorted-log")
    write_ordered_files(range_sorted(common_log(spark, data_dir), ["ts", "addr"], files), out, files)
    return read_with_part_index(spark, out)


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes served per UTC hour and HTTP status."""
    log = common_log(spark, data_dir)
    return log.groupBy(utc_hour("ts").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("bytes").cast("long")).alias("bytes")
    )


def top_uris_by_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested URIs of each UTC day (ties by URI)."""
    log = common_log(spark, data_dir)
    counts = log.groupBy(utc_date("ts").alias("day"), "uri").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k_per_group(counts, ["day"], [F.col("requests").desc(), F.col("uri").asc()], k)
    return ranked.select("day", "rank", "uri", "requests")


def visitor_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits per client address; a visit ends after more than ``gap_seconds`` without requests."""
    return sessionize(common_log(spark, data_dir), "addr", "ts", gap_seconds)


def page_transitions(spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How often visitors go from one page to the next within a visit, to see the paths through the site."""
    log = stage_table(common_log(spark, data_dir).select("addr", "ts", "uri"), "page-requests")
    steps = count_transitions(log, "addr", "ts", "uri", gap_seconds)
    return steps.withColumnsRenamed({"from_item": "from_uri", "to_item": "to_uri"})


def archive_access_log(
    spark: SparkSession, data_dir: str, text_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Archive the log as typed rows, one folder per UTC day, and return the archive's manifest.

    ``text_path`` names raw log files to read instead of the table. Unreadable lines go to a
    quarantine folder beside the archive, verbatim, and form the manifest's row without a day.
    Logs are written in time order, so a task's lines fall on few days and need no shuffle.
    """
    lines = read_text_lines(spark, text_path) if text_path else access_lines(spark, data_dir)
    out = out_dir or work_dir(spark, "log-archive")
    rows = logsrc.load_common_log(lines).withColumn("day", utc_date("ts"))
    rows.write.partitionBy("day").parquet(f"{out}/days")
    lines.where(~logsrc.is_readable()).select("line").write.parquet(f"{out}/quarantine")

    archived = spark.read.schema(rows.schema).parquet(f"{out}/days")
    days = archived.groupBy("day").agg(F.count("*").alias("lines"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    unread = spark.read.schema("line string").parquet(f"{out}/quarantine").agg(F.count("*").alias("lines")).where("lines > 0")
    return days.unionByName(unread, allowMissingColumns=True)


def load_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request/response records of the service log as four untrimmed text columns."""
    return logsrc.load_service_log(service_lines(spark, data_dir))


def filter_service_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service log lines that match the request/response pattern as a whole."""
    return logsrc.filter_service_lines(service_lines(spark, data_dir))


def response_times(events: DataFrame) -> DataFrame:
    """Per (service, request id): the earliest request time and the elapsed milliseconds to the
    earliest response; keys lacking either side give nothing. One aggregation, no join."""
    is_req = F.col("type") == "Request"
    agg = events.filter(F.col("req_id").isNotNull() & F.col("ts").isNotNull()).groupBy("service", "req_id").agg(
        F.min(F.when(is_req, F.col("ts"))).alias("request_ts"),
        F.min(F.when(~is_req, F.col("ts"))).alias("response_ts"),
    )
    done = agg.filter(F.col("request_ts").isNotNull() & F.col("response_ts").isNotNull())
    return done.select(
        "service",
        "req_id",
        "request_ts",
        (F.unix_millis("response_ts") - F.unix_millis("request_ts")).alias("elapsed_ms"),
    )


def service_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed time between each service request and its response."""
    return response_times(logsrc.service_events(load_service_log(spark, data_dir)))


def service_response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: matched request/response pairs, exact median and 95th percentile (linear
    interpolation between neighbouring values) and the largest elapsed milliseconds.

    ``percentile`` keeps value counts per group and merges partial results across tasks.
    """
    times = service_response_times(spark, data_dir)
    return times.groupBy("service").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile("elapsed_ms", 0.5).alias("median_ms"),
        F.percentile("elapsed_ms", 0.95).alias("p95_ms"),
        F.max("elapsed_ms").alias("max_ms"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw ``access_log`` and ``service_log`` tables.

_LOG_RE = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] '
    r'"([^ "]+) ([^ "]+) ([^ "]+)" (\d{3}) (\d+|-)'
)
_LOG_GROUPS = "['addr','logname','usr','dd','mon','yyyy','hh','mi','ss','sgn','oh','om','method','uri','proto','status','bytes']"
_MONTHS_SQL = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"


def _log_rows_sql(tail: str, extra_groups: str = "") -> str:
    groups = _LOG_GROUPS if not extra_groups else _LOG_GROUPS[:-1] + "," + extra_groups + "]"
    return f"""
SELECT g.addr AS addr, g.logname AS logname, g.usr AS "user",
  (try_strptime(g.yyyy || '-' || lpad(CAST(list_position({_MONTHS_SQL}, g.mon) AS VARCHAR), 2, '0') || '-' || g.dd
      || ' ' || g.hh || ':' || g.mi || ':' || g.ss, '%Y-%m-%d %H:%M:%S')
   - to_seconds(CASE WHEN g.sgn = '-' THEN -1 ELSE 1 END
                * (CAST(g.oh AS INTEGER) * 3600 + CAST(g.om AS INTEGER) * 60))) AT TIME ZONE 'UTC' AS ts,
  g.method AS method, g.uri AS uri, g.proto AS proto, CAST(g.status AS INTEGER) AS status,
  CASE WHEN g.bytes = '-' THEN NULL ELSE TRY_CAST(g.bytes AS INTEGER) END AS bytes{{extra}}
FROM (SELECT regexp_extract(line, '{_LOG_RE}{tail}', {groups}) AS g
      FROM access_log WHERE regexp_matches(line, '{_LOG_RE}{tail}'))
"""


_COMMON_ROWS = _log_rows_sql(r"(?s:\s.*)?$").replace("{extra}", "")
LOAD_COMMON_LOG_SQL = f"SELECT * FROM ({_COMMON_ROWS}) WHERE ts IS NOT NULL"
LOAD_COMBINED_LOG_SQL = (
    "SELECT * FROM ("
    + _log_rows_sql(r' "([^"]*)" "((?s:.*))"$', "'referer','useragent'").replace(
        "{extra}", ", g.referer AS referer, g.useragent AS useragent"
    )
    + ") WHERE ts IS NOT NULL"
)

ACCESS_LOG_PARSE_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM access_log) AS lines, count(*) AS parsed_lines,
       (SELECT count(*) FROM access_log) - count(*) AS skipped_lines
FROM ({LOAD_COMMON_LOG_SQL})
"""

DAILY_UNIQUE_VISITORS_SQL = f"""
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT addr) AS visitors
FROM ({LOAD_COMMON_LOG_SQL}) GROUP BY 1
"""

# An address is active at a moment if it has a request in the 30 minutes before. The most are active
# at midnight or right at a request.
PEAK_ACTIVE_VISITORS_SQL = f"""
WITH r AS (SELECT DISTINCT addr, ts AT TIME ZONE 'UTC' AS ts FROM ({LOAD_COMMON_LOG_SQL})),
m AS (SELECT ts AS moment FROM r UNION SELECT date_trunc('day', ts + INTERVAL 30 MINUTE) FROM r),
n AS (SELECT moment, count(DISTINCT addr) AS peak FROM m JOIN r ON r.ts <= moment AND r.ts > moment - INTERVAL 30 MINUTE GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, peak, moment AT TIME ZONE 'UTC' AS peak_ts
FROM n QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY peak DESC, moment) = 1
"""

HOURLY_STATUS_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, status,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM ({LOAD_COMMON_LOG_SQL}) GROUP BY 1, 2
"""

TOP_URIS_BY_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, uri, requests FROM (
  SELECT day, uri, requests, row_number() OVER (PARTITION BY day ORDER BY requests DESC, uri) AS rank
  FROM (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, uri, count(*) AS requests
        FROM ({LOAD_COMMON_LOG_SQL}) GROUP BY 1, 2)
) WHERE rank <= 10
"""

VISITOR_SESSIONS_SQL = f"""
WITH e AS (
  SELECT addr, ts, CASE WHEN lag(ts) OVER (PARTITION BY addr ORDER BY ts) IS NULL
      OR ts - lag(ts) OVER (PARTITION BY addr ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM ({LOAD_COMMON_LOG_SQL})
), s AS (SELECT addr, ts, sum(new) OVER (PARTITION BY addr ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM e)
SELECT addr, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests FROM s GROUP BY addr, sid
"""

PAGE_TRANSITIONS_SQL = f"""
SELECT uri AS from_uri, next_uri AS to_uri, count(*) AS transitions FROM (
  SELECT uri, ts, lead(uri) OVER w AS next_uri, lead(ts) OVER w AS next_ts FROM ({LOAD_COMMON_LOG_SQL})
  WINDOW w AS (PARTITION BY addr ORDER BY ts, uri)
) WHERE next_ts - ts <= INTERVAL 30 MINUTE GROUP BY uri, next_uri
"""

ARCHIVE_ACCESS_LOG_SQL = f"""
WITH log AS ({LOAD_COMMON_LOG_SQL})
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM log GROUP BY 1
UNION ALL
SELECT NULL, n, NULL, NULL FROM (SELECT (SELECT count(*) FROM access_log) - (SELECT count(*) FROM log) AS n) WHERE n > 0
"""

COMPARE_MONTHLY_TRAFFIC_SQL = f"""
WITH d AS ({DAILY_UNIQUE_VISITORS_SQL})
SELECT a.day AS day_a, a.visitors AS visitors_a, b.day AS day_b, b.visitors AS visitors_b
FROM d a JOIN d b ON day(a.day) = day(b.day)
WHERE strftime(a.day, '%Y-%m') = '2023-07' AND strftime(b.day, '%Y-%m') = '2023-08'
  AND a.visitors > {TRAFFIC_THRESHOLD} AND b.visitors > {TRAFFIC_THRESHOLD}
ORDER BY day_a, day_b LIMIT {TRAFFIC_PAIRS}
"""

_SERVICE_RE = (
    r"(Request|Response)([ \t\n\x0B\f\r]+[0-9A-Za-z_]+)([ \t\n\x0B\f\r]+[0-9]+)"
    r"([ \t\n\x0B\f\r]+[0-9][0-9]/[0-9][0-9]/[0-9][0-9][ \t\n\x0B\f\r]+"
    r"[0-9][0-9]:[0-9][0-9]:[0-9][0-9]:[0-9][0-9][0-9][ \t\n\x0B\f\r]+CST)"
)

LOAD_SERVICE_LOG_SQL = f"""
SELECT g.type AS type, g.service_name AS service_name, g.req_id AS req_id, g.datetime AS datetime
FROM (SELECT regexp_extract(line, '{_SERVICE_RE}', ['type','service_name','req_id','datetime']) AS g
      FROM service_log WHERE regexp_matches(line, '{_SERVICE_RE}'))
"""

FILTER_SERVICE_LOG_LINES_SQL = f"SELECT line FROM service_log WHERE regexp_full_match(line, '{_SERVICE_RE}')"

_WS_TRIM = "regexp_replace({c}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"

SERVICE_RESPONSE_TIMES_SQL = f"""
WITH e AS (
  SELECT type, {_WS_TRIM.format(c='service_name')} AS service,
    TRY_CAST({_WS_TRIM.format(c='req_id')} AS BIGINT) AS req_id,
    regexp_extract({_WS_TRIM.format(c='datetime')},
      '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{2}})[ \\t\\n\\x0B\\f\\r]+([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}):([0-9]{{3}})',
      ['mo','dd','yy','hms','ms']) AS d
  FROM ({LOAD_SERVICE_LOG_SQL})
), t AS (
  SELECT type, service, req_id,
    (try_strptime('20' || d.yy || '-' || d.mo || '-' || d.dd || ' ' || d.hms || '.' || d.ms, '%Y-%m-%d %H:%M:%S.%g')
     + INTERVAL 6 HOUR) AT TIME ZONE 'UTC' AS ts
  FROM e
), p AS (
  SELECT service, req_id, min(ts) FILTER (WHERE type = 'Request') AS request_ts,
         min(ts) FILTER (WHERE type = 'Response') AS response_ts
  FROM t WHERE req_id IS NOT NULL AND ts IS NOT NULL GROUP BY service, req_id
)
SELECT service, req_id, request_ts, epoch_ms(response_ts) - epoch_ms(request_ts) AS elapsed_ms
FROM p WHERE request_ts IS NOT NULL AND response_ts IS NOT NULL
"""

SERVICE_RESPONSE_TIME_PERCENTILES_SQL = f"""
SELECT service, count(*) AS pairs, quantile_cont(elapsed_ms, 0.5) AS median_ms,
       quantile_cont(elapsed_ms, 0.95) AS p95_ms, max(elapsed_ms) AS max_ms
FROM ({SERVICE_RESPONSE_TIMES_SQL}) GROUP BY service
"""
