"""Web server and service bus logs: line formats parsed with anchored regular expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import full_match, strip_whitespace
from keelson.functions.dates import instant_from_wall_clock

# English month abbreviations of the log time stamp, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_MONTHS_RE = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"
_COMMON_PREFIX = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) '  # host, ident, user
    r'\[(\d{2})/' + _MONTHS_RE + r'/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] '  # time
    r'"([^ "]+) ([^ "]+) ([^ "]+)" '  # request
    r'(\d{3}) (\d+|-)'  # status, bytes
)
# Common Log Format; whatever follows the byte count (the combined fields) is ignored. "(?s)" lets
# it hold line separators, such as a carriage return at the end or U+2028 in an agent.
COMMON_LOG_PATTERN = "(?s)" + _COMMON_PREFIX + r'(?:\s.*)?\z'
# Combined Log Format: the common fields, a quoted referer and a quoted agent that ends the line.
COMMON_FIELDS = ["addr", "logname", "user", "ts", "method", "uri", "proto", "status", "bytes"]
COMBINED_LOG_PATTERN = "(?s)" + _COMMON_PREFIX + r' "([^"]*)" "(.*)"\z'
COMBINED_FIELDS = COMMON_FIELDS + ["referer", "useragent"]

# A service bus record: kind, service, request id and a CST time stamp.
SERVICE_LOG_PATTERN = r"(Request|Response)(\s+\w+)(\s+\d+)(\s+\d\d/\d\d/\d\d\s+\d\d:\d\d:\d\d:\d\d\d\s+CST)"
SERVICE_FIELDS = ["type", "service_name", "req_id", "datetime"]
# CST in these logs is a fixed UTC-6 offset.
CST_OFFSET_SECONDS = -6 * 3600


# The bracketed time stamp and its pattern; the offset is part of the text, so the parsed
# instant does not depend on the session time zone.
_TIME_RE = r"^[^ ]+ [^ ]+ [^ ]+ \[([^\]]*)\]"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _log_time(line):
    """The instant of a log line's bracketed time; null when it names no valid date-time."""
    return F.try_to_timestamp(F.regexp_extract(line, _TIME_RE, 1), F.lit(LOG_TIME_FORMAT))


# Groups of the common fields; none of them can hold a space.
_COMMON_GROUPS = 17


def _groups(line, pattern: str, with_combined: bool):
    """The capture groups of a matching line as an array, from one regex pass: the line is
    rewritten as its groups with a space between them, then split. The last item of a combined
    line is the referer, a quote (which no referer holds) and the agent."""
    template = " ".join(f"${i}" for i in range(1, _COMMON_GROUPS + 1))
    if with_combined:
        template += ' $18"$19'
    return F.split(F.regexp_replace(line, pattern, template), " ", _COMMON_GROUPS + with_combined)


def _log_fields(groups, ts, with_combined: bool):
    """Typed columns from the group array of :func:`_groups` and the parsed time ``ts``."""

    def g(i):
        return F.get(groups, i - 1)

    def num(i):
        return g(i).try_cast("int")

    cols = [
        g(1).alias("addr"),
        g(2).alias("logname"),
        g(3).alias("user"),
        ts.alias("ts"),
        g(13).alias("method"),
        g(14).alias("uri"),
        g(15).alias("proto"),
        num(16).alias("status"),
        F.when(g(17) != "-", g(17).try_cast("int")).alias("bytes"),
    ]
    if with_combined:
        quoted = F.split(g(18), '"', 2)
        cols += [F.get(quoted, 0).alias("referer"), F.get(quoted, 1).alias("useragent")]
    return cols


def _load(lines: DataFrame, pattern: str, with_combined: bool, line_col: str) -> DataFrame:
    line = F.col(line_col)
    # The group array is its own projection, so the regex runs once per line rather than
    # once per field.
    # A well-formed line can still name an impossible date; such lines are skipped too.
    matched = lines.filter(line.rlike(pattern)).select(line.alias("_line"), _log_time(line).alias("_ts"))
    groups = matched.filter(F.col("_ts").isNotNull()).select(
        _groups(F.col("_line"), pattern, with_combined).alias("_g"), "_ts"
    )
    return groups.select(*_log_fields(F.col("_g"), F.col("_ts"), with_combined))


def load_common_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse Common Log Format lines into nine typed columns, skipping malformed lines.

    ``ts`` is the instant the bracketed local time denotes (its offset applied); ``bytes`` is
    null for ``-``; text fields are kept verbatim.
    """
    return _load(lines, COMMON_LOG_PATTERN, False, line_col)


def load_combined_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse Combined Log Format lines into eleven columns; plain common lines are skipped."""
    return _load(lines, COMBINED_LOG_PATTERN, True, line_col)


def is_readable(pattern: str = COMMON_LOG_PATTERN, line_col: str = "line"):
    """Whether a loader keeps the line; false for a null line."""
    line = F.col(line_col)
    return F.coalesce(line.rlike(pattern) & _log_time(line).isNotNull(), F.lit(False))


def count_rejected(lines: DataFrame, pattern: str = COMMON_LOG_PATTERN, line_col: str = "line"):
    """Column expression counting lines a loader skips, for use with ``DataFrame.observe``."""
    return F.count_if(~is_readable(pattern, line_col)).alias("rejected_lines")


def load_regex_log(lines: DataFrame, pattern: str, names: list[str], line_col: str = "line") -> DataFrame:
    """One column per capture group of the leftmost match; lines without a match are dropped.

    The match may start anywhere in the line, and groups are kept verbatim (leading whitespace
    included).
    """
    line = F.col(line_col)
    return lines.filter(line.rlike(pattern)).select(
        *[F.regexp_extract(line, pattern, i + 1).alias(n) for i, n in enumerate(names)]
    )


def load_service_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Service bus request/response records as four untrimmed text columns."""
    return load_regex_log(lines, SERVICE_LOG_PATTERN, SERVICE_FIELDS, line_col)


def filter_service_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that match the request/response pattern as a whole, verbatim."""
    return lines.filter(full_match(line_col, SERVICE_LOG_PATTERN)).select(F.col(line_col).alias("line"))


def service_events(records: DataFrame) -> DataFrame:
    """Typed service events: trimmed service and request id, and the UTC instant of the record."""
    dt = strip_whitespace("datetime")
    p = r"^(\d\d)/(\d\d)/(\d\d)\s+(\d\d):(\d\d):(\d\d):(\d\d\d)\s+CST$"

    def g(i):
        return F.regexp_extract(dt, p, i).try_cast("int")

    secs = F.concat_ws(".", F.regexp_extract(dt, p, 6), F.regexp_extract(dt, p, 7)).try_cast("decimal(16,6)")
    ts = instant_from_wall_clock(g(3) + 2000, g(1), g(2), g(4), g(5), secs, F.lit(CST_OFFSET_SECONDS))
    return records.select(
        F.col("type"),
        strip_whitespace("service_name").alias("service"),
        strip_whitespace("req_id").try_cast("long").alias("req_id"),
        ts.alias("ts"),
    )
