"""Strict, zone-independent date parsing and UTC bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.text import as_col

# The forum export format: yyyy-MM-dd'T'HH:mm:ss.SSS, wall-clock time without a zone.
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
_ISO_MILLIS_RE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d\.\d{3}\z"


def parse_iso_millis(col) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm:ss.SSS`` text strictly into ``timestamp_ntz``.

    Null, empty or malformed text, impossible dates (month 13, 31 June, 30 February), a space
    instead of ``T``, missing milliseconds and year 0000 all give null. The result does not depend on the
    session time zone.
    """
    c = as_col(col)

    # Once the shape is checked, every field sits at a fixed position.
    def part(start, length):
        return F.substring(c, start, length).try_cast("int")

    seconds = F.concat_ws(".", F.substring(c, 18, 2), F.substring(c, 21, 3)).try_cast("decimal(16,6)")
    # Year 0 exists in Spark's proleptic calendar but not as a real date.
    return F.when(
        c.rlike(_ISO_MILLIS_RE) & (part(1, 4) >= 1),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds),
    )


def format_iso_millis(col) -> Column:
    """Format a wall-clock timestamp back to the export text format, whatever the session's zone."""
    text = as_col(col).cast("timestamp_ntz").cast("string")
    parts = (F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), F.substring(text, 21, 3))
    return F.rpad(F.concat(*parts), 23, "0")


def wall_clock_millis(col) -> Column:
    """A wall-clock timestamp as milliseconds since 1970-01-01 00:00 on the same clock.

    Differences of such numbers don't depend on the session time zone.
    """
    c = as_col(col)
    of_day = (F.hour(c) * 60 + F.minute(c)) * 60_000 + (F.date_part(F.lit("SECOND"), c) * 1000).cast("long")
    return F.unix_date(c.cast("date")).cast("long") * 86_400_000 + of_day


def instant_from_wall_clock(year, month, day, hour, minute, seconds, offset_seconds) -> Column:
    """The instant of a wall-clock time at a fixed UTC offset (seconds east of UTC).

    Invalid fields give null. The wall clock is first read as if it were UTC, then the offset is
    removed, so the session time zone plays no part.
    """
    as_utc = F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC"))
    micros = F.unix_micros(as_utc) - offset_seconds.cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(micros)


def utc_date(col) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(col)) / 86400).cast("int"))


def utc_hour(col) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(as_col(col)) / 3600) * 3600)
