"""Column expressions shared by the sources and operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own functions, so it
stays inside whole-stage code generation and never runs Python on executors.
"""

from keelson.functions.dates import (
    ISO_MILLIS_FORMAT,
    format_iso_millis,
    parse_iso_millis,
    utc_date,
    utc_hour,
)
from keelson.functions.text import (
    WHITESPACE_CLASS,
    char_length,
    contains_spaced,
    contains_spaced_any,
    full_match,
    strip_whitespace,
    title_key,
    to_int_strict,
    xml_unescape,
)

__all__ = [
    "ISO_MILLIS_FORMAT",
    "WHITESPACE_CLASS",
    "char_length",
    "contains_spaced",
    "contains_spaced_any",
    "format_iso_millis",
    "full_match",
    "parse_iso_millis",
    "strip_whitespace",
    "title_key",
    "to_int_strict",
    "utc_date",
    "utc_hour",
    "xml_unescape",
]
