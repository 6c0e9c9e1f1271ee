"""String expressions: matching, normalizing and decoding text columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six single whitespace characters of Java's \s: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def as_col(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def char_length(col) -> Column:
    """Length in Unicode code points (an emoji counts 1)."""
    return F.char_length(as_col(col))


def full_match(col, pattern: str) -> Column:
    """True when the whole string, first to last character, matches a Java regex.

    ``rlike`` alone finds a match anywhere, and ``$`` also accepts a trailing newline, so the
    pattern is anchored with ``\\A`` and ``\\z``.
    """
    return as_col(col).rlike(f"\\A(?:{pattern})\\z")


def contains_spaced(col, phrase: str) -> Column:
    """Case-sensitive test for ``phrase`` with a space directly before and after it."""
    return as_col(col).contains(f" {phrase} ")


def contains_spaced_any(col, phrases: Iterable[str]) -> Column:
    """OR of :func:`contains_spaced` over phrases; null text gives false."""
    c = as_col(col)
    cond = F.lit(False)
    for phrase in phrases:
        cond = cond | F.coalesce(contains_spaced(c, phrase), F.lit(False))
    return cond


def strip_whitespace(col) -> Column:
    """Remove leading and trailing whitespace of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(as_col(col), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def title_key(col) -> Column:
    """Lower-case, collapse every run of whitespace to one space, and trim."""
    collapsed = F.regexp_replace(F.lower(as_col(col)), f"{WHITESPACE_CLASS}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def to_int_strict(col, to: str = "int") -> Column:
    """Read text as an integer only when it is an optionally signed run of digits."""
    c = as_col(col)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast(to))


# Numeric references that XML text can't hold: zero, and the halves of surrogate pairs (D800 to
# DFFF, 55296 to 57343). The decoder would turn them into other characters.
_NO_CHARACTER = (
    r"&#(?:[xX]?0+|[xX]0*[dD][89a-fA-F][0-9a-fA-F]{2}"
    r"|0*(?:5529[6-9]|55[3-9]\d{2}|56\d{3}|57[0-2]\d{2}|573[0-3]\d|5734[0-3]));"
)


def xml_unescape(col) -> Column:
    """Decode XML entities (&lt; &gt; &amp; &quot; &apos; and numeric references) once, on the JVM.

    A reference to no character, such as ``&#x110000;``, stays as it is, and all others around it
    are decoded.
    """
    c = as_col(col)

    def decode(text: Column) -> Column:
        # reflect fails on references to no character, which gives null.
        return F.try_reflect(F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeXml"), text)

    # Text with a bad reference is decoded in pieces of one reference each.
    pieces = F.transform(F.split(c, "(?=&)"), lambda p: F.when(p.rlike(_NO_CHARACTER), p).otherwise(F.coalesce(decode(p), p)))
    decoded = F.when(c.rlike(_NO_CHARACTER), F.array_join(pieces, "")).otherwise(F.coalesce(decode(c), F.array_join(pieces, "")))
    # reflect renders a null result as the text "null", so nulls bypass it.
    return F.when(c.isNotNull(), F.when(c.contains("&"), decoded).otherwise(c))
