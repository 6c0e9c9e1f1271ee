"""Forum exports: comments, user accounts and the XML posts dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import parse_iso_millis, strip_whitespace, to_int_strict, xml_unescape
from keelson.sources.text import read_text_lines

COMMENT_COLUMNS = ["id", "post_id", "score", "text", "creation_date", "user_id"]
USER_COLUMNS = ["id", "reputation", "display_name", "location", "creation_date", "last_access_date", "about_me"]
USER_SCHEMA = (
    "id long, reputation int, display_name string, location string, creation_date string, "
    "last_access_date string, about_me string"
)

# Attribute name, output column and type of the typed post table.
POST_ATTRIBUTES = [
    ("Id", "id", "long"),
    ("PostTypeId", "post_type_id", "int"),
    ("ParentId", "parent_id", "long"),
    ("CreationDate", "creation_date", "timestamp_ntz"),
    ("Score", "score", "int"),
    ("Body", "body", "string"),
    ("OwnerUserId", "owner_user_id", "long"),
    ("Title", "title", "string"),
    ("Tags", "tags", "string"),
]


def classify_comments(comments: DataFrame) -> DataFrame:
    """Classify raw comment rows for the typed comment table.

    ``creation_date`` becomes the strictly parsed ``timestamp_ntz`` (null when invalid), the
    original text is kept as ``raw_creation_date``, and ``reject_reason`` names why a row is
    invalid (null for valid rows). A comment is valid when it has an author and a strictly
    parseable creation date.
    """
    parsed = parse_iso_millis("creation_date")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .when(F.col("creation_date").isNull(), F.lit("missing creation_date"))
        .when(parsed.isNull(), F.lit("unparseable creation_date"))
    )
    return comments.select(
        "id", "post_id", "score", "text", parsed.alias("creation_date"), "user_id",
        F.col("creation_date").alias("raw_creation_date"), reason.alias("reject_reason"),
    )


def typed_comments(classified: DataFrame) -> DataFrame:
    """Valid rows of :func:`classify_comments`, in the typed comment table's columns."""
    return classified.filter(F.col("reject_reason").isNull()).select(
        "id", "post_id", "score", "text", "creation_date", "user_id"
    )


def rejected_comments(classified: DataFrame) -> DataFrame:
    """Invalid rows of :func:`classify_comments` with their original text and the reason."""
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "id", "post_id", "score", "text", F.col("raw_creation_date").alias("creation_date"), "user_id",
        "reject_reason",
    )


def dated_comments(comments: DataFrame, require_author: bool = True, require_text: bool = False) -> DataFrame:
    """Comments whose creation date parses, with ``creation_date`` replaced by the timestamp."""
    out = comments.withColumn("creation_date", parse_iso_millis("creation_date")).filter(
        F.col("creation_date").isNotNull()
    )
    if require_author:
        out = out.filter(F.col("user_id").isNotNull())
    if require_text:
        out = out.filter(F.col("text").isNotNull())
    return out


_ATTRIBUTE_RE = '\\s([A-Za-z_:][-A-Za-z0-9_:.]*)="([^"]*)"'


def _attribute(names, values, name: str):
    """The value of attribute ``name``; when it repeats, the last one wins.

    The name's first position in the reversed name list is its last occurrence.
    """
    from_end = F.array_position(F.reverse(names), F.lit(name))
    index = F.size(names) - from_end + 1
    return F.when(from_end > 0, F.try_element_at(values, index.cast("int")))


def row_attributes(line) -> Column:
    """All attributes of a ``<row .../>`` line as a map of raw (still escaped) values.

    When a name repeats, its last value wins.
    """
    line = F.col(line) if isinstance(line, str) else line
    names = F.regexp_extract_all(line, F.lit(_ATTRIBUTE_RE), 1)
    values = F.regexp_extract_all(line, F.lit(_ATTRIBUTE_RE), 2)
    pairs = F.arrays_zip(names.alias("key"), values.alias("value"))
    # Keep a pair only when its name does not occur again later in the line.
    last = F.filter(pairs, lambda p, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), p["key"]))
    return F.map_from_entries(last)


def is_row_line(line_col: str = "line"):
    """True for lines that hold one ``<row ... />`` element (declaration and wrappers are not)."""
    trimmed = strip_whitespace(line_col)
    return trimmed.startswith("<row") & trimmed.endswith("/>")


def parse_post_dump(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Parse a posts dump, one ``<row .../>`` element per line, into a typed post table.

    Non-row lines are skipped; values are XML-unescaped but not trimmed; a missing attribute
    or an unparseable number or date gives null.
    """
    line = F.col(line_col)
    # Attribute names and values of the whole line, in two regex passes.
    rows = lines.filter(is_row_line(line_col)).select(
        "*",
        F.regexp_extract_all(line, F.lit(_ATTRIBUTE_RE), 1).alias("_names"),
        F.regexp_extract_all(line, F.lit(_ATTRIBUTE_RE), 2).alias("_values"),
    )
    # The raw values are a projection of their own, so each is looked up once however often it is used.
    raw = [_attribute(F.col("_names"), F.col("_values"), attr).alias(name) for attr, name, _ in POST_ATTRIBUTES]
    rows = rows.select(*raw, *([line.alias("line")] if keep_line else []))
    cols = []
    for _, name, typ in POST_ATTRIBUTES:
        if typ == "string":
            value = xml_unescape(name)
        elif typ == "timestamp_ntz":
            value = parse_iso_millis(xml_unescape(name))
        else:
            value = to_int_strict(name, typ)
        cols.append(value.alias(name))
    return rows.select(*cols, *(["line"] if keep_line else []))


def _read_row_files(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    """Columns of raw ``<row .../>`` lines; a column's attribute has its name in camel case."""
    rows = read_text_lines(spark, path).where(is_row_line("line")).select(row_attributes("line").alias("a"))
    raw = rows.select(*(F.try_element_at("a", F.lit(c.title().replace("_", ""))).alias(c) for c in schema))
    return raw.select(*((xml_unescape(c) if t == "string" else to_int_strict(c, t)).alias(c) for c, t in schema.items()))


def read_comment_files(spark: SparkSession, path: str) -> DataFrame:
    """Comments from XML row files (a file, folder or pattern, also gzip-compressed)."""
    types = {"id": "long", "post_id": "long", "score": "int", "user_id": "long"}
    return _read_row_files(spark, path, {c: types.get(c, "string") for c in COMMENT_COLUMNS})


def read_user_files(spark: SparkSession, path: str) -> DataFrame:
    """Users from XML row files (a file, folder or pattern, also gzip-compressed)."""
    return _read_row_files(spark, path, {c: {"id": "long", "reputation": "int"}.get(c, "string") for c in USER_COLUMNS})
