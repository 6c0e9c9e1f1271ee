"""Literature-study inputs: delimited search exports, a digital-library export and XML records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import to_int_strict

# Field names of the semicolon-separated search exports, in file order.
PUBLICATION_FIELDS = ["id", "title", "abstract", "status", "year", "authors", "url_doi", "publisher", "search_topic"]
PUBLICATION_HEADER = ";".join(PUBLICATION_FIELDS)
# The digital-library export's header starts with this text.
LIBRARY_EXPORT_HEADER_PREFIX = "Document Title,"


def split_delimited(line, fields: list[str], sep: str, quoted: bool = True):
    """Split a text column into a struct of string fields.

    With ``quoted`` a field in double quotes may hold the separator and ``""`` stands for one
    quote. Without it the line is split at every separator. Missing trailing fields and empty
    fields are null; extra fields are ignored.
    """
    schema = ", ".join(f"`{f}` STRING" for f in fields)
    options = {"sep": sep, "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if quoted:
        options.update({"quote": '"', "escape": '"'})
    else:
        options.update({"quote": "\u0000"})
    return F.from_csv(line, schema, options)


def load_publications(lines: DataFrame, quoted: bool = True, line_col: str = "line") -> DataFrame:
    """Parse semicolon-separated publication exports into typed rows, skipping header lines.

    ``id`` is read as a 32-bit integer (null when it is not one); the other fields stay
    verbatim text. Any other input columns (such as ``source``) are kept in front.
    """
    line = F.col(line_col)
    rest = [c for c in lines.columns if c != line_col]
    parsed = lines.filter(line != PUBLICATION_HEADER).select(
        *rest, split_delimited(line, PUBLICATION_FIELDS, ";", quoted).alias("_f")
    )
    return parsed.select(
        *rest,
        to_int_strict(F.col("_f.id")).alias("id"),
        *[F.col(f"_f.{f}").alias(f) for f in PUBLICATION_FIELDS[1:]],
    )


def library_export_fields(lines: DataFrame, names: list[str], line_col: str = "line") -> DataFrame:
    """The first comma-separated fields of each non-header export line, under ``names``."""
    line = F.col(line_col)
    return lines.filter(~line.startswith(LIBRARY_EXPORT_HEADER_PREFIX)).select(split_delimited(line, names, ",").alias("f")).select("f.*")


def library_export_titles(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The ``Document Title`` (first comma-separated field) of each non-header export line."""
    return library_export_fields(lines, ["document_title"], line_col)


def first_element_text(record, tag: str):
    """Text between the first ``<tag>`` and the first ``</tag>`` after it, across lines.

    Kept verbatim (entities are not decoded, nothing is trimmed); null when there is no such
    element, the empty string for an empty one.
    """
    return F.get(F.regexp_extract_all(record, F.lit(f"(?s)<{tag}>(.*?)</{tag}>"), 1), 0)


def extract_record_fields(
    records: DataFrame, fields: dict[str, str], record_col: str = "record", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One column per child element of an XML record, behind the columns in ``keep``; ``int`` fields
    are read strictly."""
    rec = F.col(record_col)
    cols = []
    for name, typ in fields.items():
        value = first_element_text(rec, name)
        if typ in ("int", "long"):
            value = to_int_strict(value, typ)
        cols.append(value.alias(name))
    return records.select(*keep, *cols)
