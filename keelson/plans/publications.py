"""Jobs over the literature-study exports: loading, screening, topic routing and conversion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.filters import filter_phrases
from keelson.operators.organize import in_all_topics, split_by_topic
from keelson.operators.summarize import collect_by_key, count_rows
from keelson.session import stage_table, work_dir
from keelson.sinks import read_tsv, write_tsv
from keelson.sources.publications import extract_record_fields, library_export_titles
from keelson.sources.publications import load_publications as parse_publications
from keelson.sources.text import read_xml_records
from keelson.tables import read_table

# Study phrases of the publication screening; a match needs a space on each side.
STUDY_PHRASES = [
    "resource allocation",
    "resource provisioning",
    "wireless network",
    "sensor network",
    "sensors network",
    "virtual machine",
    "resource management",
    "elastic environment",
    "service replication",
    "grid computing",
    "resource scheduling",
]

# Study topics of the library export and the phrases that put a title in each.
STUDY_TOPICS = {
    "qos": ["non-functional", "non functional", "quality", "QoS", "NF"],
    "policy": [
        "property",
        "requirement",
        "aspect",
        "attribute",
        "parameter",
        "concern",
        "constraint",
        "approach",
        "policy",
        "contract",
    ],
    "services": ["web service", "service composition", "service based application", "service-based application"],
}

# Child elements of an XML publication record and their types.
RECORD_FIELDS = {"title": "string", "abstract": "string", "year": "int", "publisher": "string"}


def publications(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_publications(read_table(spark, data_dir, "publication_lines"))


def load_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semicolon-separated exports as typed rows; quotes honoured, header lines skipped."""
    return publications(spark, data_dir)


def count_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of loaded publication records."""
    return count_rows(publications(spark, data_dir), "publications")


def screened(rows: DataFrame, phrases=STUDY_PHRASES) -> DataFrame:
    return filter_phrases(rows, {"title": phrases, "abstract": phrases})


def ids_by_authors(rows: DataFrame) -> DataFrame:
    """Ids per exact authors string, nulls kept and sorted first."""
    return collect_by_key(rows, "authors", "id", "ids")


def screen_publications_job(rows: DataFrame, out_dir: str, phrases=STUDY_PHRASES) -> None:
    """From one load, write matching ids and titles, matching ids and abstracts, and ids per
    authors string (over all rows) as three tab-separated outputs under ``out_dir``.

    The columns in use are staged in the shared folder, so the input is parsed once for the three
    outputs.
    """
    rows = stage_table(rows.select("id", "title", "abstract", "authors"), "loaded-publications")
    matches = screened(rows, phrases)
    write_tsv(matches.select("id", "title"), f"{out_dir}/title")
    write_tsv(matches.select("id", "abstract"), f"{out_dir}/abstract")
    grouped = ids_by_authors(rows).select("authors", F.to_json("ids").alias("ids"))
    write_tsv(grouped, f"{out_dir}/authors-group")


def screen_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and title of every record whose title or abstract names a study phrase, read back from
    the written titles; the job also writes the abstract and authors outputs from the same load."""
    rows, out = publications(spark, data_dir), work_dir(spark, "screened-publications")
    screen_publications_job(rows, out)
    return read_tsv(spark, f"{out}/title", rows.select("id", "title").schema)


def screen_publication_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and abstract of every record whose title or abstract names a study phrase."""
    return screened(publications(spark, data_dir)).select("id", "abstract")


def publication_ids_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each exact authors string, the sorted ids of all loaded records (nulls first)."""
    return ids_by_authors(publications(spark, data_dir))


def xml_records_to_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """XML publication records as rows of title, abstract, year and publisher, written as
    tab-separated text and read back from it."""
    rows = extract_record_fields(read_table(spark, data_dir, "pub_records_xml"), RECORD_FIELDS)
    out = out_dir or work_dir(spark, "xml-records")
    write_tsv(rows, out)
    return read_tsv(spark, out, rows.schema)


def convert_xml_files(spark: SparkSession, src: str, dst: str, row_tag: str = "record", fields=RECORD_FIELDS) -> DataFrame:
    """Convert a folder of XML files holding ``<row_tag>`` records to tab-separated rows of the
    given child fields, in one folder ``file=<name>`` per file under ``dst``.

    Returns, per file, ``records`` and how many of them are ``incomplete``, that is, lack a field
    or have one that can't be read. The counts come from the written rows, so the XML is read once.
    """
    records = read_xml_records(spark, src, row_tag, file="file")
    rows = extract_record_fields(records, fields, keep=("file",))
    write_tsv(rows, dst, partition_by=["file"])
    columns = ", ".join(f"`{name}` {kind}" for name, kind in fields.items())
    written = read_tsv(spark, dst, f"{columns}, file string")
    incomplete = reduce(Column.__or__, [F.col(name).isNull() for name in fields])
    return written.groupBy("file").agg(F.count("*").alias("records"), F.count_if(incomplete).alias("incomplete"))


def export_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_export_titles(read_table(spark, data_dir, "library_export_lines"))


def publications_by_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each exported title routed to every study topic it matches, one output folder per
    topic; titles matching no topic vanish."""
    routed = split_by_topic(export_titles(spark, data_dir), "document_title", STUDY_TOPICS)
    out = out_dir or work_dir(spark, "titles-by-topic")
    routed.write.partitionBy("topic").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).select("topic", "document_title")


def titles_in_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct exported titles that belong to every study topic (one scan, no join)."""
    titles = export_titles(spark, data_dir)
    return titles.filter(in_all_topics("document_title", STUDY_TOPICS)).distinct()


def titles_in_all_topics_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles in all topics with the multiplicity of joining all title rows with each topic's
    rows: a title on n lines gives n to the power (1 + number of topics) rows.

    Each side of the join is reduced to a count per title first, so the join multiplies
    counts instead of rows, and only the final rows are generated.
    """
    titles = export_titles(spark, data_dir).filter(F.col("document_title").isNotNull())
    counts = titles.groupBy("document_title").agg(F.count(F.lit(1)).alias("n"))
    joined = counts
    for topic, phrases in STUDY_TOPICS.items():
        side = titles.filter(in_all_topics("document_title", {topic: phrases})).groupBy("document_title").agg(
            F.count(F.lit(1)).alias(f"n_{topic}")
        )
        joined = joined.join(side, "document_title")
    # One count at a time, so no row ever holds more than the lines of one title.
    for count in ["n", *(f"n_{topic}" for topic in STUDY_TOPICS)]:
        joined = joined.withColumn(count, F.explode(F.sequence(F.lit(1).cast("long"), count)))
    return joined.select("document_title")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw ``publication_lines`` and ``library_export_lines`` tables.

# Fields split at separators outside double quotes, then unquoted with "" read as ".
_FIELD_RE = '(?:^|;)("(?:[^"]|"")*"|[^;"]*|[^;]*)'
_UNQUOTE = (
    "NULLIF(CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
    "THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END, '')"
)


def _field(i: int) -> str:
    return _UNQUOTE.format(f=f"f[{i}]")


LOAD_PUBLICATIONS_SQL = f"""
SELECT source,
  CASE WHEN regexp_full_match({_field(1)}, '[+-]?[0-9]+') THEN TRY_CAST({_field(1)} AS INTEGER) END AS id,
  {_field(2)} AS title, {_field(3)} AS abstract, {_field(4)} AS status, {_field(5)} AS year,
  {_field(6)} AS authors, {_field(7)} AS url_doi, {_field(8)} AS publisher, {_field(9)} AS search_topic
FROM (SELECT source, regexp_extract_all(line, '{_FIELD_RE}', 1) AS f
      FROM publication_lines WHERE line <> '{';'.join(['id', 'title', 'abstract', 'status', 'year', 'authors', 'url_doi', 'publisher', 'search_topic'])}')
"""

COUNT_PUBLICATIONS_SQL = f"SELECT count(*) AS publications FROM ({LOAD_PUBLICATIONS_SQL})"

_STUDY_MATCH = " OR ".join(
    f"coalesce(contains(title, ' {p} '), false) OR coalesce(contains(abstract, ' {p} '), false)" for p in STUDY_PHRASES
)

SCREEN_PUBLICATIONS_SQL = f"SELECT id, title FROM ({LOAD_PUBLICATIONS_SQL}) WHERE {_STUDY_MATCH}"
SCREEN_PUBLICATION_ABSTRACTS_SQL = f"SELECT id, abstract FROM ({LOAD_PUBLICATIONS_SQL}) WHERE {_STUDY_MATCH}"

PUBLICATION_IDS_BY_AUTHORS_SQL = f"""
SELECT authors, list(id ORDER BY id ASC NULLS FIRST) AS ids FROM ({LOAD_PUBLICATIONS_SQL}) GROUP BY authors
"""


def element_sql(tag: str) -> str:
    return (
        f"CASE WHEN regexp_matches(record, '(?s)<{tag}>.*?</{tag}>') "
        f"THEN regexp_extract(record, '(?s)<{tag}>(.*?)</{tag}>', 1) END"
    )


XML_RECORDS_TO_TSV_SQL = f"""
SELECT {element_sql('title')} AS title, {element_sql('abstract')} AS abstract,
  CASE WHEN regexp_full_match({element_sql('year')}, '[+-]?[0-9]+') THEN TRY_CAST({element_sql('year')} AS INTEGER) END AS year,
  {element_sql('publisher')} AS publisher
FROM pub_records_xml
"""

_TITLES_SQL = """
SELECT NULLIF(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
  THEN replace(f[2:-2], '""', '"') ELSE f END, '') AS document_title
FROM (SELECT regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*|[^,]*)', 1) AS f
      FROM library_export_lines WHERE NOT starts_with(line, 'Document Title,'))
"""


def _topic_sql(phrases) -> str:
    return "(" + " OR ".join(f"coalesce(contains(document_title, ' {p} '), false)" for p in phrases) + ")"


PUBLICATIONS_BY_TOPIC_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS topic, document_title FROM ({_TITLES_SQL}) WHERE {_topic_sql(ps)}" for t, ps in STUDY_TOPICS.items()
)

TITLES_IN_ALL_TOPICS_SQL = (
    f"SELECT DISTINCT document_title FROM ({_TITLES_SQL}) WHERE "
    + " AND ".join(_topic_sql(ps) for ps in STUDY_TOPICS.values())
)

TITLES_IN_ALL_TOPICS_JOIN_SQL = f"""
WITH t AS ({_TITLES_SQL}),
q AS (SELECT document_title FROM t WHERE {_topic_sql(STUDY_TOPICS['qos'])}),
p AS (SELECT document_title FROM t WHERE {_topic_sql(STUDY_TOPICS['policy'])}),
s AS (SELECT document_title FROM t WHERE {_topic_sql(STUDY_TOPICS['services'])})
SELECT t.document_title FROM t
JOIN q ON t.document_title = q.document_title
JOIN p ON t.document_title = p.document_title
JOIN s ON t.document_title = s.document_title
"""
