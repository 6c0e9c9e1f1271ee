"""The systematic-mapping study over the publication exports: search, merge, tallies, facets,
duplicate linking and a screening classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import full_match, strip_whitespace, title_key, to_int_strict, xml_unescape
from keelson.operators.classify import fit_text_classifier, score_text
from keelson.operators.components import link_components
from keelson.operators.dedupe import latest_per_key
from keelson.operators.filters import boolean_search
from keelson.plans.posts import unescape_sql
from keelson.plans.publications import LOAD_PUBLICATIONS_SQL, element_sql, publications
from keelson.session import work_dir
from keelson.sinks import write_tsv
from keelson.sources.publications import extract_record_fields, library_export_fields
from keelson.sources.text import read_xml_records
from keelson.tables import read_table

# Synonym groups and year range of the study's Boolean search.
SEARCH_GROUPS = [
    ["sensor network", "sensors network", "wireless network"],
    ["resource allocation", "resource scheduling", "resource management", "virtual machine"],
]
SEARCH_YEARS = (2010, 2014)
# Years of the works that the study screens.
STUDY_YEARS = (1998, 2014)
# Names for the first fields of the digital library's export.
LIBRARY_FIELDS = ["title", "authors", "affiliations", "publication", "date_added", "year"]
# Libraries in order of preference when the same work was exported by several.
SOURCE_PREFERENCE = ["ieee", "acm", "scopus", "springer"]


def keyed(rows: DataFrame) -> DataFrame:
    """Rows with a title, plus their normalized ``title_key``."""
    return rows.filter(F.col("title").isNotNull()).withColumn("title_key", title_key("title"))


def topic_labels(col: str = "search_topic"):
    """The trimmed, non-empty comma-separated parts of a topic list."""
    parts = F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda p: strip_whitespace(p))
    return F.filter(parts, lambda p: p != "")


def boolean_search_publications(
    spark: SparkSession, data_dir: str, groups=SEARCH_GROUPS, years=SEARCH_YEARS
) -> DataFrame:
    """Records matching a term of every synonym group in title or abstract within the years."""
    hits = boolean_search(publications(spark, data_dir), ["title", "abstract"], groups, "year", years)
    return hits.select("source", "id", "title", "year")


def merge_deduplicate_publications(spark: SparkSession, data_dir: str, preference=SOURCE_PREFERENCE) -> DataFrame:
    """One record per normalized title, from the most preferred library, smallest id first."""
    rows = keyed(publications(spark, data_dir))
    rank = F.array_position(F.array(*[F.lit(s) for s in preference]), F.col("source"))
    rank = F.when(rank == 0, F.lit(len(preference) + 1)).otherwise(rank)
    # latest_per_key keeps the greatest ordering, so preference and id are negated.
    order = [-rank, F.col("id").isNotNull(), -F.col("id")]
    best = latest_per_key(rows, "title_key", order)
    return best.select("title_key", "source", "id", "title", "year", "status", "url_doi")


def merge_study_sources(spark: SparkSession, data_dir: str, xml_dir: str | None = None) -> DataFrame:
    """One catalogue of works over all sources: the search exports, the digital library's export and
    the XML records, which are read from a folder of XML files if ``xml_dir`` is given.

    Each record is reduced to a source, title and year text first. Works are told apart by their
    normalized title; each has its ``sources``, its ``records`` and the first year that four digits state.
    """
    searches = publications(spark, data_dir).select("source", "title", "year")
    fields = library_export_fields(read_table(spark, data_dir, "library_export_lines"), LIBRARY_FIELDS)
    library = fields.select(F.lit("library").alias("source"), "title", "year")
    records = read_xml_records(spark, xml_dir) if xml_dir else read_table(spark, data_dir, "pub_records_xml")
    texts = extract_record_fields(records, {"title": "string", "year": "string"})
    xml = texts.select(F.lit("xml").alias("source"), xml_unescape("title").alias("title"), "year")
    works = keyed(searches.union(library).union(xml)).where("title_key <> ''")
    return works.groupBy("title_key").agg(
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.count("*").alias("records"),
        F.min(F.when(full_match("year", "[0-9]{4}"), F.col("year").cast("int"))).alias("first_year"),
    )


def select_study_works(spark: SparkSession, data_dir: str, years=STUDY_YEARS, out_dir: str | None = None) -> DataFrame:
    """Each distinct work of the study's years with its number of records and screening outcome.

    Records that disagree make a ``conflict``. Under ``out_dir`` go the works as ``works``, the
    included ones as ``collection``, and as ``report`` how many records were found and works are left,
    in all and per outcome.
    """
    year = F.when(full_match("year", "[0-9]{4}"), F.col("year").cast("int"))
    rows = keyed(publications(spark, data_dir)).where(year.between(*years)).where("title_key <> ''")
    has = lambda status: F.coalesce(F.bool_or(F.col("status") == status), F.lit(False))
    works = rows.groupBy("title_key").agg(F.count("*").alias("records"), has("included").alias("yes"), has("excluded").alias("no"))
    outcome = F.expr("CASE WHEN yes AND no THEN 'conflict' WHEN yes THEN 'included' WHEN no THEN 'excluded' ELSE 'undecided' END")
    works = works.select("title_key", "records", outcome.alias("outcome"))
    out = out_dir or work_dir(spark, "study-works")
    works.write.parquet(f"{out}/works")
    works = spark.read.schema(works.schema).parquet(f"{out}/works")
    write_tsv(works.where("outcome = 'included'").select("title_key", "records"), f"{out}/collection")
    report = works.rollup("outcome").agg(F.sum("records").alias("records"), F.count("*").alias("works"))
    write_tsv(report.withColumn("outcome", F.coalesce("outcome", F.lit("all"))), f"{out}/report")
    return works


def screening_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Included, excluded and total records per library, with a grand-total row (null source)."""
    rows = publications(spark, data_dir)
    return rows.rollup("source").agg(
        F.count_if(F.col("status") == "included").alias("included"),
        F.count_if(F.col("status") == "excluded").alias("excluded"),
        F.count(F.lit(1)).alias("total"),
    )


def facet_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works and share of all works for each (topic label, publisher) pair.

    Labels and publishers are reduced to distinct (work, value) pairs before they meet, so
    the join only pairs the few values of each work.
    """
    rows = keyed(publications(spark, data_dir))
    labels = rows.select("title_key", F.explode(topic_labels()).alias("label")).distinct()
    pubs = rows.filter(F.col("publisher").isNotNull()).select("title_key", "publisher").distinct()
    works = rows.select(F.count_distinct("title_key")).scalar()
    pairs = labels.join(pubs, "title_key").groupBy("label", "publisher").agg(F.count(F.lit(1)).alias("works"))
    return pairs.withColumn("percent", (F.col("works") * 100.0 / works).cast("double"))


def facet_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct works per topic label per integer publication year."""
    rows = keyed(publications(spark, data_dir)).withColumn("year", to_int_strict("year")).filter(
        F.col("year").isNotNull()
    )
    labelled = rows.select("year", "title_key", F.explode(topic_labels()).alias("label"))
    return labelled.groupBy("year", "label").agg(F.count_distinct("title_key").alias("works"))


def link_duplicate_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group normalized titles that share a DOI, transitively; each group is named by its least
    title key."""
    rows = keyed(publications(spark, data_dir))
    doi = F.lower(strip_whitespace("url_doi"))
    edges = rows.select("title_key", doi.alias("doi_key")).filter(
        F.col("doi_key").isNotNull() & (F.col("doi_key") != "")
    )
    return link_components(edges, "title_key", "doi_key", nodes=rows.select("title_key")).select(
        "title_key", "cluster"
    )


def screening_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn include/exclude from title and abstract on training rows and score held-out rows.

    Records with an id divisible by 5 are held out. The model is a Spark ML pipeline (word
    and bigram hashing features with IDF weights and logistic regression), trained on the
    cluster and stored under ``model_dir`` for reuse.
    """
    rows = publications(spark, data_dir).filter(
        F.col("id").isNotNull() & F.col("title").isNotNull() & F.col("status").isin("included", "excluded")
    )
    rows = rows.withColumn("label", (F.col("status") == "included").cast("double"))
    test = rows.filter(F.col("id") % 5 == 0)
    train = rows.filter(F.col("id") % 5 != 0)
    target = model_dir or work_dir(spark, "screening-model")
    fit_text_classifier(train, ["title", "abstract"]).write().save(target)
    # Scoring uses the stored model, as a later reuse would.
    scored = score_text(PipelineModel.load(target), test)
    return scored.select(
        "source",
        "id",
        "status",
        "score",
        F.when(F.col("score") >= 0.5, F.lit("included")).otherwise(F.lit("excluded")).alias("predicted"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw ``publication_lines`` table.

_TITLE_KEY_SQL = (
    "regexp_replace(regexp_replace(lower(title), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), '^ | $', '', 'g')"
)
_KEYED_SQL = f"SELECT *, {_TITLE_KEY_SQL} AS title_key FROM ({LOAD_PUBLICATIONS_SQL}) WHERE title IS NOT NULL"
_LABELS_SQL = (
    "list_filter(list_transform(string_split(coalesce(search_topic, ''), ','), "
    "lambda p: regexp_replace(p, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')), lambda p: p <> '')"
)


def _search_group_sql(group) -> str:
    terms = [t.lower() for t in group]
    return "(" + " OR ".join(
        f"coalesce(contains(lower(title), '{t}'), false) OR coalesce(contains(lower(abstract), '{t}'), false)"
        for t in terms
    ) + ")"


BOOLEAN_SEARCH_PUBLICATIONS_SQL = f"""
SELECT source, id, title, year FROM ({LOAD_PUBLICATIONS_SQL})
WHERE {' AND '.join(_search_group_sql(g) for g in SEARCH_GROUPS)}
  AND regexp_full_match(year, '[+-]?[0-9]+')
  AND TRY_CAST(year AS INTEGER) BETWEEN {SEARCH_YEARS[0]} AND {SEARCH_YEARS[1]}
"""

MERGE_DEDUPLICATE_PUBLICATIONS_SQL = f"""
SELECT title_key, source, id, title, year, status, url_doi FROM (
  SELECT *, row_number() OVER (PARTITION BY title_key ORDER BY
    coalesce(list_position({[s for s in SOURCE_PREFERENCE]}, source), {len(SOURCE_PREFERENCE) + 1}),
    id ASC NULLS LAST) AS rn
  FROM ({_KEYED_SQL})
) WHERE rn = 1
"""

SELECT_STUDY_WORKS_SQL = f"""
SELECT title_key, count(*) AS records, CASE
  WHEN count(*) FILTER (WHERE status = 'included') > 0 AND count(*) FILTER (WHERE status = 'excluded') > 0 THEN 'conflict'
  WHEN count(*) FILTER (WHERE status = 'included') > 0 THEN 'included'
  WHEN count(*) FILTER (WHERE status = 'excluded') > 0 THEN 'excluded' ELSE 'undecided' END AS outcome
FROM ({_KEYED_SQL}) WHERE title_key <> '' AND regexp_full_match(year, '[0-9]{{4}}') AND year BETWEEN '1998' AND '2014'
GROUP BY title_key
"""

SCREENING_TALLY_SQL = f"""
SELECT source, count(*) FILTER (WHERE status = 'included') AS included,
       count(*) FILTER (WHERE status = 'excluded') AS excluded, count(*) AS total
FROM ({LOAD_PUBLICATIONS_SQL}) GROUP BY ROLLUP (source)
"""

FACET_CROSSTAB_SQL = f"""
WITH k AS ({_KEYED_SQL}),
l AS (SELECT DISTINCT title_key, unnest({_LABELS_SQL}) AS label FROM k),
p AS (SELECT DISTINCT title_key, publisher FROM k WHERE publisher IS NOT NULL),
n AS (SELECT count(DISTINCT title_key) AS works FROM k)
SELECT label, publisher, count(*) AS works, count(*) * 100.0 / (SELECT works FROM n) AS percent
FROM l JOIN p USING (title_key) GROUP BY label, publisher
"""

FACET_TREND_SQL = f"""
WITH k AS (
  SELECT title_key, TRY_CAST(year AS INTEGER) AS year, search_topic FROM ({_KEYED_SQL})
  WHERE regexp_full_match(year, '[+-]?[0-9]+')
)
SELECT year, label, count(DISTINCT title_key) AS works
FROM (SELECT year, title_key, unnest({_LABELS_SQL}) AS label FROM k) WHERE year IS NOT NULL
GROUP BY year, label
"""

_LIBRARY_FIELD_SQL = (
    "NULLIF(CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
    "THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END, '')"
)
MERGE_STUDY_SOURCES_SQL = f"""
WITH r AS (
  SELECT source, title, year FROM ({LOAD_PUBLICATIONS_SQL})
  UNION ALL SELECT 'library', {_LIBRARY_FIELD_SQL.format(f='f[1]')}, {_LIBRARY_FIELD_SQL.format(f='f[6]')}
  FROM (SELECT regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*|[^,]*)', 1) AS f
        FROM library_export_lines WHERE NOT starts_with(line, 'Document Title,'))
  UNION ALL SELECT 'xml', {unescape_sql(element_sql('title'))}, {element_sql('year')} FROM pub_records_xml)
SELECT {_TITLE_KEY_SQL} AS title_key, list(DISTINCT source ORDER BY source) AS sources, count(*) AS records,
  min(CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN CAST(year AS INTEGER) END) AS first_year
FROM r WHERE {_TITLE_KEY_SQL} <> '' GROUP BY 1
"""
