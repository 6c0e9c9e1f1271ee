"""Parsing-heavy jobs on the small tables with nulls, repeated rows and repeated keys, against
their DuckDB SQL."""

import pytest

from keelson.plans import corpus, forum, logs, posts, prices, publications
from tests.conftest import TABLES, as_sorted_rows

CASES = [
    (forum.validate_comments, forum.VALIDATE_COMMENTS_SQL),
    (forum.comment_time_range_by_user, forum.COMMENT_TIME_RANGE_BY_USER_SQL),
    (forum.current_users, forum.CURRENT_USERS_SQL),
    (forum.users_by_state, forum.USERS_BY_STATE_SQL),
    (forum.top_ten_reputation, forum.TOP_TEN_REPUTATION_SQL),
    (logs.load_common_log, logs.LOAD_COMMON_LOG_SQL),
    (logs.load_combined_log, logs.LOAD_COMBINED_LOG_SQL),
    (logs.visitor_sessions, logs.VISITOR_SESSIONS_SQL),
    (logs.service_response_times, logs.SERVICE_RESPONSE_TIMES_SQL),
    (posts.parse_post_dump, posts.PARSE_POST_DUMP_SQL),
    (posts.bin_posts_by_tag, posts.BIN_POSTS_BY_TAG_SQL),
    (publications.load_publications, publications.LOAD_PUBLICATIONS_SQL),
    (publications.xml_records_to_tsv, publications.XML_RECORDS_TO_TSV_SQL),
    (publications.titles_in_all_topics_join, publications.TITLES_IN_ALL_TOPICS_JOIN_SQL),
    (corpus.merge_deduplicate_publications, corpus.MERGE_DEDUPLICATE_PUBLICATIONS_SQL),
    (prices.monthly_price_range_by_symbol, prices.MONTHLY_PRICE_RANGE_BY_SYMBOL_SQL),
]


@pytest.fixture(scope="module")
def odd(data_root):
    duckdb = pytest.importorskip("duckdb")
    path = f"{data_root}/odd"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql):
    path, con = odd
    df = job(spark, path)
    assert as_sorted_rows(df.collect()) == as_sorted_rows(con.execute(sql).fetchall())
