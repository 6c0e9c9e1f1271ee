"""Each job on the sf0.01 tables against its DuckDB reference SQL over the same raw tables."""

import pytest

from keelson.plans import activity, corpus, forum, forum_joins, key_value, logs, posts, prices, publications, questions, search
from tests.conftest import as_sorted_rows

CASES = [
    (forum.validate_comments, forum.VALIDATE_COMMENTS_SQL),
    (forum.comment_time_range_by_user, forum.COMMENT_TIME_RANGE_BY_USER_SQL),
    (forum.reputable_commenter_time_range, forum.REPUTABLE_COMMENTER_TIME_RANGE_SQL),
    (forum.current_users, forum.CURRENT_USERS_SQL),
    (forum.comment_length_avg_by_hour, forum.COMMENT_LENGTH_AVG_BY_HOUR_SQL),
    (forum.comment_length_median_by_hour, forum.COMMENT_LENGTH_MEDIAN_BY_HOUR_SQL),
    (forum.comment_length_median_by_hour_from_counts, forum.COMMENT_LENGTH_MEDIAN_BY_HOUR_SQL),
    (forum.users_by_state, forum.USERS_BY_STATE_SQL),
    (forum.comments_by_user_state, forum.COMMENTS_BY_USER_STATE_SQL),
    (forum.top_commenters, forum.TOP_COMMENTERS_SQL),
    (forum.top_ten_reputation, forum.TOP_TEN_REPUTATION_SQL),
    (forum.distinct_commenter_ids, forum.DISTINCT_COMMENTER_IDS_SQL),
    (forum.unique_commenter_count, forum.UNIQUE_COMMENTER_COUNT_SQL),
    (forum.distributed_grep_comments, forum.DISTRIBUTED_GREP_COMMENTS_SQL),
    (forum.partition_users_by_year, forum.PARTITION_USERS_BY_YEAR_SQL),
    (forum.users_by_last_access_year, forum.USERS_BY_LAST_ACCESS_YEAR_SQL),
    (forum.reputable_user_comments, forum.REPUTABLE_USER_COMMENTS_SQL),
    (forum_joins.users_comments_inner_join, forum_joins.USERS_COMMENTS_INNER_JOIN_SQL),
    (forum_joins.users_comments_left_join, forum_joins.USERS_COMMENTS_LEFT_JOIN_SQL),
    (forum_joins.users_comments_right_join, forum_joins.USERS_COMMENTS_RIGHT_JOIN_SQL),
    (forum_joins.users_comments_full_join, forum_joins.USERS_COMMENTS_FULL_JOIN_SQL),
    (forum_joins.users_comments_unmatched, forum_joins.USERS_COMMENTS_UNMATCHED_SQL),
    (forum_joins.comments_with_user_broadcast, forum_joins.COMMENTS_WITH_USER_BROADCAST_SQL),
    (forum_joins.comments_with_optional_user_broadcast, forum_joins.COMMENTS_WITH_OPTIONAL_USER_BROADCAST_SQL),
    (forum_joins.users_comments_bucketed_inner, forum_joins.USERS_COMMENTS_INNER_JOIN_SQL),
    (forum_joins.users_comments_bucketed_outer, forum_joins.USERS_COMMENTS_FULL_JOIN_SQL),
    (logs.load_common_log, logs.LOAD_COMMON_LOG_SQL),
    (logs.load_combined_log, logs.LOAD_COMBINED_LOG_SQL),
    (logs.daily_unique_visitors, logs.DAILY_UNIQUE_VISITORS_SQL),
    (logs.hourly_status_counts, logs.HOURLY_STATUS_COUNTS_SQL),
    (logs.top_uris_by_day, logs.TOP_URIS_BY_DAY_SQL),
    (logs.visitor_sessions, logs.VISITOR_SESSIONS_SQL),
    (logs.page_transitions, logs.PAGE_TRANSITIONS_SQL),
    (logs.archive_access_log, logs.ARCHIVE_ACCESS_LOG_SQL),
    (logs.compare_monthly_traffic, logs.COMPARE_MONTHLY_TRAFFIC_SQL),
    (logs.load_service_log, logs.LOAD_SERVICE_LOG_SQL),
    (logs.filter_service_log_lines, logs.FILTER_SERVICE_LOG_LINES_SQL),
    (logs.service_response_times, logs.SERVICE_RESPONSE_TIMES_SQL),
    (logs.service_response_time_percentiles, logs.SERVICE_RESPONSE_TIME_PERCENTILES_SQL),
    (forum.comment_activity_by_month, forum.COMMENT_ACTIVITY_BY_MONTH_SQL),
    (logs.access_log_parse_summary, logs.ACCESS_LOG_PARSE_SUMMARY_SQL),
    (publications.load_publications, publications.LOAD_PUBLICATIONS_SQL),
    (publications.count_publications, publications.COUNT_PUBLICATIONS_SQL),
    (publications.screen_publications, publications.SCREEN_PUBLICATIONS_SQL),
    (publications.screen_publication_abstracts, publications.SCREEN_PUBLICATION_ABSTRACTS_SQL),
    (publications.publication_ids_by_authors, publications.PUBLICATION_IDS_BY_AUTHORS_SQL),
    (publications.xml_records_to_tsv, publications.XML_RECORDS_TO_TSV_SQL),
    (publications.publications_by_topic, publications.PUBLICATIONS_BY_TOPIC_SQL),
    (publications.titles_in_all_topics, publications.TITLES_IN_ALL_TOPICS_SQL),
    (publications.titles_in_all_topics_join, publications.TITLES_IN_ALL_TOPICS_JOIN_SQL),
    (prices.store_prices_as_documents, prices.STORE_PRICES_AS_DOCUMENTS_SQL),
    (prices.daily_price_documents_by_symbol, prices.DAILY_PRICE_DOCUMENTS_BY_SYMBOL_SQL),
    (key_value.key_value_text_join, key_value.KEY_VALUE_TEXT_JOIN_SQL),
    (prices.monthly_price_range_by_symbol, prices.MONTHLY_PRICE_RANGE_BY_SYMBOL_SQL),
    (corpus.boolean_search_publications, corpus.BOOLEAN_SEARCH_PUBLICATIONS_SQL),
    (corpus.merge_deduplicate_publications, corpus.MERGE_DEDUPLICATE_PUBLICATIONS_SQL),
    (corpus.merge_study_sources, corpus.MERGE_STUDY_SOURCES_SQL),
    (questions.export_question_threads, questions.EXPORT_QUESTION_THREADS_SQL),
    (questions.answer_times_by_tag, questions.ANSWER_TIMES_BY_TAG_SQL),
    (corpus.screening_tally, corpus.SCREENING_TALLY_SQL),
    (corpus.facet_crosstab, corpus.FACET_CROSSTAB_SQL),
    (corpus.facet_trend, corpus.FACET_TREND_SQL),
    (posts.parse_post_dump, posts.PARSE_POST_DUMP_SQL),
    (posts.first_wikipedia_link, posts.FIRST_WIKIPEDIA_LINK_SQL),
    (posts.wikipedia_link_index, posts.WIKIPEDIA_LINK_INDEX_SQL),
    (posts.top_wikipedia_links, posts.TOP_WIKIPEDIA_LINKS_SQL),
    (posts.bin_posts_by_tag, posts.BIN_POSTS_BY_TAG_SQL),
    (posts.post_bin_counts, posts.POST_BIN_COUNTS_SQL),
    (posts.comment_stats_by_post_bin, posts.COMMENT_STATS_BY_POST_BIN_SQL),
    (activity.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    (activity.contributor_retention, activity.CONTRIBUTOR_RETENTION_SQL),
    (activity.check_forum_references, activity.CHECK_FORUM_REFERENCES_SQL),
    (search.search_posts, search.SEARCH_POSTS_SQL),
    (logs.peak_active_visitors, logs.PEAK_ACTIVE_VISITORS_SQL),
    (corpus.select_study_works, corpus.SELECT_STUDY_WORKS_SQL),
    (prices.stock_risk_summary, prices.STOCK_RISK_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    expected = duck.execute(sql)
    names = [d[0] for d in expected.description]
    assert names == df.columns
    assert as_sorted_rows(df.collect()) == as_sorted_rows(expected.fetchall())
