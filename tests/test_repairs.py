"""Cases at the edges of the forum, log and publication jobs. All rows are made up for the tests."""

import pytest

from keelson.functions import format_iso_millis, xml_unescape
from keelson.operators.bloom import dense_bits
from keelson.operators.components import link_components
from keelson.operators.filters import sample_bernoulli
from keelson.operators.joins import bucketed_tables
from keelson.operators.ranking import range_sorted
from keelson.operators.sessions import sessionize
from keelson.plans import forum, logs, posts, publications
from keelson.session import work_dir
from keelson.sinks import write_ordered_files
from keelson.sources.forum import USER_SCHEMA, parse_post_dump
from keelson.sources.logs import load_combined_log, load_common_log


def test_a_long_chain_is_one_group(spark):
    links = spark.range(1, 1500).selectExpr("explode(array(id, id + 1)) AS node", "id AS via")
    assert [r["n"] for r in link_components(links, "node", "via").groupBy("cluster").count().toDF("c", "n").collect()] == [1500]


def test_row_lines_may_have_tabs_and_carriage_returns(spark):
    lines = spark.createDataFrame([('\t<row Id="7" PostTypeId="1" Body="a &#x110000; b" />\r',)], "line string")
    assert parse_post_dump(lines).count() == 1


def test_a_reference_to_no_character_stays(spark):
    texts = ["&#x110000; &amp;lt;", "&lt;", None, "&#xD800;&gt;&#0;&#57343;&#57344;", "a & b; &x; &#xZZ; &quot;", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    want = ["&#x110000; &lt;", "<", None, "&#xD800;>&#0;&#57343;\ue000", 'a & b; &x; &#xZZ; "', ""]
    assert [r[0] for r in df.select(xml_unescape("t")).collect()] == want


def test_log_lines_may_hold_line_separators(spark):
    line = '1.2.3.4 - - [01/Aug/2023:00:00:01 +0000] "GET / HTTP/1.1" 200 5'
    rows = [(line,), (line + "\r",), (line + ' "r" "an\u2028agent"',), (line + ' "r" "a \r"b\u0085"',), (line + "x",)]
    lines = spark.createDataFrame(rows, "line string")
    assert [r["bytes"] for r in load_common_log(lines).collect()] == [5, 5, 5, 5]
    assert [r["useragent"] for r in load_combined_log(lines).collect()] == ["an\u2028agent", 'a \r"b\u0085']


def test_a_small_batch_of_users_rewrites_only_its_buckets(spark):
    users = lambda rows: spark.createDataFrame([(i, rep, None, None, None, f"2020-01-{day:02d}T00:00:00.000", None) for i, rep, day in rows], USER_SCHEMA)
    store = work_dir(spark, "users")
    assert forum.read_user_store(spark, store).count() == 0
    forum.merge_user_batch(spark, store, users((i, 1, 5) for i in range(200)), "first", buckets=8)
    before = set(forum.read_user_store(spark, store).inputFiles())
    small = users([(7, 2, 6), (7, 3, 6), (9, 9, 4), (500, 4, 1)])
    touched = forum.merge_user_batch(spark, store, small, "second")
    after = forum.read_user_store(spark, store)
    assert len(before) == 8 and len(before - set(after.inputFiles())) == len(touched) <= 3
    assert forum.merge_user_batch(spark, store, small, "second") == touched
    forum.merge_user_batch(spark, store, users([]), "empty")
    got = {r["id"]: r["reputation"] for r in forum.read_user_store(spark, store).collect()}
    assert got == {i: 1 for i in range(200)} | {7: 3, 500: 4}


def test_equal_rows_draw_for_themselves(spark):
    kept = sample_bernoulli(spark.range(1000).selectExpr("1 AS a"), 50, seed=3).count()
    assert 400 < kept < 600


def test_written_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2015-03-08 02:30:00', TIMESTAMP_NTZ'2015-03-08 02:30:00.120')) AS t")
        assert [r[0] for r in times.select(format_iso_millis("t")).collect()] == ["2015-03-08T02:30:00.000", "2015-03-08T02:30:00.120"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_dense_filter_bits_follow_the_word_index(spark):
    bloom = spark.createDataFrame([(2, 5), (0, 9)], "word long, bits long")
    assert spark.range(1).select(dense_bits(bloom, 4)).first()[0] == [9, 0, 5, 0]


def test_each_bucket_is_one_file(spark):
    rows = spark.range(0, 1000, 1, 7)
    left, right = bucketed_tables(spark, rows, rows, "id", "id", 4, work_dir(spark, "buckets"), "one_file_per_bucket")
    assert len(left.inputFiles()) == 4 and len(right.inputFiles()) == 4


def test_many_copies_of_a_title_are_counted_one_at_a_time(spark, monkeypatch):
    titles = spark.range(12).selectExpr("' a QoS policy for web service use ' AS document_title")
    monkeypatch.setattr(publications, "export_titles", lambda *_: titles)
    assert publications.titles_in_all_topics_join(spark, "").count() == 12**4


@pytest.mark.parametrize("job", ["bins", "years"])
def test_nothing_routed_gives_no_rows(spark, job, tmp_path):
    if job == "bins":
        spark.createDataFrame([(1, "x")], "id long, line string").write.parquet(f"{tmp_path}/post_dump.parquet")
        assert posts.bin_posts_by_tag(spark, str(tmp_path)).count() == 0
    else:
        columns = "id long, reputation int, display_name string, location string, creation_date string, last_access_date string, about_me string"
        spark.createDataFrame([(1, 1, "a", "b", "N/A", "N/A", "c")], columns).write.parquet(f"{tmp_path}/forum_users.parquet")
        assert forum.partition_users_by_year(spark, str(tmp_path)).count() == 0


def test_log_fields_stay_verbatim(spark, tmp_path):
    start = '1.2.3.4 - bob [01/Jul/2023:10:00:00 +0200] "GET /a\u0001b HTTP/1.1" 200 -'
    lines = [f'{start} "" ""', f'{start} "http://x/ y" "a \\"b\\" c"', start, "not a log line"]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{tmp_path}/access_log.parquet")
    combined = logs.load_combined_log(spark, str(tmp_path)).select("addr", "uri", "bytes", "referer", "useragent").collect()
    assert sorted(map(tuple, combined)) == [
        ("1.2.3.4", "/a\u0001b", None, "", ""), ("1.2.3.4", "/a\u0001b", None, "http://x/ y", 'a \\"b\\" c'),
    ]
    assert [r["uri"] for r in logs.load_common_log(spark, str(tmp_path)).collect()] == ["/a\u0001b"] * 3


@pytest.mark.parametrize("keys", [0, 2, 50])
def test_ordered_output_has_the_number_of_files_asked_for(spark, keys, tmp_path):
    rows = spark.range(100).where(f"id < {keys} * 2").selectExpr(f"id % greatest({keys}, 1) AS k")
    write_ordered_files(range_sorted(rows, ["k"], 5), f"{tmp_path}/sorted", 5)
    written = spark.read.schema("k long").parquet(f"{tmp_path}/sorted")
    assert len(written.inputFiles()) == 5 and written.count() == min(2 * keys, 100)


def test_sessions_count_requests_of_the_same_second(spark):
    seconds = [0, 0, 0, 1800, 3601, 86_399, 86_401, None]
    events = spark.createDataFrame([("a", s) for s in seconds], "addr string, s long").selectExpr("addr", "timestamp_seconds(s) AS ts")
    got = sessionize(events, "addr", "ts").selectExpr("unix_seconds(session_start)", "unix_seconds(session_end)", "requests")
    assert sorted(map(tuple, got.collect())) == [(0, 1800, 4), (3601, 3601, 1), (86_399, 86_401, 2)]
