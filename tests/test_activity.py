"""Activity and reference jobs on small inputs with results written by hand. All rows are made up."""

import gzip

from keelson.plans import activity, corpus, logs, prices, search
from keelson.sinks import read_tsv


def test_activity_from_raw_row_files(spark, tmp_path):
    posts = tmp_path / "posts.xml"
    posts.write_text(
        '<?xml version="1.0"?>\n<posts>\n'
        '<row Id="1" PostTypeId="1" OwnerUserId="7" CreationDate="2020-01-02T00:00:00.000" />\n'
        '<row Id="2" PostTypeId="2" ParentId="1" OwnerUserId="8" CreationDate="bad" />\n'
        '<row Id="2" PostTypeId="2" ParentId="1" OwnerUserId="8" CreationDate="bad" />\n</posts>\n'
    )
    comments = tmp_path / "comments.xml"
    comments.write_text(
        '<row Id="5" PostId="1" Text="a &lt; b" UserId="7" CreationDate="2019-05-01T10:00:00.250" />\n'
        '<row Id="6" PostId="1" Text="x" CreationDate="2019-01-01T10:00:00.000" />\n'
    )
    users = tmp_path / "users.xml.gz"
    users.write_bytes(gzip.compress(b"".join(b'<row Id="%d" Reputation="%d" DisplayName="n" />\n' % r for r in [(7, 70), (8, 80), (9, 90)])))
    found = activity.user_activity_summary(spark, "", str(posts), str(comments), str(users))
    times = "date_format(first_active, 'yyyy-MM-dd HH:mm:ss.SSS')", "date_format(last_active, 'yyyy-MM-dd')"
    rows = found.selectExpr("id", "reputation", "questions", "answers", "comments", *times).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [
        (7, 70, 1, 0, 1, "2019-05-01 10:00:00.250", "2020-01-02"), (8, 80, 0, 1, 0, None, None), (9, 90, 0, 0, 0, None, None),
    ]


def test_broken_references_are_written(spark, sf001, tmp_path):
    counts = activity.check_forum_references(spark, sf001, out_dir=str(tmp_path / "broken")).collect()
    written = read_tsv(spark, str(tmp_path / "broken"), "reference string, id long, missing_id long").groupBy("reference").count()
    assert dict(written.collect()) == {r["reference"]: r["broken"] for r in counts if r["broken"]}


def test_peak_visitors_over_midnight(spark, tmp_path):
    line = '%s - - [%s +0000] "GET / HTTP/1.1" 200 1'
    seen = [("a", "01/Jul/2023:23:50:00"), ("b", "01/Jul/2023:23:20:00"), ("c", "02/Jul/2023:00:10:00"), ("c", "02/Jul/2023:00:20:00"), ("d", "02/Jul/2023:00:20:00")]
    spark.createDataFrame([(line % s,) for s in seen], "line string").write.parquet(str(tmp_path / "access_log.parquet"))
    found = logs.peak_active_visitors(spark, str(tmp_path)).selectExpr("cast(day AS string)", "peak", "date_format(peak_ts, 'HH:mm')")
    # "b" ends as "a" begins, and "a" ends as "d" begins.
    assert sorted(tuple(r) for r in found.collect()) == [("2023-07-01", 1, "23:20"), ("2023-07-02", 2, "00:10")]


def test_stock_risk_of_a_short_series(spark, tmp_path):
    days = [("X", "2020-01-01", "10"), ("X", "2020-01-02", "20.0"), ("X", "2020-01-03", "-"), ("X", "2020-01-04", "5"), ("X", "2020-01-04", "5"), ("Y", "2020-01-01", "1"), ("Z", "2020-01-01", "0")]
    spark.createDataFrame(days, "stock_symbol string, date string, stock_price_adj_close string").write.parquet(str(tmp_path / "daily_prices.parquet"))
    rows = {r[0]: tuple(r)[1:] for r in prices.stock_risk_summary(spark, str(tmp_path)).collect()}
    assert rows == {"X": (3, -0.5, (2 * 0.875**2) ** 0.5, 0.75), "Y": (1, 0.0, None, 0.0)}


def test_study_report_counts_all_works(spark, sf001, tmp_path):
    works = corpus.select_study_works(spark, sf001, out_dir=str(tmp_path / "study"))
    report = read_tsv(spark, str(tmp_path / "study/report"), "outcome string, records long, works long")
    counts = {r["outcome"]: r["works"] for r in report.collect()}
    assert counts.pop("all") == works.count() == sum(counts.values())


def test_search_reads_raw_dumps(spark, tmp_path):
    dump = tmp_path / "posts.xml"
    dump.write_text('<row Id="1" Title="Caf\u00c9 table" Body="&lt;b&gt;none&lt;/b&gt;" />\n<row Id="2" Body="&lt;table&gt; nothing" />\n', encoding="utf-8")
    found = search.search_posts(spark, "", ["caf\u00e9", "TABLE table", "absent"], dump_files=str(dump))
    assert sorted((r["phrase"], r["rank"], r["post_id"]) for r in found.collect()) == [("TABLE table", 1, 1), ("caf\u00e9", 1, 1)]
