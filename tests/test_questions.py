"""Threads, answer times, expert ranking and the study catalogue on small made-up tables."""

import datetime as dt
import gzip
import json

import numpy as np
import pytest

from keelson.operators import link_rank
from keelson.operators.link_rank import link_authority
from keelson.plans import corpus, forum_joins, posts, publications, questions
from keelson.session import stage_table, work_dir


def row(**attributes):
    return "  <row " + " ".join(f'{k}="{v}"' for k, v in attributes.items()) + " />"


def at(day, second=0, millis=0):
    return f"2020-01-{day:02d}T00:00:{second:02d}.{millis:03d}"


DUMP = [
    "﻿<?xml version='1.0'?>",
    "<posts>",
    row(Id=1, PostTypeId=1, CreationDate=at(1), Title="A &amp; B", Body="q1", OwnerUserId=10, Tags="&lt;Pig&gt;&lt;pig&gt;&lt;hive&gt;&lt;&gt;"),
    row(Id=2, PostTypeId=2, ParentId=1, CreationDate=at(1, 5), Score=3, Body="late", OwnerUserId=11),
    row(Id=3, PostTypeId=2, ParentId=1, CreationDate=at(1, 1, 500), Score=1, Body="first", OwnerUserId=10),
    row(Id=4, PostTypeId=1, CreationDate=at(2), Title="C", Body="q2", OwnerUserId=11, Tags="&lt;pig&gt;"),
    row(Id=5, PostTypeId=2, ParentId=99, CreationDate=at(3), Body="to nobody", OwnerUserId=12),
    row(Id=6, PostTypeId=2, ParentId=4, Body="no date", OwnerUserId=10),
    row(Id=7, PostTypeId=1, Body="q3", Tags="&lt;old&gt;"),
    row(PostTypeId=1, Body="no id", Tags="&lt;pig&gt;"),
    row(Id=8, PostTypeId=5, ParentId=1, Body="a wiki page"),
    "</posts>",
]
COMMENTS = [
    (21, 1, 0, "to the question", at(4), 11),
    (20, 1, 0, None, at(4), None),
    (22, 3, 5, "to the answer", "never", 10),
    (22, 3, 6, "to the answer", "never", 10),
    (23, 8, 0, "to a wiki page", at(4), 11),
]


@pytest.fixture(scope="module")
def forum_dir(spark):
    folder = work_dir(spark, "small-forum")
    lines = [(line,) for line in DUMP + DUMP[2:8]]
    spark.createDataFrame(lines, "line string").repartition(3).write.parquet(f"{folder}/post_dump.parquet")
    schema = "id long, post_id long, score int, text string, creation_date string, user_id long"
    spark.createDataFrame(COMMENTS + COMMENTS[:2], schema).repartition(2).write.parquet(f"{folder}/forum_comments.parquet")
    return folder


@pytest.fixture(scope="module")
def dump_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("dump")
    (folder / "a.xml").write_text("\n".join(DUMP[:5]) + "\r\n", encoding="utf-8")
    with gzip.open(folder / "b.xml.gz", "wt", encoding="utf-8") as file:
        file.write("\n".join(DUMP[5:]))
    return str(folder)


def test_threads_nest_answers_and_comments(spark, forum_dir):
    out = work_dir(spark, "threads")
    got = {r["question_id"]: r for r in questions.export_question_threads(spark, forum_dir, out_dir=out).collect()}
    assert set(got) == {1, 4, 7}
    one = got[1]
    assert (one["title"], one["body"]) == ("A & B", "q1")
    assert [tuple(c) for c in one["comments"]] == [(20, None, at(4), 0, None), (21, 11, at(4), 0, "to the question")]
    assert [(a["id"], a["owner_user_id"], a["score"], a["body"]) for a in one["answers"]] == [(2, 11, 3, "late"), (3, 10, 1, "first")]
    assert one["answers"][1]["creation_date"] == dt.datetime(2020, 1, 1, 0, 0, 1, 500_000)
    assert one["answers"][0]["comments"] == [] and [c["score"] for c in one["answers"][1]["comments"]] == [5, 6]
    assert got[7]["title"] is None and got[7]["comments"] == [] == got[7]["answers"]
    documents = [json.loads(r["value"]) for r in spark.read.text(out).collect()]
    assert sorted(d["question_id"] for d in documents) == [1, 4, 7]


def test_answer_times_by_tag(spark, forum_dir):
    got = {tuple(r) for r in questions.answer_times_by_tag(spark, forum_dir).collect()}
    assert got == {("pig", 2, 2, 1.5), ("hive", 1, 1, 1.5), ("old", 1, 0, None)}


def test_posts_jobs_read_raw_dump_files(spark, forum_dir, dump_folder):
    assert posts.parse_post_dump(spark, "", dump_files=dump_folder).count() == 9
    from_files = questions.answer_times_by_tag(spark, "", dump_files=dump_folder).collect()
    assert {tuple(r) for r in from_files} == {tuple(r) for r in questions.answer_times_by_tag(spark, forum_dir).collect()}
    bins = posts.post_bin_counts(spark, "", dump_files=dump_folder).collect()
    assert {tuple(r) for r in bins} == {("pig-tag", 4), ("hive-tag", 1)}


def test_answering_gives_authority(spark, forum_dir):
    # 11 answered 10 and 10 answered 11; own answers and unknown questions make no link.
    got = {r["user_id"]: r["authority"] for r in questions.rank_answering_users(spark, forum_dir).collect()}
    assert got == {10: pytest.approx(0.5), 11: pytest.approx(0.5)}


def test_authority_equals_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    links = {(int(a), int(b)) for a, b in zip(rng.integers(0, 40, 150) ** 2 // 40, rng.integers(0, 60, 150))}
    links |= {(100, 101), (101, 102), (102, 100), (0, 103)}
    nodes = sorted({n for link in links for n in link})
    place = {n: i for i, n in enumerate(nodes)}
    passes = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        passes[place[b], place[a]] = 1
    fan_out = passes.sum(axis=0)
    passes = np.where(fan_out > 0, passes / np.maximum(fan_out, 1), 1 / len(nodes))
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passes, np.full(len(nodes), 0.15 / len(nodes)))
    table = spark.createDataFrame([*links, *list(links)[:20], (None, 1), (1, None)], "a long, b long")
    got = {r["node"]: r["authority"] for r in link_authority(table, "a", "b").collect()}
    assert set(got) == set(nodes) and sum(got.values()) == pytest.approx(1)
    assert all(got[n] == pytest.approx(want[i], rel=1e-3) for n, i in place.items())
    assert link_authority(table.limit(0), "a", "b").count() == 0
    with pytest.raises(ArithmeticError):
        link_authority(table, "a", "b", max_steps=5)


def test_authorities_are_not_broadcast(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage_table(df, name)

    monkeypatch.setattr(link_rank, "stage_table", noted)
    link_authority(spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "a long, b long"), "a", "b")
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)


XML = ["<record><title>On  Pigs &amp;lt; &#x110000;</title><abstract>a</abstract><year>2011</year><publisher>p</publisher></record>",
       "<record>\n<title>Other</title><abstract></abstract>\n<year>MMXII</year></record>"]


def test_study_catalogue_names_all_sources(spark, tmp_path):
    header = "id;title;abstract;status;year;authors;url_doi;publisher;search_topic"
    lines = [("acm", header), ("acm", '1;"on pigs &lt; &#x110000; ";;;2012;;;;'), ("ieee", '2;"Other; or not";;;n.d.;;;;'), ("ieee", "3;;;;2001;;;;")]
    tables = {
        "publication_lines": spark.createDataFrame(lines, "source string, line string"),
        "library_export_lines": spark.createDataFrame([("Document Title,Authors",), ('"OTHER",a,b,c,d,1999,x',), ("Other,,,,,12,",)], "line string"),
        "pub_records_xml": spark.createDataFrame([(r,) for r in XML], "record string"),
    }
    folder = work_dir(spark, "study")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    want = {("on pigs &lt; &#x110000;", ("acm", "xml"), 2, 2011), ("other; or not", ("ieee",), 1, None), ("other", ("library", "xml"), 3, 1999)}
    (tmp_path / "r.xml").write_text(f"<records>{''.join(XML)}</records>")
    for xml_dir in (None, str(tmp_path)):
        got = corpus.merge_study_sources(spark, folder, xml_dir).collect()
        assert {(r["title_key"], tuple(r["sources"]), r["records"], r["first_year"]) for r in got} == want


def test_xml_files_are_converted_once_however_they_are_split(spark, tmp_path):
    (tmp_path / "big 1+2.xml").write_text("<?xml version='1.0'?>\n<records>" + "\n".join(XML * 400) + "</records>\n")
    (tmp_path / "none.xml").write_text(f"<records>{XML[1]}</records>")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    out = work_dir(spark, "converted")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1001")
    try:
        report = publications.convert_xml_files(spark, str(tmp_path), out)
        assert {tuple(r) for r in report.collect()} == {("big 1+2.xml", 800, 400), ("none.xml", 1, 1)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    titles = spark.read.option("sep", "\t").csv(out).select("_c0").distinct().collect()
    assert {r[0] for r in titles} == {"On  Pigs &amp;lt; &#x110000;", "Other"}


def test_users_in_gzip_files_join_their_comments(spark, tmp_path):
    with gzip.open(tmp_path / "users.json.gz", "wt") as file:
        file.write('{"id": 10, "display_name": "Ann"}\n{"id": 12, "display_name": "Bo"}\n')
    users = forum_joins.read_users_gzip_json(spark, str(tmp_path))
    assert {(r["id"], r["display_name"]) for r in users.collect()} == {(10, "Ann"), (12, "Bo")}
