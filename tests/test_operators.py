"""Operators on small made-up rows: summaries, rankings, joins, sampling, sessions and
components, each against a brute-force answer or the documented edge cases."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from keelson.operators import bloom
from keelson.operators.components import link_components
from keelson.operators.filters import sample_bernoulli
from keelson.operators.joins import join_pairs, prefixed
from keelson.operators.organize import bin_rows
from keelson.operators.ranking import top_k_distinct_scores
from keelson.operators.sessions import count_transitions, sessionize
from keelson.operators.summarize import (
    collect_by_key,
    count_and_average,
    median_stddev,
    median_stddev_from_counts,
)


def test_counts_are_long_and_means_double(spark):
    df = spark.createDataFrame([(0, 1), (0, 2)], "k int, v int")
    row = count_and_average(df, "k", "v").first()
    assert dict(count_and_average(df, "k", "v").dtypes)["count"] == "bigint"
    assert row["count"] == 2 and row["average"] == 1.5


def test_median_and_stddev_edge_groups(spark):
    rows = [(1, v) for v in (1, 2, 3, 10)] + [(2, v) for v in (2, 2, 5)] + [(3, 7)]
    df = spark.createDataFrame(rows, "k int, v int")
    for fn in (median_stddev, median_stddev_from_counts):
        got = {r["k"]: (r["median"], r["stddev"]) for r in fn(df, "k", "v").collect()}
        assert got[1][0] == 2.5 and abs(got[1][1] - 4.0825) < 1e-4
        assert got[2][0] == 2.0 and abs(got[2][1] - 1.7321) < 1e-4
        assert got[3] == (7.0, None)


def test_median_from_counts_equals_direct_median(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(5), rnd.randrange(40)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k int, v int")
    a = {r["k"]: (r["median"], round(r["stddev"], 9)) for r in median_stddev(df, "k", "v").collect()}
    b = {r["k"]: (r["median"], round(r["stddev"], 9)) for r in median_stddev_from_counts(df, "k", "v").collect()}
    assert a == b


def test_bags_keep_nulls_sorted_first(spark):
    df = spark.createDataFrame([("x", 2), ("x", None), ("x", 1)], "a string, id int")
    assert collect_by_key(df, "a", "id", "ids").first()["ids"] == [None, 1, 2]


def test_top_k_one_row_per_score(spark):
    df = spark.createDataFrame([(1, 9), (2, 9), (3, 5)], "id long, score int")
    distinct = top_k_distinct_scores(df, "score", "id", 2).orderBy("rank").collect()
    assert [r["id"] for r in distinct] == [2, 3]
    plain = top_k_distinct_scores(df, "score", "id", 2, distinct_scores=False).orderBy("rank").collect()
    assert [r["id"] for r in plain] == [2, 1]


@pytest.fixture()
def join_sides(spark):
    users = prefixed(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id long, name string"), "u_")
    comments = prefixed(spark.createDataFrame([(10, 1), (11, 1), (12, 3), (13, None)], "id long, user_id long"), "c_")
    return users, comments


def test_join_types_drop_null_keys(join_sides):
    users, comments = join_sides
    counts = {how: join_pairs(users, comments, "u_id", "c_user_id", how).count()
              for how in ("inner", "left", "right", "full", "unmatched")}
    assert counts == {"inner": 2, "left": 3, "right": 3, "full": 4, "unmatched": 2}


def test_unknown_join_type_is_rejected(join_sides):
    users, comments = join_sides
    with pytest.raises(ValueError):
        join_pairs(users, comments, "u_id", "c_user_id", "cross")


def test_sample_edges_and_partition_independence(spark):
    df = spark.range(5000).withColumn("x", F.col("id") % 7)
    assert sample_bernoulli(df, 0, 1).count() == 0
    assert sample_bernoulli(df, 100, 1).count() == 5000
    a = sorted(r["id"] for r in sample_bernoulli(df, 10, 5).collect())
    b = sorted(r["id"] for r in sample_bernoulli(df.repartition(13), 10, 5).collect())
    assert a == b
    n, q = 5000, 0.1
    assert abs(len(a) - n * q) <= 5 * math.sqrt(n * q * (1 - q)) + 1


def test_bloom_filter_has_no_false_negatives(spark):
    keys = spark.range(0, 20000, 3).withColumnRenamed("id", "k")
    words, hashes = bloom.filter_size(keys.count(), 0.01)
    table = bloom.build_filter(keys, "k", words, hashes)
    probe = spark.range(0, 20000).withColumnRenamed("id", "k")
    hits = bloom.might_contain(probe, "k", table, words, hashes)
    got = {r["k"] for r in hits.collect()}
    members = set(range(0, 20000, 3))
    assert members <= got
    false_pos = len(got - members) / (20000 - len(members))
    assert false_pos < 0.03


def test_tag_bins(spark):
    posts = spark.createDataFrame(
        [(1, "<Pig><pig>", "x"), (2, None, "hadoop"), (3, "<java>", "Uses HADOOP")], "id long, tags string, body string"
    )
    got = sorted((r["bin"], r["id"]) for r in bin_rows(posts, "tags", "body", ["id"]).collect())
    assert got == [("hadoop-post", 3), ("pig-tag", 1), ("pig-tag", 1)]


def _brute_sessions(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force_across_day_edges(spark):
    rnd = random.Random(11)
    base = dt.datetime(2023, 7, 1, 22, 0, 0)
    events = [(f"h{rnd.randrange(4)}", base + dt.timedelta(seconds=rnd.randrange(0, 2 * 86400, 97))) for _ in range(600)]
    events += [("h0", base + dt.timedelta(seconds=1800)), ("h0", base + dt.timedelta(seconds=3600))]
    df = spark.createDataFrame(events, "addr string, ts timestamp_ntz").withColumn("ts", F.col("ts").cast("timestamp"))
    got = sorted(
        (r["addr"], r["session_start"], r["session_end"], r["requests"])
        for r in sessionize(df, "addr", "ts", 1800).collect()
    )
    assert got == _brute_sessions(events, 1800)


def test_components_match_brute_force(spark):
    edges = [("b", "d1"), ("a", "d1"), ("c", "d2"), ("d", "d2"), ("d", "d3"), ("e", "d3"), ("z", "d9")]
    df = spark.createDataFrame(edges, "node string, via string")
    nodes = spark.createDataFrame([("lonely",)], "node string")
    got = {r["node"]: r["cluster"] for r in link_components(df, "node", "via", nodes=nodes).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "c", "z": "z", "lonely": "lonely"}


def test_bloom_join_probe_agrees_with_dense_probe(spark):
    keys = spark.range(0, 5000, 7).withColumnRenamed("id", "k")
    words, hashes = bloom.filter_size(keys.count(), 0.01)
    table = bloom.build_filter(keys, "k", words, hashes)
    probe = spark.range(0, 5000).withColumnRenamed("id", "k")
    dense = {r["k"] for r in bloom.might_contain(probe, "k", table, words, hashes).collect()}
    joined = {r["k"] for r in bloom.might_contain(probe, "k", table, words, hashes, dense_max_words=0).collect()}
    assert dense == joined and set(range(0, 5000, 7)) <= dense


def test_heavy_hitters_bounds_with_pruning(spark):
    from keelson.operators.sketches import heavy_hitters

    rnd = random.Random(5)
    # One key holds a third of the rows, a few are warm, the rest is a long tail.
    keys = [1] * 3000 + [2] * 900 + [3] * 500 + [rnd.randrange(100, 5000) for _ in range(4600)] + [None] * 50
    df = spark.createDataFrame([(k,) for k in keys], "u long").repartition(6)
    n = sum(1 for k in keys if k is not None)
    share, error = 0.05, 0.01
    got = {r["u"]: r["estimate"] for r in heavy_hitters(df, "u", share, error).collect()}
    exact = {}
    for k in keys:
        if k is not None:
            exact[k] = exact.get(k, 0) + 1
    assert all(k in got for k, c in exact.items() if c >= share * n)
    assert all(exact[k] >= (share - error) * n and exact[k] - error * n <= v <= exact[k] for k, v in got.items())


def test_dense_index_is_contiguous_and_ordered(spark):
    from keelson.operators.ranking import dense_index

    words = [f"w{i:03d}" for i in range(300)] + ["w005", "w005"]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    got = sorted((r["idx"], r["word"]) for r in dense_index(df, "word", partitions=5).collect())
    assert [i for i, _ in got] == list(range(len(words)))
    assert [w for _, w in got] == sorted(words)


def test_results_do_not_depend_on_partitioning(spark):
    from keelson.operators.summarize import min_max_count

    from tests.conftest import as_sorted_rows

    rnd = random.Random(23)
    rows = [(rnd.choice([1, 1, 1, 2, 3, None]), rnd.randrange(100)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k long, v int")
    for op in (
        lambda d: min_max_count(d, "k", "v"),
        lambda d: median_stddev_from_counts(d, "k", "v"),
        lambda d: median_stddev(d, "k", "v"),
        lambda d: collect_by_key(d, "k", "v"),
    ):
        a = as_sorted_rows(op(df).collect())
        b = as_sorted_rows(op(df.repartition(11)).collect())
        c = as_sorted_rows(op(df.coalesce(1)).collect())
        assert a == b == c


def test_transitions_follow_sessions_across_time_buckets(spark):
    """Repeats follow each other, ties go by item, and a pause of over 30 minutes ends the visit."""
    seconds = [(3590, "/b"), (3590, "/a"), (3590, "/a"), (3610, "/c"), (3610 + 1800, "/d"), (3610 + 3601, "/e")]
    df = spark.createDataFrame([("x", t, u) for t, u in seconds] + [("y", 3600, "/a"), (None, 3600, "/z")], "addr string, t long, uri string")
    got = count_transitions(df.selectExpr("addr", "timestamp_seconds(t) AS ts", "uri"), "addr", "ts", "uri")
    assert sorted(map(tuple, got.collect())) == [("/a", "/a", 1), ("/a", "/b", 1), ("/b", "/c", 1), ("/c", "/d", 1)]
