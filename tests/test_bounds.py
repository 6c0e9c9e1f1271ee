"""Jobs without one fixed answer, checked against their stated bounds on the sf0.01 tables:
approximations against exact answers, samples, generated rows, sort order, the Bloom filter
and the classifier's held-out accuracy."""

import math

from pyspark.sql import functions as F

from keelson.plans import corpus, forum, logs, posts
from keelson.sources.forum import dated_comments


def test_approx_unique_commenters_within_5_percent(spark, sf001):
    exact = forum.unique_commenter_count(spark, sf001).first()["total"]
    approx = forum.approx_unique_commenters(spark, sf001).first()["approx_total"]
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_daily_visitors_within_5_percent(spark, sf001):
    exact = {r["day"]: r["visitors"] for r in logs.daily_unique_visitors(spark, sf001).collect()}
    approx = {r["day"]: r["approx_visitors"] for r in logs.approx_daily_unique_visitors(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_bounds(spark, sf001):
    comments = dated_comments(forum.comments(spark, sf001), require_author=False, require_text=True)
    lengths = {}
    for r in comments.select(F.hour("creation_date").alias("h"), F.char_length("text").alias("n")).collect():
        lengths.setdefault(r["h"], []).append(r["n"])
    for r in forum.approx_comment_length_quantiles_by_hour(spark, sf001).collect():
        vals = sorted(lengths[r["hour"]])
        n = len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            target = q * n
            assert min(abs(p - target) for p in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n + 1


def test_approx_top_commenters_bounds(spark, sf001):
    c = forum.comments(spark, sf001).filter(F.col("user_id").isNotNull())
    n = c.count()
    exact = {r["user_id"]: r["count"] for r in c.groupBy("user_id").count().collect()}
    got = {r["user_id"]: r["approx_comments"] for r in forum.approx_top_commenters(spark, sf001).collect()}
    assert all(u in got for u, k in exact.items() if k >= 0.01 * n)
    assert all(exact[u] >= 0.005 * n and abs(v - exact[u]) <= 0.005 * n for u, v in got.items())


def test_approx_link_counts_bounds(spark, sf001):
    exact = {r["link"]: len(r["post_ids"]) for r in posts.wikipedia_link_index(spark, sf001).collect()}
    m = sum(exact.values())
    got = {r["link"]: r["approx_posts"] for r in posts.approx_wikipedia_link_counts(spark, sf001).collect()}
    assert all(link in got for link, k in exact.items() if k >= 0.001 * m)
    assert all(exact[link] >= 0.0005 * m and abs(v - exact[link]) <= 0.0005 * m + 1 for link, v in got.items())


def test_sample_size_bounds_by_author_presence(spark, sf001):
    full = forum.comments(spark, sf001)
    sample = forum.sample_comments(spark, sf001, percent=10.0, seed=3)
    q = 0.1
    for cond in (F.col("user_id").isNull(), F.col("user_id").isNotNull()):
        n = full.filter(cond).count()
        k = sample.filter(cond).count()
        assert abs(k - n * q) <= 5 * math.sqrt(n * q * (1 - q)) + 1
    assert sample.exceptAll(full).count() == 0


def test_generated_comments(spark, sf001):
    words = spark.read.parquet(f"{sf001}/word_list.parquet")
    a = forum.generate_comments(words, 3, 4, seed=9)
    b = forum.generate_comments(words, 3, 4, seed=9)
    c = forum.generate_comments(words, 3, 4, seed=10)
    rows = a.collect()
    assert len(rows) == 12
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, rows)) != sorted(map(tuple, c.collect()))
    vocab = {r["word"] for r in words.collect()}
    for r in rows:
        toks = r["text"].split(" ")
        assert 1 <= len(toks) <= 30 and all(t in vocab for t in toks)
        assert 0 <= r["id"] < 10**9 and 0 <= r["post_id"] < 10**8 and 0 <= r["user_id"] < 10**6
        assert 0 <= r["score"] < 15000
        assert "2008-01-01" <= r["creation_date"].isoformat() < "2014-01-01"


def test_sorted_log_files_are_in_key_order(spark, sf001):
    rows = logs.sort_access_log_by_time(spark, sf001).collect()
    assert len(rows) == logs.load_common_log(spark, sf001).count()
    assert {r["part"] for r in rows} == set(range(5))
    by_part = {}
    for r in rows:
        by_part.setdefault(r["part"], []).append((r["ts"], r["addr"]))
    for p in range(4):
        assert max(by_part[p]) <= min(by_part[p + 1])


def test_bloom_filter_keeps_every_reputable_author(spark, sf001):
    bloom_rows = forum.build_reputation_bloom_filter(spark, sf001).collect()
    assert bloom_rows and all(r["words"] >= 1 for r in bloom_rows)
    got = forum.reputable_user_comments(spark, sf001).count()
    ids = forum.reputable_ids(forum.users(spark, sf001))
    c = forum.comments(spark, sf001)
    assert got == c.join(ids, c["user_id"] == ids["id"], "left_semi").count()


def test_classifier_held_out_accuracy(spark, sf001):
    scored = corpus.screening_classifier(spark, sf001)
    acc = scored.agg(F.avg((F.col("status") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.75
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scored.filter(F.col("id") % 5 != 0).count() == 0


def test_duplicate_links_match_brute_force(spark, sf001):
    rows = corpus.keyed(corpus.publications(spark, sf001)).select(
        "title_key", F.lower(F.trim("url_doi")).alias("doi")
    ).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_doi = {}
    for r in rows:
        find(r["title_key"])
        if r["doi"]:
            by_doi.setdefault(r["doi"], []).append(r["title_key"])
    for keys in by_doi.values():
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    expected = {}
    for k in parent:
        expected.setdefault(find(k), []).append(k)
    want = {k: min(group) for group in expected.values() for k in group}
    got = {r["title_key"]: r["cluster"] for r in corpus.link_duplicate_publications(spark, sf001).collect()}
    assert got == want


def test_monthly_traffic_pairs_with_a_low_threshold(spark, sf001):
    daily = {r["day"]: r["visitors"] for r in logs.daily_unique_visitors(spark, sf001).collect()}
    threshold = sorted(daily.values())[len(daily) // 3]
    july = {d.day: (d, v) for d, v in daily.items() if (d.year, d.month) == (2023, 7)}
    august = {d.day: (d, v) for d, v in daily.items() if (d.year, d.month) == (2023, 8)}
    pairs = sorted(
        (july[k][0], july[k][1], august[k][0], august[k][1])
        for k in july.keys() & august.keys()
        if july[k][1] > threshold and august[k][1] > threshold
    )[:5]
    got = logs.compare_monthly_traffic(spark, sf001, threshold=threshold).collect()
    assert [tuple(r) for r in got] == pairs and len(pairs) > 0


def test_valid_plus_quarantined_rows_equal_input(spark, sf001):
    from keelson.session import work_dir

    out = work_dir(spark, "validation-law")
    forum.validate_comments_job(forum.comments(spark, sf001), out)
    valid = forum.read_validated(spark, out, "valid")
    rejected = forum.read_validated(spark, out, "quarantine")
    assert valid.count() + rejected.count() == forum.comments(spark, sf001).count()
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0


def test_loader_counts_skipped_lines(spark, sf001):
    parsed, obs = logs.load_common_log_counted(spark, sf001)
    n = parsed.count()
    seen = obs.get
    assert seen["lines"] - seen["rejected_lines"] == n
    summary = logs.access_log_parse_summary(spark, sf001).first()
    assert (summary["parsed_lines"], summary["skipped_lines"]) == (n, seen["rejected_lines"])
