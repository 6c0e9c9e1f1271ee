"""Physical plan shapes that the jobs rely on for scale."""

from keelson.plans import forum, forum_joins, logs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_join_does_not_shuffle_comments(spark, sf001):
    plan = _plan(forum_joins.comments_with_optional_user_broadcast(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_bucketed_join_has_no_exchange(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = forum_joins.users_comments_bucketed_inner(spark, sf001)
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_top_k_uses_take_ordered(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(forum.top_commenters(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(forum.top_commenters(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint>" in plan


def test_log_jobs_stay_in_the_jvm(spark, sf001):
    plan = _plan(logs.hourly_status_counts(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_bucketed_full_join_has_no_exchange(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(forum_joins.users_comments_bucketed_outer(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan and "FullOuter" in plan and "Exchange" not in plan


def test_order_limit_uses_take_ordered(spark, sf001):
    from pyspark.sql import functions as F

    from keelson.operators.ranking import order_limit

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(order_limit(logs.load_common_log(spark, sf001), [F.col("ts"), F.col("addr")], 5))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_full_join_is_pairs_plus_unmatched(spark, sf001):
    full = forum_joins.users_comments_full_join(spark, sf001)
    inner = forum_joins.users_comments_inner_join(spark, sf001)
    unmatched = forum_joins.users_comments_unmatched(spark, sf001)
    assert full.exceptAll(inner.unionByName(unmatched)).count() == 0
    assert full.count() == inner.count() + unmatched.count()


def test_shuffle_broadcast_and_bucketed_joins_agree_on_ids(spark, sf001):
    ids = [
        {r[0] for r in df.select("c_user_id").distinct().collect()}
        for df in (
            forum_joins.users_comments_inner_join(spark, sf001),
            forum_joins.comments_with_user_broadcast(spark, sf001),
            forum_joins.users_comments_bucketed_inner(spark, sf001),
        )
    ]
    assert ids[0] == ids[1] == ids[2] and ids[0]
