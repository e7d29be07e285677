"""Approximate operators stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from logsift.plans import clicks, feedback, profiling
from logsift.operators.tags import impression_domain
from logsift.sources.datasets import CLICK_FEATURES_DDL, read_table


def test_approx_leaf_levels_within_bound(spark, sf001):
    est = {(r.table_name, r.schema1d_name): r.est_levels for r in profiling.approx_leaf_levels(spark, sf001).collect()}
    for table in ("sparse_records", "imp_clicks"):
        exact = profiling.levels_of(spark.read.parquet(f"{sf001}/{table}.parquet")).collect()
        for r in exact:
            if r.levels is None:
                assert (table, r.schema1d_name) not in est
                continue
            e = est[(table, r.schema1d_name)]
            assert abs(e - r.levels) <= 0.05 * r.levels + 1, (table, r.schema1d_name, e, r.levels)


def test_approx_apps_per_domain_within_bound(spark, sf001):
    df = read_table(spark, sf001, "imp_clicks", CLICK_FEATURES_DDL)
    app = F.col("implog.implog_info.rtblog.rtblog_info.BidRequest.mobile.app_id")
    exact = {r.domain: r.n for r in df.groupBy(impression_domain().alias("domain"))
             .agg(F.count_distinct(F.when(F.length(app) > 0, app)).alias("n")).collect()}
    for r in clicks.approx_distinct_apps_by_domain(spark, sf001).collect():
        assert abs(r.est_apps - exact[r.domain]) <= 0.05 * exact[r.domain] + 1


def test_approx_top_groups_bounds(spark, sf001):
    tagged = clicks.click_group_features(spark, sf001)
    n = tagged.count()
    exact = {r.group: r.n for r in tagged.select(F.explode("groups").alias("group")).where(F.col("group").isNotNull())
             .groupBy("group").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.group: r.est_occurrences for r in clicks.approx_top_groups(spark, sf001).collect()}
    assert {g for g, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[g] >= 0.009 * n and abs(c - exact[g]) <= 0.001 * n for g, c in got.items())


def test_quantiles_rank_bound(spark, sf001):
    vals = {}
    for r in feedback._feedback(spark, sf001).select(
            feedback.bucket_others(F.col("bid_response_feedback.creative_status_code")).alias("s"),
            F.col("bid_response_feedback.cpm_micros").alias("v")).where(F.col("v") > 0).collect():
        vals.setdefault(r.s, []).append(r.v)
    for r in feedback.approx_win_price_quantiles(spark, sf001).where(F.col("price") == "cpm_micros").collect():
        xs = sorted(vals.get(r.status, []))
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not xs:
                assert v is None
                continue
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * len(xs) - 1 <= q * len(xs) <= hi + 0.01 * len(xs) + 1
