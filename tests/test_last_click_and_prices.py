"""Last clicks, price quartiles, rate drift and matching leaves against plain Python, on made-up rows."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from logsift.plans import clicks, prices, profiling, feedback


def test_quartiles_equal_sorted_values(spark):
    rng = random.Random(2)
    rows = [(k, int(10 ** rng.uniform(0, 7))) for k in ["hot"] * 900 + ["one", None, None, "five"] * 1 + ["five"] * 4]
    counts = spark.createDataFrame(rows, "k string, price long").groupBy("k", "price").agg(F.count("*").alias("n"))
    got = {r.k: (r.wins, r.p25, r.p50, r.p75) for r in prices.quartiles(counts, ["k"], "price").collect()}
    for k in ("hot", "one", "five", None):
        own = sorted(p for name, p in rows if name == k)
        assert got.pop(k) == (len(own), *[own[math.ceil(len(own) * q / 4) - 1] for q in (1, 2, 3)])
    assert not got


def test_landscape_sums_match_the_histogram(spark, sf001):
    got = prices.bid_landscape_by_publisher(spark, sf001).groupBy("level").agg(F.sum("auctions")).collect()
    level = F.col("bin_10log10WP_1stPriceAuction")
    want = feedback.win_price_histogram(spark, sf001).where(level.isNotNull()).groupBy(level).agg(F.sum("count")).collect()
    assert got and sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_rate_drift(spark):
    first = date(2025, 3, 3)
    days = {"same": [(100, 10), (50, 5)], "more": [(1000, 10), (1000, 10), (1000, 60)], "none": [(5, 0), (5, 0)], "all": [(4, 4), (2, 2)]}
    rows = [(first + timedelta(i), g, n, k) for g, d in days.items() for i, (n, k) in enumerate(d)]
    table = spark.createDataFrame(rows, "day date, group string, Nimp long, sumLabel long")
    got = {(r.group, (r.day - first).days): r for r in clicks.rate_drift(table).collect()}

    def fit(k, p, n):
        return sum(a * math.log(b) for a, b in ((k, p), (n - k, 1 - p)) if a)
    for (group, i), r in got.items():
        n0, k0 = (sum(x[j] for x in days[group][:i]) for j in (0, 1))
        assert (r.prior_Nimp, r.prior_sumLabel) == (n0, k0)
        if not i:
            assert r.sumPred is None and r.loglikelihoodratio is None
            continue
        n, k = days[group][i]
        both = (k + k0) / (n + n0)
        want = fit(k, both, n) - fit(k, k / n, n) + fit(k0, both, n0) - fit(k0, k0 / n0, n0)
        assert r.loglikelihoodratio == pytest.approx(want, abs=1e-6) and r.loglikelihoodratio <= 0
        assert r.sumPred == pytest.approx(n * k0 / n0)
    assert got["same", 1].loglikelihoodratio == pytest.approx(0, abs=1e-9) and got["more", 2].loglikelihoodratio < -20


def test_matching_leaves_equal_set_intersections(spark):
    long = "x" * 500
    a = spark.createDataFrame([("u", [1, 2, None], (long, b"\x01")), ("u", [2], None), ("", None, ("v", None))],
                              "name string, codes array<int>, s struct<t:string,b:binary>")
    b = spark.createDataFrame([("", 2, "v", 2), ("u", 3, long, None), ("u", 2, None, 5)],
                              "label string, code int, t string, wide long")
    got = {(r.leaf_a, r.leaf_b): r[4:] for r in profiling.matching_leaves({"one": a, "two": b}).collect()}
    values = {"name": {"u", ""}, "codes[]": {1, 2}, "s.t": {long, "v"}, "label": {"", "u"}, "code": {2, 3}, "t": {"v", long}}
    want = {}
    for x in ("name", "codes[]", "s.t"):
        for y in ("label", "code", "t"):
            both = values[x] & values[y]
            if both:
                want[x, y] = (len(values[x]), len(values[y]), len(both), len(both) / len(values[x] | values[y]))
    assert got == want


def test_values_are_shuffled_once_for_all_leaves(spark):
    # 70 leaves of one type, more than the bits of one number; rows repeat and are partly or wholly empty.
    wide = spark.createDataFrame([tuple(range(70)), tuple(range(70)), (None,) * 70], ", ".join(f"c{i} int" for i in range(70)))
    few = spark.createDataFrame([(63, "63"), (69, None), (None, "")], "n int, t string")
    tables = {"few": few, "wide": wide}
    got = sorted((r.leaf_a, r.leaf_b, *r[4:7]) for r in profiling.matching_leaves(tables).collect())
    assert got == [("n", "c63", 2, 1, 1), ("n", "c69", 2, 1, 1)]
    _, sets = profiling.leaf_sets(tables)
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the values, then the sets
