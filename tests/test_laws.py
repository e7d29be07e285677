"""Relations that must hold between reports, on the regular and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from logsift.plans import feedback, native, profiling
from tests.frames import assert_same_rows, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_sizes_summed_over_sites_give_overall(spark, tables):
    by_site = native.native_image_sizes(spark, tables).groupBy("wmin", "hmin").agg(F.sum("count").alias("count"))
    assert_same_rows(spark_rows(by_site), spark_rows(native.native_image_sizes_overall(spark, tables)))


def test_price_bins_sum_to_outcome_counts(spark, tables):
    keys = ["log_hour", "creative_status_code", "no_feedback", "is_EmptyWP"]
    summed = feedback.win_price_histogram(spark, tables).groupBy(*keys).agg(F.sum("count").alias("count"))
    assert_same_rows(spark_rows(summed), spark_rows(feedback.feedback_status_report(spark, tables)))


def test_publisher_counts_total_the_hourly_report(spark, tables):
    a = feedback.feedback_by_publisher(spark, tables).agg(F.sum("count")).first()[0]
    b = feedback.feedback_status_report(spark, tables).agg(F.sum("count")).first()[0]
    assert a == b


def test_padding_sweep_is_monotone_and_meets_the_report(spark, tables):
    rows = sorted(feedback.feedback_padding_sweep(spark, tables).collect(), key=lambda r: r.padding_hours)
    assert [r.padding_hours for r in rows] == list(range(7))
    assert all(a.matched_bids <= b.matched_bids and a.pairs <= b.pairs for a, b in zip(rows, rows[1:]))
    matched = feedback.feedback_status_report(spark, tables).where(F.col("no_feedback") == 0) \
        .agg(F.sum("count")).first()[0] or 0
    assert rows[1].pairs == matched


def test_hourly_leaf_profile_sums_to_whole_table(spark, tables):
    by_hour = (profiling.leaf_profile_by_hour(spark, tables).groupBy("schema1d_name")
               .agg(F.sum("records").alias("records"), F.sum("elements").alias("elements")))
    records = profiling.leaf_nonempty_records(spark, tables)
    elements = profiling.leaf_density(spark, tables).select("schema1d_name", "elements")
    assert_same_rows(spark_rows(by_hour), spark_rows(records.join(elements, "schema1d_name")))


def test_single_sorted_file_holds_the_report(spark, tables):
    lines = native.sink_tsv_single_sorted(spark, tables)
    assert_same_rows(spark_rows(lines.drop("line_no")), spark_rows(native.native_image_sizes(spark, tables)))
    counts = [r["count"] for r in lines.orderBy("line_no").collect()]
    assert counts == sorted(counts, reverse=True)
