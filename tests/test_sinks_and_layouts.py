import glob
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from logsift.plans import clicks, feedback
from logsift.sinks.text import write_single_sorted_tsv
from logsift.sources.datasets import  read_table

ANCHOR = "20250304_1030"


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_single_sorted_tsv(spark, scratch):
    df = spark.createDataFrame([(" a.com ", 1, None, 3), (None, None, None, 3), ("b.com", 2, 2, 9)],
                               "site_domain string, wmin int, hmin int, count bigint")
    out = os.path.join(scratch, "one")
    write_single_sorted_tsv(df, out, [F.col("count").desc(), F.col("site_domain").asc_nulls_first()])
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == [
        "site_domain\twmin\thmin\tcount", "b.com\t2\t2\t9", "\t\t\t3", " a.com \t1\t\t3"]
    with pytest.raises(FileExistsError):
        write_single_sorted_tsv(df, out, [F.col("count")])


def test_tag_merge_replaces_exactly_one_hour(spark, sf001, scratch):
    target = os.path.join(scratch, "tags")
    df = read_table(spark, sf001, "imp_clicks", clicks.CLICK_FEATURES_DDL)
    hours = [r[0] for r in df.select("log_hour").distinct().orderBy("log_hour").limit(3).collect()]
    for h in [hours[1], hours[0], hours[1], hours[2], hours[1]]:
        clicks.merge_hour_tags(spark, df, h, target)
    got = spark.read.parquet(target).drop("hour_key")
    want = clicks.click_group_features(spark, sf001).where(F.col("log_hour").isin(hours))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_catalog_reader_trims_and_finds_columns(spark, scratch):
    path = os.path.join(scratch, "cat.tsv")
    with open(path, "w") as f:
        f.write("is_nonempty\t schema1d_type \tschema1d_name\n TRUE \tfloat \t A_info.obj_x.value \n"
                "false\tint\tB.y\ntrue\tstring\tC.z\n")
    got = sorted(tuple(r) for r in scans_catalog(spark, path))
    assert got == [("A_info.obj_x.value", "float", None), ("C.z", "string", None)]


def scans_catalog(spark, path):
    from logsift.plans.profiling import read_catalog
    return read_catalog(spark, path).select("schema1d_name", "schema1d_type", "schema_DDL").collect()


def test_feedback_dedup_table_is_stable_across_reruns(spark, sf001, scratch):
    out = os.path.join(scratch, "dedup")
    feedback.write_feedback_dedup(spark, sf001, out)
    first = spark.read.parquet(out).drop("hour_key").collect()
    feedback.write_feedback_dedup(spark, sf001, out)
    second = spark.read.parquet(out).drop("hour_key")
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second.collect()), key=str)
    assert second.count() == feedback.feedback_dedup(spark, sf001).count()
