"""The scheduled (per-anchor) jobs write what the whole-log reports compute for their hours."""

import glob
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from logsift.plans import clicks, native, profiling
from logsift.sources.datasets import LogStore
from tests.frames import assert_same_rows, spark_rows

H = datetime(2025, 3, 4, 10, tzinfo=timezone.utc)


def test_tags_then_likelihood_summary(spark, sf001, scratch):
    store = LogStore(sf001)
    tagged_root = os.path.join(scratch, "tagged")
    path = clicks.run_hourly_click_features(spark, store, "20250304_1000", tagged_root)
    assert path.endswith("2025/03/04/10H")
    summary = clicks.run_hourly_likelihood(spark, tagged_root, "20250304_1000", os.path.join(scratch, "summary"))
    want = clicks.likelihood_totals(spark, sf001).where(F.col("dateutc_24hr") == "20250304_1000")
    assert_same_rows(spark_rows(summary), spark_rows(want))
    lines = open(glob.glob(os.path.join(scratch, "summary", "*", "part-*.csv"))[0]).read().splitlines()
    assert lines[0].startswith("\tdateutc_24hr\tn_groups") and lines[1].startswith("0\t20250304_1000\t")


def test_native_sizes_for_hours_from_anchor(spark, sf001, scratch):
    out = os.path.join(scratch, "sizes")
    rep = native.run_native_image_sizes(spark, LogStore(sf001), "20250304_1000", 3, out)
    window = [H, H.replace(hour=11), H.replace(hour=12)]
    slots = native.ad_slots(spark.read.schema(native.NATIVE_SLOTS_DDL).parquet(f"{sf001}/native_requests.parquet")
                            .where(F.col("log_hour").isin(window)))
    assert_same_rows(spark_rows(rep), spark_rows(native.image_size_counts(slots)))
    files = glob.glob(f"{out}/part-*")
    counts = [int(ln.split("\t")[-1]) for ln in open(files[0]).read().splitlines()[1:]]
    assert len(files) == 1 and counts == sorted(counts, reverse=True)


def test_catalog_file_has_the_four_columns(spark, sf001, scratch):
    path = os.path.join(scratch, "catalog")
    profiling.write_catalog(profiling.leaf_catalog(spark, sf001), path)
    lines = open(glob.glob(f"{path}/part-*")[0]).read().splitlines()
    assert lines[0] == "schema_DDL\tschema1d_name\tschema1d_type\tis_nonempty"
    assert lines[1] == "timestamp BIGINT\ttimestamp\tBIGINT\ttrue"
    assert len(lines) == 24
