"""Native assets as typed rows, and the hourly leaf profile of all providers."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from logsift.plans import native, profiling
from logsift.sources.datasets import LogStore
from tests.frames import assert_same_rows, spark_rows


def test_odd_assets_keep_their_rows(spark):
    # JSON documents made up for the test.
    texts = ['{"assets": [5, {"id": 1, "title": {"len": "x"}}, "{", {"id": 1.5, "title": 3, "img": {"wmin": 7}}, null]}',
             '{"assets": {"id": 2, "data": {"type": 4, "len": 9}}}', '{"assets": []}', '{"assets": 3}', "{", None]
    hour = datetime(2025, 3, 4, tzinfo=timezone.utc)
    rows = [(("r", ("d",), [((t,),) for t in texts]), hour), (None, hour)]
    slots = native.parsed_slots(spark.createDataFrame(rows, native.NATIVE_IDS_DDL))
    got = native.asset_rows(slots).drop("log_hour", "request_id", "site_domain").collect()
    none = (None,) * 9
    assert [tuple(r) for r in got] == [
        (1, 1, *none), (1, 2, "title", 1, *none[2:]), (1, 3, *none), (1, 4, "img", None, None, None, None, 7, None, None, None),
        (1, 5, *none), (2, 1, "data", 2, None, None, None, None, None, 4, 9)]
    assert [tuple(r) for r in slots.where("items is null").select("slot", "reason").collect()] == [
        (4, "no_assets"), (5, "no_assets"), (6, "no_request")]


def test_asset_job_replaces_its_hours(spark, sf001, scratch):
    for _ in range(2):
        native.run_native_assets(spark, LogStore(sf001), "20250304_1000", 2, scratch)
    whole = native.native_asset_table(spark, sf001).where("hour(log_hour) in (10, 11) and to_date(log_hour) = '2025-03-04'")
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch}/assets").drop("hour_key")), spark_rows(whole))
    audit = native.native_json_audit(spark, sf001).agg(F.sum("assets")).first()[0]
    assert native.native_asset_table(spark, sf001).count() == audit


def test_profile_of_all_providers(spark, sf0001):
    got = profiling.leaf_profile_by_provider_hour(spark, sf0001).cache()
    own = got.where("provider = 'sparse_records'").drop("provider")
    assert_same_rows(spark_rows(own), spark_rows(profiling.leaf_profile_by_hour(spark, sf0001)))
    assert got.where("records > rows or records is null or elements is null").count() == 0
    for table in profiling.PROVIDERS:
        data = spark.read.parquet(f"{sf0001}/{table}.parquet")
        hours, leaves = data.select("log_hour").distinct().count(), len(profiling.schema_leaves(data.schema))
        assert got.where(F.col("provider") == table).count() == hours * leaves
