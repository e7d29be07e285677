"""Landing of log files: any order of arrival and any restart give the same hourly tables."""

import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from logsift.session import path_exists
from logsift.sources.datasets import DATASETS, LogStore
from logsift.streaming import landing
from tests.frames import assert_same_rows, spark_rows

TEMPLATES = {"imp_conversions": "conv/%Y/%m/%d/%HH/c_%M.parquet", "native_requests": "native/%Y%m%d/%H-%M.parquet"}


def minute_files(spark, table, staging):
    """The rows of a log as files: (hour, minute, path), two to three an hour, some rows in two of them."""
    df = spark.read.parquet(table)
    again = df.where(F.crc32(F.to_json(F.struct("*")).cast("binary")) % 7 == 0).withColumn("minute", F.lit(59))
    df = df.withColumn("minute", (F.crc32(F.to_json(F.struct("*")).cast("binary")) % 2 * 30).cast("int")).unionByName(again)
    (df.withColumn("hour", F.date_format("log_hour", "yyyyMMddHH")).drop("log_hour").repartition("hour", "minute")
       .write.partitionBy("hour", "minute").parquet(staging))
    return [(h[5:], m[7:], os.path.join(staging, h, m, f)) for h in os.listdir(staging) if h.startswith("hour=")
            for m in os.listdir(os.path.join(staging, h)) for f in os.listdir(os.path.join(staging, h, m)) if f.endswith(".parquet")]


def deliver(file, template, root):
    hour, minute, path = file
    target = os.path.join(root, template.replace("%Y", hour[:4]).replace("%m", hour[4:6]).replace("%d", hour[6:8])
                          .replace("%H", hour[8:]).replace("%M", minute.zfill(2)))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.rename(path, target)


@pytest.fixture()
def arriving(spark, sf0001, scratch):
    files = [(TEMPLATES[name], file) for name in TEMPLATES
             for file in minute_files(spark, f"{sf0001}/{name}.parquet", f"{scratch}/staged/{name}")]
    random.Random(3).shuffle(files)
    return files


def test_any_order_lands_each_row_once(spark, sf0001, scratch, arriving):
    store = LogStore(f"{scratch}/logs", layout="hourly", templates=TEMPLATES)
    schemas, out = {name: DATASETS[name] for name in TEMPLATES}, f"{scratch}/tables"
    third = len(arriving) // 3
    for part in (arriving[:third], arriving[third:2 * third], [], arriving[2 * third:]):
        for template, file in part:
            deliver(file, template, f"{scratch}/logs")
        landing.land_logs(spark, store, schemas, out, max_files=60)
    report = {(r.dataset, r.log_hour): (r.received, r.landed) for r in landing.landing_report(spark, out, list(TEMPLATES)).collect()}
    for name in TEMPLATES:
        source = spark.read.parquet(f"{sf0001}/{name}.parquet")
        landed = LogStore(out, "partitioned").read(spark, name, DATASETS[name])
        assert_same_rows(spark_rows(landed), spark_rows(source.select(*landed.columns).distinct()))
        counts = {(name, r.log_hour): r["count"] for r in source.distinct().groupBy("log_hour").count().collect()}
        assert counts == {k: landed for k, (_, landed) in report.items() if k[0] == name}
        received = sum(r for k, (r, _) in report.items() if k[0] == name)
        assert received > source.count()  # the repeated rows were received too


def test_a_batch_that_failed_is_landed_once(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/imp_conversions.parquet")
    table, receipts = f"{scratch}/table", f"{scratch}/receipts"
    # An earlier try wrote part of the batch but no receipt.
    part = landing.with_digest(rows.where("log_hour < '2025-03-04'")).dropDuplicates(["hour_key", "row_digest"])
    part.write.partitionBy("hour_key").parquet(table)
    for _ in range(2):
        landing._land(table, receipts)(rows, 0)
    assert path_exists(spark, f"{receipts}/batch_id=0/_SUCCESS")
    assert spark.read.parquet(table).count() == rows.distinct().count()


def test_whole_rows_are_shuffled_once(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_PER_PART", 1)
    rows = spark.read.parquet(f"{sf0001}/imp_conversions.parquet")
    rows = rows.unionByName(rows)
    landing._land(f"{scratch}/table", f"{scratch}/receipts")(rows, 0)
    assert spark.read.parquet(f"{scratch}/table").count() == rows.distinct().count()
    plan = landing.distinct_rows(rows, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_a_batch_is_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    hour, later = datetime(2025, 3, 4, 5), datetime(2025, 3, 4, 6)
    rows = [("a", [1], hour), ("a", [1], hour), ("a", [1], later), (None, None, hour), (None, None, hour), ("", [], hour)]
    table, receipts = f"{scratch}/table", f"{scratch}/receipts"
    for batch_id, more in enumerate(([], [("b", [None], hour)])):  # the second batch repeats the first one's rows
        batch = spark.sparkContext.parallelize(rows + more, 3).map(counted)
        landing._land(table, receipts)(spark.createDataFrame(batch, "x string, y array<int>, log_hour timestamp"), batch_id)
    assert read.value == 6 + 7
    assert spark.read.parquet(table).count() == 5
    assert spark.read.parquet(receipts).agg(F.sum("received")).first()[0] == 6 + 7


def test_digests_tell_null_from_missing(spark):
    rows = spark.createDataFrame([(None, "a", [None, 1]), ("a", None, [None, 1]), ("a", None, [1]), ("a", None, None), ("a", None, [])],
                                 "x string, y string, z array<int>").withColumn("log_hour", F.lit(0).cast("timestamp"))
    assert landing.with_digest(rows).select("row_digest").distinct().count() == 5
