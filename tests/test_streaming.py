"""Streams resume from their checkpoint without losing or double counting rows."""

import os

import pytest
from pyspark.sql import functions as F
from tests.frames import assert_same_rows, spark_rows


def _split_by_hour(spark, sf_dir, name, folder):
    df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
    hours = [r[0] for r in df.select("log_hour").distinct().orderBy("log_hour").collect()]
    half = hours[len(hours) // 2]
    df.where(F.col("log_hour") < F.lit(half)).coalesce(1).write.parquet(f"{folder}/_a")
    df.where(F.col("log_hour") >= F.lit(half)).coalesce(1).write.parquet(f"{folder}/_b")
    first = [f for f in os.listdir(f"{folder}/_a") if f.endswith(".parquet")][0]
    second = [f for f in os.listdir(f"{folder}/_b") if f.endswith(".parquet")][0]
    return f"{folder}/_a/{first}", f"{folder}/_b/{second}"


def test_feedback_stream_resumes_and_closes(spark, sf001, scratch):
    from logsift.plans import feedback
    from logsift.streaming import feedback as feedback_stream
    src = os.path.join(scratch, "arriving")
    os.makedirs(src)
    base = os.path.join(scratch, "fbstream")
    parts = {}
    for name in ("bid_requests", "bid_feedback"):
        folder = os.path.join(scratch, name)
        os.makedirs(folder)
        parts[name] = _split_by_hour(spark, sf001, name, folder)
    for name, (first, _) in parts.items():
        os.rename(first, f"{src}/{name}_1.parquet")
    early = feedback_stream.feedback_status_stream(spark, src, base=base, close_input=False)
    early_hours = {r.log_hour for r in early.select("log_hour").distinct().collect()}
    for name, (_, second) in parts.items():
        os.rename(second, f"{src}/{name}_2.parquet")
    got = feedback_stream.feedback_status_stream(spark, src, base=base)
    want = feedback.feedback_status_report(spark, sf001)
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert early_hours and early_hours < {r.log_hour for r in want.select("log_hour").distinct().collect()}


def test_feedback_stream_over_folder_tables_closes_once(spark, sf001, scratch):
    from logsift.plans import feedback
    from logsift.streaming import feedback as feedback_stream
    src, base = os.path.join(scratch, "logs"), os.path.join(scratch, "fbstream")
    for name in ("bid_requests", "bid_feedback"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{src}/{name}.parquet")
    got = feedback_stream.feedback_status_stream(spark, src, base=base)
    assert_same_rows(spark_rows(got), spark_rows(feedback.feedback_status_report(spark, sf001)))
    with pytest.raises(RuntimeError, match="declared complete"):
        feedback_stream.feedback_status_stream(spark, src, base=base)


def test_feedback_stream_counts_rows_that_come_late(spark, sf001, scratch):
    from logsift.plans import feedback
    from logsift.streaming import feedback as feedback_stream
    src, base = os.path.join(scratch, "arriving"), os.path.join(scratch, "fbstream")
    os.makedirs(src)
    files = {}
    for name in ("bid_requests", "bid_feedback"):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        # Feedback of one hour and requests of another arrive five hours after their own.
        late = F.col("log_hour") == F.lit("2025-03-03 05:00:00" if name == "bid_feedback" else "2025-03-03 17:00:00").cast("timestamp")
        for part, rows in (("early", ~late & (F.col("log_hour") < "2025-03-04")), ("late", late),
                           ("rest", F.col("log_hour") >= "2025-03-04")):
            df.where(rows).coalesce(1).write.parquet(f"{scratch}/{name}/{part}")
            found = [f for f in os.listdir(f"{scratch}/{name}/{part}") if f.endswith(".parquet")]
            files[name, part] = f"{scratch}/{name}/{part}/{found[0]}"
    for part in ("early", "late", "rest"):
        for name in ("bid_requests", "bid_feedback"):
            os.rename(files[name, part], f"{src}/{name}_{part}.parquet")
        got = feedback_stream.feedback_status_stream(spark, src, base=base, close_input=part == "rest")
    want = feedback.feedback_status_report(spark, sf001)
    assert_same_rows(spark_rows(got), spark_rows(want))
    changes = feedback_stream.report_corrections(spark, base)
    hours = {r.log_hour.hour for r in changes.select("log_hour").distinct().collect()}
    assert hours == {4, 5, 6, 17} and changes.where("first_count <> final_count").count() > 0
    final = changes.where("final_count > 0").select(*feedback.STATUS_KEYS, F.col("final_count").alias("count"))
    touched = want.where(F.date_format("log_hour", "yyyyMMddHH").isin(["2025030304", "2025030305", "2025030306", "2025030317"]))
    assert_same_rows(spark_rows(final), spark_rows(touched))
