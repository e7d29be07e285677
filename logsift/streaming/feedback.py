"""Bid outcome counts kept current as request and feedback files arrive.

Bids and feedback are two file streams.  Arriving rows are first sorted into two tables per log:
rows in time, and rows whose file hour lies more than a delay behind the newest hour of earlier
batches.  A stream-stream left outer join follows the rows in time, watermarked on their file hour.
It pairs a bid of hour H with feedback of the same request id filed from H-1 to H+1; the hour range
lets Spark drop join state older than that window, and an unmatched bid is emitted only once the
feedback watermark has passed H+1.  The join emits every pair exactly once (``append`` mode); each
micro-batch counts its own pairs per bid hour and writes them under its batch id (a replayed batch
overwrites its own counts), and the first report sums those partial counts.

Late rows never reach the join, so its state stays bounded by the delay and the window, and nothing
is lost: the bid hours that late rows touch are counted anew from all rows of their window, and
these counts replace those of the first report.

A bounded run ends by writing an end-of-input marker (a row far in the future) to the rows in time:
the watermark then passes every hour and the last hours close.  Marker rows pass every filter (so no
scan statistics can skip them) yet can never join: the bid marker has no request id and the feedback
marker lies far outside every bid's window.  A continuously running job needs no marker.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.feedback_join import bid_rows, feedback_rows, outcome_flags
from logsift.plans.feedback import STATUS_KEYS, status_counts
from logsift.session import path_exists, run_folder
from logsift.sources.datasets import BID_FEEDBACK_DDL, BIDS_FOR_FEEDBACK_DDL, LogStore, schema_of
from logsift.streaming.hourly import dataset_stream

END_OF_INPUT = datetime(2999, 1, 1, tzinfo=timezone.utc)
LOGS = {"bid_requests": BIDS_FOR_FEEDBACK_DDL, "bid_feedback": BID_FEEDBACK_DDL}
#: Hours that the window of a bid reaches beyond its own.
PAD_HOURS = 1


def _sort_rows(folder: str, delay: str):
    """Write each batch's rows in time and its late rows, then the newest hour it brought."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, newest = batch.sparkSession, f"{folder}/newest"
        if path_exists(spark, f"{newest}/batch_id={batch_id}/_SUCCESS"):
            return  # sorted before a restart
        late = F.lit(False)
        if path_exists(spark, newest):
            seen = spark.read.schema("log_hour TIMESTAMP, batch_id INT").parquet(newest).where(F.col("batch_id") < batch_id)
            border = seen.agg((F.max("log_hour") - F.expr(f"INTERVAL {delay}")).alias("border")).first()["border"]
            if border is not None:
                late = F.coalesce(F.col("log_hour") < F.lit(border), F.lit(False))
        batch.where(~late).write.mode("overwrite").parquet(f"{folder}/in_time/{batch_id}")
        batch.where(late).write.mode("overwrite").parquet(f"{folder}/late/{batch_id}")
        top = batch.where(~late).agg(F.max("log_hour").alias("log_hour"))
        top.coalesce(1).write.mode("overwrite").parquet(f"{newest}/batch_id={batch_id}")
    return write


def receive_rows(spark: SparkSession, root: str | LogStore, base: str, delay: str = "2 hours") -> None:
    """Sort the rows of all files that have arrived since the last call, one batch per log.

    Rows are late when their file hour lies more than ``delay`` behind the newest hour of the
    batches before.  Not to be run while the join of the same ``base`` is running.
    """
    for name, ddl in LOGS.items():
        for kind in ("in_time", "late"):
            spark.createDataFrame([], schema_of(ddl)).write.mode("ignore").parquet(f"{base}/{name}/{kind}/none")
        (dataset_stream(spark, root, name, ddl).writeStream
         .option("checkpointLocation", f"{base}/{name}/checkpoint")
         .foreachBatch(_sort_rows(f"{base}/{name}", delay)).trigger(availableNow=True).start().awaitTermination())


def _stream(spark: SparkSession, base: str, name: str, delay: str) -> DataFrame:
    rows = spark.readStream.schema(schema_of(LOGS[name])).parquet(f"{base}/{name}/in_time/*")
    return rows.withWatermark("log_hour", delay)


def _part_of(key: str, *others: str):
    return F.when(F.col(key).isNull(), F.xxhash64(*others)).otherwise(0)


def pair_stream(bids: DataFrame, feedback: DataFrame, pad_hours: int = PAD_HOURS) -> DataFrame:
    """Streaming bid/feedback pairs with their outcome flags; unmatched bids once their window
    has closed.

    Rows without a request id match nothing; a second join key spreads them over all partitions.
    """
    b = bid_rows(bids).withColumn("bid_part", _part_of("bid_id", "ts_bid", "bid_hour"))
    f = feedback_rows(feedback).withColumn("fb_part", _part_of("fb_id", "ts_feedback", "fb_hour"))
    pad = F.expr(f"INTERVAL {int(pad_hours)} HOURS")
    cond = ((F.col("bid_id") == F.col("fb_id")) & (F.col("bid_part") == F.col("fb_part"))
            & (F.col("fb_hour") >= F.col("bid_hour") - pad)
            & (F.col("fb_hour") <= F.col("bid_hour") + pad))
    return outcome_flags(b.join(f, cond, "left_outer")).withColumnRenamed("bid_hour", "log_hour") \
        .select(*STATUS_KEYS)


def _write_counts(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*STATUS_KEYS).agg(F.count(F.lit(1)).alias("count"))
        target = f"{out}/batch_id={batch_id}"
        if path_exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return  # this batch was committed before a restart; its counts are already there
        counts.write.mode("overwrite").parquet(target)
    return write


def _mark_end(spark: SparkSession, base: str, name: str, values: dict) -> None:
    """Add the end-of-input row: ``log_hour`` far in the future, ``values`` set, rest NULL."""
    row = spark.range(1).select(F.lit(END_OF_INPUT).alias("log_hour"))
    cols = []
    for f in schema_of(LOGS[name]).fields:
        v = values.get(f.name, F.col("log_hour") if f.name == "log_hour" else None)
        cols.append((v if v is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    row.select(*cols).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}/in_time/end")


def _await_idle_batch(q) -> None:
    """Wait until the query has run a batch without input rows after its last data batch."""
    while q.isActive:
        progress = q.recentProgress
        seen_data = False
        for p in progress:
            if p["numInputRows"] > 0:
                seen_data = True
            elif seen_data:
                return
        time.sleep(0.2)
    raise RuntimeError(f"the stream ended before its last hours were closed: {q.exception()}")


def feedback_status_stream(spark: SparkSession, root: str | LogStore, delay: str = "2 hours",
                           base: str | None = None, close_input: bool = True) -> DataFrame:
    """Hourly bid outcome counts from streams of request and feedback files.

    Each call processes the files that have arrived, resuming from the checkpoints under ``base``.
    With ``close_input`` the input is declared complete afterwards, so every remaining hour is
    closed and counted (the end of a bounded backfill); without it only hours whose feedback
    window has passed the watermark are counted in full, and a later call continues where this one
    stopped.  Rows that arrive more than ``delay`` late correct the hours they touch.  Closed input
    cannot be reopened: a call on a ``base`` whose input was declared complete fails, and new files
    need a new ``base``.
    """
    base = base or run_folder(spark, "feedback_status_stream")
    if path_exists(spark, f"{base}/bid_requests/in_time/end"):
        raise RuntimeError(f"the input of {base} was declared complete; count new files under a new base")
    receive_rows(spark, root, base, delay)
    pairs = pair_stream(*[_stream(spark, base, name, delay) for name in LOGS])
    writer = (pairs.writeStream.outputMode("append")
              .option("checkpointLocation", f"{base}/checkpoint")
              .foreachBatch(_write_counts(f"{base}/hours")))
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if not close_input:
        return current_report(spark, base, delay)
    _mark_end(spark, base, "bid_requests", {"is_bid": F.lit(True)})
    _mark_end(spark, base, "bid_feedback",
              {"timestamp": F.lit(0), "bid_response_feedback": F.struct(
                  F.lit(bytearray(b"\x00")).alias("request_id"),
                  *[F.lit(None).cast(t).alias(n) for n, t in (
                      ("creative_status_code", "int"), ("cpm_micros", "bigint"),
                      ("minimum_bid_to_win", "bigint"), ("buyer_creative_id", "string"))])})
    # The end-of-input batch moves the watermark past every hour; the batch after it, which has
    # no new rows, closes the remaining hours.
    q = writer.trigger(processingTime="0 seconds").start()
    try:
        q.processAllAvailable()
        _await_idle_batch(q)
    finally:
        q.stop()
    return current_report(spark, base, delay)


def first_report(spark: SparkSession, base: str) -> DataFrame:
    """The counts of the rows in time written so far, summed over micro-batches."""
    if not path_exists(spark, f"{base}/hours"):
        return spark.createDataFrame([], "log_hour TIMESTAMP, creative_status_code STRING, no_feedback INT, "
                                         "is_EmptyWP INT, count BIGINT")
    parts = spark.read.parquet(f"{base}/hours")
    return parts.groupBy(*STATUS_KEYS).agg(F.sum("count").alias("count"))


def touched_hours(spark: SparkSession, base: str, delay: str = "2 hours") -> list[datetime]:
    """Closed bid hours whose outcome late rows can change: their own, or those around late feedback."""
    late = {name: spark.read.schema("log_hour TIMESTAMP").parquet(f"{base}/{name}/late/*") for name in LOGS}
    pad = F.explode(F.sequence(F.lit(-PAD_HOURS), F.lit(PAD_HOURS)))
    around = late["bid_feedback"].distinct().select("log_hour", pad.alias("h")).select(
        (F.col("log_hour") + F.make_dt_interval(hours=F.col("h"))).alias("log_hour"))
    closed = None
    if not path_exists(spark, f"{base}/bid_requests/in_time/end"):
        newest = [spark.read.schema("log_hour TIMESTAMP").parquet(f"{base}/{name}/newest").agg(F.max("log_hour")).first()[0]
                  for name in LOGS]
        if None in newest:
            return []
        closed = F.lit(min(newest)) - F.expr(f"INTERVAL {delay}") - F.make_dt_interval(hours=F.lit(PAD_HOURS))
    hours = late["bid_requests"].unionByName(around).distinct()
    hours = hours if closed is None else hours.where(F.col("log_hour") < closed)
    return sorted(datetime.fromtimestamp(r[0], timezone.utc) for r in hours.select(F.unix_seconds("log_hour")).collect())


def _recount(spark: SparkSession, base: str, hours: list[datetime]) -> DataFrame:
    """The outcome counts of some bid hours from all their rows, late ones included."""
    pads = [timedelta(hours=h) for h in range(-PAD_HOURS, PAD_HOURS + 1)]
    wanted = {"bid_requests": hours, "bid_feedback": sorted({h + p for h in hours for p in pads})}
    rows = [spark.read.schema(schema_of(ddl)).parquet(f"{base}/{name}/in_time/*", f"{base}/{name}/late/*")
            .where(F.col("log_hour").isin(wanted[name])) for name, ddl in LOGS.items()]
    return status_counts(*rows)


def current_report(spark: SparkSession, base: str, delay: str = "2 hours") -> DataFrame:
    """The first report with the hours that late rows touch counted anew."""
    hours, first = touched_hours(spark, base, delay), first_report(spark, base)
    if not hours:
        return first
    return first.where(~F.col("log_hour").isin(hours)).unionByName(_recount(spark, base, hours))


def report_corrections(spark: SparkSession, base: str, delay: str = "2 hours") -> DataFrame:
    """What late rows changed: the ``first_count`` and ``final_count`` of every outcome of the hours they touch."""
    hours = touched_hours(spark, base, delay)
    first = first_report(spark, base).where(F.col("log_hour").isin(hours) if hours else F.lit(False))
    final = _recount(spark, base, hours) if hours else first
    return (first.withColumnRenamed("count", "first_count").join(final.withColumnRenamed("count", "final_count"), STATUS_KEYS, "full")
            .select(*STATUS_KEYS, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("first_count", "final_count")]))
