"""Land arriving log files in hourly tables that hold every delivered record once.

Each dataset is followed through its own path template.  A micro-batch keeps the rows whose digest
its hours do not hold yet and appends them to the table's hour partitions, so files may arrive in any
order and repeat rows of earlier ones.  A batch that is run again after a failure finds what it had
landed before and appends only the rest.  The tables are read with ``LogStore(out, "partitioned")``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import path_exists
from logsift.sources.datasets import LogStore

PROGRESS = "_progress"
#: About as many rows are sorted and written by one task.
ROWS_PER_PART = 100_000


def _digest(columns: list[str]) -> Column:
    content = F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(content, 256))


def with_digest(rows: DataFrame) -> DataFrame:
    """Add ``hour_key``, the file hour in epoch seconds, and ``row_digest``, equal for equal rows only."""
    return rows.withColumns({"hour_key": F.unix_seconds("log_hour"), "row_digest": _digest(rows.columns)})


def distinct_rows(rows: DataFrame, parts: int) -> DataFrame:
    """Each different row once, ``with_digest``, its hour dealt into ``parts`` that can be written as they are.

    Equal rows meet in one part, so whole rows are shuffled only once.
    """
    dealt = rows.withColumns({"hour_key": F.unix_seconds("log_hour"), "part": F.pmod(
        F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(parts))}).repartition("hour_key", "part")
    return dealt.withColumn("row_digest", _digest(rows.columns)).dropDuplicates(["hour_key", "part", "row_digest"]).drop("part")


def _land(table: str, receipts: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        spark, receipt = batch.sparkSession, f"{receipts}/batch_id={batch_id}"
        if path_exists(spark, f"{receipt}/_SUCCESS"):
            return  # landed before a restart
        # The counts and the write both use the batch; unless it is kept, each of them reads and parses its files.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            received = batch.groupBy(F.unix_seconds("log_hour").alias("hour_key")).agg(F.count(F.lit(1)).alias("received")).collect()
            new = distinct_rows(batch, 1 + max((r["received"] for r in received), default=0) // ROWS_PER_PART)
            if path_exists(spark, table):
                landed = spark.read.schema("row_digest BINARY, hour_key BIGINT").parquet(table)
                new = new.join(landed.where(F.col("hour_key").isin([r["hour_key"] for r in received])),
                               ["hour_key", "row_digest"], "left_anti").hint("rebalance", "hour_key")
            new.write.mode("append").partitionBy("hour_key").parquet(table)
        finally:
            batch.unpersist()
        # The receipt comes last: without it the batch is run again.
        spark.createDataFrame(received, "hour_key BIGINT, received BIGINT").coalesce(1).write.mode("overwrite").parquet(receipt)
    return land


def land_logs(spark: SparkSession, store: LogStore, schemas: Mapping[str, str], out: str,
              max_files: int | None = None) -> None:
    """Land every file that has arrived for the datasets of ``schemas`` (name to DDL) since the last call.

    Writes one table ``out/<name>`` per dataset, partitioned by ``hour_key``, and keeps progress below
    ``out``.  Rows are one record when they are equal in every column, ``log_hour`` included.
    ``max_files`` bounds the files of one micro-batch.
    """
    running = []
    for name, ddl in schemas.items():
        progress = f"{out}/{PROGRESS}/{name}"
        running.append(store.stream(spark, name, ddl, max_files).writeStream
                       .option("checkpointLocation", f"{progress}/checkpoint")
                       .foreachBatch(_land(f"{out}/{name}", f"{progress}/received"))
                       .trigger(availableNow=True).start())
    for query in running:
        query.awaitTermination()


def landing_report(spark: SparkSession, out: str, names: list[str]) -> DataFrame:
    """Per dataset and file hour, the rows ``received`` in files and the rows its table holds, ``landed``."""
    parts = spark.createDataFrame([], "dataset STRING, log_hour TIMESTAMP, received BIGINT, landed BIGINT")
    for name in names:
        receipts, table = f"{out}/{PROGRESS}/{name}/received", f"{out}/{name}"
        if not path_exists(spark, receipts):
            continue
        received = spark.read.parquet(receipts).groupBy("hour_key").agg(F.sum("received").alias("received"))
        landed = (spark.read.schema("hour_key BIGINT").parquet(table).groupBy("hour_key")
                  .agg(F.count(F.lit(1)).alias("landed")))
        parts = parts.unionByName(received.join(landed, "hour_key", "left").select(
            F.lit(name).alias("dataset"), F.timestamp_seconds("hour_key").alias("log_hour"), "received",
            F.coalesce("landed", F.lit(0)).alias("landed")))
    return parts
