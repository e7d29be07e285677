"""Distinct values of every leaf over any range of file hours, from small summaries stored once.

Each hour and leaf of a log has one HyperLogLog sketch of its values.  Sketches of several hours
merge into that of their union, in which a value of several hours counts once, so a range is
answered without reading the log.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.leaves import schema_leaves
from logsift.plans.profiling import value_pairs
from logsift.session import run_folder
from logsift.sinks.parquet import replace_partitions
from logsift.sources.datasets import LOG_TABLES

#: Base-2 logarithm of a sketch's registers: a standard error of 0.8 %, and 16 KB at most.
REGISTERS = 14


def write_level_sketches(log: DataFrame, path: str, hours: Iterable[datetime] | None = None) -> None:
    """Store one sketch per file hour and leaf of ``log`` below ``path``, partitioned by ``hour_key``.

    Only the hours present in ``log`` are replaced, and those of ``hours``, even if they hold no rows.
    """
    leaves = [lf for lf in schema_leaves(log.schema) if not lf.is_map]
    pairs = value_pairs(log, leaves, F.unix_seconds("log_hour").alias("hour_key"))
    # Sketches leave out empty text, which is a value here.
    sketches = pairs.groupBy("hour_key", "leaf").agg(F.hll_sketch_agg(F.concat(F.lit("="), "value"), REGISTERS).alias("sketch"))
    replace_partitions(sketches, path, "hour_key", processed=None if hours is None else [int(h.timestamp()) for h in hours])


def levels_by_range(sketches: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Estimated distinct values per ``leaf`` in the ranges of ``lengths`` hours up to every hour.

    ``sketches`` has ``hour_key``, ``leaf`` and ``sketch``.  Returns ``leaf``, ``hour_key`` (the last hour
    of the range), ``hours`` and ``est_levels``, for every range that holds a value.

    A range is the union of two overlapping blocks whose length is a power of two, and such blocks
    are built by doubling.  So the work grows with the logarithm of a range's length.
    """
    def union(block: DataFrame, hours_later: int) -> DataFrame:
        later = block.withColumn("hour_key", F.col("hour_key") + hours_later * 3600)
        return block.unionByName(later).groupBy("leaf", "hour_key").agg(F.hll_union_agg("sketch").alias("sketch"))

    block, size, found = sketches.select("leaf", "hour_key", "sketch"), 1, None
    for length in sorted(lengths):
        while size * 2 <= length:
            block, size = union(block, size), size * 2
        whole = union(block, length - size) if length > size else block
        own = whole.select("leaf", "hour_key", F.lit(length).alias("hours"), F.hll_sketch_estimate("sketch").alias("est_levels"))
        found = own if found is None else found.unionByName(own)
    return found


def leaf_levels_by_range(spark: SparkSession, root: str, lengths: Sequence[int] = (24, 72)) -> DataFrame:
    """Estimated distinct values of every leaf of every log in the ranges that end with each of its hours."""
    base, parts = run_folder(spark, "level_sketches"), None
    for table in LOG_TABLES:
        log = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
        write_level_sketches(log, f"{base}/{table}")
        leaves = [lf.name for lf in schema_leaves(log.schema) if not lf.is_map]
        sketches = spark.read.schema("leaf STRING, sketch BINARY, hour_key BIGINT").parquet(f"{base}/{table}")
        # A leaf that nothing fills in a range has no estimate there, but still a row.
        ends = (sketches.select("hour_key").distinct()
                .select("hour_key", F.explode(F.lit(leaves)).alias("leaf"), F.lit(list(lengths)).alias("all_hours"))
                .select("hour_key", "leaf", F.explode("all_hours").alias("hours")))
        own = ends.join(levels_by_range(sketches, lengths), ["leaf", "hour_key", "hours"], "left").select(
            F.lit(table).alias("table_name"), F.col("leaf").alias("schema1d_name"), F.timestamp_seconds("hour_key").alias("end_hour"),
            "hours", F.coalesce("est_levels", F.lit(0).cast("bigint")).alias("est_levels"))
        parts = own if parts is None else parts.unionByName(own)
    return parts
