"""Estimated levels over ranges of hours against exact distinct counts, and reruns of single hours."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from logsift.operators.leaves import schema_leaves
from logsift.plans import level_sketches, profiling


def exact(spark, root, table, lengths):
    log = spark.read.parquet(f"{root}/{table}.parquet")
    leaves = [lf for lf in schema_leaves(log.schema) if not lf.is_map]
    values = profiling.value_pairs(log, leaves, F.unix_seconds("log_hour").alias("h")).distinct().toPandas()
    hours = sorted({r[0] for r in log.select(F.unix_seconds("log_hour")).distinct().collect()})
    out = {}
    for n in lengths:
        for end in hours:
            own = values[(values.h <= end) & (values.h > end - n * 3600)]
            counts = own.drop_duplicates(["leaf", "value"]).groupby("leaf").size()
            out |= {(table, lf.name, end, n): int(counts.get(lf.name, 0)) for lf in leaves}
    return out


def test_ranges_are_within_the_error(spark, sf0001, sf001):
    for root, lengths in ((sf0001, (24, 72)), (sf001, (5,))):
        got = {(r.table_name, r.schema1d_name, r.end, r.hours): r.est_levels for r in
               level_sketches.leaf_levels_by_range(spark, root, lengths)
               .where("table_name in ('sparse_records', 'imp_clicks')").withColumn("end", F.unix_seconds("end_hour")).collect()}
        want = exact(spark, root, "sparse_records", lengths) | exact(spark, root, "imp_clicks", lengths)
        assert set(got) == set(want)
        assert not [k for k, n in want.items() if abs(got[k] - n) > 0.05 * n + 1]


def test_a_rerun_replaces_its_hours_only(spark, scratch):
    rows = [(datetime(2025, 3, 3, h, tzinfo=timezone.utc), f"{h}-{i}" if i else "") for h in range(3) for i in range(10)]
    log = spark.createDataFrame(rows, "log_hour timestamp, name string")

    def levels():
        sketches = spark.read.schema("leaf STRING, sketch BINARY, hour_key BIGINT").parquet(f"{scratch}/s")
        found = level_sketches.levels_by_range(sketches, [1, 3]).where("leaf = 'name'")
        return {((r.hour_key // 3600) % 24, r.hours): r.est_levels for r in found.collect()}

    level_sketches.write_level_sketches(log, f"{scratch}/s")
    assert levels().items() >= {(0, 1): 10, (1, 1): 10, (2, 1): 10, (1, 3): 19, (2, 3): 28}.items()
    second = datetime(2025, 3, 3, 1, tzinfo=timezone.utc)
    level_sketches.write_level_sketches(log.where(F.col("log_hour") == second).limit(4), f"{scratch}/s", [second])
    assert levels()[1, 1] == 4 and levels()[2, 1] == 10
    level_sketches.write_level_sketches(log.limit(0), f"{scratch}/s", [second])
    assert (1, 1) not in levels() and levels()[2, 3] == pytest.approx(19)
