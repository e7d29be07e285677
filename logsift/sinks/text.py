"""Tab-separated report sinks.

Reports are already reduced (a few rows per hour), so writing one file per report with a
header and, optionally, a 0-based index column costs one small task per report.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import path_exists, remove_own_folder, run_folder

INDEX_NAME = ""


def _sort_cols(keys: Sequence[str | Column]) -> list[Column]:
    return [k.asc_nulls_first() if isinstance(k, Column) else F.col(k).asc_nulls_first() for k in keys]


def with_index(df: DataFrame, order_by: Sequence[str | Column], per: Sequence[str] = ()) -> DataFrame:
    """Prepend an unnamed 0-based index column numbering rows in ``order_by`` order.

    With ``per`` the numbering restarts in every group (one report per group).
    """
    w = Window.partitionBy(*per).orderBy(*_sort_cols(order_by)) if per else Window.orderBy(*_sort_cols(order_by))
    return df.select((F.row_number().over(w) - 1).alias(INDEX_NAME), *df.columns)


def stamp_period(df: DataFrame, name: str, anchor: str | Column) -> DataFrame:
    """Prepend the run's anchor (or a per-row period column) as the first column."""
    value = anchor if isinstance(anchor, Column) else F.lit(anchor)
    return df.select(value.alias(name), *[c for c in df.columns if c != name])


def write_tsv_reports(df: DataFrame, path: str, report_col: str, order_by: Sequence[str],
                      index: bool = True, label: Column | None = None,
                      processed: Sequence[str] | None = None) -> None:
    """Write one TSV report per value of ``report_col`` under ``path/{report_col}_part=label``.

    Each report is one file with a header, rows in ``order_by`` order (NULLs first) and, with
    ``index``, an unnamed 0-based index column.  ``label`` names the report's folder (by default
    the value of ``report_col``).  Rerunning replaces only the reports in ``df`` and those whose
    labels are in ``processed``, which are left with their header alone if ``df`` has no row for
    them; other reports stay.  Empty text is written as an empty field, like NULL, so the index
    column's name is blank.
    """
    part = f"{report_col}_part"
    options = {"sep": "\t", "header": True, "emptyValue": ""}
    out = df.withColumn(part, F.col(report_col) if label is None else label)
    spark, staging = df.sparkSession, None
    if processed is not None:
        staging = run_folder(spark, "reports")
        out.write.parquet(staging)
        out = spark.read.schema(out.schema).parquet(staging)
        filled = {r[0] for r in out.select(F.col(part).cast("string")).distinct().collect()}
    if index:
        out = with_index(out, order_by, per=[part])
    (out.repartition(part)
        .sortWithinPartitions(part, *_sort_cols(order_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .options(**options)
        .csv(path))
    if staging:
        for value in sorted(set(processed) - filled):
            target = f"{path.rstrip('/')}/{part}={value}"
            if path_exists(spark, target):
                out.drop(part).limit(0).write.mode("overwrite").options(**options).csv(target)
        remove_own_folder(spark, staging)


def write_single_sorted_tsv(df: DataFrame, path: str, order_by: Sequence[Column],
                            drop: Sequence[str] = ()) -> None:
    """Write a reduced result as exactly one sorted TSV file with a header.

    Fails if ``path`` exists.  NULL is written as an empty field and values exactly as stored.
    Columns in ``drop`` may order the rows but are not written.
    """
    if path_exists(df.sparkSession, path):
        raise FileExistsError(path)
    (df.repartition(1)
        .sortWithinPartitions(*order_by)
        .drop(*drop)
        .write.mode("errorifexists")
        .option("sep", "\t").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def read_tsv(spark, path: str, schema: str, header: bool = True) -> DataFrame:
    """Read TSV files written by these sinks back with a declared schema."""
    return (spark.read.schema(schema).option("sep", "\t").option("header", header)
            .option("enforceSchema", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
