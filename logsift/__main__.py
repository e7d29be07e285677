"""Run hourly report jobs from the command line, for one anchor or a range of them."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from logsift.plans.hourly_jobs import NEEDS, anchors_between, run_hourly_jobs
from logsift.sources.datasets import LogStore


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logsift", description=__doc__)
    parser.add_argument("jobs", nargs="+", choices=list(NEEDS))
    parser.add_argument("--root", required=True, help="folder of the log datasets")
    parser.add_argument("--out", required=True, help="folder of the report tables")
    parser.add_argument("--anchor", required=True, help="first hour, yyyyMMdd_HHmm in UTC")
    parser.add_argument("--until", help="last hour of a range, included")
    parser.add_argument("--layout", default="hourly", choices=["hourly", "flat", "partitioned"])
    parser.add_argument("--skip-missing", action="store_true", help="treat hours without files as empty")
    given = parser.parse_args(args)
    spark = SparkSession.builder.appName("logsift").getOrCreate()
    anchors = anchors_between(given.anchor, given.until or given.anchor)
    run_hourly_jobs(spark, LogStore(given.root, layout=given.layout), given.jobs, anchors, given.out, given.skip_missing, log=print)


if __name__ == "__main__":
    main()
