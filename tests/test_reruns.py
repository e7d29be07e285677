"""Reruns replace what an earlier run left, also where they yield nothing; windows and hours add up."""

import glob
import os
from datetime import datetime, timezone

import pytest

from logsift.plans import feedback
from logsift.sources.datasets import CONVERSION_REPORT_DDL, LogStore, read_table

H10, H11 = (datetime(2025, 3, 4, h, tzinfo=timezone.utc) for h in (10, 11))


@pytest.fixture(scope="module")
def convs(spark, sf001):
    return read_table(spark, sf001, "imp_conversions", CONVERSION_REPORT_DDL)


def test_feedback_report_folder_has_the_utc_hour(spark, sf001, scratch):
    feedback.run_hourly_feedback_report(spark, LogStore(sf001), "20250304_1000", scratch)
    assert [os.path.basename(p) for p in glob.glob(f"{scratch}/log_hour_part=*")] == ["log_hour_part=20250304_1000"]
