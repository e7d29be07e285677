from datetime import datetime, timezone

from pyspark.sql import functions as F

from logsift.sources.hours import anchor_hour, day_label, hour_label, hour_path, hour_window, parse_anchor


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_anchor_and_window():
    assert parse_anchor("20250304_1030") == utc(2025, 3, 4, 10, 30)
    assert anchor_hour("20250304_1030") == utc(2025, 3, 4, 10)
    assert hour_window("20250304_1030", -1, 2) == [utc(2025, 3, 4, 9), utc(2025, 3, 4, 10), utc(2025, 3, 4, 11)]
    assert hour_window("20250304_0030", -1, 0) == [utc(2025, 3, 3, 23)]


def test_hour_path_replaces_only_the_minute_token():
    h = utc(2025, 3, 4, 10)
    assert hour_path("logs/%Y/%m/%d/%HH/part_%M.parquet", h) == "logs/2025/03/04/10H/part_*.parquet"
    assert hour_path("comms/%Y/%HH", h) == "comms/2025/10H"


def test_labels_do_not_depend_on_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
        df = spark.createDataFrame([(utc(2025, 3, 4, 23),)], "t timestamp")
        row = df.select(hour_label(F.col("t")), day_label(F.col("t"))).first()
        assert tuple(row) == ("20250304_2300", "20250304")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
