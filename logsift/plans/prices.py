"""Auction prices: daily quartiles per creative, and what a publisher's auctions would have cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.columns import log10_bin
from logsift.plans.feedback import padded_pair_counts
from logsift.sources.datasets import BID_FEEDBACK_DDL, BIDS_FOR_FEEDBACK_DDL, read_table
from logsift.sources.hours import utc_date_of_epoch_seconds

QUARTERS = {"p25": 1, "p50": 2, "p75": 3}


def quartiles(counts: DataFrame, keys: list[str], value: str, count: str = "n") -> DataFrame:
    """Exact quartiles per group from how often each value occurs.

    ``counts`` has one row per group and distinct ``value`` > 0.  A quartile is the value at rank
    ``count * q / 4``, rounded up.  Returns ``keys``, ``wins`` (the sum of ``count``) and the
    columns of ``QUARTERS``.

    Ranks are running totals: first over the tenths of a decade that values fall in, of which a
    group has a few hundred at most, then over the values inside each.  So even a group that holds
    most rows is ordered by many tasks.
    """
    counts = counts.withColumn("tenth", log10_bin(F.col(value), 10.0))
    group = Window.partitionBy(*keys)
    tenths = (counts.groupBy(*keys, "tenth").agg(F.sum(count).alias("held"))
              .withColumn("upto", F.sum("held").over(group.orderBy("tenth")))
              .withColumn("wins", F.sum("held").over(group)))
    ranks = {name: F.ceil(F.col("wins") * q / 4) for name, q in QUARTERS.items()}
    # Only tenths that hold one of the ranks are looked into.
    before = F.col("upto") - F.col("held")
    wanted = F.exists(F.array(*ranks.values()), lambda r: (r > before) & (r <= F.col("upto")))
    tenths = tenths.where(wanted).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("tenth").alias("_tenth"),
                                         before.alias("before"), "wins")
    same = F.col("tenth") == F.col("_tenth")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = Window.partitionBy(*keys, "tenth").orderBy(value)
    ranked = counts.join(tenths, same).withColumn("rank", F.col("before") + F.sum(count).over(inside))
    return ranked.groupBy(*keys).agg(
        F.max("wins").alias("wins"),
        *[F.min(F.when(F.col("rank") >= r, F.col(value))).alias(name) for name, r in ranks.items()])


def creative_win_price_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Wins and quartiles of the clearing price per UTC day and buyer creative."""
    fb = F.col("bid_response_feedback")
    wins = (read_table(spark, root, "bid_feedback", BID_FEEDBACK_DDL)
            .where((fb["creative_status_code"] == 1) & (fb["cpm_micros"] > 0))
            .groupBy(utc_date_of_epoch_seconds(F.unix_seconds("log_hour")).alias("day"),
                     fb["buyer_creative_id"].alias("buyer_creative_id"), fb["cpm_micros"].alias("price"))
            .agg(F.count(F.lit(1)).alias("n")))
    return quartiles(wins, ["day", "buyer_creative_id"], "price")


def bid_landscape_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher and decibel level of the minimum bid to win, the auctions a bid at that level wins.

    Auctions are the bid/feedback pairs of the outcome report that state a minimum bid.  Pairs are
    counted per level before they are summed up, so a publisher has a few hundred rows at most.
    """
    bids = read_table(spark, root, "bid_requests", BIDS_FOR_FEEDBACK_DDL)
    feedback = read_table(spark, root, "bid_feedback", BID_FEEDBACK_DDL)
    level = F.col("bin_10log10WP_1stPriceAuction")
    auctions = (padded_pair_counts(bids, feedback, {"publisher_id": F.col("BidRequest.publisher_id")}, with_bins=True)
                .where(level.isNotNull()).groupBy("publisher_id", level.alias("level"))
                .agg(F.sum("pairs").cast("bigint").alias("auctions")))
    publisher = Window.partitionBy("publisher_id")
    upto = F.sum("auctions").over(publisher.orderBy("level"))
    return auctions.select("publisher_id", "level", "auctions", upto.alias("auctions_up_to"),
                           (upto / F.sum("auctions").over(publisher)).alias("win_share"))
