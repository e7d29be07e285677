"""Matching bids to auction feedback.

Feedback for a bid is filed in the hour of the bid or later (sometimes slightly earlier), so a
bid of file hour H is joined to feedback filed from H - pad to H + pad.  The join is an equi-join
on the binary request id with the hour range as a residual condition in the ON clause, so Spark
plans a sort-merge (or shuffled hash) join partitioned by request id, never a nested loop.
Request ids are near-unique; a NULL id matches nothing, and AQE's skew handling splits any
oversized join partition (such as the one holding NULL ids on the bid side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import bucket_others

def bid_rows(bids: DataFrame, *extra: Column) -> DataFrame:
    """Bid requests that were bid on (``is_bid`` true; false and NULL dropped)."""
    return bids.where(F.col("is_bid")).select(
        F.col("BidRequest.id").alias("bid_id"),
        F.col("timestamp").alias("ts_bid"),
        F.col("log_hour").alias("bid_hour"),
        *extra,
    )


def feedback_rows(feedback: DataFrame, *extra: Column) -> DataFrame:
    fb = F.col("bid_response_feedback")
    return feedback.select(
        fb.getField("request_id").alias("fb_id"),
        F.col("timestamp").alias("ts_feedback"),
        F.col("log_hour").alias("fb_hour"),
        fb.getField("creative_status_code").alias("status"),
        fb.getField("cpm_micros").alias("cpm_micros"),
        fb.getField("minimum_bid_to_win").alias("minimum_bid_to_win"),
        *extra,
    )


def join_feedback(bids: DataFrame, feedback: DataFrame, pad_hours: int | None = 1,
                  band: int | None = None, how: str = "left") -> DataFrame:
    """Pair each bid with every matching feedback row (repeats on either side multiply).

    ``pad_hours`` limits feedback to file hours within that many hours of the bid's file hour
    (``None``: any hour).  ``band`` limits feedback to ``|ts_feedback - ts_bid| <= band`` in the
    timestamps' own unit, both ends inclusive.  With ``how='left'`` a bid without a match gives
    one row with NULL feedback columns.
    """
    cond = F.col("bid_id") == F.col("fb_id")
    if pad_hours is not None:
        lo = F.col("bid_hour") - F.make_dt_interval(hours=F.lit(pad_hours))
        hi = F.col("bid_hour") + F.make_dt_interval(hours=F.lit(pad_hours))
        cond = cond & F.col("fb_hour").between(lo, hi)
    if band is not None:
        cond = cond & F.col("ts_feedback").between(F.col("ts_bid") - F.lit(band), F.col("ts_bid") + F.lit(band))
    return bids.join(feedback, cond, how)


def outcome_flags(joined: DataFrame) -> DataFrame:
    """Add no_feedback, creative_status_code (text) and is_EmptyWP to joined bid/feedback pairs."""
    matched = F.col("fb_id").isNotNull()
    empty_wp = (F.col("cpm_micros") == 0) & (F.col("minimum_bid_to_win") == 0)
    return joined.withColumns({
        "no_feedback": F.when(matched, F.lit(0)).otherwise(F.lit(1)),
        "creative_status_code": bucket_others(F.col("status")),
        "is_EmptyWP": F.when(empty_wp, F.lit(1)).otherwise(F.lit(0)),
    })

