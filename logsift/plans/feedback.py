"""Bid / auction feedback jobs.

Bids of file hour H see feedback filed from H-1 to H+1 (the padding is applied per bid row, so
one multi-hour run equals the sum of hourly runs).  Nothing is de-duplicated: repeated bids and
repeated feedback rows multiply, exactly as the hourly job counts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.columns import bucket_others, case_chain, hex_lower, log10_bin
from logsift.operators.feedback_join import bid_rows, feedback_rows, join_feedback
from logsift.sinks.parquet import replace_partitions
from logsift.sinks.text import write_tsv_reports
from logsift.sources.datasets import BID_FEEDBACK_DDL, BIDS_FOR_FEEDBACK_DDL, LogStore, read_table
from logsift.sources.hours import anchor_hour, hour_label, hour_window, hours_between

STATUS_KEYS = ["log_hour", "creative_status_code", "no_feedback", "is_EmptyWP"]
BAND_MICROS = 300_000_000


def _bids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bid_requests", BIDS_FOR_FEEDBACK_DDL)


def _feedback(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bid_feedback", BID_FEEDBACK_DDL)


def _bid_groups(bids: DataFrame, *keys: Column) -> DataFrame:
    """Bid rows counted per (request id, file hour, keys): copies collapse before any shuffle."""
    b = bid_rows(bids, *keys)
    names = [c for c in b.columns if c != "ts_bid"]
    return b.groupBy(*names).agg(F.count(F.lit(1)).alias("w"))


def _feedback_groups(feedback: DataFrame, with_bins: bool = False) -> DataFrame:
    """Feedback rows counted per (request id, file hour, outcome flags[, price bins])."""
    f = feedback_rows(feedback).where(F.col("fb_id").isNotNull())
    cols = {
        "creative_status_code": bucket_others(F.col("status")),
        "is_EmptyWP": F.when((F.col("cpm_micros") == 0) & (F.col("minimum_bid_to_win") == 0), F.lit(1))
                       .otherwise(F.lit(0)),
    }
    if with_bins:
        cols["bin_10log10WP_2ndPriceAuction"] = log10_bin(F.col("cpm_micros"), 10.0)
        cols["bin_10log10WP_1stPriceAuction"] = log10_bin(F.col("minimum_bid_to_win"), 10.0)
    return (f.select("fb_id", "fb_hour", *[c.alias(n) for n, c in cols.items()])
             .groupBy("fb_id", "fb_hour", *cols).agg(F.count(F.lit(1)).alias("m")))


def padded_pair_counts(bids: DataFrame, feedback: DataFrame, bid_keys: dict[str, Column] | None = None,
                       with_bins: bool = False) -> DataFrame:
    """(bid group, feedback group) pairs of the padded join with their pair count ``w * m``.

    An unmatched bid group keeps its own row count and NULL feedback flags.  Because both sides
    are pre-aggregated, a request id repeated by millions of copies is one row per hour here.
    """
    keys = bid_keys or {}
    b = _bid_groups(bids, *[c.alias(n) for n, c in keys.items()])
    f = _feedback_groups(feedback, with_bins)
    j = join_feedback(b, f, pad_hours=1)
    matched = F.col("fb_id").isNotNull()
    out = j.withColumns({
        "no_feedback": F.when(matched, F.lit(0)).otherwise(F.lit(1)),
        "creative_status_code": F.coalesce(F.col("creative_status_code"), F.lit("others")),
        "is_EmptyWP": F.coalesce(F.col("is_EmptyWP"), F.lit(0)),
        "pairs": F.col("w") * F.coalesce(F.col("m"), F.lit(1)),
    })
    return out


def status_counts(bids: DataFrame, feedback: DataFrame, with_bins: bool = False) -> DataFrame:
    """Bid outcome counts per bid file hour (and price bins), padded one hour each way."""
    keys = list(STATUS_KEYS)
    if with_bins:
        keys += ["bin_10log10WP_2ndPriceAuction", "bin_10log10WP_1stPriceAuction"]
    j = padded_pair_counts(bids, feedback, with_bins=with_bins).withColumnRenamed("bid_hour", "log_hour")
    return j.groupBy(*keys).agg(F.sum("pairs").cast("bigint").alias("count"))


def feedback_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Bid outcomes per bid hour, each bid joined to feedback filed one hour either side."""
    return status_counts(_bids(spark, root), _feedback(spark, root))


def run_hourly_feedback_report(spark: SparkSession, store: LogStore, anchor: str, out_path: str,
                               skip_missing: bool = False) -> DataFrame:
    """The scheduled job: bids of the anchor hour against feedback of hours H-1..H+1.

    Writes one TSV report for the hour (header, 0-based index, sorted by the key); a missing input
    hour fails the run unless ``skip_missing``; rerunning replaces only this hour's report.
    """
    hour = anchor_hour(anchor)
    bids = store.read(spark, "bid_requests", BIDS_FOR_FEEDBACK_DDL, hours=[hour], skip_missing=skip_missing)
    fb = store.read(spark, "bid_feedback", BID_FEEDBACK_DDL, hours=hour_window(hour, -1, 2),
                    skip_missing=skip_missing)
    rep = status_counts(bids, fb)
    write_tsv_reports(rep, out_path, "log_hour", STATUS_KEYS[1:], label=hour_label(F.col("log_hour")),
                      processed=[hour.strftime("%Y%m%d_%H00")])
    return rep


def feedback_status_by_band(spark: SparkSession, root: str, band: int = BAND_MICROS) -> DataFrame:
    """Bid outcome counts per bid file hour with the time-band join instead of hour padding.

    Feedback matches a bid when its time lies within ``band`` (microseconds) of the bid's, both
    ends inclusive; flags and keys are those of the padded report, so the two matching rules can
    be compared hour by hour.  Bids are counted per (request id, bid time, hour) and feedback per
    (request id, feedback time, outcome) before the join.
    """
    b = (bid_rows(_bids(spark, root)).groupBy("bid_id", "ts_bid", "bid_hour").agg(F.count(F.lit(1)).alias("w")))
    f = feedback_rows(_feedback(spark, root)).where(F.col("fb_id").isNotNull())
    f = (f.select("fb_id", "ts_feedback",
                  bucket_others(F.col("status")).alias("creative_status_code"),
                  F.when((F.col("cpm_micros") == 0) & (F.col("minimum_bid_to_win") == 0), F.lit(1))
                   .otherwise(F.lit(0)).alias("is_EmptyWP"))
          .groupBy("fb_id", "ts_feedback", "creative_status_code", "is_EmptyWP").agg(F.count(F.lit(1)).alias("m")))
    j = join_feedback(b, f, pad_hours=None, band=band)
    matched = F.col("fb_id").isNotNull()
    return (j.select(F.col("bid_hour").alias("log_hour"),
                     F.coalesce(F.col("creative_status_code"), F.lit("others")).alias("creative_status_code"),
                     F.when(matched, F.lit(0)).otherwise(F.lit(1)).alias("no_feedback"),
                     F.coalesce(F.col("is_EmptyWP"), F.lit(0)).alias("is_EmptyWP"),
                     (F.col("w") * F.coalesce(F.col("m"), F.lit(1))).alias("pairs"))
             .groupBy(*STATUS_KEYS).agg(F.sum("pairs").cast("bigint").alias("count")))


def win_price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bid outcome counts split by decibel bins of second- and first-price win prices."""
    return status_counts(_bids(spark, root), _feedback(spark, root), with_bins=True)


def join_feedback_left(spark: SparkSession, root: str) -> DataFrame:
    """Every bid with all feedback rows for its request id, in any hour."""
    j = join_feedback(bid_rows(_bids(spark, root)), feedback_rows(_feedback(spark, root)), pad_hours=None)
    return j.select(hex_lower(F.col("bid_id")).alias("req_id"), "ts_bid", "ts_feedback",
                    F.col("status").alias("creative_status_code"), "cpm_micros", "minimum_bid_to_win")


def feedback_band_match(spark: SparkSession, root: str, band: int = BAND_MICROS) -> DataFrame:
    """Every bid with the feedback for its request id within ``band`` microseconds of the bid."""
    j = join_feedback(bid_rows(_bids(spark, root)), feedback_rows(_feedback(spark, root)),
                      pad_hours=None, band=band)
    return j.select(hex_lower(F.col("bid_id")).alias("req_id"), "ts_bid", "ts_feedback",
                    (F.col("ts_feedback") - F.col("ts_bid")).alias("lag_us"),
                    F.col("status").alias("creative_status_code"))


def feedback_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Matched bid/feedback pairs per whole hours from the bid's file hour to the feedback's."""
    b = _bid_groups(_bids(spark, root))
    f = (feedback_rows(_feedback(spark, root)).where(F.col("fb_id").isNotNull())
         .groupBy("fb_id", "fb_hour").agg(F.count(F.lit(1)).alias("m")))
    j = join_feedback(b, f, pad_hours=None, how="inner")
    return (j.groupBy(hours_between(F.col("fb_hour"), F.col("bid_hour")).alias("hour_offset"))
             .agg(F.sum(F.col("w") * F.col("m")).cast("bigint").alias("pairs"),
                  F.count_distinct("bid_id").alias("bids")))


def feedback_padding_sweep(spark: SparkSession, root: str, max_pad: int = 6) -> DataFrame:
    """For paddings 0..max_pad hours: bid rows, bid rows with a match, and matched pairs.

    Bids are first counted per (request id, file hour) and feedback per (request id, file hour),
    with partial aggregation before the shuffle, so repeated rows and NULL ids shrink to one row
    per hour before anything is joined.  Each bid group is then joined once to all feedback of
    its id, and every padding is read off the hour offsets in the same pass.
    """
    bids = (bid_rows(_bids(spark, root))
            .groupBy("bid_id", "bid_hour").agg(F.count(F.lit(1)).alias("w")))
    fb = (feedback_rows(_feedback(spark, root)).where(F.col("fb_id").isNotNull())
          .groupBy("fb_id", "fb_hour").agg(F.count(F.lit(1)).alias("m")))
    j = bids.join(fb, F.col("bid_id") == F.col("fb_id"), "left")
    off = F.abs(hours_between(F.col("fb_hour"), F.col("bid_hour")))
    pads = F.sequence(F.lit(0), F.lit(max_pad))
    per_group = (j.groupBy("bid_id", "bid_hour", "w")
                  .agg(F.min(off).alias("nearest"),
                       *[F.sum(F.when(off <= h, F.col("m")).otherwise(0)).alias(f"p{h}") for h in range(max_pad + 1)]))
    rows = per_group.select(
        "w", "nearest",
        F.explode(F.arrays_zip(pads.alias("pad"), F.array(*[F.col(f"p{h}") for h in range(max_pad + 1)]).alias("pairs"))).alias("z"),
    )
    return (rows.groupBy(F.col("z.pad").alias("padding_hours"))
                .agg(F.sum("w").cast("bigint").alias("bid_rows"),
                     F.sum(F.when(F.col("nearest") <= F.col("z.pad"), F.col("w")).otherwise(0)).cast("bigint").alias("matched_bids"),
                     F.sum(F.col("w") * F.col("z.pairs")).cast("bigint").alias("pairs"))
                .withColumn("padding_hours", F.col("padding_hours").cast("int")))


BAND_SECONDS = (30, 60, 120, 300, 600, 1800, 3600)


def feedback_band_sweep(spark: SparkSession, root: str, bands: tuple[int, ...] = BAND_SECONDS,
                        unit_per_second: int = 1_000_000) -> DataFrame:
    """For time bands of 30 s to 1 h: bid rows, bid rows with feedback inside the band, pairs.

    The band counterpart of the padding sweep, to choose the width of the time-band join.  Bids
    are counted per (request id, bid time) and feedback per (request id, feedback time) before the
    join on request id, so copies collapse first; every band is read off the lags in one pass.
    """
    b = (bid_rows(_bids(spark, root)).groupBy("bid_id", "ts_bid").agg(F.count(F.lit(1)).alias("w")))
    f = (feedback_rows(_feedback(spark, root)).where(F.col("fb_id").isNotNull() & F.col("ts_feedback").isNotNull())
         .groupBy("fb_id", "ts_feedback").agg(F.count(F.lit(1)).alias("m")))
    j = b.join(f, (F.col("bid_id") == F.col("fb_id")) & F.col("ts_bid").isNotNull(), "left")
    lag = F.abs(F.col("ts_feedback") - F.col("ts_bid"))
    widths = [s * unit_per_second for s in bands]
    per_group = (j.groupBy("bid_id", "ts_bid", "w")
                  .agg(F.min(lag).alias("nearest"),
                       *[F.sum(F.when(lag <= x, F.col("m")).otherwise(0)).alias(f"p{i}") for i, x in enumerate(widths)]))
    rows = per_group.select("w", "nearest", F.explode(F.arrays_zip(
        F.array(*[F.lit(s) for s in bands]).alias("band"),
        F.array(*[F.lit(x) for x in widths]).alias("width"),
        F.array(*[F.col(f"p{i}") for i in range(len(bands))]).alias("pairs"))).alias("z"))
    return (rows.groupBy(F.col("z.band").cast("int").alias("band_seconds"))
                .agg(F.sum("w").cast("bigint").alias("bid_rows"),
                     F.sum(F.when(F.col("nearest") <= F.col("z.width"), F.col("w")).otherwise(0))
                      .cast("bigint").alias("matched_bids"),
                     F.sum(F.col("w") * F.col("z.pairs")).cast("bigint").alias("pairs")))


def feedback_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Feedback rows per file hour: all, with a NULL request id, and with an unknown request id."""
    ids = (read_table(spark, root, "bid_requests", "BidRequest STRUCT<id: BINARY>")
           .select(F.col("BidRequest.id").alias("known_id")).where(F.col("known_id").isNotNull())
           .distinct())
    fb = (feedback_rows(_feedback(spark, root)).groupBy("fb_id", "fb_hour")
          .agg(F.count(F.lit(1)).alias("m")))
    j = fb.join(ids, F.col("fb_id") == F.col("known_id"), "left")
    return (j.groupBy(F.col("fb_hour").alias("log_hour"))
             .agg(F.sum("m").alias("total_rows"),
                  F.sum(F.when(F.col("fb_id").isNull(), F.col("m")).otherwise(0)).alias("null_id_rows"),
                  F.sum(F.when(F.col("fb_id").isNotNull() & F.col("known_id").isNull(), F.col("m"))
                        .otherwise(0)).alias("orphan_rows")))


def feedback_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Bid outcome counts per publisher and app flag over all hours, with the padded join."""
    keys = {"publisher_id": F.col("BidRequest.publisher_id"), "is_app": F.col("BidRequest.mobile.is_app")}
    j = padded_pair_counts(_bids(spark, root), _feedback(spark, root), bid_keys=keys)
    return (j.groupBy("publisher_id", "is_app", "creative_status_code", "no_feedback")
             .agg(F.sum("pairs").cast("bigint").alias("count")))


def publisher_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: bid rows, bid rows that won per padded feedback, and the win rate.

    Bid rows are counted per (request id, file hour, publisher) first, so copies and hot ids
    never multiply.  Each group is joined to the distinct winning (request id, file hour) keys
    and reduced to one won flag; that reduction reuses the join's partitioning by request id,
    so the only other shuffle is the final one by publisher.
    """
    bids = _bid_groups(_bids(spark, root), F.col("BidRequest.publisher_id").alias("publisher_id"))
    won_fb = (feedback_rows(_feedback(spark, root)).where(F.col("status") == 1)
              .select("fb_id", "fb_hour").distinct())
    flagged = (join_feedback(bids, won_fb, pad_hours=1)
               .groupBy("bid_id", "bid_hour", "publisher_id", "w")
               .agg(F.max(F.col("fb_id").isNotNull().cast("int")).alias("won")))
    return (flagged.groupBy("publisher_id")
                   .agg(F.sum("w").alias("bids"), F.sum(F.col("w") * F.col("won")).alias("won"))
                   .select("publisher_id", "bids", "won", (F.col("won") / F.col("bids")).alias("win_rate")))


def creative_feedback_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer creative: feedback rows, won and lost rows, and mean clearing price when won."""
    fb = _feedback(spark, root).where(F.col("bid_response_feedback").isNotNull())
    f = F.col("bid_response_feedback")
    status, cpm = f.getField("creative_status_code"), f.getField("cpm_micros")
    return (fb.groupBy(f.getField("buyer_creative_id").alias("buyer_creative_id"))
              .agg(F.count(F.lit(1)).alias("feedback_rows"),
                   F.count_if(status == 1).alias("won_rows"),
                   F.count_if(status.isin(79, 80)).alias("lost_rows"),
                   F.avg(F.when((status == 1) & (cpm > 0), cpm)).alias("avg_cpm_won")))


def dedup_feedback(feedback: DataFrame) -> DataFrame:
    """One row per distinct feedback record, under its earliest file hour, with its copy count."""
    f = F.col("bid_response_feedback")
    return (feedback.groupBy(
                f.getField("request_id").alias("rid"), F.col("timestamp"),
                f.getField("creative_status_code").alias("creative_status_code"),
                f.getField("cpm_micros").alias("cpm_micros"),
                f.getField("minimum_bid_to_win").alias("minimum_bid_to_win"),
                f.getField("buyer_creative_id").alias("buyer_creative_id"))
            .agg(F.min("log_hour").alias("log_hour"), F.count(F.lit(1)).alias("copies"))
            .select(hex_lower(F.col("rid")).alias("request_id"), "timestamp", "creative_status_code",
                    "cpm_micros", "minimum_bid_to_win", "buyer_creative_id", "log_hour", "copies"))


def feedback_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The feedback log without exact repeats, each record once under its earliest file hour."""
    return dedup_feedback(_feedback(spark, root))


def write_feedback_dedup(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the de-duplicated feedback log as Parquet partitioned by log_hour.

    A rerun over the same input replaces the same partitions with the same rows.
    """
    replace_partitions(dedup_feedback(_feedback(spark, root)).withColumn("hour_key", F.unix_seconds("log_hour")),
                       out_path, "hour_key")


def approx_win_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of win prices and minimum bids per status class.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most n / accuracy), so
    hot status classes never gather their values in one task.
    """
    f = F.col("bid_response_feedback")
    rows = _feedback(spark, root).select(
        bucket_others(f.getField("creative_status_code")).alias("status"),
        F.explode(F.array(
            F.struct(F.lit("cpm_micros").alias("price"), f.getField("cpm_micros").alias("v")),
            F.struct(F.lit("minimum_bid_to_win").alias("price"), f.getField("minimum_bid_to_win").alias("v")),
        )).alias("p"))
    rows = rows.select("status", F.col("p.price").alias("price"),
                       F.when(F.col("p.v") > 0, F.col("p.v")).alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("status", "price")
                .agg(F.count("v").alias("n"), q.alias("q"))
                .select("status", "price", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                        F.col("q")[2].alias("p99")))


def request_redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bid request ids delivered in more than one file hour."""
    df = read_table(spark, root, "bid_requests", "BidRequest STRUCT<id: BINARY>, log_hour TIMESTAMP")
    rid = F.col("BidRequest.id")
    per_id = (df.where(rid.isNotNull())
                .groupBy(rid.alias("rid"), "log_hour").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("rid")
                .agg(F.count(F.lit(1)).alias("hours"), F.sum("n").alias("rows"),
                     F.min("log_hour").alias("first_hour"), F.max("log_hour").alias("last_hour")))
    return per_id.where(F.col("hours") > 1).select(hex_lower(F.col("rid")).alias("req_id"), "hours",
                                                    "rows", "first_hour", "last_hour")


def case_chain_classes(spark: SparkSession, root: str) -> DataFrame:
    """Requests per file hour and traffic class from an ordered rule list (first match wins)."""
    df = read_table(spark, root, "bid_requests",
                    "is_bid BOOLEAN, BidRequest STRUCT<mobile: STRUCT<is_app: BOOLEAN>>, log_hour TIMESTAMP")
    is_app = F.col("BidRequest.mobile.is_app")
    label = case_chain([(~F.coalesce(F.col("is_bid"), F.lit(False)), "not_bid"),
                        (is_app, "app"), (~is_app, "mobileweb")], default="others")
    return df.groupBy("log_hour", label.alias("traffic_class")).agg(F.count(F.lit(1)).alias("requests"))
