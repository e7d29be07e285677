"""Click-log jobs: impression tags, group likelihoods and click reports.

``imp_clicks`` holds one row per impression with its clicks embedded.  Tagging is a projection
(no shuffle); every report below reduces with one partially-aggregated shuffle on small keys.
"""

from __future__ import annotations

import uuid
from datetime import timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.columns import any_true, keyword_classify, log10_bin
from logsift.functions.likelihood import binomial_loglik_ratio, register_likelihood_functions
from logsift.functions.sql import register_sql_functions
from logsift.operators.tags import (
    BID_REQUEST, INFO, group_totals, impression_cost, impression_domain, score_groups, tag_impressions,
)
from logsift.session import run_folder
from logsift.sinks.parquet import replace_partitions, write_parquet_by_time
from logsift.sinks.text import write_tsv_reports
from logsift.sources.datasets import CLICK_FEATURES_DDL, LogStore, path_hour, read_table
from logsift.sources.hours import anchor_hour, hour_label, hour_path, utc_date_of_epoch_seconds

# Placeholder measures of the group likelihood job: no predictions exist yet, so every slot
# occurrence counts as 12345 impressions with prediction total 0.123 and log loss 1.111.
PLACEHOLDER_NIMP = 12345
PLACEHOLDER_PRED = 0.123
PLACEHOLDER_LOGLOSS = 1.111
HOUR_TEMPLATE = "%Y/%m/%d/%HH"


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "imp_clicks", CLICK_FEATURES_DDL)


def click_group_features(spark: SparkSession, root: str) -> DataFrame:
    """Allowed impressions labelled with valid click and cost, tagged with six group labels."""
    return tag_impressions(_clicks(spark, root))


def run_hourly_click_features(spark: SparkSession, store: LogStore, anchor: str, out_root: str,
                              skip_missing: bool = False) -> str:
    """The scheduled job: tag one file hour and write it as Parquet under its hour path.

    Fails if the hour's target path exists.  An hour without kept rows gives an empty folder.
    """
    hour = anchor_hour(anchor)
    df = store.read(spark, "imp_clicks", CLICK_FEATURES_DDL, hours=[hour], skip_missing=skip_missing)
    tagged = tag_impressions(df)
    written = write_parquet_by_time(tagged, out_root, HOUR_TEMPLATE, keep_hour_col=True)
    if written:
        return written[0]
    # No row of the hour was kept: leave an empty folder with the schema.
    target = f"{out_root.rstrip('/')}/{hour_path(HOUR_TEMPLATE, hour).rstrip('/')}"
    tagged.limit(0).write.parquet(target)
    return target


def placeholder_group_totals(tagged: DataFrame) -> DataFrame:
    """Group totals per log_hour with the placeholder prediction measures."""
    t = group_totals(tagged)
    c = F.col("c")
    return t.select(
        "log_hour", "group",
        (c * PLACEHOLDER_NIMP).cast("bigint").alias("Nimp"),
        (c * F.lit(PLACEHOLDER_PRED)).alias("sumPred"),
        "sumLabel",
        (c * F.lit(PLACEHOLDER_LOGLOSS)).alias("sumlogloss"),
        "sumCost",
    )


def group_likelihood_of(tagged: DataFrame) -> DataFrame:
    register_likelihood_functions(tagged.sparkSession)
    return score_groups(placeholder_group_totals(tagged))


def group_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Binomial log-likelihood and ratio of valid clicks per file hour and tag group."""
    return group_likelihood_of(tag_impressions(_clicks(spark, root)))


def rate_drift(totals: DataFrame) -> DataFrame:
    """Compare each group's click rate of a day with that of all its earlier days.

    ``totals`` has one row per ``day`` and ``group`` with ``Nimp`` and ``sumLabel``.  The score is the
    log-likelihood ratio of one common rate against two: 0 for equal rates, else below; NULL on a
    group's first day.
    """
    register_likelihood_functions(totals.sparkSession)
    past = Window.partitionBy("group").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    k, n, k0, n0 = (F.col(c) for c in ("sumLabel", "Nimp", "prior_sumLabel", "prior_Nimp"))
    with_past = totals.withColumns({
        "prior_Nimp": F.coalesce(F.sum("Nimp").over(past), F.lit(0)),
        "prior_sumLabel": F.coalesce(F.sum("sumLabel").over(past), F.lit(0)),
    })
    common = (k + k0) / (n + n0)
    ratio = binomial_loglik_ratio(k, common, n) + binomial_loglik_ratio(k0, common, n0)
    return with_past.select("day", "group", "Nimp", "sumLabel", "prior_Nimp", "prior_sumLabel",
                            F.when(n0 > 0, n * k0 / n0).alias("sumPred"),
                            F.when(n0 > 0, F.least(ratio, F.lit(0.0))).alias("loglikelihoodratio"))


def group_rate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and tag group, clicks against the rate of the group's own earlier days."""
    day = utc_date_of_epoch_seconds(F.unix_seconds("log_hour"))
    tagged = tag_impressions(_clicks(spark, root)).withColumn("day", day)
    totals = group_totals(tagged, keys=["day"]).where(F.col("group").isNotNull())
    return rate_drift(totals.select("day", "group", F.col("c").alias("Nimp"), "sumLabel"))


def likelihood_summary(scored: DataFrame) -> DataFrame:
    """One line per hour: non-NULL groups and totals over all groups, the NULL group included."""
    return (scored.groupBy("log_hour")
                  .agg(F.count("group").alias("n_groups"),
                       F.sum("loglikelihood").alias("loglikelihood"),
                       F.sum("loglikelihoodratio").alias("loglikelihoodratio"),
                       F.sum("sumlogloss").alias("sumlogloss"),
                       F.sum("sumCost").alias("sumCost"))
                  .select(hour_label(F.col("log_hour")).alias("dateutc_24hr"), "n_groups",
                          "loglikelihood", "loglikelihoodratio", "sumlogloss", "sumCost"))


def likelihood_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per file hour, the number of groups and the totals of the scored groups."""
    return likelihood_summary(group_likelihood(spark, root))


def run_hourly_likelihood(spark: SparkSession, tagged_root: str, anchor: str, out_path: str) -> DataFrame:
    """Score the tagged Parquet of one hour and write its TSV summary stamped with the anchor."""
    hour = anchor_hour(anchor)
    path = f"{tagged_root.rstrip('/')}/{hour.strftime(HOUR_TEMPLATE)}"
    tagged = spark.read.parquet(path)
    summary = likelihood_summary(group_likelihood_of(tagged))
    write_tsv_reports(summary, out_path, "dateutc_24hr", ["dateutc_24hr"], processed=[hour.strftime("%Y%m%d_%H00")])
    return summary


def user_agent_classify(spark: SparkSession, root: str) -> DataFrame:
    """Impressions per media and platform class of the user agent."""
    df = _clicks(spark, root)
    return (df.select(F.col(f"{INFO}.media_id").alias("media_id"),
                      keyword_classify(F.col(f"{BID_REQUEST}.user_agent")).alias("demo_cat"))
              .groupBy("media_id", "demo_cat").agg(F.count(F.lit(1)).alias("impressions")))


def cost_bin_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, cost and clicked impressions per media and order-of-magnitude cost bin."""
    df = _clicks(spark, root)
    cost = impression_cost()
    return (df.select(F.col(f"{INFO}.media_id").alias("media_id"), log10_bin(cost).alias("cost_bin"),
                      cost.alias("cost"), any_true(F.col("clickloglist"), "is_valid").alias("clicked"))
              .groupBy("media_id", "cost_bin")
              .agg(F.count(F.lit(1)).alias("impressions"), F.sum("cost").alias("total_cost"),
                   F.sum("clicked").cast("bigint").alias("clicked_rows")))


def advertiser_hourly_cost(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, cost and clicked impressions per file hour and advertiser."""
    df = _clicks(spark, root)
    return (df.select("log_hour", F.col(f"{INFO}.advertiser_id").alias("advertiser_id"),
                      impression_cost().alias("cost"),
                      any_true(F.col("clickloglist"), "is_valid").alias("clicked"))
              .groupBy("log_hour", "advertiser_id")
              .agg(F.count(F.lit(1)).alias("impressions"), F.sum("cost").alias("cost"),
                   F.sum("clicked").cast("bigint").alias("clicked")))


def click_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per whole hours between impression and click, and click validity."""
    df = read_table(spark, root, "imp_clicks",
                    "implog STRUCT<timestamp: BIGINT>, "
                    "clickloglist ARRAY<STRUCT<timestamp: BIGINT, is_valid: BOOLEAN>>")
    imp_ts = F.col("implog.timestamp")
    clicks = df.where(imp_ts.isNotNull()).select(imp_ts.alias("imp_ts"), F.explode("clickloglist").alias("c"))
    lag = F.floor((F.col("c.timestamp") - F.col("imp_ts")) / F.lit(3600)).cast("bigint")
    return (clicks.where(F.col("c.timestamp").isNotNull())
                  .groupBy(lag.alias("lag_hours"), F.col("c.is_valid").alias("is_valid"))
                  .agg(F.count(F.lit(1)).alias("clicks")))


def domain_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicked impressions and click rate per page host."""
    df = _clicks(spark, root)
    return (df.select(impression_domain().alias("domain"),
                      any_true(F.col("clickloglist"), "is_valid").alias("clicked"))
              .groupBy("domain")
              .agg(F.count(F.lit(1)).alias("impressions"), F.sum("clicked").cast("bigint").alias("clicked"))
              .withColumn("ctr", F.col("clicked") / F.col("impressions")))


def top_groups_by_clicks(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` tag groups by valid-click impressions over the whole click log.

    Per-group totals are computed with one partially aggregated shuffle; ordering then keeps
    only the top rows per task before merging (a top-k, not a full sort).
    """
    tagged = tag_impressions(_clicks(spark, root))
    totals = (tagged.select(F.explode("groups").alias("group"), "is_vldclk")
                    .where(F.col("group").isNotNull())
                    .groupBy("group")
                    .agg(F.count(F.lit(1)).alias("occurrences"),
                         F.sum("is_vldclk").cast("bigint").alias("sumLabel")))
    best = totals.orderBy(F.col("sumLabel").desc(), F.col("group").asc()).limit(top)
    w = Window.orderBy(F.col("sumLabel").desc(), F.col("group").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "group", "occurrences", "sumLabel")


def approx_distinct_apps_by_domain(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Impressions and an HyperLogLog++ estimate of distinct non-empty app ids per page host."""
    df = _clicks(spark, root)
    app = F.col(f"{BID_REQUEST}.mobile.app_id")
    return (df.select(impression_domain().alias("domain"),
                      F.when(F.length(app) > 0, app).alias("app"))
              .groupBy("domain")
              .agg(F.count(F.lit(1)).alias("impressions"),
                   F.approx_count_distinct("app", rsd).alias("est_apps")))


def approx_top_groups(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Tag groups present on at least ``support`` of tagged impressions, with their counts.

    One pass: every tagged row contributes one row marker and its non-NULL labels to a single
    partially aggregated count; the row total is read back from that same aggregate through a
    scalar subquery, whose exchange Spark reuses, so the click log is scanned once.  The counts
    are exact, which is within any stated error.
    """
    tagged = tag_impressions(_clicks(spark, root))
    items = F.concat(F.array(F.struct(F.lit(True).alias("marker"), F.lit(None).cast("string").alias("group"))),
                     F.transform(F.filter("groups", lambda g: g.isNotNull()),
                                 lambda g: F.struct(F.lit(False).alias("marker"), g.alias("group"))))
    counts = (tagged.select(F.inline(items))
                    .groupBy("marker", "group").agg(F.count(F.lit(1)).alias("n")))
    # Both selections go through the aggregate's output ``n``, so neither is pushed below the
    # aggregate and the subquery's plan stays identical to the main one (one reused exchange).
    n_rows = counts.agg(F.max(F.when(F.col("marker"), F.col("n")))).scalar()
    label_n = F.when(~F.col("marker"), F.col("n"))
    return (counts.where(label_n >= F.lit(support) * n_rows)
                  .select("group", F.col("n").alias("est_occurrences")))


def sql_registered_functions(spark: SparkSession, root: str) -> DataFrame:
    """Register the classifier and binomial functions for SQL and run a per-media SQL report."""
    register_sql_functions(spark)
    view = f"imp_clicks_{uuid.uuid4().hex[:12]}"
    _clicks(spark, root).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT media_id, demo_cat, n, k,
               Cal_loglikelihood_binomial(k, 0.05D, n) AS loglikelihood,
               Cal_loglikelihood_ratio_binomial(k, 0.05D, n) AS loglikelihoodratio
        FROM (
          SELECT implog.implog_info.media_id AS media_id,
                 Demo_Classify(implog.implog_info.rtblog.rtblog_info.BidRequest.user_agent) AS demo_cat,
                 count(*) AS n,
                 count_if(exists(clickloglist, c -> c.is_valid <=> true)) AS k
          FROM {view}
          GROUP BY 1, 2
        )""")


def sink_parquet_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Write tagged impressions under hour-stamped paths, then read every path back.

    The hour of each row is taken from its path on the way back.
    """
    out = run_folder(spark, "tagged")
    written = write_parquet_by_time(click_group_features(spark, root), out, HOUR_TEMPLATE)
    back = spark.read.parquet(*written)
    return back.select(path_hour(F.concat(F.col("_metadata.file_path"), F.lit("/"))).alias("path_hour"),
                       "record_id", "media_id", "is_vldclk", "cost", "groups")


def merge_hour_tags(spark: SparkSession, clicks: DataFrame, hour, target: str) -> None:
    """Recompute the tags of one file hour and replace exactly that hour in ``target``.

    The target is partitioned by hour; the swap happens at job commit, so a failed or stopped
    run leaves the previous version of the hour and can be rerun without duplicates.  An hour that
    no longer has a kept row ends up empty.
    """
    part = tag_impressions(clicks.where(F.col("log_hour") == F.lit(hour)))
    key = int(hour.astimezone(timezone.utc).timestamp())
    replace_partitions(part.withColumn("hour_key", F.unix_seconds("log_hour")), target, "hour_key", processed=[key])


def click_tags_merge(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the tagged table by hour: recompute every hour and replace it in the target.

    All hours are merged in one job here (dynamic partition overwrite replaces each hour
    present); :func:`merge_hour_tags` does the same for one hour at a time.
    """
    target = run_folder(spark, "click_tags")
    tagged = click_group_features(spark, root)
    replace_partitions(tagged.withColumn("hour_key", F.unix_seconds("log_hour")), target, "hour_key")
    return spark.read.parquet(target).drop("hour_key")
