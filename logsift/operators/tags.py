"""Tagging impressions with overlapping group labels and totalling measures per group.

A row belongs to several groups at once (advertiser, media, domain, cost bin, app id, app flag).
Totals per group come from exploding the label array and aggregating; the aggregation is partial
before the shuffle, so a hot label such as ``isapp:app`` costs one partial row per task rather
than one shuffled row per impression.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import (
    ALLOWED_MEDIA, any_true, bool_map, cpm_to_cost, format_tag, log10_bin, nonempty_string, url_host,
)
from logsift.functions.likelihood import binomial_loglik, binomial_loglik_ratio

INFO = "implog.implog_info"
BID_REQUEST = "implog.implog_info.rtblog.rtblog_info.BidRequest"


def impression_domain() -> Column:
    return url_host(F.col(f"{BID_REQUEST}.url"))


def impression_cost() -> Column:
    return cpm_to_cost(F.col(f"{INFO}.cost_per_mille"))


def tag_array(adv: Column, media: Column, domain: Column, cost_bin: Column, app_id: Column,
              is_app: Column) -> Column:
    """Six fixed slots; domain, cost_bin and appid are NULL slots when their value is NULL."""
    return F.array(
        format_tag("advid", adv),
        format_tag("mediaid", media),
        format_tag("domain", domain),
        format_tag("cost_bin", cost_bin),
        format_tag("appid", app_id),
        F.concat(F.lit("isapp:"), F.coalesce(bool_map(is_app, "app", "mobileweb"), F.lit("null"))),
    )


def tag_impressions(df: DataFrame, media_ids: Sequence[int] = ALLOWED_MEDIA,
                    extra: Sequence[Column] = ()) -> DataFrame:
    """Allowed impressions with their valid-click label, unit cost and six group tags.

    Keeps rows whose media is allowed and whose advertiser id is non-empty; one output row per
    kept row, repeats kept.  Pure projection and filter: no shuffle.
    """
    cost = impression_cost()
    kept = df.where(F.col(f"{INFO}.media_id").isin(list(media_ids))
                    & nonempty_string(F.col(f"{INFO}.advertiser_id")))
    return kept.select(
        "record_id",
        F.col(f"{INFO}.media_id").alias("media_id"),
        any_true(F.col("clickloglist"), "is_valid").alias("is_vldclk"),
        cost.alias("cost"),
        tag_array(F.col(f"{INFO}.advertiser_id"), F.col(f"{INFO}.media_id"), impression_domain(),
                  log10_bin(cost), F.col(f"{BID_REQUEST}.mobile.app_id"),
                  F.col(f"{BID_REQUEST}.mobile.is_app")).alias("groups"),
        "log_hour",
        *extra,
    )


def group_totals(tagged: DataFrame, keys: Sequence[str] = ("log_hour",),
                 measures: dict[str, Column] | None = None) -> DataFrame:
    """Per key and group label: slot occurrences ``c``, clicks and cost, plus extra measures.

    Every slot of ``groups`` adds the row to that group; NULL slots pool into one NULL group, once
    per slot.
    """
    measures = measures or {}
    exploded = tagged.select(*keys, F.explode("groups").alias("group"), "is_vldclk", "cost",
                             *[m.alias(n) for n, m in measures.items()])
    return exploded.groupBy(*keys, "group").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("is_vldclk").cast("bigint").alias("sumLabel"),
        F.sum("cost").alias("sumCost"),
        *[F.sum(n).alias(n) for n in measures],
    )


def score_groups(totals: DataFrame) -> DataFrame:
    """Add loglikelihood and loglikelihoodratio from k = sumLabel, p = sumPred/Nimp, n = Nimp."""
    k, n = F.col("sumLabel"), F.col("Nimp")
    p = F.try_divide(F.col("sumPred"), n.cast("double"))
    return totals.withColumn("loglikelihood", binomial_loglik(k, p, n)) \
                 .withColumn("loglikelihoodratio", binomial_loglik_ratio(k, p, n))
