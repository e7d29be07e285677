"""Native ad requests: counting assets described by JSON documents embedded in each ad slot.

The unit is one element of ``BidRequest.imp`` (an ad slot).  Its ``native.request`` text is
parsed in two steps: first the whole document is validated and its top-level ``assets`` member
taken as raw text, then that text is typed as an array of assets (a single object becomes a
one-element array).  Both steps are native JSON expressions, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.columns import first_match, json_member_text, json_typed
from logsift.session import path_exists, run_folder
from logsift.sinks.parquet import replace_partitions
from logsift.sinks.text import read_tsv, write_single_sorted_tsv
from logsift.sources.datasets import LogStore, read_table
from logsift.sources.hours import hour_window

ASSETS_DDL = (
    "ARRAY<STRUCT<id: INT, required: INT, title: STRUCT<len: INT>, "
    "img: STRUCT<wmin: INT, hmin: INT, type: INT>, data: STRUCT<type: INT, len: INT>>>"
)
ASSET_DDL = ASSETS_DDL.removeprefix("ARRAY<").removesuffix(">")
NATIVE_IDS_DDL = (
    "BidRequest STRUCT<id: STRING, site: STRUCT<domain: STRING>, "
    "imp: ARRAY<STRUCT<native: STRUCT<request: STRING>>>>, log_hour TIMESTAMP"
)
NATIVE_SLOTS_DDL = (
    "timestamp BIGINT, media_id INT, BidRequest STRUCT<site: STRUCT<domain: STRING>, "
    "imp: ARRAY<STRUCT<bidfloor: DOUBLE, bidfloorcur: STRING, native: STRUCT<request: STRING>>>>, "
    "log_hour TIMESTAMP"
)


def slot_assets(request: Column) -> Column:
    """Typed asset list of a native request; NULL when the document is NULL, empty, invalid or
    has no top-level ``assets``."""
    return json_typed(json_member_text(request, "assets"), ASSETS_DDL)


def chosen_image(assets: Column) -> Column:
    """The first asset, in document order, that is required and has an ``img`` object."""
    return first_match(assets, lambda a: (a.getField("required") == 1) & a.getField("img").isNotNull())


def ad_slots(df: DataFrame) -> DataFrame:
    """One row per ad slot with its site, media, floor, parsed assets and chosen image size."""
    slots = df.select("media_id", "log_hour", F.col("BidRequest.site.domain").alias("site_domain"),
                      F.explode("BidRequest.imp").alias("imp"))
    slots = slots.select("media_id", "log_hour", "site_domain",
                         F.col("imp.bidfloor").alias("bidfloor"),
                         F.col("imp.bidfloorcur").alias("bidfloorcur"),
                         F.col("imp.native.request").alias("request"),
                         slot_assets(F.col("imp.native.request")).alias("assets"))
    img = chosen_image(F.col("assets")).getField("img")
    return slots.withColumns({"wmin": img.getField("wmin"), "hmin": img.getField("hmin")})


def _slots(spark: SparkSession, root: str) -> DataFrame:
    return ad_slots(read_table(spark, root, "native_requests", NATIVE_SLOTS_DDL))


def image_size_counts(slots: DataFrame, by_site: bool = True) -> DataFrame:
    keys = (["site_domain"] if by_site else []) + ["wmin", "hmin"]
    return slots.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def native_image_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Ad slots per site and minimum size of the first required image asset."""
    return image_size_counts(_slots(spark, root))


def native_image_sizes_overall(spark: SparkSession, root: str) -> DataFrame:
    """Ad slots per minimum size of the first required image asset, over all sites."""
    return image_size_counts(_slots(spark, root), by_site=False)


def native_data_assets(spark: SparkSession, root: str) -> DataFrame:
    """Every data asset of every ad slot, counted by required flag and data type."""
    assets = _slots(spark, root).select(F.explode("assets").alias("a")).where(F.col("a.data").isNotNull())
    return (assets.groupBy(F.col("a.required").alias("required"), F.col("a.data.type").alias("type"))
                  .agg(F.count(F.lit(1)).alias("count")))


def native_json_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ad slots per media by whether their request carries a readable asset list."""
    s = _slots(spark, root)
    outcome = (F.when(F.col("request").isNull(), F.lit("no_request"))
                .when(F.col("assets").isNull(), F.lit("no_assets"))
                .otherwise(F.lit("assets")))
    return (s.groupBy("media_id", outcome.alias("outcome"))
             .agg(F.count(F.lit(1)).alias("slots"),
                  F.sum(F.coalesce(F.array_size("assets"), F.lit(0))).cast("bigint").alias("assets")))


def native_title_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Required title assets per site and requested title length, over all ad slots."""
    assets = (_slots(spark, root).select("site_domain", F.explode("assets").alias("a"))
              .where(F.col("a.title").isNotNull() & (F.col("a.required") == 1)))
    return (assets.groupBy("site_domain", F.col("a.title.len").alias("title_len"))
                  .agg(F.count(F.lit(1)).alias("count")))


def native_floor_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Slots, usable US-dollar floors, and their mean and maximum per minimum image size."""
    s = _slots(spark, root)
    usd = F.when(F.col("bidfloor").isNotNull() & (F.upper(F.trim(F.col("bidfloorcur"))) == "USD"),
                 F.col("bidfloor"))
    return (s.groupBy("wmin", "hmin")
             .agg(F.count(F.lit(1)).alias("slots"), F.count(usd).alias("usd_floors"),
                  F.avg(usd).alias("avg_floor_usd"), F.max(usd).alias("max_floor_usd")))


def parsed_slots(df: DataFrame) -> DataFrame:
    """One row per ad slot: where it is from, its place in the request, and each asset as JSON text.

    ``items`` is NULL when the document is unreadable or has no list of assets; ``reason`` then says
    whether there was a document.
    """
    slots = df.select("log_hour", F.col("BidRequest.id").alias("request_id"), F.col("BidRequest.site.domain").alias("site_domain"),
                      F.posexplode("BidRequest.imp").alias("at", "imp"))
    text = json_member_text(F.col("imp.native.request"), "assets")
    items = json_typed(F.when(text.startswith("{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text), "ARRAY<STRING>")
    return slots.select("log_hour", "request_id", "site_domain", (F.col("at") + 1).alias("slot"), items.alias("items"),
                        F.when(F.col("imp.native.request").isNull(), "no_request").otherwise("no_assets").alias("reason"))


def asset_rows(slots: DataFrame) -> DataFrame:
    """One typed row per asset of ``parsed_slots``; an asset that is no object has only its place."""
    rows = slots.select("log_hour", "request_id", "site_domain", "slot", F.posexplode("items").alias("at", "item"))
    a = json_typed(F.when(F.col("item").startswith("{"), F.col("item")), ASSET_DDL)
    rows = rows.select("*", a.alias("a"))
    kind = F.coalesce(*[F.when(F.col(f"a.{k}").isNotNull(), k) for k in ("title", "img", "data")])
    return rows.select("log_hour", "request_id", "site_domain", "slot", (F.col("at") + 1).alias("position"), kind.alias("kind"),
                       "a.id", "a.required", F.col("a.title.len").alias("title_len"), F.col("a.img.type").alias("img_type"),
                       "a.img.wmin", "a.img.hmin", F.col("a.data.type").alias("data_type"), F.col("a.data.len").alias("data_len"))


def native_asset_table(spark: SparkSession, root: str) -> DataFrame:
    """Every asset of every ad slot as a typed row, so that later queries need not parse JSON."""
    return asset_rows(parsed_slots(read_table(spark, root, "native_requests", NATIVE_IDS_DDL)))


def run_native_assets(spark: SparkSession, store: LogStore, anchor: str, hours: int, out: str,
                      skip_missing: bool = False) -> None:
    """The scheduled job: write the assets of ``hours`` file hours to ``out/assets``, and the slots
    without readable assets to ``out/unreadable`` with the reason.

    Both tables are partitioned by ``hour_key`` (epoch seconds of the file hour); a rerun replaces
    its own hours only, also when they have no rows left.
    """
    window = hour_window(anchor, 0, hours)
    slots = parsed_slots(store.read(spark, "native_requests", NATIVE_IDS_DDL, hours=window, skip_missing=skip_missing))
    for name, rows in (("assets", asset_rows(slots)), ("unreadable", slots.where("items is null").drop("items"))):
        replace_partitions(rows.withColumn("hour_key", F.unix_seconds("log_hour")), f"{out}/{name}", "hour_key",
                           processed=[int(h.timestamp()) for h in window])


def run_native_image_sizes(spark: SparkSession, store: LogStore, anchor: str, hours: int,
                           out_path: str, skip_missing: bool = False) -> DataFrame:
    """The scheduled job: ``hours`` file hours from the anchor, written as one TSV, most
    frequent first."""
    df = store.read(spark, "native_requests", NATIVE_SLOTS_DDL, hours=hour_window(anchor, 0, hours),
                    skip_missing=skip_missing)
    rep = image_size_counts(ad_slots(df))
    write_single_sorted_tsv(rep, out_path, _order())
    return rep


def _order():
    """Most frequent first; ties by site, then sizes, NULLs first."""
    return [F.col("count").desc(), F.col("site_domain").asc_nulls_first(),
            F.col("wmin").asc_nulls_first(), F.col("hmin").asc_nulls_first()]


def sink_tsv_single_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-site image size counts as one sorted TSV file and read it back by line."""
    out = run_folder(spark, "native_sizes")
    if path_exists(spark, out):
        raise FileExistsError(out)
    write_single_sorted_tsv(native_image_sizes(spark, root), out, _order())
    # Lines are read back in file order: a single part file is read by one split with
    # monotonically increasing positions, numbered after the header.
    back = read_tsv(spark, out, "site_domain STRING, wmin INT, hmin INT, count BIGINT")
    back = back.withColumn("_pos", F.monotonically_increasing_id())
    w = Window.orderBy("_pos")
    return back.select(F.row_number().over(w).cast("int").alias("line_no"), "site_domain", "wmin", "hmin", "count")
