"""Mix sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.components import stored
from logsift.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the random order per source; only the slice in which a source's quota ends is sorted.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], volume: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in code point order,
    null last, take ``weights`` in turn and share ``volume`` times all words.  No target exceeds
    ``most`` times its source's size; what is cut off there is shared again by weight.  With the
    sources sorted by ``limit / weight``, those that reach their limit come first, so one pass
    over running totals finds the level at which the rest is shared.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    before = Window.orderBy("ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    table = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    table = table.withColumn("ratio", F.col("limit") / F.col("weight"))
    table = table.withColumn("level", (
        F.sum("source_size").over(every) * volume - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    level = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level"))).over(every)["level"]
    return table.select("source", "source_size",
                        F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (3, 1, 2), volume: float = 1.5,
                most: float = 2.0, preference: Column | None = None, seed: int = 17) -> DataFrame:
    """Decide how often each document enters a mix in which every source has its target share.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  A document's size is its number of words.
    Every document of a source enters ``floor(target / source size)`` times for certain.  The rest
    of the target is filled by a Pareto order sample: documents are ranked by the odds of a random
    number over their inclusion odds and taken in that order until the words reach the target,
    where the last document is taken if that ends nearer to it.  ``preference`` multiplies the
    inclusion odds of a document; by default it grows slowly with size, as repeating or keeping a
    longer text carries more context.

    Returns one row per input row: ``doc_id``, ``text_key``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken`` (``copies * size``).  The random numbers are hashes of the document
    and ``seed``, so reruns agree.  Null and empty texts have size 0 and take part without words;
    a null source is a source of its own; repeated rows count each.
    """
    folder = run_folder(spark, "mix-sources")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size")),
                   f"{folder}/sized")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, volume, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(targets.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate))
                     .withColumn("quota", F.col("target") - F.col("whole") * F.col("source_size")),
                     f"{folder}/targets")

    # Pareto ranks: (u / (1 - u)) / odds, mapped to 0..1 so that they can be cut into slices.  The
    # odds of a source are the same factor for all its documents and do not change their order.
    u = (F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.lit(2**52)) + F.lit(0.5)) / F.lit(float(2**52))
    prefer = F.log2(F.col("size") + 2) / 10 if preference is None else preference
    place = 1 / (1 + prefer * (1 - u) / u)
    ranked = sized.withColumn("place", place).withColumn(
        "slice", F.least(F.floor(F.col("place") * SLICES), F.lit(SLICES - 1)))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    slices = slices.withColumnsRenamed({"source": "of", "slice": "at"})
    placed = ranked.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    within = F.col("before") + F.col("words") <= F.col("quota")
    after = F.col("before") >= F.col("quota")
    kept = ["doc_id", "text_key", "size", "source_size", "target", "whole"]
    clear = placed.where(within | after).select(*kept, F.when(within, 1).otherwise(0).alias("extra"))
    order = Window.partitionBy("source").orderBy("place", "doc_id", "text_key")
    upto = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("before")
    edge = placed.where(~(within | after)).select(
        *kept, F.when(upto - F.col("size") / 2 <= F.col("quota"), 1).otherwise(0).alias("extra"))
    copies = (F.col("whole") + F.col("extra")).cast("long")
    return clear.unionByName(edge).select(
        "doc_id", "text_key", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """``mix_sources`` over the ``documents`` table with weights 3, 1, 2 and 150 % of its words."""
    return mix_sources(spark, spark.read.parquet(f"{root}/documents.parquet"))
