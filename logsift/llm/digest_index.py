"""Exact document de-duplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import stored
from logsift.session import path_exists, run_folder

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text="text"):
    """SHA-256 of a text with A-Z lower-cased, in lowercase hex; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER), 256)


class DigestIndex:
    """A table of known digests, bucketed and sorted by digest, that outlives the session.

    ``path`` is a folder all executors can reach.  An existing index there is opened with the
    number of buckets it was made with; otherwise an empty one is created.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path = spark, path
        if path_exists(spark, f"{path}/spec"):
            buckets = spark.read.parquet(f"{path}/spec").first()["buckets"]
        else:
            spark.range(1).select(F.lit(buckets).alias("buckets")).coalesce(1).write.parquet(f"{path}/spec")
        self.buckets = buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/digests'")

    def known(self) -> DataFrame:
        """``digest`` and ``keep_id``, the document that holds it, one row per distinct text."""
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests not known yet, each with its largest ``doc_id``.

        The new rows are reduced to one per digest, then anti-joined with the index; only the new
        side is shuffled, because the index is already bucketed by digest.  Adding the same rows
        again after a failure appends nothing twice.
        """
        new = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        fresh = new.hint("merge").join(self.known().select("digest"), "digest", "left_anti")
        # All of a bucket goes to one task, whatever the number of tasks, so a load adds at most one file per bucket.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        (fresh.repartition(bucket).write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", f"{self.path}/digests")
         .saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)


def exact_duplicates(spark: SparkSession, docs: DataFrame, index: DigestIndex, batches: int = 2) -> DataFrame:
    """Find the document that stays for every text, newest documents first.

    ``docs`` needs ``doc_id`` and ``text``.  Texts are equal when identical after lower-casing
    A-Z; null counts as empty.  Documents enter the index in ``batches`` of falling ``doc_id``, so
    a text already known always belongs to a larger one and the largest stays.  Texts that the
    index knew before the call keep their earlier document.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with
    that text), ``kept`` and ``text_sha256``.  Of repeated rows with the same ``doc_id`` every one
    is marked kept.  Rows without ``doc_id`` come last; a text that only they have has a null
    ``keep_id`` and is kept.
    """
    folder = run_folder(spark, "exact-duplicates")
    digests = stored(docs.select("doc_id", text_digest().alias("digest")), f"{folder}/digests")
    shares = [i / batches for i in range(1, batches)]
    cuts = (digests.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)) if shares
                                            else F.array(F.lit(0.0))).alias("c")).first()["c"] or [])[:len(shares)]
    edges = [None, *sorted(set(cuts)), None]
    for low, high in reversed(list(zip(edges[:-1], edges[1:], strict=True))):
        batch = digests
        if low is not None:
            batch = batch.where(F.col("doc_id") >= low)
        if high is not None:
            batch = batch.where(F.col("doc_id") < high)
        index.add(batch)
    index.add(digests.where("doc_id is null"))
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = stored(sizes.join(index.known(), "digest"), f"{folder}/groups")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.col("digest").alias("text_sha256"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """``exact_duplicates`` of the ``documents`` table against a new index."""
    index = DigestIndex(spark, run_folder(spark, "digest-index"))
    return exact_duplicates(spark, spark.read.parquet(f"{root}/documents.parquet"), index)
