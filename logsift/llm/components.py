"""Distributed union-find: connected components of a link table by random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import remove_own_folder, run_folder


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def drop_stored(spark: SparkSession, folder: str, *names: str) -> None:
    """Remove tables that this run stored below ``folder`` and no longer reads."""
    for name in names:
        remove_own_folder(spark, f"{folder}/{name}")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every node that has a link with one node of its component.

    ``links`` has long columns ``a`` and ``b``; repeated links, both directions and self-links are
    allowed, rows with a null end are ignored.  Returns ``node`` and ``root``, one row per node.

    Each round points every node at the neighbour (or itself) that comes first in a random order
    drawn anew for the round, then contracts the links along those pointers.  A constant share of
    the nodes disappears per round whatever the shape of the graph, so the number of rounds grows
    with the logarithm of the node count.  Neighbour minima are aggregated before they are
    shuffled, and a node with very many links is only ever one side of a splittable join.
    """
    folder = run_folder(spark, "components")
    edges = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = stored(edges.distinct(), f"{folder}/links-0")
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels, turn = None, 0
    while not edges.isEmpty():
        turn += 1

        def order(node):
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))

        parents = (edges.select(ends.alias("e")).select(F.col("e.a").alias("node"), F.col("e.b").alias("other"))
                   .groupBy("node").agg(F.min(order("other")).alias("best"))
                   .select("node", F.least("best", order("node")).getField("node").alias("root")))
        parents = stored(parents, f"{folder}/parents-{turn}")
        pa, pb = parents.toDF("a", "ra"), parents.toDF("b", "rb")
        edges = stored(edges.join(pa, "a").join(pb, "b").where("ra <> rb")
                       .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(),
                       f"{folder}/links-{turn}")
        if labels is None:
            labels = parents
        else:
            step = parents.toDF("root", "next")
            labels = stored(labels.join(step, "root", "left")
                            .select("node", F.coalesce("next", "root").alias("root")), f"{folder}/labels-{turn}")
            drop_stored(spark, folder, f"parents-{turn}", f"labels-{turn - 1}" if turn > 2 else "parents-1")
        drop_stored(spark, folder, f"links-{turn - 1}")
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
