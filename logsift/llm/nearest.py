"""Approximate nearest neighbours by multiprobe p-stable hashing with exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.components import stored
from logsift.session import run_folder

TABLES, HASHES, WIDTH, PROBES = 4, 3, 1.6, 8
#: Vectors and queries of one bucket that are compared in one task at most.
BLOCK = 4096
_SHIFTS = np.array(list(product((-1, 0, 1), repeat=HASHES)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def _buckets(longest: float, dimensions: int, seed: int = 11):
    """The buckets of each vector in every table: its own as data, the likeliest ones as a query.

    Largest inner product is turned into smallest distance on the unit sphere: data vectors are
    divided by the longest norm and get one more coordinate that makes their norm 1, queries are
    normalised and get a zero.  A table hashes with ``HASHES`` random projections cut into cells of
    ``WIDTH``; a query visits cells in rising order of the squared distance to their borders.
    """
    rng = np.random.default_rng(seed)
    projections = rng.standard_normal((dimensions + 1, TABLES * HASHES))
    offsets = rng.random(TABLES * HASHES) * WIDTH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("embedding"))
            query = np.asarray(batch.column("query")).astype(bool)
            norm = np.linalg.norm(x, axis=1)
            unit = x / np.where(query, norm, longest)[:, None]
            last = np.where(query, 0, np.sqrt(np.maximum(1 - (unit ** 2).sum(1), 0)))
            place = (np.column_stack([unit, last]) @ projections + offsets) / WIDTH
            cell = np.floor(place).astype(np.int64).reshape(-1, TABLES, HASHES)
            within = place.reshape(cell.shape) - cell
            cost = sum(np.where(s == 1, (1 - within[:, :, k, None]) ** 2, np.where(s == -1, within[:, :, k, None] ** 2, 0))
                       for k, s in enumerate(_SHIFTS.T))
            order = np.argsort(cost, axis=2, kind="stable")[:, :, :PROBES]
            cells = cell[:, :, None, :] + _SHIFTS[order]
            name = np.arange(TABLES)[:, None]
            for k in range(HASHES):
                name = name * 100_003 + cells[..., k] + 50_000
            keep = np.ones(name.shape, bool)
            keep[~query, :, 1:] = False
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("query"), batch.column("embedding"),
                 pa.array([n[k] for n, k in zip(name, keep, strict=True)], pa.list_(pa.int64()))],
                ["vec_id", "query", "embedding", "buckets"])
    return run


def _rank(most: int):
    """The best candidates of each query among one block of a bucket, scored exactly."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        query = np.asarray(table.column("query")).astype(bool)
        x = np.asarray(table.column("embedding").combine_chunks().flatten()).astype(np.float64).reshape(len(query), -1)
        ids = np.asarray(table.column("vec_id"))
        data, data_ids = x[~query], ids[~query]
        order = np.argsort(data_ids, kind="stable")
        data, data_ids = data[order], data_ids[order]
        out = []
        for q, name in zip(x[query] if len(data) else (), ids[query], strict=False):
            score = data @ q
            score[data_ids == name] = -np.inf
            k = min(most, len(score))
            near = np.flatnonzero((score >= np.partition(score, -k)[-k] - 1e-9 * (1 + abs(score).max(where=np.isfinite(score), initial=0)))
                                  & np.isfinite(score))
            exact = (data[near] * q).sum(1)
            best = np.argsort(-exact, kind="stable")[:most]
            out.append((np.full(len(best), name), data_ids[near[best]], exact[best]))
        columns = zip(*out, strict=True) if out else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns), strict=True)))
    return run


def _search(rows: DataFrame, most: int) -> DataFrame:
    """Compare queries and data that share a ``bucket``, in blocks of bounded size.

    ``rows`` has ``bucket``, ``query``, ``vec_id`` and ``embedding``.  A bucket with many vectors or
    queries becomes a grid of blocks; each row goes to the blocks of its row or column.
    """
    sizes = rows.groupBy("bucket").agg(
        F.ceil(F.count(F.when(~F.col("query"), 1)) / BLOCK).cast("int").alias("across"),
        F.ceil(F.count(F.when(F.col("query"), 1)) / BLOCK).cast("int").alias("down")).where("across > 0 and down > 0")

    def every(n: str) -> Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    def one(n: str) -> Column:
        return F.array(F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int"))

    return (rows.join(sizes, "bucket")
            .withColumn("x", F.explode(F.when(F.col("query"), every("across")).otherwise(one("across"))))
            .withColumn("y", F.explode(F.when(F.col("query"), one("down")).otherwise(every("down"))))
            .groupBy("bucket", "x", "y").applyInArrow(_rank(most), "query_id long, vec_id long, score double"))


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: Column, most: int = 20) -> DataFrame:
    """For each row that ``queries`` selects, the ``most`` other rows with the largest inner product.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Candidates come from the hashed buckets and are
    scored exactly in double precision.  A query that finds fewer than ``most`` that way is compared
    with all vectors.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest
    first, ties to the smaller ``vec_id``.

    Vectors that are null, zero, have null or non-finite components or another length than most
    vectors take no part, nor do rows without ``vec_id``.  Repeated ids count once.
    """
    folder = run_folder(spark, "nearest")
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    table = (vectors.select("vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("query"))
             .where(F.col("vec_id").isNotNull() & sound).withColumn("norm", norm).where("norm > 0"))
    shapes = table.groupBy(F.size("embedding").alias("n")).agg(F.count("*").alias("rows"), F.max("norm").alias("longest"))
    shape = shapes.orderBy(F.desc("rows"), "n").first()
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    table = stored(table.where(F.size("embedding") == shape["n"]).drop("norm"), f"{folder}/vectors")

    # Every row is hashed as data, and the queries once more as queries.
    both = table.withColumn("query", F.lit(False)).unionByName(table.where("query"))
    hashed = both.mapInArrow(_buckets(shape["longest"], shape["n"]),
                             "vec_id long, query boolean, embedding array<float>, buckets array<long>")
    hashed = stored(hashed, f"{folder}/hashed")
    rows = hashed.select(F.explode("buckets").alias("bucket"), "query", "vec_id", "embedding")
    found = stored(_search(rows, most).distinct(), f"{folder}/found")

    # The exact way for queries whose buckets held too few vectors.
    short = (table.where("query").select("vec_id", "embedding").dropDuplicates(["vec_id"])
             .join(found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= most), "vec_id", "left_anti"))
    short = stored(short, f"{folder}/short")
    if not short.isEmpty():
        rest = short.select(F.lit(0).cast("long").alias("bucket"), F.lit(True).alias("query"), "vec_id", "embedding")
        data = table.select(F.lit(0).cast("long").alias("bucket"), F.lit(False).alias("query"), "vec_id", "embedding")
        found = found.unionByName(_search(rest.unionByName(data), most)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every row whose id is divisible by 20."""
    return nearest_vectors(spark, spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
