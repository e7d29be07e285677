"""Whiten embeddings: project them on their principal components, each with unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import stored
from logsift.session import run_folder

#: Entries are counted in steps of 1 / STEPS.
STEPS = 256
#: Refinement squares the error each time, so single precision needs three turns; clusters may need some more.
TURNS = 12


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors (columns) of a symmetric matrix.

    Single-precision eigenvectors are corrected by Ogita and Aishima's iteration, which only
    multiplies matrices, in extended precision.  Where eigenvalues lie closer together than the
    iteration can tell apart, the eigenproblem of their common subspace is solved on its own, with
    their mean taken off first.
    """
    n = len(matrix)
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(n, dtype=np.longdouble)
    size = np.sqrt((a ** 2).sum())
    rounding = 10 * n * np.finfo(np.longdouble).eps * size

    def errors():
        r, s = one - x.T @ x, x.T @ a @ x
        # Without equal halves, rounding divided by a small gap would cost orthogonality.
        r, s = (r + r.T) / 2, (s + s.T) / 2
        return r, s, np.diag(s) / (1 - np.diag(r))

    for _ in range(TURNS):
        r, s, values = errors()
        blur = 2 * (np.sqrt(((s - np.diag(values)) ** 2).sum()) + size * np.sqrt((r ** 2).sum())) + rounding
        order = np.argsort(-values, kind="stable")
        x, r, s, values = x[:, order], r[order][:, order], s[order][:, order], values[order]
        for cluster in np.split(np.arange(n), np.flatnonzero(values[:-1] - values[1:] > blur) + 1):
            if len(cluster) > 1:
                middle = values[cluster].mean()
                inner = s[np.ix_(cluster, cluster)] - middle * (one - r)[np.ix_(cluster, cluster)]
                unit = float(np.abs(inner).max()) or 1.0
                x[:, cluster] = x[:, cluster] @ np.linalg.eigh((inner / unit).astype(float))[1][:, ::-1]
        r, s, values = errors()
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= blur
        change = np.where(near, r / 2, (s + values * r) / np.where(near, 1, gap))
        x = x + x @ change
        if np.abs(change).max() < 1e-17:
            break
    return (values * scale).astype(float), (x / np.sqrt((x ** 2).sum(0))).astype(float)


@dataclass
class Whitening:
    """Number and exact sums of the fit vectors, and the components with their eigenvalues.

    ``explained`` is the share of each component in the whole variance, ``identity_error`` the
    largest entry by which the covariance of the whitened fit vectors differs from the identity.
    """

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def projection(self) -> np.ndarray:
        """Columns that whiten; those of components without variance are NaN."""
        return self.vectors / np.sqrt(np.where(self.values > 0, self.values, np.nan))


def sound(vector: str = "embedding") -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def steps(vector: str = "embedding") -> Column:
    """Entries as whole steps: the largest number of them that does not exceed the entry."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each dimension in two halves, so that no partition leaves the range of a long."""
    n, high, low = 0, 0, 0
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("x"))
            n, high, low = n + len(x), high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
    if n:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(high))), pa.array(np.full(len(high), n)), pa.array(high), pa.array(low)],
            ["dimension", "n", "high", "low"])


def covariance(rows: DataFrame, mean: np.ndarray, n: int, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors ``x`` of ``rows``, or of their projections, with divisor ``n``.

    Every partition multiplies its centred vectors and passes on one matrix, row by row; the rows
    are added up by their number, so only the sum reaches the driver.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x")) - mean
                x = x if projection is None else x @ projection
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["row", "products"])

    def added(table: pa.Table) -> pa.Table:
        products = _matrix(table.column("products").combine_chunks())
        return pa.table({"row": table.column("row")[:1], "products": pa.array([products.sum(0)])})

    sums = (rows.select("x").mapInArrow(products, "row long, products array<double>")
            .groupBy("row").applyInArrow(added, "row long, products array<double>")).collect()
    return np.array([r["products"] for r in sorted(sums, key=lambda r: r["row"])]) / n


def fit_whitening(spark: SparkSession, vectors: DataFrame, components: int) -> Whitening | None:
    """Find the first ``components`` principal components of the distinct vectors.

    ``vectors`` needs ``embedding``.  Vectors that are null, empty or hold null or non-finite entries
    take no part, nor do those of another length than most.  Without any vector the result is None.
    """
    table = vectors.where(sound())
    length = table.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return None
    fit = table.where(F.size("embedding") == length["length"]).select(steps().alias("x")).distinct()
    fit = stored(fit, f"{run_folder(spark, 'whitening')}/fit")
    rows = (fit.mapInArrow(_sums, "dimension long, n long, high long, low long").groupBy("dimension")
            .agg(F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")])
            .orderBy("dimension").collect())
    n, sums = rows[0]["n"], [(int(r["high"]) << 32) + int(r["low"]) for r in rows]
    model = Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    full = covariance(fit, model.mean, n)
    values, own = refined_eigenvectors(full)
    # Rounding leaves traces of variance where there is none.
    values = np.where(values > len(full) * 1e-15 * np.trace(full), values, 0)[:components]
    # Either sign is right; the largest entry is made positive, so that reruns agree.
    own = own[:, :components] * np.sign(own[np.abs(own).argmax(0), np.arange(len(own))])[:components]
    model.vectors, model.values = own, values
    model.explained = values / np.trace(full) if values.any() else np.full(len(values), np.nan)
    if values.any():
        kept = model.projection[:, values > 0]
        model.identity_error = float(np.abs(covariance(fit, model.mean, n, kept) - np.eye(kept.shape[1])).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Project every sound vector on the components of ``model``.

    Returns the input columns with ``whitened``, an array with one number per component (null for a
    component without variance), and ``deviation``, the sum of squares of n times the vector less the
    sum of all fit vectors, in whole steps (null where it exceeds a long).  They replace columns of
    these names.  Vectors that ``fit_whitening`` leaves out are left out here too; repeated rows stay.
    """
    mean, projection, n = model.mean, model.projection, model.n
    # Whole numbers wrap around on overflow, which leaves the final sum right if that fits in a long.
    sums = np.array([s % 2**64 for s in model.sums], np.uint64).astype(np.int64)

    @F.arrow_udf("struct<whitened:array<double>,deviation:long>")
    def project(x: pa.Array) -> pa.Array:
        x = _matrix(x) if len(x) else np.zeros((0, len(mean)), np.int64)
        centred = x - mean
        white = (centred @ projection).reshape(-1)
        offsets = pa.array(np.arange(len(x) + 1) * projection.shape[1], pa.int32())
        whole = ((n * x - sums) ** 2).sum(1)
        beyond = ((n * centred) ** 2).sum(1) > 9.22e18
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(white, mask=np.isnan(white))), pa.array(whole, mask=beyond)],
            ["whitened", "deviation"])

    kept = vectors.drop("whitened", "deviation").where(sound() & (F.size("embedding") == len(mean)))
    row = F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row")
    return kept.select(row, project(steps()).alias("found")).select("row.*", "found.*")


def embedding_components(spark: SparkSession, root: str, components: int = 4) -> DataFrame:
    """The whitened ``embeddings``, one row per vector and component, with the figures of the fit."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    model = fit_whitening(spark, vectors, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(None if np.isnan(s) else float(s)).cast("double") for s in model.explained])
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("at")).alias("explained"),
                       F.lit(model.identity_error).cast("double").alias("identity_error"))
