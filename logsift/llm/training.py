"""What the text classifiers share: choosing labelled documents and placing the decision threshold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by its id; null without id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled documents, chosen by a hash of their id, with their ``label``.

    Rows without id or label are left out; a document labelled twice has its larger label.  The
    chosen labels number at most ``most`` rows of two columns, so they are sent to every task.
    """
    docs = docs.select("doc_id", "text", *[c for c in docs.columns if c == "lang"])
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.join(F.broadcast(chosen), "doc_id")


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def best_cut(z: np.ndarray, y: np.ndarray, target: int = 1) -> float:
    """The value of ``z`` from which on label 1 is predicted with the best F1 of class ``target``."""
    if len(z) == 0 or y.min() == y.max():
        return 0.0
    order = np.argsort(-z, kind="stable")
    z, y = z[order], y[order]
    ones, seen = np.cumsum(y), np.arange(1, len(y) + 1)
    if target:
        f1 = 2 * ones / (seen + y.sum())
    else:
        zeros = (1 - y).sum()
        hit = zeros - (seen - ones)
        f1 = 2 * hit / np.maximum(len(y) - seen + zeros, 1)
    f1[:-1][z[:-1] == z[1:]] = -1
    k = int(np.argmax(f1))
    return float((z[k] + z[min(k + 1, len(z) - 1)]) / 2)
