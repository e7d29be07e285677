"""Text quality: a factorisation machine over hashed words and text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.training import best_cut, fold, labelled_sample, sigmoid
from logsift.llm.words import slices, text_bytes, word_hashes

WORDS, FACTORS = 1 << 16, 8
#: At most this many labelled documents are used for training.
MOST_DOCUMENTS = 16_000
CUT = 0.3
_CLASSES = np.stack([
    [chr(b).isupper() and b < 128 for b in range(256)],
    [chr(b).isdigit() and b < 128 for b in range(256)],
    [b in b".,;:!?'\"()-" for b in range(256)],
    [b in b"#$%&*@^~<>=+_/\\{}[]" for b in range(256)],
    [b in b"|" for b in range(256)],
    [b in b"\n" for b in range(256)],
    [b >= 128 for b in range(256)],
]).astype(np.uint8)
N_STATISTICS = len(_CLASSES) + 6


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word features of each text as (ids, values, bounds), and its statistics.

    A text's distinct words have equal values whose squares sum to 1.  Statistics are shares of
    character classes per byte, then log bytes, log words, word length, log line length, the share
    of distinct words and the share of the most frequent word.
    """
    data, offsets = text_bytes(column)
    hashes, bounds, _ = word_hashes(column, lower=True)
    size, words = np.diff(offsets), np.diff(bounds)
    table = np.zeros((len(size), N_STATISTICS))
    for k, members in enumerate(_CLASSES):
        running = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
        table[:, k] = np.diff(running[offsets])
    lines = table[:, 5] + 1
    ids, values, distinct, top = [], [], np.zeros(len(size)), np.zeros(len(size))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        own, count = np.unique(hashes[a:b], return_counts=True)
        if b > a:
            distinct[i], top[i] = len(own), count.max()
        ids.append((own % np.uint64(WORDS)).astype(np.int32))
        values.append(np.full(len(own), 1 / np.sqrt(max(len(own), 1)), np.float32))
    k = len(_CLASSES)
    table[:, :k] = np.sqrt(table[:, :k] / np.maximum(size, 1)[:, None])
    table[:, k:] = np.stack([np.log1p(size), np.log1p(words), size / np.maximum(words, 1), np.log1p(size / lines),
                             distinct / np.maximum(words, 1), top / np.maximum(words, 1)], 1)
    return (np.concatenate(ids) if ids else np.zeros(0, np.int32),
            np.concatenate(values) if values else np.zeros(0, np.float32),
            np.append(0, np.cumsum(distinct)).astype(np.int64), table)


@dataclass
class FactorisationMachine:
    """A linear model plus the inner products of all pairs of its features' factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def rows(self, ids, values, bounds, table):
        """Append each text's scaled statistics to its words."""
        extra = np.clip((table - self.centre) / self.scale, -5, 5).astype(np.float32)
        at = np.repeat(bounds[1:], N_STATISTICS)
        names = np.tile(np.arange(WORDS, WORDS + N_STATISTICS, dtype=np.int32), len(table))
        return (np.insert(ids, at, names), np.insert(values, at, extra.ravel() / np.sqrt(N_STATISTICS)),
                bounds + np.arange(len(bounds)) * N_STATISTICS)

    def logits(self, ids, values, bounds):
        """Scores in linear time: pairs sum to half of (sum of v x) squared minus the sum of squares."""
        if len(bounds) < 2:
            return np.zeros(0), np.zeros((0, FACTORS))
        vx = self.factors[ids] * values[:, None]
        total = np.add.reduceat(vx, bounds[:-1])
        pairs = 0.5 * ((total ** 2).sum(1) - np.add.reduceat((vx ** 2).sum(1), bounds[:-1]))
        return self.bias + np.add.reduceat(self.weights[ids] * values, bounds[:-1]) + pairs, total


def train(ids, values, bounds, table, y, epochs: int = 12, rate: float = 0.1, decay: float = 1e-5,
          seed: int = 5) -> FactorisationMachine:
    """Fit by AdaGrad on log loss, both labels weighing the same."""
    rng = np.random.default_rng(seed)
    n = WORDS + N_STATISTICS
    model = FactorisationMachine(0.0, np.zeros(n, np.float32), rng.normal(0, 0.05, (n, FACTORS)).astype(np.float32),
                                 table.mean(0), table.std(0) + 1e-6)
    ids, values, bounds = model.rows(ids, values, bounds, table)
    gw, gv, gb = np.full(n, 0.1, np.float32), np.full((n, FACTORS), 0.1, np.float32), 0.1
    weigh = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for first in range(0, len(order), 128):
            batch = np.sort(order[first:first + 128])
            length = bounds[batch + 1] - bounds[batch]
            start = np.cumsum(length) - length
            at = np.repeat(bounds[batch] - start, length) + np.arange(length.sum())
            i, x = ids[at], values[at]
            z, total = model.logits(i, x, np.append(start, length.sum()))
            error = (sigmoid(z) - y[batch]) * weigh[batch] / len(batch) * 8
            each = (np.repeat(error, length) * x).astype(np.float32)
            own, where = np.unique(i, return_inverse=True)
            dw = np.bincount(where, each, len(own)) + decay * model.weights[own]
            change = each[:, None] * (np.repeat(total, length, 0) - model.factors[i] * x[:, None])
            dv = np.stack([np.bincount(where, change[:, k], len(own)) for k in range(FACTORS)], 1)
            dv += decay * model.factors[own]
            gw[own] += dw ** 2
            gv[own] += dv ** 2
            gb += error.sum() ** 2
            model.weights[own] -= rate * dw / np.sqrt(gw[own])
            model.factors[own] -= 0.3 * rate * dv / np.sqrt(gv[own])
            model.bias -= rate * error.sum() / np.sqrt(gb)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                most: int = MOST_DOCUMENTS) -> FactorisationMachine:
    """Train on at most ``most`` labelled documents; a fifth of them places the cut at ``CUT``.

    The cut is where rejected documents are found with the best F1.  Without both labels every
    score is ``CUT``'s, so nothing is rejected.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, _, bounds, table = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array([x.tobytes() for x in np.split(ids, bounds[1:-1])], pa.binary()),
                 pa.array([x.tobytes() for x in table], pa.binary())], ["doc_id", "label", "ids", "table"])

    sample = labelled_sample(docs, labels, label, most).select("doc_id", F.col("label").cast("int"), "text")
    rows = sample.mapInArrow(encode, "doc_id long, label int, ids binary, table binary").toArrow().sort_by("doc_id")
    y = np.asarray(rows.column("label")).astype(float)
    start = float(np.log(CUT / (1 - CUT)))
    if not len(y) or y.min() == y.max():
        n = WORDS + N_STATISTICS
        return FactorisationMachine(start + 1e-9, np.zeros(n, np.float32), np.zeros((n, FACTORS), np.float32),
                                    np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
    ids = [np.frombuffer(b.as_buffer(), np.int32) for b in rows.column("ids")]
    table = np.stack([np.frombuffer(b.as_buffer(), np.float64) for b in rows.column("table")])

    def part(which):
        own = [ids[i] for i in np.flatnonzero(which)]
        values = [np.full(len(x), 1 / np.sqrt(max(len(x), 1)), np.float32) for x in own]
        return np.concatenate(own), np.concatenate(values), np.append(0, np.cumsum([len(x) for x in own])), table[which]

    test = np.arange(len(y)) % 5 == 0
    model = train(*part(~test), y[~test])
    z, _ = model.logits(*model.rows(*part(test)))
    model.bias += start - best_cut(z, y[test], target=0)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Score every whole text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns the input rows with ``score`` (0 to 1, higher:
    better) and ``predicted`` (1 from a score of ``CUT`` on), which replace
    columns of these names.  Only the text decides the score.  Null and empty texts are scored as
    texts without words.
    """
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            yield pa.array(np.concatenate([sigmoid(model.logits(*model.rows(*features(part.column("text"))))[0])
                                           for part in slices([batch])] or [np.zeros(0)]), pa.float64())

    # Only the text goes to Python; the rows stay where they are.
    return docs.drop("score", "predicted").withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= CUT).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ``documents`` table by a model that never saw the labels of one fold in five."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = score_quality(docs, fit_quality(docs, labels.where(fold(5) != 0)))
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
