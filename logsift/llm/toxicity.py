"""Toxicity: a convolutional text classifier over hashed words, trained here with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.training import best_cut, fold, labelled_sample, sigmoid
from logsift.llm.words import NOT_ALPHANUMERIC, slices, word_hashes

WORDS, PREFIXES, PREFIX_BYTES = 1 << 16, 1 << 14, 8
WIDTHS, FILTERS, DIMENSIONS = (1, 2, 3), 8, 8
#: At most this many labelled documents are used for training.
MOST_DOCUMENTS = 12_000
CUT = 0.3
_PAD = max(WIDTHS)


def word_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word (the word, its first bytes) and where each text's words start.

    Each text is followed by padding words, so no filter reaches into the next text.
    """
    whole, bounds, _ = word_hashes(column, True, NOT_ALPHANUMERIC)
    start, _, _ = word_hashes(column, True, NOT_ALPHANUMERIC, PREFIX_BYTES)
    n = np.diff(bounds)
    at = np.arange(len(whole)) + np.repeat(np.arange(len(n)) * _PAD, n)
    ids = np.zeros((len(whole) + len(n) * _PAD, 2), np.int32)
    ids[at, 0] = 1 + whole % np.uint64(WORDS)
    ids[at, 1] = 1 + WORDS + start % np.uint64(PREFIXES)
    return ids, bounds[:-1] + np.arange(len(n)) * _PAD


@dataclass
class TextCnn:
    """Embeddings, filters of several widths, max pooling over the text and a logistic output."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    shift: float = 0.0
    cuts: dict[str, float] = field(default_factory=dict)

    def responses(self, ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Word vectors, and each filter's response from each position on."""
        x = self.embeddings[ids[:, 0]] + self.embeddings[ids[:, 1]]
        found = []
        for w, f in zip(WIDTHS, self.filters, strict=True):
            y = x @ f[0]
            for j in range(1, w):
                y[:-j] += x[j:] @ f[j]
            found.append(y)
        return x, found

    def logits(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0)
        padding = ids[:, 0] == 0
        padding[starts] = False
        pooled = []
        for y in self.responses(ids)[1]:
            y[padding] = -np.inf
            pooled.append(np.maximum.reduceat(y, starts))
        h = np.maximum(np.concatenate(pooled, 1), 0)
        return h @ self.output[:-1] + self.output[-1] + self.shift


def train(ids: list[np.ndarray], y: np.ndarray, epochs: int = 6, rate: float = 0.05, seed: int = 3) -> TextCnn:
    """Fit by AdaGrad on log loss; ``ids`` holds each document's padded word ids.

    The first coordinate of an embedding starts from how much more often its word or prefix occurs
    in documents of label 1, shrunk towards none for rare words.
    """
    rng = np.random.default_rng(seed)
    rows = 1 + WORDS + PREFIXES
    seen = np.zeros((2, rows))
    for d, label in zip(ids, y, strict=True):
        seen[int(label), np.unique(d)] += 1
    prior = y.mean()
    share = (seen[1] + 10 * prior) / (seen.sum(0) + 10)
    e = rng.normal(0, 0.05, (rows, DIMENSIONS)).astype(np.float32)
    e[:, 0] = np.log(share / (1 - share)) - np.log(prior / (1 - prior))
    e[0] = 0
    f = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for w in f:
        w[0, 0] = np.abs(w[0, 0]) + 0.3
    out = np.append(np.full(len(WIDTHS) * FILTERS, 0.15), np.log(prior / (1 - prior)) - 1).astype(np.float32)
    model = TextCnn(e, f, out)
    params = [e, *f, out]
    squares = [np.full_like(p, 0.1) for p in params]
    for _ in range(epochs):
        order = rng.permutation(len(ids))
        for first in range(0, len(order), 64):
            batch = order[first:first + 64]
            flat = np.concatenate([ids[i] for i in batch])
            length = np.array([len(ids[i]) for i in batch])
            start = np.cumsum(length) - length
            x, found = model.responses(flat)
            best = [np.stack([s + np.argmax(r[s:s + max(n - _PAD, 1)], 0) for s, n in zip(start, length, strict=True)])
                    for r in found]
            h = np.concatenate([np.take_along_axis(r, b, 0) for r, b in zip(found, best, strict=True)], 1)
            on = np.maximum(h, 0)
            error = (sigmoid(on @ out[:-1] + out[-1]) - y[batch]) / len(batch) * 4
            grads = [np.zeros_like(p) for p in params]
            grads[-1][:-1], grads[-1][-1] = on.T @ error, error.sum()
            back = error[:, None] * out[:-1] * (h > 0)
            for k, (w, b) in enumerate(zip(WIDTHS, best, strict=True)):
                g = back[:, k * FILTERS:(k + 1) * FILTERS].astype(np.float32)
                for j in range(w):
                    grads[k + 1][j] = np.einsum("bfd,bf->df", x[b + j], g)
                    step = g[:, :, None] * f[k][j].T[None]
                    for column in (0, 1):
                        np.add.at(grads[0], flat[b + j, column], step)
            grads[0][0] = 0
            for p, g, s in zip(params, grads, squares, strict=True):
                s += g * g
                p -= rate * g / np.sqrt(s)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MOST_DOCUMENTS) -> TextCnn:
    """Train on at most ``most`` labelled documents and calibrate on a fifth of them.

    Logits are shifted so that a score of ``CUT`` is the best cut for all languages together, and
    ``cuts`` holds the best cut of each language that has at least 20 toxic calibration documents.
    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  Without both labels every score is ``CUT``'s.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, starts = word_ids(batch.column("text"))
            each = [d.tobytes() for d in np.split(ids, starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), batch.column("lang"),
                                              pa.array(each, pa.binary())], ["doc_id", "label", "lang", "ids"])

    sample = labelled_sample(docs, labels, label, most).select("doc_id", F.col("label").cast("int"), "lang", "text")
    rows = sample.mapInArrow(encode, "doc_id long, label int, lang string, ids binary").toArrow().sort_by("doc_id")
    y = np.asarray(rows.column("label")).astype(float)
    ids = [np.frombuffer(b.as_buffer(), np.int32).reshape(-1, 2) for b in rows.column("ids")]
    if not len(y) or y.min() == y.max():
        return TextCnn(np.zeros((1 + WORDS + PREFIXES, DIMENSIONS), np.float32),
                       [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS],
                       np.zeros(len(WIDTHS) * FILTERS + 1, np.float32), float(np.log(CUT / (1 - CUT))))
    test = np.arange(len(y)) % 5 == 0
    model = train([d for d, t in zip(ids, test, strict=True) if not t], y[~test])
    z = np.array([model.logits(d, np.zeros(1, np.int64))[0] for d, t in zip(ids, test, strict=True) if t])
    model.shift = float(np.log(CUT / (1 - CUT))) - best_cut(z, y[test])
    lang = np.array(rows.column("lang").to_pylist(), object)[test]
    for name in {x for x in lang if x is not None}:
        if y[test][lang == name].sum() >= 20:
            model.cuts[name] = float(sigmoid(best_cut(z[lang == name], y[test][lang == name]) + model.shift))
    return model


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Score every whole text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  Returns one row per input row: ``doc_id``,
    ``score`` (0 to 1), ``predicted`` (1 from a score of ``CUT`` on), ``lang_cut`` (the language's
    own threshold, ``CUT`` for others and null) and ``toxic`` (the score reaches ``lang_cut``).
    Only the text decides the score.  Null and empty texts are scored as texts without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = sigmoid(model.logits(*word_ids(batch.column("text"))).astype(float))
            cut = np.array([model.cuts.get(x, CUT) for x in batch.column("lang").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= CUT).astype(np.int32)), pa.array(cut),
                 pa.array(score >= cut)], ["doc_id", "score", "predicted", "lang_cut", "toxic"])
    return docs.select("doc_id", "text", "lang").mapInArrow(
        run, "doc_id long, score double, predicted int, lang_cut double, toxic boolean")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ``documents`` table by a model that never saw the labels of one fold in four."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(fold(4) != 2)))
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"),
                         "score", "predicted", "lang_cut", "toxic")
