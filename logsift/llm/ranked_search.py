"""Ranked lexical search: exact inner products of sparse term weights, pruned by ball trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.components import stored
from logsift.llm.words import NOT_ALPHANUMERIC, slices, word_hashes
from logsift.session import run_folder

#: Documents and term entries of one ball tree at most (one longer document stays whole), and documents of a leaf.
TREE_DOCUMENTS, TREE_ENTRIES, LEAF = 8192, 2_000_000, 128
#: Items and distinct terms that are searched for in one pass over the documents (one longer item stays whole).
PASS_ITEMS, PASS_TERMS = 2000, 1_000_000
#: Relative room for rounding in bounds.  Sums of a million doubles are off by 1e-10 at most.
ROOM = 1e-9


@dataclass
class Items:
    """Queries of one pass: ids, and for each the places of its terms in ``known`` with their counts."""

    ids: list
    terms: list[np.ndarray]
    counts: list[np.ndarray]
    known: np.ndarray


def _passes(items: DataFrame) -> Iterator[Items]:
    """The items in groups of bounded size."""
    ids, hashes, counts, size = [], [], [], 0

    def group():
        known = np.unique(np.concatenate(hashes))
        return Items(ids, [np.searchsorted(known, h) for h in hashes], counts, known)

    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        found, n = np.unique(word_hashes(pa.array([row.text], pa.string()), True, NOT_ALPHANUMERIC)[0], return_counts=True)
        if not len(found):
            continue
        if ids and (len(ids) == PASS_ITEMS or size + len(found) > PASS_TERMS):
            yield group()
            ids, hashes, counts, size = [], [], [], 0
        ids.append(row.item_id)
        hashes.append(found)
        counts.append(n)
        size += len(found)
    if ids:
        yield group()


def _document_terms(known: np.ndarray):
    """For each document its number of terms, and which of the ``known`` terms it has how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds, _ = word_hashes(batch.column("text"), True, NOT_ALPHANUMERIC)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            document = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            entry, times = np.unique(document[hit] * len(known) + place[hit], return_counts=True)
            offsets = pa.array(np.searchsorted(entry // len(known), np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(entry % len(known), pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])
    return run


@dataclass
class Rows:
    """Sparse vectors one after the other: term and weight of each entry, and where each vector starts."""

    ids: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        length = self.bounds[rows + 1] - self.bounds[rows]
        start = np.cumsum(length) - length
        at = np.repeat(self.bounds[rows] - start, length) + np.arange(length.sum())
        return Rows(self.ids[rows], self.terms[at], self.weights[at], np.append(start, length.sum()))

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights * dense[self.terms], self.bounds[:-1])


class Ball:
    """A node: all its vectors lie within ``radius`` of the sparse ``centre``.

    The centre need not be exact, since the radius is measured from the stored one, with room for
    rounding added.
    """

    def __init__(self, rows: Rows, width: int):
        n = len(rows.ids)
        centre = np.bincount(rows.terms, rows.weights, width) / n
        self.terms = np.flatnonzero(centre)
        self.centre = centre[self.terms]
        squares = np.add.reduceat(rows.weights.astype(float) ** 2, rows.bounds[:-1])
        own = float(self.centre @ self.centre)
        away = np.maximum(squares - 2 * rows.dot(centre) + own, 0)
        self.length = own ** 0.5
        self.radius = float(np.sqrt(away + ROOM * (squares + own)).max())
        self.rows, self.parts = rows, ()
        if n > LEAF:
            # Halve along the line between two vectors that lie far apart.
            a = self._dense(rows, int(away.argmax()), width)
            b = self._dense(rows, int((squares - 2 * rows.dot(a)).argmax()), width)
            order = np.argsort(rows.dot(a - b), kind="stable")
            self.rows = None
            self.parts = tuple(Ball(rows.take(np.sort(half)), width) for half in (order[:n // 2], order[n // 2:]))

    @staticmethod
    def _dense(rows: Rows, k: int, width: int) -> np.ndarray:
        part = slice(rows.bounds[k], rows.bounds[k + 1])
        return np.bincount(rows.terms[part], rows.weights[part], width)

    def bound(self, query: np.ndarray, length: float) -> float:
        """No vector of the node has a larger inner product with ``query``, whose norm is ``length``."""
        return (float(query[self.terms] @ self.centre) + length * self.radius) + ROOM * length * (self.length + self.radius) + 1


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:most]
    return ids[order], scores[order]


def search_tree(tree: Ball, query: np.ndarray, length: float, found: tuple[np.ndarray, np.ndarray], most: int):
    """Improve ``found``, the best ids and scores so far, by the vectors of ``tree``.

    Nodes are opened in falling order of their bounds, until no node can hold a score that reaches
    the last one kept; an equal score still counts, because its id may be smaller.
    """
    as_float = query.astype(float)
    heap, turn = [(-tree.bound(as_float, length), 0, tree)], 0
    while heap:
        bound, _, node = heapq.heappop(heap)
        ids, scores = found
        least = scores[-1] if len(scores) == most else 1
        if -bound < least:
            break
        if node.parts:
            for part in node.parts:
                turn += 1
                heapq.heappush(heap, (-part.bound(as_float, length), turn, part))
            continue
        own = node.rows.dot(query)
        near = own >= least
        if near.any():
            found = _best(np.append(ids, node.rows.ids[near]), np.append(scores, own[near]), most)
    return found


def _search(items: Items, weights: np.ndarray, documents: int, total: int, most: int):
    """The best documents of each partition for every item."""
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Ball]:
        held, size, entries = [], 0, 0
        for batch in batches:
            lengths = np.diff(np.asarray(batch.column("terms").offsets))
            ends, at = np.cumsum(lengths), 0
            while at < batch.num_rows:
                before = ends[at - 1] if at else 0
                end = int(np.searchsorted(ends, before + TREE_ENTRIES - entries, "right"))
                end = min(max(end, at + (not held)), at + TREE_DOCUMENTS - size, batch.num_rows)
                if end > at:
                    held.append(batch.slice(at, end - at))
                    size, entries, at = size + end - at, entries + int(ends[end - 1] - before), end
                if at < batch.num_rows:
                    yield tree(held)
                    held, size, entries = [], 0, 0
        if held:
            yield tree(held)

    def tree(held: list[pa.RecordBatch]) -> Ball:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, times = (table.column(c).combine_chunks() for c in ("terms", "times"))
        bounds = np.append(0, np.cumsum(np.diff(np.asarray(terms.offsets))))
        tf, n = np.asarray(times.flatten()).astype(np.int64), np.asarray(table.column("n"))
        m = np.repeat(100 - 25 + (25 * n * documents) // total, np.diff(bounds))
        rows = Rows(np.asarray(table.column("doc_id")), np.asarray(terms.flatten()), (10**9 * tf) // (1000 * tf + 12 * m), bounds)
        return Ball(rows, len(weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        found = [(none, none) for _ in items.ids]
        query = np.zeros(len(weights), np.int64)
        for root in trees(batches):
            for i, (terms, counts) in enumerate(zip(items.terms, items.counts, strict=True)):
                query[terms] = weights[terms] * counts
                found[i] = search_tree(root, query, float(np.linalg.norm(query[terms].astype(float))), found[i], most)
                query[terms] = 0
        sizes = [len(ids) for ids, _ in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int64()),
             pa.array([i for i, n in zip(items.ids, sizes, strict=True) for _ in range(n)], pa.int64()),
             pa.array(np.concatenate([ids for ids, _ in found]), pa.int64()),
             pa.array(np.concatenate([scores for _, scores in found]), pa.int64())], ["item", "item_id", "doc_id", "score"])
    return run


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` documents that match each item best, scored like BM25 in whole numbers.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``.  Terms are runs
    of letters, digits and non-ASCII characters, A-Z lower-cased.  Returns ``item_id``, ``rank`` from
    1, ``doc_id`` and ``score``: the best first, equal scores by rising ``doc_id``, only scores above 0.

    Null and empty texts have no terms: such documents match nothing and such items return nothing.
    Documents without ``doc_id`` count in the term statistics but are not returned.  Repeated
    documents are returned once each; repeated items have each a ranking of their own.

    Items are searched in passes of bounded size.  Each pass reduces the documents to the terms that
    its items use, and every task searches its documents through ball trees, starting from the best
    scores that its earlier trees gave.  Terms are told apart by 64-bit hashes.
    """
    folder = run_folder(spark, "ranked-search")
    results = []
    for k, group in enumerate(_passes(items)):
        terms = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _document_terms(group.known), "doc_id long, n long, terms array<int>, times array<int>")
        terms = stored(terms, f"{folder}/terms-{k}")
        count = terms.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("total")).first()
        if not count["documents"]:
            break
        holding = np.zeros(len(group.known))
        for row in terms.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row["term"]] = row["count"]
        weights = np.floor(1000 * np.log((2 * count["documents"] + 2) / (2 * holding + 1))).astype(np.int64)
        best = terms.where("doc_id is not null and size(terms) > 0").mapInArrow(
            _search(group, weights, count["documents"], count["total"], most), "item long, item_id long, doc_id long, score long")
        results.append(stored(best.withColumn("pass", F.lit(k)), f"{folder}/found-{k}"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("pass", "item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 ``documents`` that match each ``benchmark`` item best."""
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(spark, docs, items)
