"""Pack tokenised documents into fixed-length sequences by best fit and bin completion."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import stored
from logsift.llm.tokens import encoder, tokenizer_path, with_end
from logsift.llm.words import slices
from logsift.session import run_folder

CAPACITY = 4096
#: Sequences packed together; each group ends with at most one sequence that others could share.
GROUP_SEQUENCES = 2000


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by falling size, each into the fullest sequence that still holds it.

    Bit ``r`` of ``free`` says that some sequence has ``r`` places left.
    """
    bins, free, room = [], 0, defaultdict(list)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        left -= size
        if not room[left]:
            free |= 1 << left
        room[left].append(b)
    return bins


def fillings(counts: dict[int, int], room: int, waste: int, most: int = 2000) -> list[tuple[int, ...]]:
    """Sizes to put beside the largest item: fillings that leave at most ``waste``, fullest first.

    Fillings are built from large sizes to small, each step placing all items of one size, so that the
    depth does not grow with the number of small items.  One is dominated, and left out, when a single
    larger remaining size could take the place of one of its items, or when an item could be added.
    """
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    falling = [-s for s in sizes]
    found, steps = [], 0

    def larger(s: int, left: int, used: Counter) -> bool:
        """Whether a remaining size could take the place of ``s``."""
        return any(used[t] < counts[t] for t in sizes[bisect_left(falling, -s - left):bisect_left(falling, -s)])

    def extend(chosen: tuple[int, ...], left: int, at: int, open_end: bool = True) -> None:
        nonlocal steps
        steps += 1
        if steps > most:
            return
        for k in range(max(at, bisect_left(falling, -left)), len(sizes)):
            s = sizes[k]
            fit = min(left // s, counts[s])
            open_end = open_end and not fit
            for n in range(fit, 0, -1):
                extend(chosen + (s,) * n, left - n * s, k + 1, n == fit)
                if steps > most or (found and found[-1][0] == 0):
                    return
        if open_end and left <= waste:
            used = Counter(chosen)
            if not any(larger(s, left, used) for s in tuple(used)):
                found.append((left, chosen))

    extend((), room, 0)
    return [chosen for _, chosen in sorted(found, key=lambda f: f[0])]


def complete_bins(sizes: np.ndarray, capacity: int, incumbent: int, most: int = 20_000) -> list[list[int]] | None:
    """Search for a packing into fewer than ``incumbent`` sequences, one sequence at a time.

    Each step takes the largest item left and branches over the undominated fillings around it.  A
    branch ends when the places wasted so far exceed what ``incumbent - 1`` sequences can waste in
    all.  Returns None when there is no such packing or ``most`` steps found none.
    """
    slack = (incumbent - 1) * capacity - int(sizes.sum())
    if slack < 0:
        return None
    counts = dict(zip(*[x.tolist() for x in np.unique(sizes, return_counts=True)], strict=True))
    order = sorted(counts, reverse=True)
    path: list[tuple[tuple[int, ...], int, Iterator]] = []

    def options() -> tuple[int, Iterator] | None:
        largest = next((s for s in order if counts[s]), None)
        if largest is None:
            return None
        counts[largest] -= 1
        around = fillings(counts, capacity - largest, slack - sum(w for _, w, _ in path))
        counts[largest] += 1
        return largest, iter(around)

    here = options()
    for _ in range(most):
        if here is None:
            where = {s: iter(np.flatnonzero(sizes == s).tolist()) for s in order}
            return [[next(where[s]) for s in items] for items, _, _ in path]
        largest, around = here
        chosen = next(around, None)
        if chosen is None:
            if not path:
                return None
            items, _, around = path.pop()
            for s in items:
                counts[s] += 1
            here = items[0], around
            continue
        items = (largest, *chosen)
        for s in items:
            counts[s] -= 1
        path.append((items, capacity - sum(items), around))
        here = options()
    return None


def pack(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each item; the best-fit packing stands unless the search beats it."""
    bins = best_fit(sizes, capacity)
    while len(bins) > -(-int(sizes.sum()) // capacity):
        fewer = complete_bins(sizes, capacity, len(bins))
        if fewer is None:
            break
        bins = fewer
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for b, items in enumerate(bins):
        sequence[items] = b
        offset[items] = np.cumsum(sizes[items]) - sizes[items]
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    """Encode whole texts, append the end id and cut what exceeds ``capacity``."""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in slices(batches):
            ids, starts = with_end(*encode(batch.column("text")), end_id)
            ids, out = ids.astype("<u4"), []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist(),
                                    strict=True):
                for piece, at in enumerate(range(a, b, capacity)):
                    data = ids[at:min(at + capacity, b)].tobytes()
                    out.append((doc_id, piece, at - a, len(data) // 4, zlib.crc32(data), data)[:5 + with_ids])
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=False)],
                                             names)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                   with_ids: bool = True) -> DataFrame:
    """Place all documents in as few sequences of at most ``capacity`` ids as can be found.

    ``docs`` needs ``doc_id`` and ``text``.  Only documents longer than ``capacity`` are cut.  The
    pieces are dealt into groups of about ``GROUP_SEQUENCES`` sequences, each packed in one task.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, with ``with_ids`` also ``ids`` (little-endian unsigned 32-bit), and
    its place: ``sequence_id`` and ``offset``.  Null and empty texts are one piece with only the
    end id; repeated rows are packed each.
    """
    folder = run_folder(spark, "packing")
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity, with_ids), f"{folder}/pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * GROUP_SEQUENCES)))

    def run(table: pa.Table) -> pa.Table:
        sequence, offset = pack(np.asarray(table.column("length")), capacity)
        group = table.column("group")[0].as_py()
        return (table.drop(["group"]).append_column("sequence_id", pa.array(sequence + (group << 32)))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    kinds = ", ".join(f"{c} {t}" for c, t in pieces.dtypes)
    return dealt.groupBy("group").applyInArrow(run, f"{kinds}, sequence_id long, offset long")


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Placement of the ``documents`` table in sequences of 4,096 ids."""
    return pack_documents(spark, spark.read.parquet(f"{root}/documents.parquet"),
                          tokenizer_path("word_bpe_49k.json"), end_id=1, with_ids=False)
