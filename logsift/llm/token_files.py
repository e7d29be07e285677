"""Token files: ids in patched frame-of-reference blocks, written and read by Spark tasks.

A file holds, all little-endian:

- the magic ``PFOR0001`` and four 64-bit counts: documents, ids, blocks, exceptions;
- per document its ``doc_id`` (int64), whether it has one (uint8) and its number of ids (uint64);
- per block of 1,024 ids its minimum (uint32), bit width (uint8), where its packed bits start
  (uint64) and its first exception (uint64), so any block can be decoded on its own;
- the exceptions' places in their blocks (uint16) and values above the minimum (uint32);
- the packed bits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.components import stored
from logsift.llm.tokens import encoder, tokenizer_path, with_end
from logsift.llm.words import slices
from logsift.session import run_folder

BLOCK = 1024
MAGIC = b"PFOR0001"
_TABLES = (("id", "<i8"), ("has_id", "u1"), ("length", "<u8"), ("minimum", "<u4"), ("width", "u1"),
           ("start", "<u8"), ("first", "<u8"), ("place", "<u2"), ("value", "<u4"))


def encode_file(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray, percentile: float = 95) -> bytes:
    """Pack ids; a block's width fits ``percentile`` % of its values, the others are exceptions."""
    n = -(-len(ids) // BLOCK)
    values = np.zeros((n, BLOCK), np.uint32)
    values.ravel()[:len(ids)] = ids
    values.ravel()[len(ids):] = ids[-1] if len(ids) else 0
    minimum = values.min(1, initial=2**32 - 1) if n else np.zeros(0, np.uint32)
    values -= minimum[:, None].astype(np.uint32)
    at = min(int(BLOCK * percentile / 100), BLOCK - 1)
    width = np.frexp(np.partition(values, at, 1)[:, at].astype(float))[1] if n else np.zeros(0, int)
    over = (values.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    blocks, places = np.nonzero(over)
    sizes = width * (BLOCK // 8)
    start = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        for part in np.array_split(rows, -(-len(rows) // 256)):
            bits = np.unpackbits(values[part].astype("<u4").view(np.uint8).reshape(-1, BLOCK, 4), axis=2,
                                 bitorder="little")[:, :, :w]
            packed[start[part][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(
                bits.reshape(len(part), -1), axis=1, bitorder="little")
    columns = {"id": [d or 0 for d in doc_ids], "has_id": [d is not None for d in doc_ids], "length": lengths,
               "minimum": minimum, "width": width, "start": start,
               "first": np.searchsorted(blocks, np.arange(n)), "place": places, "value": values[over]}
    counts = np.array([len(doc_ids), len(ids), n, len(blocks)], "<u8")
    return b"".join([MAGIC, counts.tobytes(), *[np.asarray(columns[k]).astype(t).tobytes() for k, t in _TABLES],
                     packed.tobytes()])


class TokenFile:
    """Reads the documents and any range of ids of one file's bytes."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        docs, self.n_ids, blocks, exceptions = map(int, np.frombuffer(data, "<u8", 4, 8))
        at, self.table = 40, {}
        for (name, kind), n in zip(_TABLES, [docs] * 3 + [blocks] * 4 + [exceptions] * 2, strict=True):
            self.table[name] = np.frombuffer(data, kind, n, at)
            at += self.table[name].nbytes
        self.packed = np.frombuffer(data, np.uint8, offset=at) if at < len(data) else np.zeros(0, np.uint8)
        self.doc_ids = [int(d) if has else None
                        for d, has in zip(self.table["id"], self.table["has_id"], strict=True)]
        self.starts = np.concatenate([[0], np.cumsum(self.table["length"].astype(np.int64))])

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, decoding only the blocks that hold them."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, "<u4")
        t, low, high = self.table, start // BLOCK, -(-stop // BLOCK)
        out = np.zeros((high - low, BLOCK), "<u4")
        width = t["width"][low:high]
        for w in np.unique(width[width > 0]):
            rows = np.flatnonzero(width == w)
            for part in np.array_split(rows, -(-len(rows) // 256)):
                raw = self.packed[t["start"][low + part].astype(np.int64)[:, None] + np.arange(int(w) * BLOCK // 8)]
                bits = np.zeros((len(part), BLOCK, 32), np.uint8)
                bits[:, :, :w] = np.unpackbits(raw, axis=1, bitorder="little").reshape(len(part), BLOCK, w)
                out[part] = np.packbits(bits, axis=2, bitorder="little").view("<u4").reshape(len(part), BLOCK)
        edges = np.append(t["first"], len(t["place"])).astype(np.int64)
        own = slice(edges[low], edges[high])
        block = np.repeat(np.arange(high - low), np.diff(edges[low:high + 1]))
        out[block, t["place"][own]] = t["value"][own]
        out += t["minimum"][low:high, None]
        return out.ravel()[start - low * BLOCK:stop - low * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      ids_per_file: int = 4_000_000) -> DataFrame:
    """Encode all texts and write them below ``folder`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``.  Documents are dealt out by ranges of ``doc_id``; each
    task writes files of about ``ids_per_file`` ids under names of its own attempt.  The table
    returned, also stored in the folder, names the files of the attempts that counted: ``file``,
    ``n_docs``, ``n_ids`` and ``start``, the ids in all files before.

    Null and empty texts have only the end id.  Rows without ``doc_id`` come first; equal ids are
    ordered by text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(f"{folder}/files")
        store.create_dir(path, recursive=True)
        names, parts, size, number = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            file = f"{task:06d}-{number:06d}-{uuid.uuid4().hex}.pfor"
            ids, lengths = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            with store.open_output_stream(f"{path}/{file}") as out:
                out.write(encode_file(names, lengths, ids))
            return pa.RecordBatch.from_pylist([{"file": file, "task": task, "number": number,
                                                "n_docs": len(names), "n_ids": len(ids)}], schema)

        schema = pa.schema([("file", pa.string()), ("task", pa.int64()), ("number", pa.int64()),
                            ("n_docs", pa.int64()), ("n_ids", pa.int64())])
        for batch in slices(batches):
            ids, starts = with_end(*encode(batch.column("text")), end_id)
            names += batch.column("doc_id").to_pylist()
            parts.append((ids, np.diff(starts)))
            size += len(ids)
            if size >= ids_per_file:
                yield flush()
                names, parts, size, number = [], [], 0, number + 1
        if names:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stored(ordered.mapInArrow(run, "file string, task long, number long, n_docs long, n_ids long"),
                   f"{folder}/manifest")
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The documents of the files that ``write_token_files`` returned.

    One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, its
    ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column("start").to_pylist(), batch.column("content"), strict=True):
                file = TokenFile(content.as_buffer().to_pybytes())
                for first in range(0, len(file.doc_ids), 1000):
                    edges = file.starts[first:first + 1001]
                    ids = file.ids(int(edges[0]), int(edges[-1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[first:first + 1000], pa.int64()), pa.array(edges[:-1] + start),
                         pa.array([ids[a:b].tobytes() for a, b in zip(edges[:-1] - edges[0], edges[1:] - edges[0],
                                                                      strict=True)], pa.binary())],
                        ["doc_id", "start", "ids"])

    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.pfor")
             .load(folder).withColumn("file", F.element_at(F.split("path", "/"), -1)))
    return found.join(files, "file").select("start", "content").mapInArrow(
        run, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ``documents`` table as token files and describe what is read back from them."""
    folder = run_folder(spark, "token-files")
    files = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder,
                              tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
