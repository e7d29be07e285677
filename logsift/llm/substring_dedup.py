"""Remove passages that an earlier document already has, by relative Lempel-Ziv parsing.

All documents together are the reference.  It is cut into blocks where the text itself says so: a
block is a run of windows of ``WINDOW`` words that share their smallest ``ANCHOR``-word hash, so
the same passage is cut the same way wherever it stands.  Parsing a document against the index of
blocks gives factors: runs of whole blocks that an earlier document has.  At factor boundaries a
block is only partly shared; there, the windows of blocks with the same anchor are compared one by
one.  A window thus counts as repeated exactly when its words also occur in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import drop_stored, stored
from logsift.llm.words import mix, slices, text_bytes, window_hashes, word_hashes
from logsift.session import run_folder

WINDOW, ANCHOR = 50, 12
_LAST = 2**63 - 1


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, by doubling."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def blocks(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Blocks of all texts: text number, first word, number of windows, anchor and content hash;
    then the hashes of all windows and each block's first window among them."""
    words, bounds, _ = word_hashes(column)
    none = np.zeros(0, np.int64)
    if len(words) < WINDOW:
        return none, none, none, none, none, np.zeros(0, np.uint64), none
    windows = window_hashes(words, WINDOW)
    anchors = _smallest(window_hashes(words, ANCHOR), WINDOW - ANCHOR + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(windows)]
    valid = np.arange(len(windows)) + WINDOW <= bounds[1:][text]
    change = np.ones(len(windows), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | ~valid[:-1]
    begun = np.maximum.accumulate(np.where(change, np.arange(len(windows)), 0))
    longest = WINDOW - ANCHOR + 1
    first = np.flatnonzero(valid & ((np.arange(len(windows)) - begun) % longest == 0))
    if not len(first):
        return none, none, none, none, none, windows, none
    stop = np.concatenate([first[1:], [len(windows)]])
    ends = np.cumsum(valid)
    count = ends[stop - 1] - ends[first] + 1
    # A block has fewer windows than a window has words: its first and last windows cover it.
    content = mix(windows[first] + np.uint64(3) * windows[first + count - 1] + count.astype(np.uint64))
    return (text[first], first - bounds[:-1][text[first]], count, anchors[first].view(np.int64),
            content.view(np.int64), windows, first)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    np.seterr(over="ignore")
    for batch in slices(batches):
        text, start, count, anchor, content, _, _ = blocks(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("place").take(pa.array(text)), batch.column("text_key").take(pa.array(text)),
             pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(content)],
            ["place", "text_key", "start", "count", "anchor", "content"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the blocks whose first words are listed in ``starts``."""
    np.seterr(over="ignore")
    for batch in slices(batches):
        text, start, count, anchor, content, windows, first = blocks(batch.column("text"))
        wanted = batch.column("starts")
        at = np.asarray(wanted.flatten()).astype(np.int64)
        of = np.repeat(np.arange(batch.num_rows), np.asarray(wanted.value_lengths()))
        pick = np.flatnonzero(np.isin(text << 32 | start, of << 32 | at))
        n = count[pick]
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        each = np.repeat(pick, n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("place").take(pa.array(text[each])), pa.array(anchor[each]), pa.array(content[each]),
             pa.array(offset.astype(np.int32)), pa.array(windows[first[each] + offset].view(np.int64))],
            ["place", "anchor", "content", "offset", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of the listed spans and join the others by one space."""
    for batch in slices(batches):
        column = batch.column("text")
        data, offsets = text_bytes(column)
        _, bounds, starts = word_hashes(column)
        spans = batch.column("spans").to_pylist()
        n_removed, kept = [], []
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            gone = np.zeros(b - a + 1, np.int64)
            for span in spans[i] or ():
                gone[span["first"]] += 1
                gone[span["stop"]] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            words = data[offsets[i]:offsets[i + 1]].tobytes().split()
            n_removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any()
                                  else words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Remove every word covered by 50 consecutive words that a document with a smaller id has too.

    ``docs`` needs ``doc_id`` and ``text``.  Windows are judged on the input, not on what is left.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words
    that stay joined by one space.

    Null, empty and short texts have no window and lose nothing; a null text has an empty ``kept``.
    Rows without ``doc_id`` come after all others.  Repeated rows have the same id, so neither is
    earlier and both stay.
    """
    folder = run_folder(spark, "repeated-passages")
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("place"),
                       F.xxhash64("text").alias("text_key"))
    index = stored(docs.mapInArrow(_index, "place long, text_key long, start int, count int, anchor long, content long"),
                   f"{folder}/index")
    known = stored(index.groupBy("anchor", "content").agg(
        F.min(F.struct("place", "text_key", "start")).alias("first"), F.max("place").alias("last")), f"{folder}/known")

    # Anchors with different blocks in different documents: factor boundaries.
    split = (known.groupBy("anchor").agg(F.min("first.place").alias("low"), F.max("first.place").alias("high"))
             .where("low < high").select("anchor"))
    edges = (known.join(split, "anchor").groupBy("first.place", "first.text_key")
             .agg(F.collect_list("first.start").alias("starts")))
    windows = stored(docs.join(edges, ["place", "text_key"]).select("place", "text", "starts").mapInArrow(
        _windows, "place long, anchor long, content long, offset int, window long").distinct(), f"{folder}/windows")
    repeated = windows.groupBy("anchor", "window").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    partly = (windows.join(repeated.where("low < high"), ["anchor", "window"]).where("place > low")
              .groupBy("anchor", "content").agg(F.collect_set("offset").alias("offsets")))

    found = (known.join(partly, ["anchor", "content"], "left")
             .where("last > first.place or offsets is not null")
             .select("anchor", "content", F.col("first.place").alias("earliest"), "offsets"))
    hit = index.join(found, ["anchor", "content"]).where("place > earliest or offsets is not null")
    whole = F.array(F.struct(F.col("start").alias("first"), (F.col("start") + F.col("count") + WINDOW - 1).alias("stop")))
    some = F.transform("offsets", lambda o: F.struct((F.col("start") + o).alias("first"),
                                                     (F.col("start") + o + WINDOW).alias("stop")))
    spans = (hit.select("place", "text_key", F.when(F.col("place") > F.col("earliest"), whole).otherwise(some).alias("s"))
             .groupBy("place", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("s"))).alias("spans")))
    spans = stored(spans, f"{folder}/spans")
    drop_stored(spark, folder, "index", "known", "windows")
    return docs.join(spans, ["place", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """``remove_repeated_passages`` over the ``documents`` table, with a digest of what stays."""
    found = remove_repeated_passages(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
