"""Near-duplicate documents by an exact Jaccard self-join on word shingles.

The join partitions the universe of shingles.  For sets whose sizes lie in one band, two similar
sets can differ in at most ``H`` shingles, so when their shingles are hashed into segments, at
least one segment of the two sets is the same (or differs by a single shingle).  Documents that
share a segment are compared exactly.

- ``Scheme`` decides per size band how many segments there are, which of them are also indexed by
  their one-deletion neighbourhoods, and how many empty segments may be left out.
- Documents with the same shingle set are one node from the start, so copies cost nothing.
- Nodes that meet in segments form families around shared leaders, which live in homes of bounded
  size.  Profiles of the sets rule out most nodes that meet in a home; the others are compared as whole
  matrices, instead of writing out every pair.
- In a family too large for one home, all nodes are first compared with its best connected node, the
  pivot.  Those similar to it are linked already and need not meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.components import connected_components, drop_stored, stored
from logsift.llm.words import mix, slices, window_hashes, word_hashes
from logsift.session import run_folder

#: Groups of shingles counted per document to rule pairs out before their texts are compared.
PROFILE = 256
#: Shingles of the documents that live in one home, and of the visitors compared with it at once.
HOME_SHINGLES, VISITOR_SHINGLES = 60_000, 500_000
#: Bits of the filter that picks the texts to compare before they are shuffled; 2 ** 27 are 16 MB.
FILTER_BITS = 1 << 27
#: Cost model of the allocation: how many shingles of a set may be boilerplate that many documents
#: share, and the rows' worth of work expected from a segment with nothing but boilerplate.
BOILERPLATE, COLLISION_ROWS = 25, 20.0


@dataclass(frozen=True)
class Scheme:
    """How the sets of one size band are cut: segments, neighbourhoods among them, segments skipped."""

    segments: int
    neighbourhoods: int
    skipped: int


@lru_cache(maxsize=None)
def band_starts(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Smallest set size of each band; similar sets lie in the same or in adjacent bands."""
    starts = [1]
    while starts[-1] < largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts, np.int64)


@lru_cache(maxsize=None)
def scheme(band: int, percent: int) -> Scheme:
    """The cheapest allocation that finds every similar pair with sizes up to the band's end.

    Similar sets of at most ``size`` shingles differ in at most ``H`` of them.  An exact segment
    withstands no difference and a neighbourhood one, so ``segments + neighbourhoods`` must exceed
    ``H`` plus the number of segments a set may leave out because they hold too little.  Fewer, larger segments with
    neighbourhoods collide less often but write a row for each shingle in them.
    """
    size = int(band_starts(percent)[band + 1]) - 1
    needed = 2 * size * (100 - percent) // (100 + percent) + 1
    skipped = 1 + needed // 16 if needed > 4 else 0
    needed += skipped

    def cost(segments: int) -> float:
        around, each = needed - segments, size / segments
        own = 1 - min(0.8, BOILERPLATE / size)
        return segments + around * each + COLLISION_ROWS * segments * np.exp(-each * own)

    fewest = max((needed + 1) // 2, 1)
    tried = np.unique(np.linspace(fewest, needed, 33).astype(int))
    best = min((int(n) for n in tried), key=cost)
    return Scheme(best, needed - best, skipped)


def segment_keys(shingles: np.ndarray, band: int, percent: int) -> np.ndarray:
    """Index keys of one set of distinct shingle hashes under the scheme of ``band``.

    Segments with one shingle or none are shared by many unrelated sets.  They are left out if the
    scheme allows for so many, else only the empty ones, else none.  A segment with a neighbourhood
    withstands one difference more, so leaving it out counts twice.  Similar sets share more segments
    than may be left out, so one that both keep remains.
    """
    plan = scheme(band, percent)
    segment = (shingles % np.uint64(plan.segments)).astype(np.int64)
    values = mix(shingles + np.uint64(1))
    content = np.zeros(plan.segments, np.uint64)
    np.add.at(content, segment, values)
    name = mix(np.arange(plan.segments, dtype=np.uint64) + np.uint64(band << 32))
    size = np.bincount(segment, minlength=plan.segments)
    worth = 1 + (np.arange(plan.segments) < plan.neighbourhoods)
    keep = size >= next(least for least in (2, 1, 0) if worth[size < least].sum() <= plan.skipped)
    keys = [mix(content + name)[keep]]
    if plan.neighbourhoods:
        near = segment < plan.neighbourhoods
        keys.append(mix(content[segment[near]] - values[near] + name[segment[near]]))
    return np.concatenate(keys)


def document_shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Distinct hashes of the ``width``-word shingles of each text, sorted; A-Z count as a-z.

    A text with fewer words has its whole word sequence as its only shingle; without words it has
    none.
    """
    words, bounds, _ = word_hashes(column, lower=True)
    windows = window_hashes(words, width)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= width:
            yield np.unique(windows[start:end - width + 1])
        elif end > start:
            yield mix(window_hashes(words[start:end], int(end - start)) + np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)


def _summaries(width: int, percent: int):
    """For each document: the size of its set, a 64-bit digest, a size profile and the index keys.

    Only the first of several copies in a task brings its keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        starts, seen = band_starts(percent), set()
        for batch in slices(batches):
            sizes, nodes, profiles, keys = [], [], [], []
            for s in document_shingles(batch.column("text"), width):
                sizes.append(len(s))
                if not len(s):
                    nodes.append(None)
                    profiles.append(None)
                    keys.append(None)
                    continue
                digest = mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s)))
                nodes.append(int(digest.view(np.int64)[0]))
                profiles.append(np.bincount((s >> np.uint64(40)).astype(np.int64) % PROFILE,
                                            minlength=PROFILE).astype("<u4").tobytes())
                if nodes[-1] in seen:
                    keys.append(None)
                    continue
                seen.add(nodes[-1])
                band = int(np.searchsorted(starts, len(s), "right")) - 1
                keys.append(np.unique(np.concatenate(
                    [segment_keys(s, b, percent) for b in (band, band + 1)])).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.int64()), pa.array(profiles, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "node", "profile", "keys"])
    return run


def _counts(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, PROFILE)


def _with_partners(percent: int):
    """Keep the nodes of a home that can be similar to a resident, as far as the profiles tell."""
    def run(table: pa.Table) -> pa.Table:
        counts, sizes = _counts(table.column("profile")), np.asarray(table.column("n_shingles"))
        order = np.argsort(sizes, kind="stable")
        counts, sizes = counts[order], sizes[order]
        found = np.zeros(len(order), bool)
        for i in np.flatnonzero(~np.asarray(table.column("visitor"))[order]):
            low = np.searchsorted(100 * sizes, percent * sizes[i])
            high = np.searchsorted(percent * sizes, 100 * sizes[i], "right")
            common = np.minimum(counts[low:high], counts[i]).sum(1, dtype=np.int64)
            near = 100 * common >= percent * (sizes[low:high] + sizes[i] - common)
            near[i - low] = False
            found[low:high] |= near
            found[i] |= near.any()
        return table.take(pa.array(order[found])).select(["home", "share", "node", "visitor", "at"])
    return run


def _indicator(places: list[np.ndarray], low: int, high: int) -> np.ndarray:
    out = np.zeros((len(places), high - low), np.float32)
    for row, p in zip(out, places, strict=True):
        row[p[np.searchsorted(p, low):np.searchsorted(p, high)] - low] = 1
    return out


def _links(width: int, percent: int):
    """Compare the residents of a home with each other and with one share of its visitors.

    The links returned connect the same nodes as all similar pairs of the group would.
    """
    def run(table: pa.Table) -> pa.Table:
        np.seterr(over="ignore")
        table = table.sort_by("visitor").combine_chunks()
        nodes = np.asarray(table.column("node"))
        n_home = int((~np.asarray(table.column("visitor"))).sum())
        sets = list(document_shingles(pa.concat_arrays(table.column("text").chunks), width))
        sizes = np.array([len(s) for s in sets], np.int64)
        known = np.unique(np.concatenate(sets[:n_home])) if n_home else np.zeros(0, np.uint64)
        places = []
        for s in sets if n_home else ():
            at = np.minimum(np.searchsorted(known, s), len(known) - 1)
            places.append(at[known[at] == s])
        label, out = np.arange(len(nodes)), []
        for first in range(0, len(places), 256):
            rows = places[first:first + 256]
            common = np.zeros((n_home, len(rows)), np.float32)
            for low in range(0, len(known), 1 << 14):
                high = min(low + (1 << 14), len(known))
                common += _indicator(places[:n_home], low, high) @ _indicator(rows, low, high).T
            union = sizes[:n_home, None] + sizes[None, first:first + len(rows)] - common
            similar = 100 * common.astype(np.float64) >= percent * union
            for j in np.flatnonzero(similar.any(0)):
                near = np.flatnonzero(similar[:, j])
                for group in np.unique(label[near][label[near] != label[first + j]]):
                    out.append((nodes[near[label[near] == group][0]], nodes[first + j]))
                    label[label == group] = label[first + j]
        pairs = np.array(out, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def _near_pivot(width: int, percent: int):
    """Link the residents of one share of a family that are similar to its pivot, the only visitor."""
    def run(table: pa.Table) -> pa.Table:
        np.seterr(over="ignore")
        nodes = np.asarray(table.column("node"))
        at = int(np.flatnonzero(np.asarray(table.column("visitor")))[0])
        sets = list(document_shingles(pa.concat_arrays(table.column("text").chunks), width))
        common = np.array([np.isin(s, sets[at], assume_unique=True).sum() for s in sets])
        union = np.array([len(s) for s in sets]) + len(sets[at]) - common
        near = np.unique(nodes[100 * common >= percent * union])
        return pa.table({"a": np.full(len(near), nodes[at]), "b": near})
    return run


def _with_texts(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add to each row of ``groups`` the text of the document that ``at`` names.

    A bitmap of the wanted texts, of at most ``FILTER_BITS`` whatever the input, is broadcast so that
    few others are shuffled.
    """
    def spot(key: str):
        return F.pmod(key, F.lit(FILTER_BITS))

    bits = (groups.select("at.text_key").groupBy(F.bitmap_bucket_number(spot("text_key")).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot("text_key"))).alias("bits")))
    position = F.bitmap_bit_position(spot("text_key")).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    texts = docs.join(F.broadcast(bits), (F.bitmap_bucket_number(spot("text_key")) == F.col("bucket"))
                      & (F.getbit(byte, position % 8) == 1), "left_semi")
    return groups.join(texts, F.col("at.doc_id").eqNullSafe(F.col("doc_id"))
                       & (F.col("at.text_key") == F.col("text_key"))).drop("at", "doc_id", "text_key")


def similar_groups(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that each row belongs to, whatever its ``doc_id``.

    Takes the same input as ``similar_documents``.  Returns one row per input row: ``doc_id``,
    ``text_key`` (``xxhash64`` of the text), ``n_shingles`` and ``root``, equal for all rows of a
    group and null for texts without shingles.
    """
    folder = run_folder(spark, "similar-documents")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    summary = stored(docs.mapInArrow(_summaries(width, percent), "doc_id long, text_key long, n_shingles long, "
                                     "node long, profile binary, keys array<long>"), f"{folder}/summary")
    filled = summary.where("node is not null")

    # Keys that more than one node has.
    keys = filled.select("node", F.explode("keys").alias("key"))
    owners = Window.partitionBy("key")
    met = stored(keys.select("key", "node", F.min("node").over(owners).alias("first"),
                             F.max("node").over(owners).alias("last"))
                 .where("first < last").select("key", "node").distinct(), f"{folder}/met")

    # The node with most such keys leads each of its keys: in a family of edited copies, the original.
    shared = met.groupBy("node").agg(F.count("*").alias("shared"))
    leaders = met.join(shared, "node").groupBy("key").agg(F.max(F.struct("shared", "node"))["node"].alias("leader"))

    # Nodes with the same usual leader are one family.
    nodes = (filled.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("at"),
                                        F.first("n_shingles").alias("n_shingles"),
                                        F.first("profile").alias("profile")))
    led = (met.join(leaders, "key").groupBy("node", "leader").count().groupBy("node")
           .agg(F.sum("count").alias("shared"), F.max(F.struct("count", "leader"))["leader"].alias("leader"))
           .join(nodes, "node"))
    led = stored(led, f"{folder}/led")

    # Families that exceed one home are compared with their pivot, share by share.
    rooms = F.ceil(F.sum("n_shingles") / HOME_SHINGLES).cast("int")
    large = led.groupBy("leader").agg(rooms.alias("shares"), F.max(F.struct("shared", "node", "at")).alias("pivot"))
    large = stored(large.where("shares > 1"), f"{folder}/large")
    members = led.join(large, "leader").select(
        "leader", F.pmod(F.xxhash64("node"), "shares").cast("int").alias("share"), "node",
        F.lit(False).alias("visitor"), "at")
    pivots = large.select("leader", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "pivot.node",
                          F.lit(True).alias("visitor"), "pivot.at")
    near = stored(_with_texts(docs, members.unionByName(pivots)).groupBy("leader", "share")
                  .applyInArrow(_near_pivot(width, percent), "a long, b long"), f"{folder}/near")

    # A family lives in as many homes as its sizes ask for, apart from those near its pivot.
    led = (led.join(near.toDF("pivot", "node").distinct(), "node", "left")
           .withColumn("family", F.xxhash64("leader", "pivot")))
    nodes = stored(led.join(led.groupBy("family").agg(rooms.alias("homes")), "family").select(
        "node", "at", "n_shingles", "profile", "pivot",
        F.xxhash64("family", F.pmod(F.xxhash64("node"), "homes")).alias("home")), f"{folder}/nodes")

    drop_stored(spark, folder, "led", "large")

    # Of two homes that share a key, the nodes of the smaller one visit the other, unless both are near
    # the same pivot.
    keyed = met.join(nodes.select("node", "home", "pivot"), "node").groupBy("key", "home").agg(
        F.first("pivot").alias("pivot"))
    pairs = (keyed.join(keyed.toDF("key", "to", "to_pivot"), "key")
             .where("home < to and not coalesce(pivot = to_pivot, false)").select("home", "to").distinct())
    members = nodes.groupBy("home").agg(F.count("*").alias("members"))
    pairs = (pairs.join(members, "home").join(members.toDF("to", "to_members"), "to")
             .select(F.expr("if(members <= to_members, home, to)").alias("from"),
                     F.expr("if(members <= to_members, to, home)").alias("home")))
    guests = nodes.select("node", "n_shingles", F.col("home").alias("from"))
    visits = stored(guests.join(pairs, "from").select("node", "home", "n_shingles"), f"{folder}/visits")

    drop_stored(spark, folder, "met")

    # Residents are compared with each share of the visitors to their home: first by their profiles, so that
    # only the texts of those that can be similar to a resident are read.
    shares = visits.groupBy("home").agg(F.ceil(F.sum("n_shingles") / VISITOR_SHINGLES).alias("shares"))
    alone = nodes.groupBy("home").agg((F.count("*") == 1).alias("alone"))
    details = nodes.select("node", "at", "n_shingles", "profile")
    residents = (nodes.select("node", "home", "pivot").join(alone, "home").join(shares, "home", "left")
                 .where("shares is not null or (not alone and pivot is null)")
                 .select("home", F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)).cast("int") - 1))
                         .alias("share"), "node", F.lit(False).alias("visitor")))
    visitors = visits.join(shares, "home").select(
        "home", F.pmod(F.xxhash64("node"), "shares").cast("int").alias("share"), "node",
        F.lit(True).alias("visitor"))
    groups = residents.unionByName(visitors).join(details, "node").groupBy("home", "share").applyInArrow(
        _with_partners(percent), "home long, share int, node long, visitor boolean, at struct<doc_id: long, text_key: long>")
    groups = stored(groups, f"{folder}/groups")
    links = (_with_texts(docs, groups).groupBy("home", "share")
             .applyInArrow(_links(width, percent), "a long, b long"))

    roots = connected_components(spark, links.unionByName(near))
    labels = summary.select("doc_id", "text_key", "n_shingles", "node").join(roots, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("root", "node").alias("root"))
    labels = stored(labels, f"{folder}/labels")
    drop_stored(spark, folder, "summary", "near", "nodes", "visits", "groups")
    return labels


def similar_documents(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Size of each document's shingle set and the component of similar documents it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two documents are linked
    when their sets of distinct ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100, exactly.  Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links.

    Null, empty and blank texts have no shingles and are linked with nothing; repeated rows are
    copies like any others.  A row without ``doc_id`` can link others but names no component.
    """
    labels = similar_groups(spark, docs, width, percent)
    smallest = labels.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return labels.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """``similar_documents`` over the ``documents`` table, with 4-word shingles and similarity 0.85."""
    return similar_documents(spark, spark.read.parquet(f"{root}/documents.parquet"), width=4, percent=85)
