"""Remove lines that repeat another line, exactly or nearly, anywhere in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import connected_components, drop_stored, stored
from logsift.session import run_folder

#: Characters of a shingle.
SHINGLE = 12
#: Bytes of a character in the encoding that shingles are cut from: with a fixed width each is found at once.
WIDTH = 4
#: Signature bands and rows: lines of similarity 0.8 meet in a band with probability 0.99996.
BANDS, ROWS = 10, 2
#: Numbers of 64 bits in a sketch; similar pairs of lines up to some thousand characters are told from others by it.
SKETCH = 16


def _characters(line):
    """The characters of a line in ``WIDTH`` bytes each; leading space does not count."""
    return F.encode(F.regexp_replace(line, r"\A\s+", ""), "UTF-32")


def _starts(characters):
    """Where the shingles start; a line shorter than a shingle is its own only one."""
    last = F.greatest(F.octet_length(characters) - (SHINGLE - 1) * WIDTH, F.lit(1))
    return F.sequence(F.lit(1), last, F.lit(WIDTH))


def _shingle(characters, start):
    return F.xxhash64(F.substring(characters, start, F.lit(SHINGLE * WIDTH)))


def _signatures(lines: DataFrame) -> DataFrame:
    """One key per band for each distinct ``line`` with its ``text``.

    A key holds the shingles nearest to fixed points under exclusive or.
    """
    # Multiples of the golden ratio spread the points evenly over all signed 64-bit numbers, so that
    # they pick different shingles, also in short lines.
    points = [(0x9E3779B97F4A7C15 * (i + 1)) % 2**64 - 2**63 for i in range(BANDS * ROWS)]
    shingles = (lines.select("line", _characters(F.col("text")).alias("characters"))
                .select("line", "characters", F.explode(_starts(F.col("characters"))).alias("start"))
                .select("line", _shingle(F.col("characters"), F.col("start")).alias("shingle")))
    least = shingles.groupBy("line").agg(*[
        F.min(F.col("shingle").bitwiseXOR(F.lit(p))).alias(f"least_{i}") for i, p in enumerate(points)])
    return least.select("line", F.array(*[
        F.xxhash64(F.lit(b), *[f"least_{i}" for i in range(b * ROWS, (b + 1) * ROWS)]) for b in range(BANDS)])
        .alias("bands"))


def _with(value, use):
    """``use(value)``, with the value computed only once."""
    return F.transform(F.array(value), use)[0]


def _shingles(line):
    """Hashes of the distinct character shingles of a line, one from each position on."""
    return _with(_characters(line), lambda c: F.array_distinct(F.transform(_starts(c), lambda at: _shingle(c, at))))


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs of lines whose shingle sets have at least the given Jaccard similarity."""
    def reached(sets):
        sizes = F.size(sets["a"]) + F.size(sets["b"])
        return _with(F.size(F.array_intersect(sets["a"], sets["b"])), lambda common: common >= similarity * (sizes - common))

    sets = F.struct(_shingles(F.col("ta")).alias("a"), _shingles(F.col("tb")).alias("b"))
    return (pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
            .where(_with(sets, reached)).select("a", "b"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _sketches(texts: DataFrame) -> DataFrame:
    """The number of shingles of each ``line`` with its text ``t``, and a sketch of them.

    Each shingle flips one bit of the sketch.  So where the sketches of two lines differ in a bit, one
    of the lines has a shingle that the other lacks.
    """
    shingles = texts.select("line", F.explode(_shingles(F.col("t"))).alias("shingle")).select(
        "line", F.expr("shiftleft(1L, cast(shingle & 63 as int))").alias("bit"),
        F.expr(f"pmod(shiftright(shingle, 6), {SKETCH})").alias("part"))
    return shingles.groupBy("line").agg(F.count("*").alias("size"), *[
        F.bit_xor(F.when(F.col("part") == i, F.col("bit")).otherwise(F.lit(0))).alias(f"bits_{i}") for i in range(SKETCH)])


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.withColumnsRenamed({c: f"{side}_{c}" for c in rows.columns if c != "band"})


def _possible(similarity: float):
    """Whether two lines with sketches can be similar: no similar pair is ruled out."""
    sizes = F.col("a_size") + F.col("b_size")
    apart = sum((F.bit_count(F.col(f"a_bits_{i}").bitwiseXOR(F.col(f"b_bits_{i}"))) for i in range(SKETCH)), F.lit(0))
    return (1 + similarity) * apart <= (1 - similarity) * sizes + F.lit(1e-6)


def _open_pairs(shared: DataFrame, sketches: DataFrame, roots: DataFrame, similarity: float, folder: str) -> DataFrame:
    """The pairs of lines that share a band, are not linked yet and can be similar.

    In a family of similar lines nearly all have the same root by now, so only the few others are
    paired with every line.
    """
    # The two lines of a band of two have been compared.
    rooted = shared.where("count > 2").join(roots, F.col("line") == F.col("node"), "left").select(
        "band", "line", F.coalesce("root", "line").alias("root"))
    # The most frequent root of each band whose lines are not yet all linked.
    mixed = (rooted.groupBy("band", "root").count().groupBy("band")
             .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1"))
    members = stored(rooted.join(mixed.drop("roots"), "band").join(sketches, "line"), f"{folder}/members")
    return _ordered(_side(members.where("root <> main"), "a").join(_side(members, "b"), "band")
                    .where("a_root <> b_root and (b_root = b_main or a_line < b_line)").where(_possible(similarity))
                    .select(F.col("a_line").alias("a"), F.col("b_line").alias("b")))


def dedup_lines(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one line of each group of equal or similar lines.

    ``docs`` needs ``doc_id`` and ``text``; its other columns are kept, but for ``n_lines`` and
    ``n_removed``, which are replaced.  Lines end at ``\\n``.  Two
    lines are similar when the Jaccard similarity of their character shingles reaches
    ``similarity``; MinHash bands propose the pairs, which are then verified exactly until all lines
    of a band are linked or compared.  Of each
    connected group the first line stays, by ``doc_id`` (null last), then position in the text.

    Returns the input rows with ``text`` without the removed lines, plus ``n_lines`` and
    ``n_removed``.  Blank lines always stay.  Null texts stay null with 0 lines, empty texts are one
    blank line.  Repeated rows are told apart by nothing, so each keeps the lines that any keeps.
    """
    folder = run_folder(spark, "dedup-lines")
    docs = docs.drop("n_lines", "n_removed")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    lines = (keyed.select("doc_id", "_text_key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .where(F.col("line").rlike(r"\S")))
    places = lines.select(F.xxhash64("line").alias("line"), F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "_text_key", "at").alias("place"))
    places = places.groupBy("line").agg(F.min("place").alias("place"))
    signatures = _signatures(lines.select(F.xxhash64("line").alias("line"), F.col("line").alias("text")))
    distinct = stored(places.join(signatures, "line"), f"{folder}/lines")

    # Every line is first compared with one line of each band it falls in: the one that shares its bands
    # with most others, in a family of edited copies the original.  That links most of a family.
    bands = distinct.select("line", F.explode(F.array_distinct("bands")).alias("band"))
    shared = bands.join(bands.groupBy("band").count().where("count > 1"), "band")
    shared = stored(shared, f"{folder}/shared")
    hubs = (shared.join(shared.groupBy("line").agg(F.sum("count").alias("met")), "line")
            .groupBy("band").agg(F.max_by("line", F.struct("met", "line")).alias("hub")))
    pairs = _ordered(shared.join(hubs, "band").where("line <> hub").select(F.col("line").alias("a"), F.col("hub").alias("b")))

    wanted = (shared.select("line").distinct().join(distinct, "line")
              .select(F.col("place.doc_id").alias("id"), F.col("place._text_key").alias("key"),
                      F.struct("line", "place.at").alias("w"))
              .groupBy("id", "key").agg(F.collect_list("w").alias("w")))
    found = (keyed.select("doc_id", "_text_key", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("_text_key") == F.col("key")))
        .select(F.split("text", "\n").alias("lines"), F.explode("w").alias("w"))
        .select("w.line", F.element_at("lines", F.col("w.at") + 1).alias("t")).dropDuplicates(["line"]))
    found = stored(found, f"{folder}/texts")
    sketches = stored(_sketches(found), f"{folder}/sketches")
    pairs = (pairs.join(_side(sketches, "a"), F.col("a") == F.col("a_line"))
             .join(_side(sketches, "b"), F.col("b") == F.col("b_line")).where(_possible(similarity)).select("a", "b"))
    links = stored(_similar(stored(pairs, f"{folder}/pairs"), found, similarity), f"{folder}/links")
    linked = connected_components(spark, links)
    rest = stored(_open_pairs(shared, sketches, linked, similarity, folder), f"{folder}/rest")
    roots = connected_components(spark, links.unionByName(_similar(rest, found, similarity)))
    grouped = distinct.select("line", "place").join(roots, F.col("line") == F.col("node"), "left").select(
        "line", "place", F.coalesce("root", "line").alias("root"))
    grouped = stored(grouped, f"{folder}/grouped")
    drop_stored(spark, folder, "lines", "shared", "pairs", "texts", "sketches", "links", "members", "rest")
    first = grouped.groupBy("root").agg(F.min("place").alias("first"))
    keepers = grouped.join(first, "root").where("place = first").select("place")
    kept = (keepers.groupBy(F.col("place.doc_id").alias("_id"), F.col("place._text_key").alias("_key"))
            .agg(F.collect_set("place.at").alias("_kept")))
    with_kept = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    stays = F.filter(F.split("text", "\n"), lambda line, at: ~line.rlike(r"\S") | F.coalesce(
        F.array_contains("_kept", at), F.lit(False)))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(n_lines)
    result = with_kept.withColumn("_stays", stays).withColumn("n_lines", n_lines).withColumn(
        "n_removed", F.when(F.col("text").isNull(), 0).otherwise(n_lines - F.size("_stays")))
    others = [F.col(f"`{c}`") if c != "text" else F.array_join("_stays", "\n").alias("text") for c in docs.columns]
    return result.select(*others, "n_lines", "n_removed")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """``dedup_lines`` over the ``documents`` table."""
    return dedup_lines(spark, spark.read.parquet(f"{root}/documents.parquet"))
