"""Profiling how well each leaf of a nested schema is filled.

The leaf list comes from the files' schema (driver metadata).  Per-row measures of every leaf
are native expressions, so each profile is one scan of the table with one aggregate holding a
few columns per leaf (leaves are taken in batches to bound the plan size); the single result
row is then turned into one row per leaf with ``inline`` inside Spark.  Distinct values are
counted by exploding (leaf, value) pairs and aggregating by leaf, which spreads a wide leaf's
values over all tasks instead of one ``count(DISTINCT)`` per leaf.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from logsift.functions.columns import hex_lower
from logsift.operators.leaves import (
    Leaf, element_count, find_leaf, has_value, leaf_shape, leaf_value_rows, leaf_values, schema_leaves,
)
from logsift.session import run_folder
from logsift.sinks.text import write_single_sorted_tsv
from logsift.sources.datasets import LOG_TABLES, schema_of

BATCH = 100
DEFAULT_EXCLUDE = ("fake_id", "timestamp")
CATALOG_COLUMNS = ["schema_DDL", "schema1d_name", "schema1d_type", "is_nonempty"]
PROVIDERS = ("bid_requests", "native_requests", "imp_clicks", "imp_conversions", "sparse_records")


def _path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def _batches(items: Sequence, size: int = BATCH):
    for i in range(0, len(items), size):
        yield items[i:i + size]


def _leaf_rows(spark: SparkSession, leaves: Sequence[Leaf]) -> DataFrame:
    rows = [(i + 1, lf.ddl, lf.name, lf.type_name, lf.is_map) for i, lf in enumerate(leaves)]
    return spark.createDataFrame(rows, "ordinal INT, schema_DDL STRING, schema1d_name STRING, "
                                       "schema1d_type STRING, is_map BOOLEAN")


def _any_over_all_rows(df: DataFrame, preds: dict[int, Column]) -> dict[int, bool]:
    """Whether each predicate holds on some row: one aggregate over the whole table per batch."""
    found: dict[int, bool] = {}
    for batch in _batches(list(preds)):
        row = df.agg(*[F.max(preds[k].cast("int")).alias(f"l{k}") for k in batch]).first()
        found.update({k: row[f"l{k}"] == 1 for k in batch})
    return found


def catalog_of(df: DataFrame) -> DataFrame:
    """Leaf catalog: ordinal, single-leaf DDL, path, type and whether the data ever fills it."""
    spark = df.sparkSession
    leaves = schema_leaves(df.schema)
    filled = _any_over_all_rows(df, {i: has_value(lf) for i, lf in enumerate(leaves)})
    rows = [(i + 1, lf.ddl, lf.name, lf.type_name, filled[i]) for i, lf in enumerate(leaves)]
    return spark.createDataFrame(rows, "ordinal INT, schema_DDL STRING, schema1d_name STRING, "
                                       "schema1d_type STRING, is_nonempty BOOLEAN")


def leaf_catalog(spark: SparkSession, root: str, table: str = "sparse_records") -> DataFrame:
    """Every leaf of a table's file schema (not merged across files) with its catalog line."""
    return catalog_of(spark.read.parquet(_path(root, table)))


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Save the catalog as TSV with header schema_DDL, schema1d_name, schema1d_type, is_nonempty,
    in schema order."""
    write_single_sorted_tsv(catalog.select("ordinal", *CATALOG_COLUMNS), path,
                            [F.col("ordinal")], drop=["ordinal"])


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a leaf catalog TSV by header names; trim cells; keep leaves marked non-empty.

    Works for the four-column form and for a form without ``schema_DDL`` (then NULL).
    """
    raw = spark.read.option("sep", "\t").option("header", True).option("inferSchema", False).csv(path)
    cols = {c.strip(): c for c in raw.columns}

    def cell(name: str) -> Column:
        return F.trim(F.col(f"`{cols[name]}`")) if name in cols else F.lit(None).cast("string")

    return (raw.select(cell("schema1d_name").alias("schema1d_name"),
                       cell("schema1d_type").alias("schema1d_type"),
                       cell("schema_DDL").alias("schema_DDL"),
                       F.lower(cell("is_nonempty")).alias("is_nonempty"))
               .where(F.col("is_nonempty") == "true")
               .drop("is_nonempty"))


def scan_leaf_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalog in its four- and three-column forms and read both back by header."""
    cat = leaf_catalog(spark, root)
    four = run_folder(spark, "catalog4")
    three = run_folder(spark, "catalog3")
    write_catalog(cat, four)
    write_single_sorted_tsv(cat.select("ordinal", "schema1d_name", "schema1d_type", "is_nonempty"),
                            three, [F.col("ordinal")], drop=["ordinal"])
    a = read_catalog(spark, four).select(F.lit("four_column").alias("source"), "schema1d_name", "schema1d_type", "schema_DDL")
    b = read_catalog(spark, three).select(F.lit("three_column").alias("source"), "schema1d_name", "schema1d_type", "schema_DDL")
    return a.unionByName(b)


def _wide_leaf_stats(df: DataFrame, leaves: Sequence[Leaf], keys: Sequence[str] = (),
                     filled: bool = False) -> DataFrame:
    """Per key group and leaf: rows, records (element count > 0) and elements; with ``filled``
    also whether any row holds a value (the catalog's rule)."""
    parts = []
    for batch in _batches(list(enumerate(leaves))):
        counts = df.select(*keys, *[element_count(lf).alias(f"n{i}") for i, lf in batch],
                           *([has_value(lf).alias(f"h{i}") for i, lf in batch] if filled else []))
        agg = counts.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(f"n{i}") > 0).alias(f"r{i}") for i, _ in batch],
            *[F.sum(F.col(f"n{i}")).cast("bigint").alias(f"e{i}") for i, _ in batch],
            *([F.bool_or(F.col(f"h{i}")).alias(f"f{i}") for i, _ in batch] if filled else []),
        )
        per_leaf = F.array(*[F.struct(F.lit(lf.name).alias("schema1d_name"), F.col(f"r{i}").alias("records"),
                                      F.coalesce(F.col(f"e{i}"), F.lit(0).cast("bigint")).alias("elements"),
                                      *([F.coalesce(F.col(f"f{i}"), F.lit(False)).alias("filled")] if filled else []))
                             for i, lf in batch])
        parts.append(agg.select(*keys, "rows", F.inline(per_leaf)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(_path(root, table))


def leaf_nonempty_records(spark: SparkSession, root: str, table: str = "sparse_records") -> DataFrame:
    """For every leaf, the number of records holding at least one element there.

    The table is read with the union of the leaves' single-leaf DDL (every leaf here), so the
    scan reads exactly the catalogued leaves.
    """
    df = read_by_leaf_ddl(spark, _path(root, table), [lf.ddl for lf in schema_leaves(_read(spark, root, table).schema)])
    stats = _wide_leaf_stats(df, schema_leaves(df.schema))
    return stats.select("schema1d_name", F.coalesce("records", F.lit(0).cast("bigint")).alias("records"))


def leaf_density(spark: SparkSession, root: str, table: str = "sparse_records") -> DataFrame:
    """For every leaf, total elements, table rows and elements per row."""
    df = _read(spark, root, table)
    stats = _wide_leaf_stats(df, schema_leaves(df.schema))
    return stats.select("schema1d_name", "elements", F.col("rows").alias("records_total"),
                        F.try_divide(F.col("elements").cast("double"), F.col("rows")).alias("density"))


def leaf_exists(spark: SparkSession, root: str, table: str = "sparse_records") -> DataFrame:
    """For every leaf, whether any record holds an element there (early stop where possible)."""
    df = _read(spark, root, table)
    leaves = schema_leaves(df.schema)
    found = _any_over_all_rows(df, {i: element_count(lf) > 0 for i, lf in enumerate(leaves)})
    return spark.createDataFrame([(lf.name, found[i]) for i, lf in enumerate(leaves)],
                                 "schema1d_name STRING, exists BOOLEAN")


def _short(value: Column) -> Column:
    """A text, or its SHA-256 if it is longer than that: equal exactly when the texts are equal."""
    return F.when(F.length(value) > 64, F.sha2(value.cast("binary"), 256)).otherwise(value)


def value_pairs(df: DataFrame, leaves: Sequence[Leaf], *keys: Column) -> DataFrame:
    """(keys, leaf name, short value text) for every non-NULL value of every non-map leaf."""
    pairs = F.array(*[F.struct(F.lit(lf.name).alias("leaf"), leaf_values(lf).alias("vals"))
                      for lf in leaves if not lf.is_map])
    return (df.select(*keys, F.inline(pairs)).select("*", F.explode("vals").alias("value")).drop("vals")
              .withColumn("value", _short(F.col("value"))))


def levels_of(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per leaf (NULL for map leaves, 0 for never-filled ones)."""
    spark = df.sparkSession
    leaves = schema_leaves(df.schema)
    counted = (value_pairs(df, leaves).distinct()
               .groupBy("leaf").agg(F.count(F.lit(1)).alias("levels")))
    names = _leaf_rows(spark, leaves)
    out = names.join(counted, names["schema1d_name"] == counted["leaf"], "left")
    return out.select("schema1d_name",
                      F.when(F.col("is_map"), F.lit(None).cast("bigint"))
                       .otherwise(F.coalesce("levels", F.lit(0).cast("bigint"))).alias("levels"))


def leaf_levels(spark: SparkSession, root: str, table: str = "sparse_records") -> DataFrame:
    """For every leaf, the number of distinct values it holds."""
    return levels_of(_read(spark, root, table))


def approx_leaf_levels(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values for every non-map leaf of every log table, one pass per table.

    HyperLogLog++ sketches per leaf keep memory fixed however many values a leaf holds.
    """
    parts = []
    for table in ("bid_requests", "bid_feedback", "imp_clicks", "imp_conversions", "native_requests",
                  "sparse_records"):
        df = _read(spark, root, table)
        leaves = [lf for lf in schema_leaves(df.schema) if not lf.is_map]
        est = (value_pairs(df, leaves).groupBy("leaf")
               .agg(F.approx_count_distinct("value", rsd).alias("est_levels")))
        names = spark.createDataFrame([(lf.name,) for lf in leaves], "schema1d_name STRING")
        parts.append(names.join(est, names["schema1d_name"] == est["leaf"], "left")
                     .select(F.lit(table).alias("table_name"), "schema1d_name",
                             F.coalesce("est_levels", F.lit(0).cast("bigint")).alias("est_levels")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ELEMENT_COUNT_LEAVES = {
    "n_codes": "payload.codes[]",
    "n_tags": "payload.branch.items[].tags[]",
    "n_nums": "payload.deep.inner.entries[].vals.nums[]",
    "n_meta_tag": "payload.deep.inner.entries[].meta.tag",
    "n_seg_score": "segments[].score",
}


def leaf_element_count(spark: SparkSession, root: str) -> DataFrame:
    """Per record, the number of elements found at chosen leaf paths of sparse_records."""
    df = _read(spark, root, "sparse_records")
    cols = [element_count(find_leaf(df.schema, p)).alias(n) for n, p in ELEMENT_COUNT_LEAVES.items()]
    return df.select(hex_lower(F.col("payload.rec_id")).alias("rec_id"), *cols)


SHAPE_LEAF = "payload.branch.items[].tags[]"


def leaf_shape_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per shape of payload.branch.items[].tags[] (per-item tag counts concatenated)."""
    df = _read(spark, root, "sparse_records")
    shape = leaf_shape(find_leaf(df.schema, SHAPE_LEAF))
    return df.groupBy(shape.alias("shape")).agg(F.count(F.lit(1)).alias("records"))


def leaf_value_list(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-NULL tag of payload.branch.items[].tags[], with the record id."""
    df = _read(spark, root, "sparse_records")
    vals = leaf_value_rows(find_leaf(df.schema, SHAPE_LEAF))
    return df.select(hex_lower(F.col("payload.rec_id")).alias("rec_id"), F.explode(vals).alias("value"))


def read_by_leaf_ddl(spark: SparkSession, path: str, ddls: Sequence[str]) -> DataFrame:
    """Read a table with the union of single-leaf DDLs, so only those leaves are read."""
    merged = StructType([])
    for ddl in ddls:
        merged = _merge(merged, schema_of(ddl))
    return spark.read.schema(merged).parquet(path)


def _merge(a: StructType, b: StructType) -> StructType:
    fields = {f.name: f for f in a.fields}
    order = [f.name for f in a.fields]
    for f in b.fields:
        if f.name not in fields:
            fields[f.name] = f
            order.append(f.name)
            continue
        old = fields[f.name].dataType
        new = f.dataType
        if isinstance(old, StructType) and isinstance(new, StructType):
            fields[f.name] = StructField(f.name, _merge(old, new), True)
        elif (isinstance(old, ArrayType) and isinstance(new, ArrayType)
              and isinstance(old.elementType, StructType) and isinstance(new.elementType, StructType)):
            fields[f.name] = StructField(f.name, ArrayType(_merge(old.elementType, new.elementType), True), True)
    return StructType([fields[n] for n in order])


SINGLE_LEAF_DDL = ("payload STRUCT<deep: STRUCT<inner: STRUCT<entries: ARRAY<STRUCT<vals: "
                   "STRUCT<nums: ARRAY<BIGINT>>>>>>>")


def scan_single_leaf(spark: SparkSession, root: str, ddl: str = SINGLE_LEAF_DDL) -> DataFrame:
    """Read only one leaf of sparse_records using its single-leaf DDL."""
    return spark.read.schema(ddl).parquet(_path(root, "sparse_records"))


def leaf_profile_batch(spark: SparkSession, root: str, page: int | None = None,
                       exclude: Sequence[str] = DEFAULT_EXCLUDE, page_size: int = 5) -> DataFrame:
    """Record counts for the filled leaves of the saved catalog, in numbered pages of five.

    The catalog is written by :func:`leaf_catalog` and read back; excluded names are dropped,
    positions follow catalog order, and with ``page`` only that page's leaves are counted (the
    scan then reads only their columns).
    """
    path = _path(root, "sparse_records")
    cat_path = run_folder(spark, "catalog")
    write_catalog(catalog_of(spark.read.parquet(path)), cat_path)
    cat = read_catalog(spark, cat_path).collect()
    keep = [r for r in cat if not any(x in r["schema1d_name"] for x in exclude)]
    chosen = [(i + 1, r) for i, r in enumerate(keep)]
    if page is not None:
        chosen = [(pos, r) for pos, r in chosen if (pos - 1) // page_size + 1 == page]
    df = read_by_leaf_ddl(spark, path, [r["schema_DDL"] for _, r in chosen])
    leaves = {lf.name: lf for lf in schema_leaves(df.schema)}
    picked = [leaves[r["schema1d_name"]] for _, r in chosen]
    stats = _wide_leaf_stats(df, picked).select("schema1d_name", "records")
    pos = spark.createDataFrame([(r["schema1d_name"], pos, (pos - 1) // page_size + 1) for pos, r in chosen],
                                "schema1d_name STRING, position INT, page INT")
    return pos.join(stats, "schema1d_name", "left").select("page", "position", "schema1d_name", "records")


def leaf_profile_by_hour(spark: SparkSession, root: str, table: str = "sparse_records") -> DataFrame:
    """Per file hour and leaf: rows, records filling the leaf and elements held."""
    df = _read(spark, root, table)
    return _wide_leaf_stats(df, schema_leaves(df.schema), keys=["log_hour"]) \
        .select("log_hour", "schema1d_name", "rows", "records", "elements")


def leaf_profile_by_provider_hour(spark: SparkSession, root: str, providers: Sequence[str] = PROVIDERS) -> DataFrame:
    """The hourly leaf profile of every provider, to see when one stops filling a field."""
    parts = [leaf_profile_by_hour(spark, root, table).select(F.lit(table).alias("provider"), "*") for table in providers]
    return reduce(DataFrame.unionByName, parts)


def richness_by_provider(spark: SparkSession, root: str, providers: Sequence[str] = PROVIDERS) -> DataFrame:
    """Compare providers (tables) by declared, non-empty and filled leaves, density and levels.

    Per table, one aggregate gives every leaf's filled flag, records and elements, and one
    distinct pass gives its levels; the providers' plans are unioned into a single job.
    """
    parts = []
    for table in providers:
        df = _read(spark, root, table)
        leaves = schema_leaves(df.schema)
        stats = _wide_leaf_stats(df, leaves, filled=True)
        per_leaf = stats.join(levels_of(df), "schema1d_name")
        parts.append(per_leaf.agg(
            F.lit(table).alias("provider"),
            F.lit(len(leaves)).alias("declared_leaves"),
            F.count_if(F.col("filled")).cast("int").alias("nonempty_leaves"),
            F.count_if(F.col("records") > 0).cast("int").alias("filled_leaves"),
            F.avg(F.try_divide(F.col("elements").cast("double"), F.col("rows"))).alias("mean_density"),
            F.sum("levels").cast("bigint").alias("total_levels"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _short_key(value: Column) -> Column:
    """A text's bytes, or half its SHA-256 if they are more than that: equal exactly when the texts are equal."""
    return (F.when(F.octet_length(value) > 16, F.substring(F.unhex(F.sha2(value, 256)), 1, 16))
            .otherwise(value.cast("binary")))


def _literal_map(entries: dict) -> Column:
    return F.create_map(*[F.lit(x) for entry in entries.items() for x in entry])


def leaf_sets(tables: dict[str, DataFrame]) -> tuple[list[tuple[int, str, str]], DataFrame]:
    """(id, table, name) of every leaf, and how many values (``n``) exactly the ``leaves`` of a set hold.

    The leaves of a value are kept as bits, so that every task first merges the values it has read and
    each of these is shuffled once, however many leaves hold it.
    """
    names, of_type, values = [], {}, None
    for provider, df in sorted(tables.items()):
        leaves = [lf for lf in schema_leaves(df.schema) if not lf.is_map]
        types, bits = {}, {}
        for i, lf in enumerate(leaves, len(names)):
            same = of_type.setdefault(lf.type_name, [])
            types[lf.name], bits[lf.name] = list(of_type).index(lf.type_name), len(same)
            same.append(i)
        names += [(i, provider, lf.name) for i, lf in enumerate(leaves, len(names))]
        own = value_pairs(df, leaves).select(
            _literal_map(types)[F.col("leaf")].alias("type"), _literal_map(bits)[F.col("leaf")].alias("bit"),
            _short_key(F.col("value")).alias("value"))
        values = own if values is None else values.unionByName(own)
    # One BIGINT holds the bits of 64 leaves of a type.
    words = [f"leaves_{w}" for w in range(-(-max(map(len, of_type.values())) // 64))]
    held = values.groupBy("type", "value").agg(*[
        F.expr(f"bit_or(CASE WHEN bit DIV 64 = {w} THEN shiftleft(1L, bit % 64) ELSE 0L END)").alias(word)
        for w, word in enumerate(words)])
    ids = [F.when((F.col("type") == t) & (F.getbit(words[bit // 64], F.lit(bit % 64)) == 1), F.lit(i))
           for t, same in enumerate(of_type.values()) for bit, i in enumerate(same)]
    return names, (held.groupBy("type", *words).agg(F.count(F.lit(1)).alias("n"))
                   .select(F.array_compact(F.array(*ids)).alias("leaves"), "n"))


def matching_leaves(tables: dict[str, DataFrame]) -> DataFrame:
    """Pairs of leaves of different tables that have the same type and share values.

    An inverted index maps every value to the set of leaves that hold it.  Sets are as small as the
    schemas, and only how often each distinct set occurs is expanded into pairs, so leaves are never
    joined with each other value by value.
    """
    spark = next(iter(tables.values())).sparkSession
    names, sets = leaf_sets(tables)
    # A leaf paired with itself gives its number of values.  No set is empty; the outer form only keeps
    # Spark from checking that for every value before the sets are counted.
    shared = (sets.select(F.posexplode_outer("leaves").alias("at", "a"), "leaves", "n")
              .select("a", F.explode(F.slice("leaves", F.col("at") + 1, F.size("leaves"))).alias("b"), "n")
              .groupBy("a", "b").agg(F.sum("n").alias("shared")))
    shared = spark.createDataFrame(shared.collect(), "a INT, b INT, shared BIGINT")
    levels = shared.where("a = b")
    named = spark.createDataFrame(names, "id INT, provider STRING, leaf STRING")
    for side in "ab":
        own = (named.join(levels, named["id"] == levels["a"])
               .select(F.col("id").alias(side), F.col("provider").alias(f"provider_{side}"),
                       F.col("leaf").alias(f"leaf_{side}"), F.col("shared").alias(f"levels_{side}")))
        shared = shared.join(own, side)
    return (shared.where("provider_a <> provider_b")
            .select("provider_a", "leaf_a", "provider_b", "leaf_b", "levels_a", "levels_b", "shared",
                    (F.col("shared") / (F.col("levels_a") + F.col("levels_b") - F.col("shared"))).alias("similarity")))


def provider_leaf_matches(spark: SparkSession, root: str) -> DataFrame:
    """Fields of different logs that carry the same values, with how many they share."""
    return matching_leaves({t: _read(spark, root, t) for t in LOG_TABLES})
