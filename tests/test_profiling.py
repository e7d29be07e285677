"""Leaf profiles of small nested tables whose counts are worked out by hand."""

import os

from logsift.operators.leaves import element_count, find_leaf, leaf_shape, schema_leaves
from logsift.plans import profiling as P


SHOPS_DDL = ("shop STRING, stock STRUCT<shelf: ARRAY<STRUCT<sku: STRING, sizes: ARRAY<INT>>>, note: STRING>, "
             "closed STRUCT<since: INT>")
#: Made up for the test: three shelves with goods, one empty shelf, one missing stock.
SHOPS = [
    ("north", ([("cup", [1, 2]), ("pot", [])], ""), None),
    ("south", ([("cup", None)], None), None),
    ("east", ([], None), None),
    ("west", None, None),
    ("north", ([("jug", [2, 2, 7]), ("pan", [9])], None), None),
]


def by_leaf(rows, value):
    return {r.schema1d_name: r[value] for r in rows.collect()}


def test_profiles_of_a_small_nested_table(spark, tmp_path):
    df = spark.createDataFrame(SHOPS, SHOPS_DDL)
    df.write.parquet(os.path.join(tmp_path, "shops.parquet"))
    root = str(tmp_path)
    sku, sizes = "stock.shelf[].sku", "stock.shelf[].sizes[]"
    catalog = P.leaf_catalog(spark, root, "shops").orderBy("ordinal").collect()
    assert [r.schema1d_name for r in catalog] == ["shop", sku, sizes, "stock.note", "closed.since"]
    assert [r.is_nonempty for r in catalog] == [True, True, True, True, False]
    records = by_leaf(P.leaf_nonempty_records(spark, root, "shops"), "records")
    assert (records["shop"], records[sku], records[sizes]) == (5, 3, 2)
    elements = by_leaf(P.leaf_density(spark, root, "shops"), "elements")
    assert (elements["shop"], elements[sku], elements[sizes], elements["closed.since"]) == (5, 5, 6, 0)
    levels = by_leaf(P.leaf_levels(spark, root, "shops"), "levels")
    assert (levels["shop"], levels[sku], levels[sizes], levels["closed.since"]) == (4, 4, 4, 0)
    shapes = df.groupBy(leaf_shape(find_leaf(df.schema, sizes)).alias("s")).count().collect()
    assert sum(r["count"] for r in shapes) == 5
    exists = by_leaf(P.leaf_exists(spark, root, "shops"), "exists")
    assert exists[sizes] and not exists["closed.since"]


def test_leaf_rules_on_odd_schema(spark):
    rows = [
        ([(1, [None, "a"], [[1, 2]])], {"k": "v"}, ("x", None)),
        ([None, (None, None, None)], None, None),
        (None, {}, ("", [])),
        ([], None, (None, [None])),
    ]
    ddl = ("top ARRAY<STRUCT<id: INT, tags: ARRAY<STRING>, grid: ARRAY<ARRAY<INT>>>>, m MAP<STRING, STRING>, "
           "`a.b` STRUCT<`c.d`: STRING, xs: ARRAY<INT>>")
    df = spark.createDataFrame(rows, ddl)
    leaves = schema_leaves(df.schema)
    assert [lf.name for lf in leaves] == ["top[].id", "top[].tags[]", "top[].grid[]", "m", "`a.b`.`c.d`", "`a.b`.xs[]"]
    assert leaves[0].ddl == "top ARRAY<STRUCT<id: INT>>"
    assert leaves[4].ddl == "`a.b` STRUCT<`c.d`: STRING>"
    assert leaves[2].type_name == "ARRAY<INT>" and leaves[3].type_name == "MAP<STRING, STRING>"
    counts = df.select(*[element_count(lf).alias(f"n{i}") for i, lf in enumerate(leaves)]).collect()
    assert [tuple(r) for r in counts] == [(1, 2, 1, 1, 1, 0), (0, 0, 0, 0, 0, 0), (0, 0, 0, 1, 1, 0), (0, 0, 0, 0, 0, 1)]
    cat = {r.schema1d_name: r.is_nonempty for r in P.catalog_of(df).collect()}
    assert cat == {"top[].id": True, "top[].tags[]": True, "top[].grid[]": True, "m": True, "`a.b`.`c.d`": True,
                   "`a.b`.xs[]": True}
    empty = spark.createDataFrame([], ddl)
    assert not any(r.is_nonempty for r in P.catalog_of(empty).collect())
