"""Properties: element counts agree with a Python walk; results do not depend on ANSI mode;
profiles scan a table once however many leaves it has."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.operators.leaves import element_count, schema_leaves
from logsift.plans import  profiling

DDL = ("a ARRAY<STRUCT<b: ARRAY<STRUCT<c: ARRAY<INT>, d: STRING>>, e: INT>>, "
       "f STRUCT<g: ARRAY<STRING>, h: STRUCT<i: BIGINT>>")

def maybe(strategy):
    return st.one_of(st.none(), strategy)


inner = maybe(st.tuples(maybe(st.lists(maybe(st.integers(-5, 5)), max_size=3)), maybe(st.text(max_size=2))))
outer = maybe(st.tuples(maybe(st.lists(inner, max_size=3)), maybe(st.integers(0, 9))))
rows = st.lists(st.tuples(maybe(st.lists(outer, max_size=3)),
                          maybe(st.tuples(maybe(st.lists(maybe(st.text(max_size=2)), max_size=3)),
                                          maybe(st.tuples(maybe(st.integers(0, 9))))))),
                min_size=1, max_size=6)


def walk(value, steps):
    """Elements at a path, by the counting rules, in plain Python."""
    if not steps:
        return 0 if value is None else 1
    (idx, is_array), rest = steps[0], steps[1:]
    if value is None:
        return 0
    child = value[idx]
    if is_array:
        if child is None:
            return 0
        return len(child) if not rest else sum(walk(x, rest) for x in child)
    return walk(child, rest)


PATHS = {  # leaf name -> steps as (tuple index, is_array) from the row
    "a[].b[].c[]": [(0, True), (0, True), (0, True)],
    "a[].b[].d": [(0, True), (0, True), (1, False)],
    "a[].e": [(0, True), (1, False)],
    "f.g[]": [(1, False), (0, True)],
    "f.h.i": [(1, False), (1, False), (0, False)],
}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_element_count_matches_python_walk(spark, data):
    df = spark.createDataFrame(data, DDL)
    leaves = {lf.name: lf for lf in schema_leaves(df.schema)}
    assert set(leaves) == set(PATHS)
    got = df.select(*[element_count(leaves[n]).alias(n.replace(".", "_").replace("[]", "")) for n in PATHS]).collect()
    for row, r in zip(data, got):
        assert list(r) == [walk(row, PATHS[n]) for n in PATHS]


def test_profiles_scan_each_table_once(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    for fn in (profiling.leaf_nonempty_records, profiling.leaf_density, profiling.leaf_profile_by_hour):
        df = fn(spark, sf001)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1, fn.__name__
