from pyspark.sql import functions as F

from logsift.functions.columns import (
    any_true, bucket_others, case_chain, first_match, json_member_text, keyword_classify, log10_bin,
    url_host,
)


def test_url_host(spark):
    urls = [
        ("http://Example.COM/a?b=1", "Example.COM"),
        ("aaa.bbb.ccc/123.txt", None),        # no scheme
        ("http://a b.com/x", None),           # space
        ("http://my_host.com/", None),        # underscore in the host
        ("https://x.y.z:8080/p", "x.y.z"),
        (None, None),
        ("", None),
    ]
    df = spark.createDataFrame(urls, "u string, want string")
    for u, got, want in df.select("u", url_host(F.col("u")), "want").collect():
        assert got == want, u


def test_keyword_classify(spark):
    rows = [("Mozilla (iPhone; CPU)", "CatA"), ("ANDROID 12", "CatA"), ("Windows Phone 8", "CatA"),
            ("windows  phone", "Others"), ("ipAD", "CatA"), ("curl/8", "Others"), (None, "Others"), ("", "Others")]
    df = spark.createDataFrame(rows, "ua string, want string")
    assert all(g == w for g, w in df.select(keyword_classify(F.col("ua")), "want").collect())


def test_log10_bin(spark):
    df = spark.createDataFrame([(0.1,), (1.0,), (0.0,), (-1.0,), (None,), (0.0999,), (12345.0,)], "x double")
    assert [r[0] for r in df.select(log10_bin(F.col("x"))).collect()] == [-1, 0, None, None, None, -2, 4]


def test_any_true(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([(False,), (None,)],), ([None, (True,)],), ([(None,)],)],
        "a array<struct<is_valid: boolean>>")
    assert [r[0] for r in df.select(any_true(F.col("a"), "is_valid")).collect()] == [0, 0, 0, 1, 0]


def test_case_chain_and_buckets(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    got = df.select(case_chain([(F.col("b"), "yes"), (~F.col("b"), "no")], default="unknown"),
                    case_chain([], default="dflt")).collect()
    assert [tuple(r) for r in got] == [("yes", "dflt"), ("no", "dflt"), ("unknown", "dflt")]
    codes = spark.createDataFrame([(1,), (79,), (80,), (2,), (None,)], "c int")
    assert [r[0] for r in codes.select(bucket_others(F.col("c"))).collect()] == ["1", "79", "80", "others", "others"]


def test_first_match_without_match_is_null_in_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([([1, 2],), ([],), (None,)], "a array<int>")
    assert [r[0] for r in df.select(first_match(F.col("a"), lambda x: x > 1)).collect()] == [2, None, None]


def test_json_member_text(spark):
    # Made-up documents for the test; the second is deliberately truncated.
    docs = [('{"assets":[{"id":1}]}', '[{"id":1}]'), ('{"assets":[{"id":1}], "x": "tru', None),
            ('{"native":{"assets":[]}}', None), ("", None), (None, None), ('{"assets":{"id":2}}', '{"id":2}')]
    df = spark.createDataFrame(docs, "d string, want string")
    assert all(g == w for g, w in df.select(json_member_text(F.col("d"), "assets"), "want").collect())


def test_flag_if_and_nonempty_filters(spark):
    from logsift.functions.columns import flag_if, nonempty_array, nonempty_string
    df = spark.createDataFrame([(True, "x", [1]), (False, "", []), (None, None, None)], "b boolean, s string, a array<int>")
    got = [tuple(r) for r in df.select(flag_if(F.col("b")), nonempty_string(F.col("s")), nonempty_array(F.col("a"))).collect()]
    assert got == [(1, True, True), (0, False, False), (0, None, False)]


def test_json_member_needs_one_valid_document(spark):
    # Deliberately damaged documents, made up for the test.
    docs = ['{"a": [1, 2], "b": 3}', '{"a": 1} tail', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', "{'a': 1}", '{"a": 1', "", None,
            '{"a": 1}] tail', '{"a": 1}]', '{"a": 1, "b": NaN}', '{"a": Infinity}', '[{"a": 1}]', '{"a": 1},', "7", "null"]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i INT, d STRING")
    got = [r.v for r in df.select("i", json_member_text(F.col("d"), "a").alias("v")).orderBy("i").collect()]
    assert got == ["[1,2]"] + [None] * 15
