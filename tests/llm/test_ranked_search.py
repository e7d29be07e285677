"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from logsift.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def brute_force(docs, items, most):
    counted = [(i, terms(t)) for i, t in docs]
    filled = [c for _, c in counted if c]
    n, total = len(filled), sum(sum(c.values()) for c in filled)
    df = Counter(t for c in filled for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc_id, c in counted:
            m = 100 - 25 + (25 * sum(c.values()) * n) // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, k in terms(text).items() if c[t])
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scored)[:most])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    """Texts of words with uneven frequencies, made up for the test, with copies and odd rows."""
    rng = random.Random(12)

    def made(n):
        return " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(n))
    docs = [(i, made(rng.choice([3, 20, 60]))) for i in range(500)]
    docs += [(500 + i, docs[7][1]) for i in range(60)] + [(600, None), (601, ""), (602, "-- !?"), (603, made(9000)), docs[3],
                                                          (None, docs[4][1]), (604, "ÄRGER Ärger w1_w2"), (605, "w3\x00w4")]
    items = [(i, made(12)) for i in range(30)] + [(30, None), (31, "..."), (32, docs[7][1]), (33, "ÄRGER w1 w1 W1"), (None, "w2 w5")]
    return docs, items


@pytest.mark.parametrize(("tree", "leaf", "at_once"), [(8192, 128, 2000), (100, 4, 7)])
def test_ranking_equals_brute_force(spark, texts, monkeypatch, tree, leaf, at_once):
    for name, value in (("TREE_DOCUMENTS", tree), ("LEAF", leaf), ("PASS_ITEMS", at_once)):
        monkeypatch.setattr(ranked_search, name, value)
    docs, items = texts
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.rank_documents(spark, table, queries, 20)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, 20)


def test_search_without_rows(spark, texts):
    table = spark.createDataFrame(texts[0], "doc_id long, text string")
    queries = spark.createDataFrame(texts[1], "item_id long, text string")
    assert ranked_search.rank_documents(spark, table.limit(0), queries).count() == 0
    assert ranked_search.rank_documents(spark, table, queries.limit(0)).count() == 0


def test_no_vector_beats_the_bound_of_its_ball():
    import numpy as np
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 30, 700)
    found = ranked_search.Rows(np.arange(700), np.concatenate([np.sort(rng.choice(300, n, replace=False)) for n in sizes]),
                               rng.integers(1, 10**6, sizes.sum()), np.append(0, np.cumsum(sizes)))
    nodes = [ranked_search.Ball(found, 300)]
    query = rng.integers(0, 9000, 300)
    while nodes:
        node = nodes.pop()
        nodes += node.parts
        if not node.parts:
            assert node.rows.dot(query).max() <= node.bound(query.astype(float), float(np.linalg.norm(query)))
