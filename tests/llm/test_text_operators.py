"""Text operators against brute force, exact round trips and held-out rows, on small made-up texts."""

import hashlib
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from logsift.llm import (
    digest_index, jaccard_join, line_dedup, mixing, nearest, packing, quality, substring_dedup, token_files, toxicity,
)
from logsift.llm.components import connected_components
from logsift.llm.tokens import WordEncoder, tokenizer_path
from logsift.llm.words import slices

DDL = "doc_id long, text string, lang string, source string, n_chars long, place string, score double"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def corpus():
    """Random texts with copies, edited copies, shared passages and odd rows, made up for the test."""
    rng = random.Random(4)
    texts = [" ".join(words(rng, rng.choice([1, 3, 20, 90, 200]))) for _ in range(60)]
    for k in range(12):
        edited = texts[k * 4].split()
        for _ in range(k % 4):
            edited[rng.randrange(len(edited))] = "edited"
        texts.append(" ".join(edited))
    passage = " ".join(words(rng, 70))
    texts += [f"{' '.join(words(rng, 30))} {passage}\n{' '.join(words(rng, 9))}" for _ in range(8)]
    texts += [None, "", "  \n ", "Ünïcode\tund  Räume ", texts[3], texts[3].upper(), "x " * 6000, "a\n\nb"]
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], None, "x", 0.5) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "no id at all", "en", "a", 1, None, None)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DDL).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DDL)


def shingles(text, width):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set()


def test_similar_documents_equal_all_pairs(spark, docs, rows, empty):
    sets = [shingles(r[1], 4) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root = [root[j] if r == root[i] else r for r in root]
    smallest = {r: min((x[0] for x, q in zip(rows, root) if q == r and x[0] is not None), default=None) for r in root}
    want = sorted(((r[0], len(s), smallest[q]) for r, s, q in zip(rows, sets, root)), key=str)
    got = jaccard_join.similar_documents(spark, docs, 4, 85)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert jaccard_join.similar_documents(spark, empty).count() == 0


def test_a_family_larger_than_its_homes(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "HOME_SHINGLES", 500)
    rng = random.Random(6)
    base, texts = words(rng, 120, 4000), []
    for k in range(60):
        edited = list(base)
        for at in rng.sample(range(120), k % 4):
            edited[at] = f"edit{k}"
        texts.append(edited)
    sets, root = [shingles(" ".join(t), 4) for t in texts], list(range(60))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root = [root[j] if r == root[i] else r for r in root]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(spark, frame, 4, 85).collect()}
    assert got == {i: root.index(r) for i, r in enumerate(root)}


def test_only_texts_that_can_be_similar_are_compared(spark, monkeypatch):
    # Texts made up for the test: half of each is a passage that all share, and only two are near-copies.
    rng, compared, with_texts = random.Random(8), [], jaccard_join._with_texts
    passage = " ".join(words(rng, 60, 10**6))
    texts = [f"{passage} {' '.join(words(rng, 60, 10**6))}" for _ in range(60)]
    table = spark.createDataFrame(list(enumerate([*texts, f"{texts[7]} more"])), "doc_id long, text string")

    def spy(docs, groups):
        compared.append({r["at"].doc_id for r in groups.select("at").collect()})
        return with_texts(docs, groups)

    monkeypatch.setattr(jaccard_join, "_with_texts", spy)
    got = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(spark, table).collect()}
    assert got == {i: i for i in range(60)} | {60: 7}
    assert compared[-1] == {7, 60}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (5, 4)]
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == 71 and len({r.root for r in got if r.node < 100}) == 1 and len({r.root for r in got}) == 2


def test_exact_duplicates_and_a_second_load(spark, docs, rows, empty, scratch):
    index = digest_index.DigestIndex(spark, f"{scratch}/index", buckets=4)
    got = digest_index.exact_duplicates(spark, docs, index).collect()
    key = [hashlib.sha256((r[1] or "").encode().lower()).hexdigest() for r in rows]
    for r in got:
        same = [x[0] for x, k in zip(rows, key) if k == r.text_sha256]
        assert r.group_size == len(same)
        assert r.keep_id == max((i for i in same if i is not None), default=None)
    assert len(got) == len(rows)
    known = index.known().count()
    again = digest_index.DigestIndex(spark, f"{scratch}/index")
    new = spark.createDataFrame([(900, rows[0][1]), (901, "new text")], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in digest_index.exact_duplicates(spark, new, again).collect()}
    assert kept == {900: False, 901: True} and again.known().count() == known + 1
    assert digest_index.exact_duplicates(spark, empty, again).count() == 0


def test_mix_reaches_its_targets(spark, docs, rows, empty):
    got = mixing.mix_sources(spark, docs)
    first = sorted(map(tuple, got.collect()), key=str)
    assert first == sorted(map(tuple, mixing.mix_sources(spark, docs).collect()), key=str)
    sizes = sum(len((r[1] or "").encode().split()) for r in rows)
    by = got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("size").alias("largest")).collect()
    assert sum(r.target for r in by) == pytest.approx(1.5 * sizes)
    assert all(abs(r.taken - r.target) <= r.largest / 2 + 1 and r.target <= 2 * r.source_size for r in by)
    assert len(first) == len(rows) and got.where("taken > 2 * size").count() == 0
    assert mixing.mix_sources(spark, empty).count() == 0


def test_lines_keep_one_of_each_group(spark, empty):
    line = " ".join(f"word{i}" for i in range(40)) + " and then seven other animals watch from the old bridge"
    table = spark.createDataFrame(
        [(1, f"{line}\n\nshort one", 5), (2, f"{line.replace('seven', 'eight')}\nanother line", 6), (3, "short one", 7),
         (4, None, 8), (5, "", 9)], "doc_id long, text string, line int")
    got = {r.doc_id: (r.text, r.n_removed, r.line) for r in line_dedup.dedup_lines(spark, table).collect()}
    assert got == {1: (f"{line}\n\nshort one", 0, 5), 2: ("another line", 1, 6), 3: ("", 1, 7), 4: (None, 0, 8), 5: ("", 0, 9)}
    assert line_dedup.dedup_lines(spark, empty).count() == 0


def test_lines_differ_after_any_character(spark):
    # Headings, addresses and unspaced text made up for the test.
    unspaced = "".join(chr(0x4E00 + i) for i in range(200))
    lines = ["https://www.example.org/one-report", "https://www.example.org/another/page", "Wissenschaftler",
             "Wissenschaften", unspaced[:12] + unspaced[20:90], unspaced[:12] + unspaced[110:180]]
    near = ["x" + unspaced[20:90] + unspaced[100:190], unspaced[20:90] + unspaced[100:190]]
    table = spark.createDataFrame(list(enumerate(lines + near)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark, table).collect()}
    assert got == dict(enumerate([*lines, near[0], ""]))


def test_lines_of_large_families_equal_all_pairs(spark):
    # Boilerplate of 300 edited copies each, made up for the test; few copies are similar to most others.
    rng, lines = random.Random(9), []
    for _ in range(3):
        base = [f"{rng.randrange(10**6)}" for _ in range(60)]
        for _ in range(300):
            edited = list(base)
            for at in rng.sample(range(60), rng.randrange(1, 7)):
                edited[at] = f"{rng.randrange(10**6)}"
            lines.append(" ".join(edited))
    sets = [{t[i:i + 12] for i in range(len(t) - 11)} for t in lines]
    root = list(range(len(lines)))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id for r in line_dedup.dedup_lines(spark, table).where("n_removed = 0").collect()}
    assert got == set(root)


def test_short_similar_lines_share_a_band(spark):
    # Lines of 40 random letters made up for the test, and each without its last four.
    rng = random.Random(6)
    whole = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(500)]
    table = spark.createDataFrame([(2 * i + k, t[:40 - 4 * k]) for i, t in enumerate(whole) for k in (0, 1)], "line long, text string")
    bands = {r.line: set(r.bands) for r in line_dedup._signatures(table).collect()}
    assert all(bands[2 * i] & bands[2 * i + 1] for i in range(500))


def test_line_sketches_rule_out_only_unlike_pairs(spark):
    # One line and copies of it with more and more words replaced, made up for the test.
    rng = random.Random(4)
    lines = []
    for i in range(60):
        words = [f"word{k}" for k in range(80)]
        for at in rng.sample(range(80), i // 4):
            words[at] = f"{rng.randrange(10**6)}"
        lines.append(" ".join(words))
    sets = [{t[i:i + 12] for i in range(len(t) - 11)} for t in lines]
    near = {(a, b) for b in range(60) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    sketches = line_dedup._sketches(spark.createDataFrame(list(enumerate(lines)), "line long, t string")).cache()
    assert {r.line: r.size for r in sketches.collect()} == {i: len(s) for i, s in enumerate(sets)}
    pairs = line_dedup._side(sketches, "a").join(line_dedup._side(sketches, "b"), F.expr("a_line < b_line"))
    left = {tuple(r) for r in pairs.where(line_dedup._possible(0.8)).select("a_line", "b_line").collect()}
    assert near <= left and len(left - near) < 0.2 * (60 * 59 / 2 - len(near))


def test_repeated_passages_equal_brute_force(spark, docs, rows, empty):
    seen, want = {}, []
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    for doc_id, text, *_ in order:
        w = (text or "").encode().split()
        gone = [False] * len(w)
        for i in range(len(w) - 49):
            if seen.setdefault(tuple(w[i:i + 50]), doc_id) != doc_id:
                gone[i:i + 50] = [True] * 50
        want.append((doc_id, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    got = substring_dedup.remove_repeated_passages(spark, docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert substring_dedup.remove_repeated_passages(spark, empty).count() == 0


def test_new_words_are_encoded_as_if_alone():
    # Words made up for the test; some change under normalisation or look like the mark of a space.
    words = [" plain", " don't", "\nnext", " \u0958x", " \ufb01ne", " \u0120abc", " a\u0120b", " \u0130x", " caf\u00e9", "first", " 12"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        for some in (words, words[:1], words[2:3], [" one", " two"]):
            coder = WordEncoder(tokenizer_path(name))
            ids, counts = coder._encode_new(some)
            alone = [coder.tokenizer.encode(w, add_special_tokens=False).ids for w in some]
            assert counts.tolist() == [len(a) for a in alone] and ids.tolist() == [i for a in alone for i in a]


def test_words_are_encoded_once_whatever_mark_follows():
    rng = np.random.default_rng(5)
    parts = ["word", "Älter", "naïve", "don't", "we'll", "x", "7", "42nd", "'s", "'", ".", ",", "!?", "...", "%$#", "”", "<|endoftext|>", "<|",
             "|>", "a.b", "e.g.", "=\u0338", "e\u0301", " ", " ", " ", " ", "\n", "\n\n", "  ", "\u2003"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        coder = WordEncoder(tokenizer_path(name))
        ids, counts = coder.encode(pa.array(texts))
        alone = [coder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == alone
        coder = WordEncoder(tokenizer_path(name))
        coder.encode(pa.array(["a word, a word. A word! a word?"]))
        assert sorted(coder.known) == sorted(["a", " a", " A", " word", ",", ".", "!", "?"])


def test_token_files_round_trip(spark, docs, rows, empty, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, f"file://{scratch}/tokens", path, end_id=2, ids_per_file=3000)
    got = token_files.read_token_files(spark, f"file://{scratch}/tokens", files).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    texts, at = {r[0]: r[1] for r in rows}, 0
    for r in got:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)
    none = token_files.write_token_files(empty, f"file://{scratch}/none", path, end_id=2)
    assert token_files.read_token_files(spark, f"file://{scratch}/none", none).count() == 0


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 5000])
def test_blocks_decode_any_range(n):
    ids = np.random.default_rng(n).choice([3, 9, 70, 2**32 - 1], n, p=[0.5, 0.3, 0.18, 0.02]).astype(np.uint32)
    file = token_files.TokenFile(token_files.encode_file([7], np.array([n]), ids))
    assert (file.ids() == ids).all() and (file.ids(n // 3, n // 2 + 1) == ids[n // 3:n // 2 + 1]).all()


def test_word_encoder_forgets_without_changing_ids(monkeypatch, rows):
    monkeypatch.setattr("logsift.llm.tokens.MOST_WORDS", 50)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder, plain = WordEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
        for r in rows:
            assert encoder.encode(pa.array([r[1]], pa.string()))[0].tolist() == plain.encode(r[1] or "", add_special_tokens=False).ids


def test_packing_places_every_piece(spark, docs, rows, empty):
    got = packing.pack_documents(spark, docs, tokenizer_path("word_bpe_49k.json"), 1, capacity=256).collect()
    bins = {}
    for r in got:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 256
    assert len(bins) <= -(-sum(r.length for r in got) // 256) + 1
    assert packing.pack_documents(spark, empty, tokenizer_path("word_bpe_49k.json"), 1).count() == 0


def test_bin_completion_beats_best_fit():
    sizes = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6])
    best = packing.best_fit(sizes, 61)
    found = packing.pack(sizes, 61)[0].max() + 1
    assert found <= len(best) and found == -(-sizes.sum() // 61)


def test_packing_many_tiny_items():
    sizes = np.array([3000] * 1000 + [1] * 2000)
    assert packing.pack(sizes, 4096)[0].max() == 999
    assert packing.fillings({1: 5000}, 4000, 0) == [(1,) * 4000]


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    x[10:40] = x[10]
    table = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [1.0])]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    got = nearest.nearest_vectors(spark, frame, F.col("vec_id") % 20 == 0, most=10).collect()
    found, hits = {}, 0
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 300, 20)) and all(len(v) == 10 for v in found.values())
    for q, v in found.items():
        score = (x.astype(float) * x[q].astype(float)).sum(1)
        hits += len(set(v) & set([i for i in np.lexsort((np.arange(300), -score)) if i != q][:10]))
    assert hits >= 0.9 * 10 * len(found)
    assert nearest.nearest_vectors(spark, frame.limit(0), F.lit(True)).count() == 0


def test_classifiers_on_held_out_texts(spark, docs, empty):
    rng = random.Random(8)
    made = [(i, " ".join(words(rng, 40) + (["vile"] if i % 3 == 0 else []) + (["###"] * 20 if i % 4 == 0 else [])), "en")
            for i in range(900)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 3 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    toxic = toxicity.fit_toxicity(frame, labels)
    good = quality.fit_quality(frame, labels)
    tested = frame.where("doc_id >= 600")
    assert toxicity.score_toxicity(tested, toxic).where("predicted = int(doc_id % 3 = 0)").count() >= 285
    assert quality.score_quality(tested, good).where("predicted = int(doc_id % 4 > 0)").count() >= 285
    for scored in (toxicity.score_toxicity(docs, toxic), quality.score_quality(docs, good)):
        assert scored.where("score between 0 and 1").count() == docs.count()
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0


def test_word_hashes_ignore_batch_edges():
    column = pa.array(["a bb", None, "bb  a", ""])
    both = jaccard_join.document_shingles(column.slice(2, 1), 5)
    assert [s.tolist() for s in both] == [list(jaccard_join.document_shingles(column, 5))[2].tolist()]


def test_features_of_many_texts_take_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["some plain words of a text " * 80] * 3000})
    tracemalloc.start()
    try:
        rows = sum(len(quality.features(part.column("text"))[3]) for part in slices([batch]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 3000 and most < 60e6
