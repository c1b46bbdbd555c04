"""The corpus operators against plain-Python versions, on small made-up documents with odd rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import (
    blocks, exact_dedup, lm_score, mixing, near_dedup, nearest, passage_dedup, pieces, quality, sharding, substring_dedup,
    vocabulary,
)

SCHEMA = "doc_id long, text string, source string, keep_id string, size string, bucket string"


def _words(rng, count):
    return " ".join(rng.choice(["the", "of", "An", "tion", "é", "x-1", "lines"]) + str(rng.randrange(40)) for _ in range(count))


def _texts():
    """Made-up texts: nulls, blanks, copies, near copies, a shared passage, a text of one long word."""
    rng = random.Random(5)
    passage, base = _words(rng, 40), _words(rng, 120).split()
    texts = [None, "", "  \n", "one two", "One  two", "one\ttwo", "y" * 3000, passage, passage + " " + passage]
    texts += [_words(rng, 30) + " " + passage + "\n" + _words(rng, 30) for _ in range(6)]
    for i in range(8):
        near = list(base)
        near[i * 10] = "changed"
        texts.append(" ".join(near))
    return texts + [_words(rng, rng.randrange(1, 200)) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use themselves.
    rows = [(i * 3, text, None if i % 5 == 0 else f"s{i % 4}", "a", "b", "c") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _split(text):
    return (text or "").encode().split()


def _by_id(df):
    return {row[0]: row[1:] for row in df.collect()}


def test_exact_duplicates(spark, docs):
    got = _by_id(exact_dedup.exact_duplicates(docs, salts=3))
    groups = {}
    normal = {i * 3: " ".join(("<" + (t or "") + ">").split()) if t and t.strip() else ("" if not t else " ") for i, t in enumerate(_texts())}
    for key, text in normal.items():
        groups.setdefault(text, []).append(key)
    assert {k: (v[0], v[1], v[2]) for k, v in got.items()} == {
        k: (min(g), len(g), k == min(g)) for t, g in groups.items() for k in g
    }
    assert got[0][3] == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    rows = spark.range(3000).selectExpr("if(id = 7, null, id) AS doc_id", "cast(id AS string) AS text")
    got = sharding.shard_documents(rows, [1, 1, 2]).collect()
    counts = Counter(r.shard for r in got)
    assert abs(counts[2] / 3000 - 0.5) < 0.05
    for shard, count in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(count))
    assert all(r.grown_shard in (r.shard, 3) for r in got)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 50), [None, "a", "b", "ä"][min(3, i % 9)]) for i in range(4000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by_target = got.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert math.isclose(sum(r.target for r in by_target), 1.5 * sum(r.source_size for r in by_target))
    assert all(r.target <= 2 * r.source_size and abs(r.taken - r.target) <= 50 for r in by_target)
    assert got.where("taken > 2 * size").count() == 0


def test_mix_keeps_documents_without_id(spark):
    # Two sources that are taken whole at least once: one with ids, one partly without.
    rows = [(i, f"a{i} b", "x") for i in range(40)] + [(None if i % 2 else 100 + i, f"c{i} d", "y") for i in range(20)]
    docs = spark.createDataFrame([*rows, (None, "e f", "x")], "doc_id long, text string, source string")
    want = {(r.doc_id, r.source): r.repeats for r in mixing.source_repeats(docs).collect()}
    got = Counter(map(tuple, corpus_pipeline.mix_to_weights(spark, docs, "").collect()))
    assert got == Counter({tuple(r): want[r.doc_id, r.source] for r in docs.collect() if want[r.doc_id, r.source]})
    assert any(doc_id is None for doc_id, *_ in got)


def test_near_duplicates(spark, docs):
    sets = {}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().lower().split()
        runs = [tuple(words[j : j + 5]) for j in range(len(words) - 4)] if len(words) >= 5 else [tuple(words)] * bool(words)
        sets[i * 3] = set(runs)
    group = {k: k for k in sets}
    for _ in sets:  # labels spread over links until nothing changes
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert _by_id(near_dedup.near_duplicates(docs)) == want


def test_near_duplicates_behind_a_shared_passage(spark):
    """Made-up documents with one license: links among them are found, and the license alone makes no work."""
    rng = random.Random(8)
    text = lambda count: [f"w{rng.randrange(10**6)}" for _ in range(count)]
    license_text, rows = text(60), []
    for i in range(700):
        own = text(60)
        rows.append(license_text + own)
        if i % 7 == 0:  # a relative with 82 percent in common
            rows.append(license_text + own[:-12] + text(12))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    sets = {i: {tuple(words[j : j + 5]) for j in range(len(words) - 4)} for i, words in enumerate(rows)}
    pairs = [(i, i + 1) for i in range(len(rows) - 1) if 100 * len(sets[i] & sets[i + 1]) >= 75 * len(sets[i] | sets[i + 1])]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert len(pairs) == 100
    assert got == {i: i for i in got} | {b: a for a, b in pairs}


def test_rarest_shingles_are_shared_by_linked_sets(spark):
    rng = np.random.default_rng(3)
    common = rng.integers(0, 2**63, 60, dtype=np.uint64)
    rows = []
    for i in range(40):
        own = np.concatenate([common, rng.integers(0, 2**63, 40, dtype=np.uint64)])
        near = np.concatenate([own[:-14], rng.integers(0, 2**63, 14, dtype=np.uint64)])
        rows += [(2 * i + j, 2 * i + j, np.sort(x).tobytes()) for j, x in enumerate((own, near))]
    sets = spark.createDataFrame(rows, "id long, component long, shingles binary")
    found = near_dedup._rarest_shingles(sets, near_dedup._frequencies(sets.select("id", "shingles")), 75).collect()
    rare = {i: {r.shingle for r in found if r.id == i} for i in range(80)}
    assert all(len(x) == 26 for x in rare.values())
    assert all(bool(rare[i] & rare[j]) == (i // 2 == j // 2) for i in range(80) for j in range(i))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = near_dedup.signatures([items[:2000], items[500:2500]])
    assert abs((a == b).mean() - 0.6) < 0.15


def test_repeated_passages(spark, docs):
    got = _by_id(passage_dedup.remove_repeated_passages(docs, block_bytes=4000))
    seen = set()
    for i, text in enumerate(_texts()):
        words = _split(text)
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            run = tuple(words[start : start + 20])
            if run in seen:
                gone[start : start + 20] = [True] * 20
            seen.add(run)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        assert (got[i * 3][0], got[i * 3][1], got[i * 3][3]) == (len(words), sum(gone), kept)


def test_runs_with_one_fingerprint_are_told_apart(monkeypatch):
    real, bits = passage_dedup.windows, iter([1, 2**64 - 1])
    monkeypatch.setattr(passage_dedup, "windows", lambda words, n: real(words, n) & np.uint64(next(bits)))
    table = pa.table({"text": pa.array([b"a b c d e f g a b c"], pa.binary())})
    assert np.flatnonzero(passage_dedup._runs(table, 3).later).tolist() == [7]
    numbers, places = np.array([5, 9], np.uint64), np.array([(1, 40, 7), (2, 41, 8)], blocks.SOURCE)
    offered = pa.concat_tables([blocks.offers(0, numbers, 1, places), blocks.offers(1, numbers, 1, places[[0, 0]])])
    answered = blocks.answer_sources(offered).slice(1)
    assert blocks.answers(numbers, answered, 1).tolist() == [True, False]
    assert blocks.sources(answered).tolist() == [(1, 40, 7)]


def test_passage_factors_name_their_sources(spark):
    rng = random.Random(9)
    first, second, third = (_words(rng, 60) for _ in range(3))
    both = " ".join(first.split()[10:40] + second.split()[:45])
    texts = {1: first, 2: second, 3: both, 4: third + " " + third, 5: "new " + both + " " + third, None: both, 6: None}
    # The last two words of one passage and the first 18 of the next repeat, but only document 3 holds them together.
    texts[7] = " ".join(both.split()[28:48])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    for block_bytes in (300, 1 << 20):
        got = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(docs, block_bytes=block_bytes).collect()}
        for key, row in got.items():
            words, covered = (texts[key] or "").split(), set()
            for factor in row.factors:
                source = texts[factor.source_id].split()[factor.source_start : factor.source_start + factor.length]
                assert source == words[factor.start : factor.start + factor.length]
                covered.update(range(factor.start, factor.start + factor.length))
            assert row.n_removed == len(covered)
            assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in covered)
        assert [tuple(f) for f in got[3].factors] == [(0, 30, 1, 10), (30, 45, 2, 0)]
        assert [tuple(f) for f in got[4].factors] == [(60, 60, 4, 0)]
        assert [tuple(f) for f in got[7].factors] == [(0, 20, 3, 28)]
        assert (got[5].kept_text, got[None].n_removed, got[6].factors) == ("new", 75, [])


def test_repeated_strings(spark, docs):
    got = _by_id(substring_dedup.remove_repeated_strings(docs, block_bytes=4000))
    seen = set()
    for i, text in enumerate(_texts()):
        raw = (text or "").encode()
        gone, own = [False] * len(raw), [raw[j : j + 50] for j in range(len(raw) - 49)]
        for start, part in enumerate(own):
            if part in seen:
                gone[start : start + 50] = [True] * 50
        seen.update(own)
        assert bytes(got[i * 3][3]) == bytes(b for b, g in zip(raw, gone, strict=True) if not g)


@pytest.mark.parametrize("queries_a_group", [2048, 3])
def test_nearest_vectors(spark, monkeypatch, queries_a_group):
    monkeypatch.setattr(nearest, "QUERIES_A_GROUP", queries_a_group)
    monkeypatch.setattr(nearest, "CANDIDATES_A_BLOCK", 100)
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(200)]
    rows += [(200 + i, [0.5] * 6) for i in range(60)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6)]
    vectors = nearest.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    plain = {r.vec_id: r.vector for r in vectors.collect()}
    assert len(plain) == 260
    want = []
    for query in (i for i in plain if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(plain[query], v, strict=True)), i) for i, v in plain.items() if i != query)
        want += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, nearest.top_matches(vectors, F.col("vec_id") % 20 == 0, 5).collect())) == sorted(want)


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(4)
    good = [(i, _words(rng, 60), 1) for i in range(120)]
    bad = [(1000 + i, " ".join([rng.choice("abcdef") * 3 + "$$"] * 60), 0) for i in range(120)]
    model = quality.fit([(text.encode(), label) for _, text, label in good[:80] + bad[:80]])
    held = spark.createDataFrame(good[80:] + bad[80:] + [(5000, None, 1), (5001, "", 1)], "doc_id long, text string, label int")
    scores = _by_id(quality.quality_scores(held, model))
    assert sum(scores[r.doc_id][1] == r.label for r in held.collect()) >= 80
    assert scores[5000][0] == scores[5001][0] == 0.5


def test_lattice_sums_all_segmentations():
    lattice = lm_score.Lattice({b"a": math.log(0.5), b"b": math.log(0.2), b"ab": math.log(0.3)}, stop=0.4)
    assert math.isclose(math.exp(lattice.log_probability(b"ab")), 0.3 * 0.4 + 0.5 * 0.2 * 0.6 * 0.4)


def test_document_likelihood(spark, docs):
    known = [("▁the", -2.0), ("tion", -3.0), ("l", -5.0), ("ines", -4.0)]
    got = _by_id(lm_score.score_documents(docs, F.col("doc_id") % 2 == 0, known, block_bytes=4000))
    tokens = {i * 3: (t or "").encode().lower().split() + [b""] for i, t in enumerate(_texts())}
    counts = Counter(t for k, own in tokens.items() if k % 2 == 0 for t in own)
    total = sum(counts.values())
    for key, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert got[key][:3] == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(got[key][3], base, rel_tol=1e-9) and -1e9 < got[key][4] < 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_pieces_round_trip_and_chunks(spark, docs):
    known = vocabulary.read_pieces()
    whole, cut = (sorted(map(tuple, pieces.encode_documents(docs, known, chunk).collect())) for chunk in (1 << 20, 50))
    assert whole == cut
    back = _by_id(pieces.decode_documents(pieces.encode_documents(docs, known, 50), known).select("doc_id", "text"))
    assert all(back[i * 3][0] == (text or "") for i, text in enumerate(_texts()))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_dedup.near_duplicates(none).count() == 0
    assert passage_dedup.remove_repeated_passages(none).count() == 0
    assert substring_dedup.remove_repeated_strings(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert lm_score.score_documents(none, F.lit(True), [("a", -1.0)]).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.top_matches(nearest.integer_vectors(vectors), F.lit(True)).count() == 0
