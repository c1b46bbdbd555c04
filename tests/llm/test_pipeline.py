"""The stages that turn documents into training data, on small made-up documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(12)
    return lambda count: " ".join(f"w{rng.randrange(3000)}" for _ in range(count))


def _kept(df):
    return sorted((r.doc_id is None, r.doc_id or 0) for r in df.collect())


def test_bad_documents_go(spark, tmp_out, words):
    rng = random.Random(13)
    texts = [words(50) if i % 2 else " ".join(rng.choice("abcdef") * 3 + "$$" for _ in range(50)) for i in range(300)]
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_out}/labels.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, tmp_out)
    assert kept.columns == docs.columns
    assert _kept(kept) == [(False, i) for i in range(1, 300, 2)]


def test_one_of_each_group_of_copies_stays(spark, words):
    base, other = words(100), words(100)
    near = base.rsplit(" ", 3)[0] + " three new words"
    rows = [(1, other, "a"), (2, base, None), (3, base.replace(" ", "  ", 5), "b"), (4, near, "c"), (5, None, "a"), (6, "", "a"), (None, words(9), "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert exact.columns == docs.columns
    assert _kept(exact) == [(False, 1), (False, 2), (False, 4), (False, 5), (True, 0)]
    assert _kept(corpus_pipeline.drop_near_copies(spark, exact, "")) == [(False, 1), (False, 2), (False, 5), (True, 0)]
