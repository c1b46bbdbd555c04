"""Toxicity learned from documents' labels: held-out accuracy, offending sentences, odd rows."""

import random

import pytest

from tallyspark.llm import toxicity

MILD = "river stone cloud paper window garden letter music winter table".split()
RUDE = ["grolkish", "grolkest", "Vrump"]  # invented insults


def _texts(count):
    """Made-up texts; every third holds one sentence with an invented insult."""
    rng = random.Random(3)
    for i in range(count):
        sentences = [" ".join(rng.choices(MILD, k=rng.randrange(2, 9))) for _ in range(rng.randrange(2, 12))]
        if i % 3 == 0:
            sentences.insert(rng.randrange(len(sentences)), f"the {rng.choice(RUDE)}** {rng.choice(MILD)}")
        yield i, ". ".join(sentences) + ".", int(i % 3 == 0)


@pytest.fixture(scope="module")
def model(spark):
    rows = list(_texts(400))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(900, 1), (901, None)], "doc_id long, toxic int")
    return toxicity.train_toxicity(docs, labels, learn="doc_id < 300")


def test_held_out_documents_and_their_sentences(spark, model):
    rows = list(_texts(400))[300:]
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, model).collect()}
    assert {i: got[i].predicted for i, _, _ in rows} == {i: toxic for i, _, toxic in rows}
    for i, text, toxic in rows:
        named = [text.encode()[s.first : s.after].decode() for s in got[i].offending]
        assert len(named) == toxic and all("**" in sentence for sentence in named)


def test_odd_rows(spark, model):
    giant = "river stone cloud. " * 200_000
    rows = [(1, None), (1, ""), (None, " .!?\n"), (2, giant), (2, giant + "Vrump!"), (3, "Vrump"), (3, "é" * 9 + " grolkish")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = toxicity.toxicity_scores(docs.coalesce(1), model).collect()
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    assert [r.score for r in got[:3]] == [0, 0, 0]
    assert got[3].offending == [] and len(got[4].offending) == 1
    assert got[5].predicted == got[6].predicted == 1
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_without_both_labels_everything_is_clean(spark):
    docs = spark.createDataFrame([(1, "Vrump")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    only = toxicity.train_toxicity(docs, labels)
    assert [r.score for r in toxicity.toxicity_scores(docs, only).collect()] == [0]


def test_words_hash_alike_anywhere():
    import numpy as np

    def features(*texts):
        raw = np.frombuffer("".join(texts).encode(), np.uint8)
        found = toxicity.split_sentences(raw, np.cumsum([0, *map(len, texts)]))
        return [sorted(found.features[found.text[found.sentence] == i]) for i in range(len(texts))]

    # Texts that touch don't merge words, and signs and capitals don't matter.
    assert features("one tw", "o three") == features("one tw") + features("o three")
    assert features("Idle ###words") == features("words idle")
