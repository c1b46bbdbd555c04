"""Text probabilities against a plain sum over all readings; texts here are made up."""

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import lm_score

VOCABULARY = [("▁a", math.log(0.5)), ("b", math.log(0.3)), ("ab", math.log(0.2))]
LEARNED = ["a b\nab ab", "a a a\na b", "a b", "b\n\nA  b", "abba a"]


def _plain(text, lattice):
    """The text's probability: every line as a repeated one or by its words, every word whole or in pieces."""
    lines = [[tuple(line.lower().split()) for line in t.split("\n") if line.split()] for t in LEARNED]
    seen = Counter(line for own in lines for line in own)
    words = Counter(word for line in seen.elements() for word in line)
    n, total = words.total(), seen.total()

    def spelled(word):  # every way to cut the word, piece by piece
        ways = 0.0
        for cuts in product([False, True], repeat=len(word) - 1):
            parts, start = [], 0
            for i, cut in enumerate([*cuts, True], 1):
                if cut:
                    parts.append(word[start:i].encode())
                    start = i
            if all(part in lattice.pieces for part in parts):
                ways += math.exp(sum(lattice.pieces[p] for p in parts) + (len(parts) - 1) * lattice.go + lattice.stop)
        return ways

    def word_share(word):
        return (max(0, words[word] - lm_score.DISCOUNT) + lm_score.DISCOUNT * len(words) * spelled(word)) / n

    line_end, text_end = (total + 0.5) / (n + 1), (len(LEARNED) + 0.5) / (len(LEARNED) + total + 1)
    repeated = sum(c for c in seen.values() if c > 1) / total
    result = text_end
    for line in text.split("\n"):
        own = tuple(line.lower().split())
        if own:
            by_words = math.prod(map(word_share, own)) * (1 - line_end) ** (len(own) - 1) * line_end
            result *= (1 - text_end) * ((1 - repeated) * by_words + (seen[own] / total if seen[own] > 1 else 0))
    return result


@pytest.fixture(scope="module")
def texts():
    short = [""]
    for count in range(1, 5):
        for words in product(["a", "b", "ab"], repeat=count):
            short += ["".join(map("".join, zip(words, [*ends, ""]))) for ends in product(" \n", repeat=count - 1)]
    return short


def test_scores_are_probabilities(spark, texts):
    rows = [(-1 - i, text) for i, text in enumerate(LEARNED)] + list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_score.score_documents(docs, F.col("doc_id") < 0, VOCABULARY, rounds=0).collect()}
    lattice = lm_score.Lattice.of_vocabulary(VOCABULARY)
    for i, text in enumerate(texts):
        assert math.isclose(got[i], math.log10(_plain(text, lattice)), abs_tol=1e-4), text
    assert 0.5 < sum(10 ** got[i] for i in range(len(texts))) <= 1


def test_one_word_said_again_stays_a_probability(spark):
    texts = ["".join(map("".join, zip("a" * 8, [*ends, ""]))) for ends in product(" \n", repeat=7)]
    docs = spark.createDataFrame([(-1, "a a a a a a a a"), *enumerate(texts)], "doc_id long, text string")
    got = lm_score.score_documents(docs, F.col("doc_id") < 0, VOCABULARY).where("doc_id >= 0").collect()
    assert sum(10**r.score for r in got) <= 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (1, "a b"), (None, "a\nb")], "doc_id long, text string")
    got = lm_score.score_documents(docs, F.lit(False), VOCABULARY).collect()
    assert len(got) == 3 and all(-100 < r.score < 0 for r in got)
