"""Many words at once must be segmented as each by itself."""

import math
import random

import numpy as np
import pytest

from tallyspark.llm import lattice, lm_score, pieces

PIECES = ["a", "b", "é", "ab", "ba", "aba", "bab", "▁", "▁a", "▁ab"]


def _words(letters):
    rng = random.Random(3)
    longest = lattice.LONGEST
    words = {"".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(300)}
    return sorted(words | {"a" * longest, "ab" * longest})


def test_best_segmentations_are_those_of_single_units():
    known = [("", -math.inf)] * 259 + [(piece, -1.0 - i / 3) for i, piece in enumerate(PIECES)]
    one, many = pieces.Pieces(known), pieces.Pieces(known)
    units = _words("abé?")  # no piece has the question mark
    many.learn(set(units))
    for unit in units:
        ids = one.trace(unit, one.best(unit, 0, len(unit))[1], 0, len(unit))
        assert np.frombuffer(many.units[unit], np.int32).tolist() == ids


def test_probabilities_and_expected_pieces_are_those_of_single_words():
    weights = {piece.encode(): math.log(0.1 + i / 20) for i, piece in enumerate(["a", "b", "ab", "ba", "bab"])}
    model = lm_score.Lattice(weights, stop=0.4)
    words = [word.encode() for word in _words("ab")]
    assert model.log_probabilities(words).tolist() == pytest.approx([model.log_probability(word) for word in words])
    expected = {}
    for word in words:
        model.expect(word, expected)
    assert model.expect_all(words) == pytest.approx(expected, rel=1e-6)
    assert model.log_probabilities([]).tolist() == []
