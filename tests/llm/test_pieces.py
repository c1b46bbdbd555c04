"""Segmentations split over chunks and groups against a search over all segmentations; made-up texts."""

import random
from functools import cache

import numpy as np

from tallyspark.llm import pieces

# Three control pieces and 256 bytes come first; a byte costs 10 more than the rarest piece.
VOCABULARY = [("", float("-inf"))] * 259 + [
    (piece, -1.0 - i / 7) for i, piece in enumerate(["▁a", "▁", "a", "b", "ab", "ba", "bab", "abba", "aabb", "▁ab", "bbbbb"])
]


def _best_score(text):
    """The highest score of any segmentation, characters without a piece costing as bytes do."""
    known = {piece: score for piece, score in VOCABULARY if piece}
    byte = min(known.values()) - 10

    @cache
    def best(i):
        if i == len(text):
            return 0.0
        return max([byte + best(i + 1)] + [known[text[i:j]] + best(j) for j in range(i + 1, min(len(text), i + 5) + 1) if text[i:j] in known])

    return best(0)


def test_grouped_chunks_find_the_best_segmentation(spark, monkeypatch):
    monkeypatch.setattr(pieces, "GROUP", 3)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabb c", k=rng.randrange(20, 300))) for _ in range(25)]
    rows = [(i // 2 if i else None, text) for i, text in enumerate(texts)] + [(7, texts[3]), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = pieces.encode_documents(docs, VOCABULARY, chunk=16)
    decoded = pieces.decode_documents(got, VOCABULARY).collect()
    assert sorted(map(str, [(r.doc_id, r.text) for r in decoded])) == sorted(map(str, rows))
    known = pieces.Pieces(VOCABULARY)
    for row in decoded:
        score = sum(VOCABULARY[i][1] if i >= 259 else known.byte_score for i in row.ids if i >= 259 or known.texts[i] in b"c")
        assert np.isclose(score, _best_score(pieces.marked(row.text)))


def test_products_of_matrices_don_t_depend_on_grouping():
    rng = np.random.default_rng(3)
    matrices = list(rng.normal(size=(7, 4, 4)))
    whole = pieces.combined(matrices)
    assert np.allclose(whole, pieces.combined([pieces.combined(matrices[:3]), pieces.combined(matrices[3:])]))
    states = pieces.boundary_states(matrices, 1, 2)
    assert states[0] == 1 and states[-1] == 2
    assert np.isclose(sum(m[a, b] for m, a, b in zip(matrices, states, states[1:])), whole[1, 2])
