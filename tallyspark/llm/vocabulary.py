"""Pieces and scores of an existing SentencePiece vocabulary."""

from __future__ import annotations

import math
import os

import sentencepiece

SPACE = "▁"  # stands for a space in pieces
DEFAULT_MODEL = "piece_bpe_32k.model"


def default_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def read_pieces(path: str | None = None) -> list[tuple[str, float]]:
    """(piece, log probability) by id; control, byte and unused pieces have no text and -inf.

    Scores that are log probabilities stay as they are. Vocabularies built by merging number their
    pieces by rank instead (0, -1, -2 ...); rank r then counts as a probability in proportion to
    1 / (r + 3), as word frequencies fall with their rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or default_path())
    plain = lambda i: not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    scores = {i: model.get_score(i) for i in range(model.get_piece_size()) if plain(i)}
    ranked = all(score == int(score) for score in scores.values())
    if ranked:  # pieces outside the ranking, with a huge negative score, come last
        last = max((-s for s in scores.values() if s > -1e8), default=0) + 1
        total = sum(1 / (min(-s, last) + 3) for s in scores.values())
        scores = {i: -math.log((min(-s, last) + 3) * total) for i, s in scores.items()}
    return [(model.id_to_piece(i), scores[i]) if i in scores else ("", -math.inf) for i in range(model.get_piece_size())]
