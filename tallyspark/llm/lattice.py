"""Segmentations of many short words into pieces at once, with numpy.

Words of one length form a matrix with a row for each position and a column for each word. All
parts of all words are looked up among the pieces, and the recursions over positions then take a
step for every word at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

from .wordhash import STEP, mix

LONGEST = 48  # longer words are rare, and better segmented one by one
TOGETHER = 1 << 14  # words in a matrix


def by_length(words: Iterable[str | bytes]) -> Iterator[tuple[int, list]]:
    """The words that are not too long, in groups of one length and bounded size."""
    groups: dict[int, list] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for size, group in groups.items():
        if 0 < size <= LONGEST:
            yield from ((size, group[i : i + TOGETHER]) for i in range(0, len(group), TOGETHER))


def codes(words: list[str] | list[bytes]) -> np.ndarray:
    """The characters or bytes of words of one length, a column for each word."""
    size = len(words[0])
    if isinstance(words[0], bytes):
        flat = np.frombuffer(b"".join(words), np.uint8)
    else:
        flat = np.array(words, f"U{size}").view(np.uint32)
    return np.ascontiguousarray(flat.reshape(-1, size).T).astype(np.uint64)


class PieceIndex:
    """Finds pieces, given in the order of their ``scores``, in the words of a matrix."""

    def __init__(self, pieces: list[str] | list[bytes], scores: Iterable[float]):
        hashes = np.zeros(len(pieces), np.uint64)
        places = {piece: i for i, piece in enumerate(pieces)}
        for _, group in by_length(pieces):
            *_, whole = _hashes(codes(group), len(group[0]))
            hashes[[places[piece] for piece in group]] = whole[0]
        self.index = pd.Index(hashes)
        self.scores = np.append(np.fromiter(scores, float), -np.inf)  # the last is that of no piece
        self.reach = max(map(len, pieces), default=1)

    def parts(self, letters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1: the piece that begins at every position (-1: none), and its score."""
        found = (self.index.get_indexer(h.reshape(-1)).reshape(h.shape) for h in _hashes(letters, self.reach))
        return [(pieces, self.scores[pieces]) for pieces in found]

    def best(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' best segmentations: pieces by the position they begin at (-1: none), and which words have one.

        Of equally good ways to a position, the one with the longest last piece counts.
        """
        size, count = letters.shape
        parts = self.parts(letters)
        scores, lengths = np.full((size + 1, count), -np.inf), np.zeros((size + 1, count), np.int64)
        scores[0] = 0
        for end in range(1, size + 1):
            for length in range(min(end, len(parts)), 0, -1):
                way = scores[end - length] + parts[length - 1][1][end - length]
                better = way > scores[end]
                np.copyto(scores[end], way, where=better)
                np.copyto(lengths[end], length, where=better)
        whole = scores[size] > -np.inf
        out = np.full((size, count), -1, np.int32)
        ends = np.where(whole, size, 0)
        words = np.flatnonzero(ends)
        while len(words):
            last = lengths[ends[words], words]
            begins = ends[words] - last
            for length in np.unique(last):
                own = last == length
                out[begins[own], words[own]] = parts[length - 1][0][begins[own], words[own]]
            ends[words] = begins
            words = words[begins > 0]
        return out, whole

    def forward(self, parts: list[tuple[np.ndarray, np.ndarray]], size: int, go: float) -> np.ndarray:
        """Log probability of reaching each position over all ways there; ``go`` is added for every piece."""
        reached = np.zeros((size + 1, parts[0][0].shape[1]))
        for end in range(1, size + 1):
            ways = [reached[end - n] + parts[n - 1][1][end - n] for n in range(1, min(end, len(parts)) + 1)]
            reached[end] = np.logaddexp.reduce(ways) + go if len(ways) > 1 else ways[0] + go
        return reached

    def expected(self, letters: np.ndarray, go: float) -> np.ndarray:
        """How often each piece is expected in the words, all segmentations weighed by probability."""
        size, parts = len(letters), self.parts(letters)
        reached = self.forward(parts, size, go)
        share, total = np.zeros_like(reached), np.zeros(len(self.scores))
        share[size] = 1
        for end in range(size, 0, -1):
            for n in range(1, min(end, len(parts)) + 1):
                pieces, scores = parts[n - 1][0][end - n], parts[n - 1][1][end - n]
                own = np.flatnonzero(pieces >= 0)
                part = share[end, own] * np.exp(reached[end - n, own] + scores[own] + go - reached[end, own])
                share[end - n, own] += part
                total += np.bincount(pieces[own], part, len(total))
        return total[:-1]


def _hashes(letters: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Hashes of all parts of the words, for each length up to ``reach``; a row for each beginning."""
    part = np.zeros_like(letters)
    for length in range(1, min(reach, len(letters)) + 1):
        part = part[: len(letters) - length + 1] * STEP + letters[length - 1 :] + np.uint64(1)
        yield mix(part)
