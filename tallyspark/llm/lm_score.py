"""Score documents by a language model of words and of the pieces that words are made of.

A text's probability sums over all ways to read it: each line as one that the corpus repeats, or
word by word; each word as one known from the corpus, or as any sequence of pieces of an existing
vocabulary. The sum over a word's lattice of segmentations is a forward recursion in log space. The
vocabulary's own scores weigh the pieces at first; one or more rounds over all distinct words of
the corpus then adapt the weights to it. Words, line ends and the text's end all have a share, so that
the probabilities of all texts add up to one; texts that differ only in capitals, in blank lines or in
the white space within lines count as one text.

Distinct words travel, not occurrences: each block of documents asks for its words once, in rows
by range of the words' hashes, and gets counts and probabilities back in the same order.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import blocks
from .lattice import LONGEST, PieceIndex, by_length, codes
from .storage import stored
from .vocabulary import SPACE

BLOCK_BYTES = 1 << 24
DISCOUNT = 0.6  # taken from each known word's count, and given to spelling words by pieces
LINE = b"\n"  # begins the keys of lines, which are counted among the words
WORDS = "range int, block int, words binary, counts binary"


class Lattice:
    """All segmentations of words into pieces, given as bytes with natural log probabilities."""

    def __init__(self, pieces: dict[bytes, float], stop: float = 0.3):
        self.pieces, self.go, self.stop = pieces, math.log(1 - stop), math.log(stop)
        self.begins = {piece[:i] for piece in pieces for i in range(1, len(piece) + 1)}
        self.index = PieceIndex(list(pieces), pieces.values())

    @classmethod
    def of_vocabulary(cls, vocabulary: list[tuple[str, float]]) -> Lattice:
        """Lower-cased pieces without spaces, and all single bytes, so that any word has a reading."""
        weights: dict[bytes, float] = {bytes([i]): 1e-7 for i in range(256)}
        for piece, score in vocabulary:
            if key := piece.replace(SPACE, "").encode().lower():
                weights[key] = weights.get(key, 0.0) + math.exp(score)
        total = sum(weights.values())
        return cls({piece: math.log(weight / total) for piece, weight in weights.items()})

    def edges(self, word: bytes) -> list[list[tuple[int, bytes, float]]]:
        """For each end, the pieces that end there: (start, piece, log probability)."""
        into: list[list[tuple[int, bytes, float]]] = [[] for _ in range(len(word) + 1)]
        pieces, begins = self.pieces, self.begins
        for start in range(len(word)):
            for end in range(start + 1, len(word) + 1):
                part = word[start:end]
                if part not in begins:
                    break
                if (score := pieces.get(part)) is not None:
                    into[end].append((start, part, score))
        return into

    def forward(self, into: list[list[tuple[int, bytes, float]]]) -> list[float]:
        """Log probability of reaching each position, over all ways there."""
        reach = [0.0]
        for edges in into[1:]:
            ways = [reach[start] + score for start, _, score in edges]
            best = max(ways)
            reach.append(best + self.go + (math.log(sum([math.exp(way - best) for way in ways])) if len(ways) > 1 else 0.0))
        return reach

    def log_probability(self, word: bytes) -> float:
        """Natural log of the word's probability, all segmentations together."""
        return self.forward(self.edges(word))[-1] - self.go + self.stop

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """``log_probability`` of distinct words, most of them computed at once."""
        out = dict.fromkeys(words, 0.0)
        for size, group in by_length(words):
            reached = self.index.forward(self.index.parts(codes(group)), size, self.go)[-1]
            out.update(zip(group, (reached - self.go + self.stop).tolist(), strict=True))
        out.update((word, self.log_probability(word)) for word in words if len(word) > LONGEST)
        return np.fromiter(out.values(), float, len(words))

    def expect_all(self, words: list[bytes]) -> dict[bytes, float]:
        """How often each piece is expected in the words, taken together."""
        total = np.zeros(len(self.pieces))
        for _, group in by_length(words):
            total += self.index.expected(codes(group), self.go)
        counts = dict(zip(self.pieces, total.tolist(), strict=True))
        for word in words:
            if len(word) > LONGEST:
                self.expect(word, counts)
        return counts

    def expect(self, word: bytes, into_counts: dict[bytes, float]) -> None:
        """Add how often each piece is expected in the word to ``into_counts``."""
        into = self.edges(word)
        reach = self.forward(into)
        share = [0.0] * len(word) + [1.0]  # of the readings that pass each position
        for end in range(len(word), 0, -1):
            if share[end] > 1e-9:
                for start, piece, score in into[end]:
                    part = share[end] * math.exp(reach[start] + score + self.go - reach[end])
                    into_counts[piece] = into_counts.get(piece, 0.0) + part
                    share[start] += part


def score_documents(
    docs: DataFrame, learn: Column, vocabulary: list[tuple[str, float]], rounds: int = 1, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Log10 probabilities of every row's whole text under models of the rows where ``learn`` holds.

    ``learn`` is a condition on doc_id. Texts are split at ASCII white space with A-Z lower-cased;
    each ends with a token of its own, the only one of null and empty texts. ``base_score`` is the
    add-one estimate from word counts, ``score`` the model of words and pieces. Columns: doc_id,
    n_tokens, n_known (seen in learning), train_tokens, base_score, score.
    """
    placed, count = blocks.in_blocks(docs, block_bytes)
    placed = placed.withColumn("learned", F.coalesce(learn, F.lit(False)))
    ranges = max(16, 2 * count)

    def ask(block: pa.Table) -> pa.Table:
        words, texts = _numbered(block)
        learned = [own for own, keep in zip(texts, block.column("learned").to_pylist(), strict=True) if keep]
        counts = np.bincount(np.concatenate([*learned, np.zeros(0, np.int32)]), minlength=len(words))
        number = block.column("block")[0].as_py()
        rows = [(i, number, b" ".join([words[j] for j in own]), counts[own].tobytes()) for i, own in _by_range(words, ranges).items()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 4, _TYPES, strict=True)], _NAMES)

    def merge(asked: pa.Table) -> pa.Table:
        total: Counter[bytes] = Counter()
        for words, counts in zip(asked.column("words"), asked.column("counts"), strict=True):
            total.update(dict(zip(words.as_py().split(b" "), np.frombuffer(counts.as_buffer(), np.int64).tolist(), strict=True)))
        known = [c for word, c in total.items() if c and word[:1] != LINE]
        lines = [c for word, c in total.items() if c and word[:1] == LINE]
        return pa.table(
            [asked.column("range")[:1], pa.array([sum(known)]), pa.array([len(known)]), pa.array([sum(lines)]),
             pa.array([sum(c for c in lines if c > 1)]), pa.array([b" ".join(total)], pa.binary()),
             pa.array([np.fromiter(total.values(), np.int64, len(total)).tobytes()], pa.binary())],
            ["range", "tokens", "types", "lines", "repeated", "words", "counts"],
        )

    asked = stored(placed.groupBy("block").applyInArrow(ask, WORDS), "asked-words")
    merged = stored(
        asked.groupBy("range").applyInArrow(merge, "range int, tokens long, types long, lines long, repeated long, words binary, counts binary"), "corpus-words"
    )
    texts = docs.where(learn).count()
    totals = merged.agg(F.sum("tokens"), F.sum("types"), F.sum("lines"), F.sum("repeated")).first()
    tokens, types = (totals[0] or 0) + texts, (totals[1] or 0) + (texts > 0)
    words_learned, distinct, lines = tokens - texts, types - (texts > 0), totals[2] or 1
    line_end = (lines + 0.5) / (max(words_learned, lines) + 1)  # after each word
    text_end = (texts + 0.5) / (texts + lines + 1)  # before each line, and after the last
    afresh = math.log10(max(1e-3, 1 - (totals[3] or 0) / lines))  # a line is read word by word
    lattice = Lattice.of_vocabulary(vocabulary)
    for _ in range(rounds):
        lattice = _adapt(merged, lattice)

    def answer(asked: pa.Table, merged: pa.Table) -> pa.Table:
        words = merged.column("words")[0].as_py().split(b" ")
        counts = np.frombuffer(merged.column("counts")[0].as_buffer(), np.int64)
        is_line = np.fromiter((word[:1] == LINE for word in words), bool, len(words))
        spelled = np.zeros(len(words))
        spelled[~is_line] = lattice.log_probabilities(list(compress(words, ~is_line)))
        # log10 of (c - d) / N + d V / N * P(pieces) over the N words, the first part only for known ones
        backoff = spelled + math.log(distinct * DISCOUNT / words_learned) if distinct else spelled
        with np.errstate(divide="ignore"):
            whole = np.log(np.maximum(0, counts - DISCOUNT) / max(1, words_learned))
            repeated = np.log(np.where(counts > 1, counts, 0) / lines)
        scores = (np.where(is_line, repeated, np.logaddexp(whole, backoff)) / math.log(10)).astype(np.float32)
        place = dict(zip(words, range(len(words)), strict=True))
        out = []
        for own in asked.column("words"):
            places = np.fromiter(map(place.__getitem__, own.as_py().split(b" ")), np.int64)
            out.append((counts[places].tobytes(), scores[places].tobytes()))
        return pa.table(
            [asked.column("range"), asked.column("block"), *(pa.array(c, pa.binary()) for c in zip(*out, strict=True))],
            ["range", "block", "counts", "scores"],
        )

    def score(block: pa.Table, answered: pa.Table) -> pa.Table:
        words, numbered = _numbered(block)
        is_line = np.fromiter((word[:1] == LINE for word in words), bool, len(words))
        by_range, counts, scores = _by_range(words, ranges), np.zeros(len(words), np.int64), np.zeros(len(words))
        for i, own_counts, own_scores in zip(*(answered.column(c) for c in ("range", "counts", "scores")), strict=True):
            own = by_range[i.as_py()]
            counts[own] = np.frombuffer(own_counts.as_buffer(), np.int64)
            scores[own] = np.frombuffer(own_scores.as_buffer(), np.float32)
        bases = np.log10((counts + 1) / (tokens + types + 1))
        end_base = math.log10((texts + 1) / (tokens + types + 1))
        rows = []
        for both in numbered:
            heads = np.flatnonzero(is_line[both])  # a line's key comes before its words
            own, score = both[~is_line[both]], math.log10(text_end) + len(heads) * math.log10(1 - text_end)
            if len(heads):
                starts = heads - np.arange(len(heads))
                going_on = np.diff(np.append(starts, len(own))) - 1
                apart = np.add.reduceat(scores[own], starts) + going_on * math.log10(1 - line_end) + math.log10(line_end) + afresh
                score += (np.logaddexp(apart * math.log(10), scores[both[heads]] * math.log(10)) / math.log(10)).sum()
            known = np.count_nonzero(counts[own]) + (texts > 0)
            rows.append((len(own) + 1, known, tokens, float(bases[own].sum() + end_base), float(score)))
        columns = zip(*rows, strict=True)
        return pa.table(
            [block.column("doc_id"), *(pa.array(c) for c in columns)],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    answered = asked.groupBy("range").cogroup(merged.groupBy("range")).applyInArrow(
        answer, "range int, block int, counts binary, scores binary"
    )
    scored = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return placed.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, scored)


_NAMES = ["range", "block", "words", "counts"]
_TYPES = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]


def _numbered(block: pa.Table) -> tuple[list[bytes], list[np.ndarray]]:
    """The block's distinct words and keys of lines, and each text as their numbers.

    A key stands for a whole line that has words, and comes before them.
    """
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    texts = []
    for text in block.column("text"):
        tokens: list[bytes] = []
        for line in (text.as_py() or b"").lower().split(b"\n"):
            if words := line.split():
                tokens.append(LINE + xxhash.xxh3_128_hexdigest(b" ".join(words)).encode())
                tokens += words
        texts.append(np.fromiter(map(number.__getitem__, tokens), np.int32, len(tokens)))
    return list(number), texts


def _by_range(words: list[bytes], ranges: int) -> dict[int, list[int]]:
    """The places of ``words`` by range of their hashes, in an order that only the words decide."""
    places: defaultdict[int, list[int]] = defaultdict(list)
    for i in sorted(range(len(words)), key=words.__getitem__):
        places[zlib.crc32(words[i]) % ranges].append(i)
    return places


def _adapt(merged: DataFrame, lattice: Lattice) -> Lattice:
    """One round of expectation and maximisation over every distinct word to learn from."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for own, times in zip(batch.column(0), batch.column(1), strict=True):
                learned = compress(own.as_py().split(b" "), np.frombuffer(times.as_buffer(), np.int64))
                words = [word for word in learned if word[:1] != LINE]
                counts.update(lattice.expect_all(words))
                counts[b""] += len(words)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.float64())], ["piece", "expected"])

    # The result has a row for each piece at most, whatever the size of the corpus.
    rows = merged.select("words", "counts").mapInArrow(expect, "piece binary, expected double").groupBy("piece").agg(F.sum("expected"))
    expected = {bytes(piece): count for piece, count in rows.collect()}
    words = expected.pop(b"", 0.0)
    total = sum(expected.values())
    if not total:
        return lattice
    kept = {p: expected.get(p, 0.0) + (0.01 if len(p) == 1 else 0.0) for p in lattice.pieces}
    total = sum(kept.values())
    return Lattice({p: math.log(c / total) for p, c in kept.items() if c > 1e-3}, min(0.99, words / total))
