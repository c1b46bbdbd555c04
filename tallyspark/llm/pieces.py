"""SentencePiece encoding and decoding that splits even a single giant text over many tasks.

The best segmentation of a text is a max-plus recursion. A chunk of text acts on it as a matrix:
entry (a, b) is the best score of the chunk's pieces if the piece before reaches a characters into
the chunk, and the chunk's last piece reaches b characters into the next. All chunks compute their
matrices at once. Matrices of neighbours are multiplied, which gives one for each group of chunks; the
groups of a text settle the states between them, then each group those between its chunks, and each
chunk finds its own pieces, knowing its two states. No task holds the matrices of a whole giant text.

Within a chunk most of the work is shared: no piece continues past the start of a run of spaces or
over a line feed, so the text between is segmented once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lattice import PieceIndex, by_length, codes
from .storage import stored
from .vocabulary import SPACE

CHUNK = 1 << 15  # characters; longer texts are split
GROUP = 256  # neighbouring chunks whose matrices are combined
REMEMBERED = 300_000
TOGETHER = 1 << 22  # bytes of text whose new units are segmented at once
NEVER = float("-inf")
LITERAL = "\ud800"  # a SPACE character of the text itself; no valid text has a lone surrogate
UNIT = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")


class Pieces:
    """The vocabulary: pieces with scores, and the ids of its 256 byte pieces."""

    def __init__(self, vocabulary: list[tuple[str, float]], first_byte: int = 3):
        self.texts = [piece.replace(SPACE, " ").encode() for piece, _ in vocabulary]
        self.texts[first_byte : first_byte + 256] = [bytes([i]) for i in range(256)]
        self.first_byte = first_byte
        self.known = {piece: (i, score) for i, (piece, score) in enumerate(vocabulary) if piece}
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in self.known):
            raise ValueError("pieces must not go on after a line feed or with a space after other text")
        # Every beginning of a piece; those that are none themselves have no id.
        self.begins = dict.fromkeys((piece[:i] for piece in self.known for i in range(1, len(piece))), (-1, NEVER)) | self.known
        self.reach = max(map(len, self.known), default=1)
        self.byte_score = min((score for _, score in self.known.values()), default=0.0) - 10
        self.index = PieceIndex(list(self.known), (score for _, score in self.known.values()))
        self.ids = np.array([i for i, _ in self.known.values()], np.int32)
        self.units: dict[str, bytes] = {}  # ids as the bytes of 32-bit integers

    def best(self, text: str, start: int, limit: int) -> tuple[list[float], list[tuple[int, int]]]:
        """Best scores of reaching each position from ``start`` with pieces that begin before
        ``limit``, and the way there: where the last piece began, and its id (-1: in bytes)."""
        scores = [NEVER] * (min(len(text), limit + self.reach - 1) + 1)
        ways = [(0, -1)] * len(scores)
        scores[start] = 0.0
        begins, stop = self.begins, len(scores)
        for i in range(start, min(limit, len(text))):
            if (here := scores[i]) == NEVER:
                continue
            if here + self.byte_score > scores[i + 1]:
                scores[i + 1], ways[i + 1] = here + self.byte_score, (i, -1)
            for end in range(i + 1, stop):
                if (found := begins.get(text[i:end])) is None:
                    break
                if (score := here + found[1]) > scores[end]:
                    scores[end], ways[end] = score, (i, found[0])
        return scores, ways

    def trace(self, text: str, ways: list[tuple[int, int]], start: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > start:
            begin, piece = ways[end]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += self.spelled(text[begin])
            end = begin
        return ids[::-1]

    def spelled(self, character: str) -> list[int]:
        """Ids of the character's bytes, last byte first."""
        character = SPACE if character == LITERAL else " " if character == SPACE else character
        return [self.first_byte + byte for byte in reversed(character.encode())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts whose spaces are marked."""
        if len(self.units) >= REMEMBERED:
            self.units.clear()
        split = [UNIT.findall(text) for text in texts]
        self.learn(set(chain.from_iterable(split)).difference(self.units))
        return [np.frombuffer(b"".join(map(self.units.__getitem__, units)), np.int32) for units in split]

    def learn(self, units: set[str]) -> None:
        """Segment new units, most of them all at once."""
        for _, group in by_length(units):
            pieces, whole = self.index.best(codes(group))
            used = pieces.T >= 0
            ids = self.ids[pieces.T[used]].tobytes()
            ends = (4 * np.cumsum(used.sum(1))).tolist()
            self.units.update((unit, ids[a:b]) for unit, a, b, ok in zip(group, [0, *ends], ends, whole.tolist()) if ok)
        for unit in units.difference(self.units):  # very long, or with characters that no piece has
            ways = self.best(unit, 0, len(unit))[1]
            self.units[unit] = np.array(self.trace(unit, ways, 0, len(unit)), np.int32).tobytes()

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The matrix of a chunk of ``size`` characters; ``text`` shows what follows it as well.

        What all ways share would add the same to every entry, and is left out.
        """
        out = np.full((self.reach, self.reach), -np.inf)
        cuts = [m.start() for m in UNIT.finditer(text, 0, size) if m.start() >= self.reach and _is_cut(text, m.start())]
        if not cuts:
            for a in range(min(self.reach, size + 1)):
                ends = self.best(text, a, size)[0][size:]
                out[a, : len(ends)] = ends
            return out
        # All ways meet at the first and last cut, so only the outer parts depend on the states.
        first, last = cuts[0], cuts[-1]
        ends = np.array(self.best(text[last:], 0, size - last)[0][size - last :])
        for a in range(self.reach):
            out[a, : len(ends)] = self.best(text[:first], a, first)[0][first] + ends
        return out

    def between(self, text: str, size: int, a: int, b: int) -> np.ndarray:
        """Ids of the pieces that begin in the chunk, between its two boundary states."""
        cuts = [m.start() for m in UNIT.finditer(text, 0, size) if m.start() >= max(a, 1) and _is_cut(text, m.start())]
        last = cuts[-1] if cuts else a
        scores, ways = self.best(text[last:], 0, size - last)
        tail = self.trace(text[last:], ways, 0, size - last + b)
        if not cuts:
            return np.array(tail, np.int32)
        head_ways = self.best(text[: cuts[0]], a, cuts[0])[1]
        head = self.trace(text, head_ways, a, cuts[0])
        return np.concatenate([np.array(head, np.int32), *self.encode([text[cuts[0] : last]]), np.array(tail, np.int32)])


def _is_cut(text: str, i: int) -> bool:
    """Can no piece hold both the character at ``i`` and the one before?"""
    return text[i] == "\n" or text[i - 1] == "\n" or (text[i] == SPACE and text[i - 1] != SPACE)


def marked(text: str | None) -> str:
    """The text as the vocabulary sees it: with a space in front, and all spaces marked."""
    return SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE) if text else ""


def encode_documents(docs: DataFrame, vocabulary: list[tuple[str, float]], chunk: int = CHUNK) -> DataFrame:
    """doc_id and ``ids``, the best segmentation of every row's whole text into pieces.

    Characters that no piece covers become byte pieces. Null and empty texts have no ids. Rows
    that repeat a doc_id are encoded each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part_of = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // TOGETHER
            for start, stop in pairwise([*np.flatnonzero(np.diff(part_of, prepend=-1)), batch.num_rows]):
                part = batch.slice(start, stop - start)
                ids = shared.value.encode([marked(text.as_py()) for text in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(ids)], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    usual = rows.where(F.length("text") < chunk).mapInArrow(encode, "doc_id long, ids array<int>")
    return usual.unionByName(_encode_giants(rows.where(F.length("text") >= chunk), shared, chunk))


def _encode_giants(rows: DataFrame, shared, chunk: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, digest, text in zip(*batch.columns, strict=True):
                text = marked(text.as_py())
                for part, start in enumerate(range(0, len(text), chunk)):
                    own = text[start : start + chunk + shared.value.reach]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id.as_py()], pa.int64()), pa.array([digest.as_py()]), pa.array([part], pa.int32()),
                         pa.array([min(chunk, len(text) - start)], pa.int32()), pa.array([own.encode("utf-8", "surrogatepass")], pa.binary())],
                        ["doc_id", "digest", "part", "size", "text"],
                    )

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = [
                shared.value.transfer(text.as_py().decode("utf-8", "surrogatepass"), size).tobytes()
                for size, text in zip(batch.column("size").to_pylist(), batch.column("text"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(matrices, pa.binary())], ["doc_id", "digest", "part", "matrix"])

    def combine(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        matrix = combined(_matrices(group, shared.value.reach))
        return group.slice(0, 1).select(["doc_id", "digest", "part_group"]).append_column("matrix", pa.array([matrix.tobytes()], pa.binary()))

    def between_groups(document: pa.Table) -> pa.Table:
        document = document.sort_by("part_group")
        states = boundary_states(_matrices(document, shared.value.reach), 0, 0)
        return _with_states(document.select(["doc_id", "digest", "part_group"]), states)

    def within_group(group: pa.Table, bounds: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        states = boundary_states(_matrices(group, shared.value.reach), bounds["a"][0].as_py(), bounds["b"][0].as_py())
        return _with_states(group.select(["doc_id", "digest", "part"]), states)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, text, a, b = (batch.column(name).to_pylist() for name in ("size", "text", "a", "b"))
            ids = [shared.value.between(t.decode("utf-8", "surrogatepass"), *own) for t, *own in zip(text, size, a, b, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "digest", "part", "copies")), _lists(ids)], ["doc_id", "digest", "part", "copies", "ids"])

    key = "doc_id long, digest string, part int"
    rows = rows.select("doc_id", F.sha2("text", 256).alias("digest"), "text")
    copies = rows.groupBy("doc_id", "digest").agg(F.count("*").alias("copies")).withColumnsRenamed({"doc_id": "own_id", "digest": "own"})
    parts = rows.mapInArrow(cut, f"{key}, size int, text binary").dropDuplicates(["doc_id", "digest", "part"])
    matrices = stored(parts.mapInArrow(transfer, f"{key}, matrix binary"), "piece-matrices").withColumn("part_group", F.floor(F.col("part") / GROUP).cast("int"))
    group = ["doc_id", "digest", "part_group"]
    of_group = "doc_id long, digest string, part_group int"
    combined_ones = matrices.groupBy(*group).applyInArrow(combine, f"{of_group}, matrix binary")
    outer = combined_ones.groupBy("doc_id", "digest").applyInArrow(between_groups, f"{of_group}, a int, b int")
    bounds = matrices.groupBy(*group).cogroup(outer.groupBy(*group)).applyInArrow(within_group, f"{key}, a int, b int")
    bounds = bounds.toDF("of_id", "of", "of_part", "a", "b")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of")) & (F.col("part") == F.col("of_part"))
    traced = (
        parts.join(bounds, same).join(copies, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own")))
        .select("doc_id", "digest", "part", "size", "text", "a", "b", "copies").mapInArrow(trace, f"{key}, copies long, ids array<int>")
    )
    whole = traced.groupBy("doc_id", "digest", "copies").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    return whole.select("doc_id", F.flatten("parts.ids").alias("ids"), F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "ids")


def _matrices(rows: pa.Table, reach: int) -> list[np.ndarray]:
    return [np.frombuffer(matrix.as_buffer()).reshape(reach, reach) for matrix in rows.column("matrix")]


def _with_states(rows: pa.Table, states: list[int]) -> pa.Table:
    return rows.append_column("a", pa.array(states[:-1], pa.int32())).append_column("b", pa.array(states[1:], pa.int32()))


def combined(matrices: list[np.ndarray]) -> np.ndarray:
    """The max-plus product: what successive stretches of text do together, whatever the grouping."""
    while len(matrices) > 1:
        pairs = [(left[:, :, None] + right[None, :, :]).max(1) for left, right in zip(matrices[::2], matrices[1::2])]
        matrices = pairs + matrices[len(pairs) * 2 :]
    return matrices[0]


def boundary_states(matrices: list[np.ndarray], start: int, end: int) -> list[int]:
    """The best states between stretches of text, from the state before the first to that after the last."""
    scores, came = np.full(len(matrices[0]), -np.inf), []
    scores[start] = 0
    for matrix in matrices:
        ways = scores[:, None] + matrix
        came.append(ways.argmax(0))
        scores = ways.max(0)
    states = [end]
    for back in reversed(came):
        states.append(int(back[states[-1]]))
    return states[::-1]


def decode_documents(encoded: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids stand for; null and no ids give ""."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(vocabulary).texts)  # a few hundred KB

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_of = shared.value.__getitem__
        for batch in batches:
            own = (() if ids.values is None else ids.values.to_numpy(zero_copy_only=False).tolist() for ids in batch.column(1))
            texts = [b"".join(map(texts_of, ids))[1:].decode("utf-8", "replace") for ids in own]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*arrays, np.zeros(0, np.int32)])))
