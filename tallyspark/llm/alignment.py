"""How two tokenizers cut the same texts, and which of their tokens go together over a corpus.

A byte-level BPE vocabulary (side A) and a SentencePiece model (side B) each cut a text into tokens.
Two tokens of a text are linked if they share a byte. A pair's count is the number of documents that
link it somewhere; a link is a best one if no other partner of its A token counts more.

Counting is external, as the pairs of all documents together fit no machine. Blocks of documents
write their (pair, document) records as compressed sorted runs, one for each digit, a part of the A
ids. Runs of a digit are merged by a heap, which adds up each pair's documents. Pairs lie in order of
their A id, so the merge also finds the highest count of each. The totals then meet the runs again,
and what each run's documents gain from them goes back to their block.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .storage import stored

# How text is split before byte pairs are merged: English endings, letters, digits, signs, spaces.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DIGITS = 64
# Texts are cut into tokens in slices of about this many characters; a longer text is one by itself.
SLICE_SIZE = 1 << 20
# A block of documents is written once it has this many links, or as many documents as 16 bits number.
BLOCK_LINKS = 1 << 22
BLOCK_DOCS = 1 << 16


@dataclass(frozen=True)
class Vocabularies:
    """Both vocabularies as their files' contents, so that executors need no files."""

    ranks: bytes
    model: bytes

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "model": self.model}  # what is derived is made anew

    @cached_property
    def a_bytes(self) -> list[bytes]:
        """The bytes of each A token."""
        pairs = (line.split() for line in self.ranks.splitlines())
        by_id = {int(rank): base64.b64decode(token) for token, rank in pairs}
        return [by_id.get(i, b"") for i in range(max(by_id) + 1)]

    @cached_property
    def b_bytes(self) -> list[bytes]:
        """The bytes of each B token; U+2581 stands for a space."""
        model, pieces = self.pieces, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            pieces.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
        return pieces

    @cached_property
    def words(self) -> tiktoken.Encoding:
        ranks = {token: i for i, token in enumerate(self.a_bytes) if token}
        return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


def read_vocabularies(ranks: str | None = None, model: str | None = None) -> Vocabularies:
    """Read a rank file and a SentencePiece model; by default those in the folder TOKENIZER_DIR names."""
    contents = []
    for path, name in ((ranks, "byte_bpe_50k.tiktoken"), (model, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return Vocabularies(*contents)


@dataclass(frozen=True)
class Aligned:
    """Tokens and groups by document, and for each link its document and its two token ids."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    doc: np.ndarray
    a: np.ndarray
    b: np.ndarray


def align(texts: list[str | None], known: Vocabularies) -> Aligned:
    """Cut texts by both vocabularies, each text after one space, and link tokens that share bytes.

    Texts that are null, empty, or changed by one of the tokenizers have no tokens. ``groups`` are
    the SHA-256 digests of ``a1,a2|b1;a3|b2,b3``: both sides' ids between common token ends.
    """
    texts = [text or "" for text in texts]
    a_ids = [known.words.encode_ordinary(" " + text) for text in texts]
    b_ids = known.pieces.encode(texts, num_threads=1)
    for i, text in enumerate(texts):
        raw = b" " + text.encode()
        same = all(b"".join(map(table.__getitem__, ids)) == raw for table, ids in ((known.a_bytes, a_ids[i]), (known.b_bytes, b_ids[i])))
        if not (text and same):
            a_ids[i], b_ids[i] = [], []
    sides = []
    for ids, table in ((a_ids, known.a_bytes), (b_ids, known.b_bytes)):
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
        sizes = np.fromiter(map(len, table), np.int64, len(table))
        sides.append((counts, flat, np.cumsum(sizes[flat])))
    (n_a, a, a_ends), (n_b, b, b_ends) = sides
    # Both sides cover the same bytes. Between two successive token ends, of either side, lie bytes
    # of exactly one A and one B token: that is one link.
    cut_a, cut_b = np.zeros((2, (a_ends[-1] if len(a) else 0) + 1), bool)
    cut_a[a_ends] = True
    cut_b[b_ends] = True
    ends = np.flatnonzero(cut_a | cut_b)
    end_a, end_b = cut_a[ends], cut_b[ends]
    link_a, link_b = np.cumsum(end_a) - end_a, np.cumsum(end_b) - end_b
    doc_of_a = np.repeat(np.arange(len(texts)), n_a)
    common = end_a & end_b
    n_groups = np.bincount(doc_of_a[link_a[common]], minlength=len(texts))
    return Aligned(n_a, n_b, n_groups, _digests(sides, cut_a & cut_b), doc_of_a[link_a], a[link_a], b[link_b])


def _digests(sides: list[tuple[np.ndarray, np.ndarray, np.ndarray]], common: np.ndarray) -> list[str]:
    """Each text's groups of ids written out and hashed; '' without tokens."""
    (n_a, a, a_ends), (n_b, b, b_ends) = sides
    group = np.cumsum(common) - common  # of a token that ends at this byte
    a_group, b_group = group[a_ends], group[b_ends]
    count = int(common.sum())
    a_before, b_before = (np.append(0, np.cumsum(np.bincount(g, minlength=count))) for g in (a_group, b_group))
    places = np.concatenate([np.arange(len(a)) + b_before[a_group], np.arange(len(b)) + a_before[b_group + 1]])
    ids, marks = np.empty((2, len(places)), np.int64)
    ids[places] = np.concatenate([a, b])
    marks[places] = np.concatenate([np.where(common[ends], ord(last), ord(",")) for ends, last in ((a_ends, "|"), (b_ends, ";"))])
    width = len(str(max(ids.max(initial=0), 1)))
    decimals = np.empty((len(ids), width + 1), np.uint8)
    decimals[:, width] = marks
    for column in range(width):  # leading zeros become NULs, which are taken out below
        power = 10 ** (width - 1 - column)
        shown = (ids >= power) | (power == 1)
        decimals[:, column] = np.where(shown, ids // power % 10 + ord("0"), 0)
    sizes = np.append(0, np.cumsum(np.count_nonzero(decimals, axis=1)))
    written = decimals[decimals != 0].tobytes()
    bounds = sizes[np.append(0, np.cumsum(n_a + n_b))]
    return [hashlib.sha256(written[i : j - 1]).hexdigest() if i < j else "" for i, j in zip(bounds, bounds[1:])]


def align_documents(docs: DataFrame, known: Vocabularies, digits: int = DIGITS, fan_in: int = 256) -> DataFrame:
    """For every row, how its text's tokens align and how common its links are in the corpus.

    Columns: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair counts as much as
    the highest of their A token), count_sum (the pairs' counts, summed over links), groups_sha256.
    Rows without tokens (see :func:`align`) have zeros and an empty digest. Every row counts as a
    document, also one that repeats another's doc_id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)  # two vocabulary files: 1.3 MB
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = to_arrow_schema(StructType.fromDDL(f"doc_id {key}, {BLOCK_COLUMNS}"))
    write = partial(_write_blocks, shared, digits, schema)
    written = stored(docs.select("doc_id", "text").mapInArrow(write, f"doc_id {key}, {BLOCK_COLUMNS}"), "alignment-blocks")
    runs = written.where("digit is not null").select("digit", "block", "pairs", "counts", "docs", "links")
    blocks = runs.where("digit = 0").count()
    totals = stored(_count_pairs(runs.drop("docs", "links"), blocks, fan_in), "alignment-totals")

    # A digit's totals meet its runs in groups of blocks, so that no digit is a single task.
    groups = max(1, -(-blocks // fan_in))
    met = runs.withColumn("share", F.pmod(F.xxhash64("block"), F.lit(groups))).unionByName(
        totals.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))),
        allowMissingColumns=True,
    )
    gains = met.repartition("digit", "share").sortWithinPartitions("digit", "share", F.col("docs").isNotNull()).mapInArrow(
        partial(_gains, len(known.b_bytes)), "block long, docs binary, best binary, sums binary"
    )
    rows = written.where("digit is null").drop("digit", "pairs", "counts", "docs", "links")
    together = rows.unionByName(gains, allowMissingColumns=True)
    result = f"doc_id {key}, {RESULT_COLUMNS}"
    return together.repartition("block").sortWithinPartitions("block", F.col("docs").isNull()).mapInArrow(
        partial(_add_gains, to_arrow_schema(StructType.fromDDL(result))), result
    )


BLOCK_COLUMNS = (
    "block long, place int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "digit int, pairs binary, counts binary, docs binary, links binary"
)
RESULT_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _pack(values: np.ndarray, kind: type) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.astype(kind).tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=0), np.uint32)


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint32), dtype=np.int64)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices whose texts together have about ``SLICE_SIZE`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + SLICE_SIZE
            stop = max(start + 1, min(start + 4096, int(np.searchsorted(ends, limit, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def _write_blocks(shared, digits: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and a row for each digit of each block of documents: its run.

    A run has the block's different pairs, the number of documents of each, and those documents with
    their numbers of links. Pairs are numbers: the A ids that leave the same remainder by ``digits``
    form a digit and are numbered within it; the number is multiplied by the size of B and the B id
    added.
    """
    known = shared.value
    width, part = len(known.b_bytes), -(-len(known.a_bytes) // digits) * len(known.b_bytes)
    block, placed, keys = TaskContext.get().partitionId() << 32, 0, []
    for rows in _slices(batches):
        if placed + rows.num_rows > BLOCK_DOCS or sum(map(len, keys)) >= BLOCK_LINKS:
            yield _table(schema, _runs(block, keys, digits, part))
            block, placed, keys = block + 1, 0, []
        found = align(rows.column(1).to_pylist(), known)
        pairs = found.a % digits * part + found.a // digits * width + found.b
        keys.append(pairs * BLOCK_DOCS + found.doc + placed)
        yield _table(schema, {
            "doc_id": rows.column(0), "block": np.full(rows.num_rows, block), "place": np.arange(placed, placed + rows.num_rows),
            "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups,
            "n_links": np.bincount(found.doc, minlength=rows.num_rows), "groups_sha256": found.groups,
        })
        placed += rows.num_rows
    if keys:
        yield _table(schema, _runs(block, keys, digits, part))


def _table(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    """The named columns, and nulls in all others of the schema."""
    count = len(next(iter(columns.values())))
    arrays = [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(count, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _runs(block: int, keys: list[np.ndarray], digits: int, part: int) -> dict[str, list]:
    keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    links, keys = np.diff(np.append(starts, len(keys))), keys[starts]
    pairs, docs = keys // BLOCK_DOCS, keys % BLOCK_DOCS
    bounds = np.searchsorted(pairs, np.arange(digits + 1) * part)
    rows = {name: [] for name in ("block", "digit", "pairs", "counts", "docs", "links")}
    for digit, (i, j) in enumerate(zip(bounds, bounds[1:])):
        if i < j:
            own = pairs[i:j] - digit * part
            first = np.flatnonzero(np.diff(own, prepend=-1))
            counts = np.diff(np.append(first, j - i))
            packed = _pack_sorted(own[first]), _pack(counts, np.int64), _pack(docs[i:j], np.uint16), _pack(links[i:j], np.uint32)
            for name, value in zip(rows, (block, digit, *packed), strict=True):
                rows[name].append(value)
    return rows


def _count_pairs(runs: DataFrame, blocks: int, fan_in: int) -> DataFrame:
    """Merge each digit's runs, ``fan_in`` blocks at a time, until one run has the totals of all."""
    groups = blocks
    while True:
        groups = max(1, -(-groups // fan_in))
        dealt = runs.withColumn("block", F.pmod(F.xxhash64("block"), F.lit(groups)))
        runs = dealt.repartition("digit", "block").sortWithinPartitions("digit", "block").mapInArrow(_merge, dealt.schema)
        if groups == 1:
            return runs


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (digit, block), rows in groupby(_rows(batches), itemgetter("digit", "block")):
        waiting = []
        for row in rows:
            waiting.append((_unpack_sorted(row["pairs"]), _unpack(row["counts"], np.int64)))
            if len(waiting) == 64:  # what is held stays within the digit's different pairs, 64 times
                waiting = [merge_runs(waiting)]
        pairs, counts = merge_runs(waiting)
        merged = {"digit": digit, "block": block, "pairs": _pack_sorted(pairs), "counts": _pack(counts, np.int64)}
        yield pa.RecordBatch.from_pylist([merged], pa.schema(
            [("digit", pa.int32()), ("block", pa.int64()), ("pairs", pa.binary()), ("counts", pa.binary())]
        ))


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted runs of (pair, count) as one, equal pairs added up."""
    # The heap sees each pair with the number of its run, which tells whose count comes next.
    heads = [(pairs * len(runs) + i).tolist() for i, (pairs, _) in enumerate(runs)]
    merged = np.fromiter(heapq.merge(*heads), np.int64, sum(map(len, heads)))
    pairs, source = merged // len(runs), merged % len(runs)
    counts = np.empty(len(merged), np.int64)
    for i, (_, own) in enumerate(runs):
        counts[source == i] = own
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _gains(width: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each run's documents gain from a digit's totals, which come before the digit's runs."""
    for row in _rows(batches):
        pairs = _unpack_sorted(row["pairs"])
        counts = _unpack(row["counts"], np.int64)
        if row["docs"] is None:
            known, totals = pairs, counts
            starts = np.flatnonzero(np.diff(pairs // width, prepend=-1))  # where an A id's pairs begin
            highest = np.repeat(np.maximum.reduceat(totals, starts), np.diff(np.append(starts, len(pairs))))
            best = totals == highest
            continue
        at = np.repeat(np.searchsorted(known, pairs), counts)
        docs, links = _unpack(row["docs"], np.uint16), _unpack(row["links"], np.uint32).astype(np.int64)
        n_best, count_sum = np.zeros((2, int(docs.max()) + 1), np.int64)
        np.add.at(n_best, docs, links * best[at])
        np.add.at(count_sum, docs, links * totals[at])
        touched = np.flatnonzero(count_sum)
        gained = _pack(touched, np.uint16), _pack(n_best[touched], np.int64), _pack(count_sum[touched], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["block"]]), *[pa.array([data]) for data in gained]], ["block", "docs", "best", "sums"]
        )


def _add_gains(schema: pa.Schema, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with what they gained from all digits; a block's gains come before its documents."""
    current, totals = None, np.zeros((2, BLOCK_DOCS), np.int64)
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        is_doc = batch.column("docs").is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(is_doc) != 0)) + 1
        for i, j in zip([0, *cuts], [*cuts, len(blocks)]):
            if blocks[i] != current:
                current = blocks[i]
                totals[:] = 0
            if is_doc[i]:
                rows = batch.slice(i, j - i)
                columns = dict(zip(rows.schema.names, rows.columns, strict=True))
                columns["n_best"], columns["count_sum"] = totals[:, rows.column("place").to_numpy()]
                yield _table(schema, columns)
            else:
                for row in _rows([batch.slice(i, j - i).select(["docs", "best", "sums"])]):
                    totals[:, _unpack(row["docs"], np.uint16)] += [_unpack(row["best"], np.int64), _unpack(row["sums"], np.int64)]
