"""Remove byte strings that an earlier document holds, with suffix order and backward extension.

Only strings that share a seed can be equal. The seed of a string of ``length`` bytes is its
substring of ``SEED`` bytes with the smallest hash; neighbouring strings mostly have the same one,
so a stretch of them is handled at once. Stretches whose seed occurs nowhere else are done. The
others meet, each distinct stretch once for a block of documents, in a task for their range of
seeds. There, the stretches' suffixes are put in order, and intervals of suffixes that begin alike
are extended backwards through the Burrows-Wheeler transform, all intervals of one prefix length
at a time: where two neighbours in the order stop agreeing, their common prefix is known. The
expansion ends at ``length``; the intervals left are the strings that occur more than once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import blocks
from .wordhash import BYTE_VALUES, mix, powers, text_slices, windows

BLOCK_BYTES = 1 << 23
SEED = 26
STRETCH = 25  # strings handled together, at most
END = 0xFF  # ends a stretch; no UTF-8 text has this byte


def remove_repeated_strings(docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: its text without what documents before it hold.

    Texts are UTF-8 bytes, a null text is empty. Every byte goes that is part of a string of
    ``length`` bytes which also starts in a document of smaller doc_id. Strings never cross
    documents and are judged on the input, not on what is left. Rows that repeat a doc_id count as
    documents following each other in order of text. Columns: doc_id, n_bytes, n_removed, spans
    (removed runs as start and length in bytes), kept (the remaining bytes).
    """
    if length <= SEED:
        raise ValueError(f"length must be over {SEED}")
    placed, count = blocks.in_blocks(docs, block_bytes)
    ranges = max(16, 2 * count)

    def offer_seeds(block: pa.Table) -> pa.Table:
        seeds = np.unique(_stretches(blocks.in_order(block), length).seeds)
        return blocks.offers(block.column("block")[0].as_py(), seeds, ranges)

    def offer_stretches(block: pa.Table, answered: pa.Table) -> pa.Table:
        found = _shared(_stretches(blocks.in_order(block), length), answered, ranges, length)
        return _pack_stretches(block.column("block")[0].as_py(), found, ranges, length)

    def remove(block: pa.Table, answered: pa.Table) -> pa.Table:
        ordered = blocks.in_order(block)
        seeds, strings = (answered.filter(pc.equal(answered.column("kind"), kind)) for kind in (0, 1))
        found = _shared(_stretches(ordered, length), seeds, ranges, length)
        return _documents(ordered, _gone(found, strings, ranges, length), found.bounds)

    # The texts are shuffled once; all three uses of the grouped documents read the same files.
    seed_answers = placed.groupBy("block").applyInArrow(offer_seeds, blocks.OFFERS).groupBy("range").applyInArrow(
        blocks.answer_shared, blocks.ANSWERS
    )
    string_answers = (
        placed.groupBy("block").cogroup(seed_answers.groupBy("block")).applyInArrow(offer_stretches, STRETCHES)
        .groupBy("range").applyInArrow(lambda offered: _answer_strings(offered, length), blocks.ANSWERS)
    )
    answered = seed_answers.withColumn("kind", F.lit(0)).unionByName(string_answers.withColumn("kind", F.lit(1)))
    return placed.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, spans array<struct<start:int,length:int>>, kept binary"
    )


STRETCHES = "range int, block int, seeds binary, lengths binary, documents binary, text binary"


@dataclass
class Stretches:
    """Runs of neighbouring strings with one seed: where they start in the block, and how many."""

    text: np.ndarray
    bounds: np.ndarray  # where the block's documents begin, and the end
    seeds: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    documents: np.ndarray
    first: np.ndarray | None = None  # of equal stretches, the one in the first document
    distinct: np.ndarray | None = None  # those firsts, by seed


def _stretches(ordered: pa.Table, length: int) -> Stretches:
    texts, bounds = [np.zeros(0, np.uint8)], [0]
    parts: list[tuple[np.ndarray, ...]] = []
    for column in ordered.column("text").chunks:
        for _, raw, offsets in text_slices(column):
            base, document = bounds[-1], len(bounds) - 1
            texts.append(raw)
            bounds += (offsets[1:] + base).tolist()
            least = mix(windows(BYTE_VALUES[raw], SEED))
            if len(raw) < length:
                continue
            # The smallest of the length - SEED + 1 hashes from each start on, by doubling.
            span, wanted = 1, length - SEED + 1
            while 2 * span <= wanted:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            if span < wanted:
                least = np.minimum(least[: len(raw) - length + 1], least[wanted - span :])
            lengths = np.diff(offsets)
            owner = np.repeat(np.arange(len(lengths)), lengths)[: len(least)]
            inside = np.arange(len(least)) + length <= offsets[1:][owner]
            new = np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1]))
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(least)))
            starts, counts = starts[inside[starts]], counts[inside[starts]]
            pieces = -(-counts // STRETCH)  # long ones, as in text that repeats itself, are cut
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(starts, pieces) + piece * STRETCH
            counts = np.minimum(np.repeat(counts, pieces) - piece * STRETCH, STRETCH)
            # Smallest hashes are small: mixed again, seeds spread evenly over the ranges.
            parts.append((mix(least[starts]), starts + base, counts, owner[starts] + document))
    merged = [np.concatenate(p) for p in zip(*parts, strict=True)] or [np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3]
    return Stretches(np.concatenate(texts), np.array(bounds), *merged)


def _shared(found: Stretches, answered: pa.Table, ranges: int, length: int) -> Stretches:
    """Only the stretches whose seed occurs elsewhere, with equal ones within the block matched."""
    seeds, of, times = np.unique(found.seeds, return_inverse=True, return_counts=True)
    keep = (blocks.answers(seeds, answered, ranges) | (times > 1))[of]
    starts, counts, documents, seeds = found.starts[keep], found.counts[keep], found.documents[keep], found.seeds[keep]
    prints = counts.astype(np.uint64)
    for i, power in enumerate(powers(length + STRETCH)):
        inside = i < counts + length - 1
        prints[inside] += BYTE_VALUES[found.text[starts[inside] + i]] * power
    order = np.lexsort((starts, prints, seeds))
    new = np.append(True, (prints[order][1:] != prints[order][:-1]) | (seeds[order][1:] != seeds[order][:-1]))[: len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return Stretches(found.text, found.bounds, seeds, starts, counts, documents, first, order[new])


def _pack_stretches(block: int, found: Stretches, ranges: int, length: int) -> pa.Table:
    """The distinct stretches, one row for each range of seeds."""
    parts = np.append(np.searchsorted(found.seeds[found.distinct], blocks.range_starts(ranges)), len(found.distinct))
    rows = []
    for i, (a, b) in enumerate(zip(parts[:-1], parts[1:], strict=True)):
        if b > a:
            own = found.distinct[a:b]
            sizes = found.counts[own] + length - 1
            places = np.arange(sizes.sum()) + np.repeat(found.starts[own] - np.cumsum(sizes) + sizes, sizes)
            rows.append((i, block, blocks.pack(found.seeds[own]), sizes.astype(np.int32).tobytes(), found.documents[own].astype(np.int32).tobytes(), found.text[places].tobytes()))
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["range", "block", "seeds", "lengths", "documents", "text"])


def _answer_strings(offered: pa.Table, length: int) -> pa.Table:
    """For each stretch, one bit for each of its strings: does an earlier document hold it?"""
    lengths = [np.frombuffer(x.as_buffer(), np.int32).astype(np.int64) for x in offered.column("lengths")]
    sizes = np.concatenate(lengths)
    blocks_of = np.repeat(offered.column("block").to_numpy(), [len(x) for x in lengths]).astype(np.int64)
    documents = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in offered.column("documents")])
    age = (blocks_of << 32) | documents
    text = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in offered.column("text")])
    # Each stretch is followed by an END byte.
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(len(text) + len(sizes), END, np.uint8)
    joined[np.arange(len(text)) + np.repeat(np.arange(len(sizes)), sizes)] = text
    # Equal stretches from several blocks stay as one, the oldest; the others are repeats throughout.
    prints = np.add.reduceat(BYTE_VALUES[text] * powers(int(sizes.max()))[np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)], np.cumsum(sizes) - sizes)
    seeds = np.concatenate([blocks.unpack(x.as_py()) for x in offered.column("seeds")])
    order = np.lexsort((age, sizes, prints, seeds))
    prints, ordered_sizes, ordered_seeds = prints[order], sizes[order], seeds[order]
    new = np.append(True, (prints[1:] != prints[:-1]) | (ordered_sizes[1:] != ordered_sizes[:-1]) | (ordered_seeds[1:] != ordered_seeds[:-1]))
    bits = np.full(len(sizes), (1 << STRETCH) - 1, np.uint32)
    bits[order[new]] = 0
    # A seed with one stretch left has nothing more to compare.
    _, of, times = np.unique(ordered_seeds[new], return_inverse=True, return_counts=True)
    oldest = order[new][times[of] > 1]
    if len(oldest):
        spans = sizes[oldest] + 1
        owner = np.repeat(np.arange(len(oldest)), spans)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(spans) - spans, spans)
        suffixes, alike = common_prefixes(joined[inside + starts[oldest][owner]], length)
        heads = np.flatnonzero(~alike)
        ages = age[oldest][owner[suffixes]]
        repeated = ages > np.repeat(np.minimum.reduceat(ages, heads), np.diff(np.append(heads, len(suffixes))))
        hits = suffixes[repeated]
        hits = hits[inside[hits] + length < spans[owner[hits]]]
        np.bitwise_or.at(bits, oldest[owner[hits]], np.uint32(1) << inside[hits].astype(np.uint32))
    ends = np.cumsum([len(x) for x in lengths])[:-1]
    answer = [part.tobytes() for part in np.split(bits, ends)]
    return pa.table([offered.column("range"), offered.column("block"), pa.array(answer, pa.binary())], ["range", "block", "bits"])


def common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` (read as a ring) in order, and whether each begins with the same
    ``length`` bytes as the one before it."""
    count = len(text)
    rank = text.astype(np.int64)
    for step in range(1, 7):  # the first seven bytes as one number
        rank = (rank << 8) | np.roll(text, -step)
    depth = 7
    while True:
        order = np.argsort(rank)
        rank[order] = np.cumsum(np.append(False, rank[order][1:] != rank[order][:-1]))
        if depth > length:
            break
        known, by_known = depth, rank
        rank = rank * count + np.roll(rank, -depth)
        depth *= 2
    order = order.astype(np.int32)
    # The sort has compared ``known`` bytes on its way: the intervals to begin with.
    alike = np.append(False, by_known[order][1:] == by_known[order][:-1])
    # Row j of the order, without its first byte, is row following[j]: the transform read backwards.
    following = np.argsort(text[order - 1], kind="stable").astype(np.int32)
    rows = np.flatnonzero(alike).astype(np.int32)
    lower, upper = following[rows - 1], following[rows]
    for _ in range(known, length):
        interval = np.cumsum(~alike, dtype=np.int32)
        # Extend every interval by every byte that precedes it: neighbours that share the byte stay
        # together if what follows it lay in one interval.
        stay = interval[upper] == interval[lower]
        alike[rows[~stay]] = False
        rows, lower, upper = rows[stay], lower[stay], upper[stay]
    return order, alike


def _gone(found: Stretches, answered: pa.Table, ranges: int, length: int) -> np.ndarray:
    """Which bytes of the block are part of a string that an earlier document holds."""
    parts = np.searchsorted(found.seeds[found.distinct], blocks.range_starts(ranges))
    bits = np.zeros(len(found.seeds), np.uint32)
    for i, answer in zip(answered.column("range").to_pylist(), answered.column("bits"), strict=True):
        own = np.frombuffer(answer.as_buffer(), np.uint32)
        bits[found.distinct[parts[i] : parts[i] + len(own)]] = own
    bits = bits[found.first]
    bits[found.documents > found.documents[found.first]] = (1 << STRETCH) - 1
    change = np.zeros(len(found.text) + 1, np.int8)
    for i in range(STRETCH):
        hits = found.starts[(i < found.counts) & (bits >> np.uint32(i) & np.uint32(1)).astype(bool)] + i
        change[hits] += 1
        change[hits + length] -= 1
    return np.cumsum(change[:-1], dtype=np.int16) > 0


def _documents(ordered: pa.Table, gone: np.ndarray, bounds: np.ndarray) -> pa.Table:
    removed, spans, kept = [], [], []
    for text, start, stop in zip(ordered.column("text"), bounds[:-1], bounds[1:], strict=True):
        own, text = gone[start:stop], text.as_py() or b""
        removed.append(int(own.sum()))
        spans.append([])
        if removed[-1]:
            edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            spans[-1] = [{"start": int(a), "length": int(b - a)} for a, b in edges]
            text = np.frombuffer(text, np.uint8)[~own].tobytes()
        kept.append(text)
    return pa.table(
        [ordered.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64()),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))), pa.array(kept, pa.binary())],
        ["doc_id", "n_bytes", "n_removed", "spans", "kept"],
    )
