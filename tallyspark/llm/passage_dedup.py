"""Remove passages that repeat earlier text, by a relative Lempel-Ziv parse of every document.

The corpus is cut into blocks of documents, and the index of the blocks tells where each run of
``length`` words first occurs. A document is then factored greedily: from the first run that has
an earlier source, the factor is the longest stretch that continues one of the sources found for
its runs. The runs across the factor's end are tried next, so that no repeat is lost where two
factors meet. Words outside all factors stay.

A run's source is its first occurrence, so a factor may end before a later occurrence would.
Fingerprints have 64 bits. Runs that share one count as equal only if 32 bits of a second,
independent hash agree too: among n runs, about n^2 / 2^97 pairs match by chance.
"""

from __future__ import annotations

from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import blocks
from .wordhash import OTHER_VALUES, text_slices, windows, word_hashes

BLOCK_BYTES = 1 << 24


def remove_repeated_passages(docs: DataFrame, length: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: its text without the passages that occur earlier.

    A run of ``length`` words is a repeat if the same words start earlier, in a document of a
    smaller doc_id or further up in the same one; every word in such a run goes. Runs are judged
    on the input, not on what is left. Words are separated by ASCII white space and compared as
    they are; a null text has none. Rows repeating a doc_id follow each other in order of text.
    Columns: doc_id, n_words, n_removed, factors (start and length in words, and the source: doc_id,
    null if it has none, and start; factors may overlap), kept_text (words joined by one space).
    """
    placed, count = blocks.in_blocks(docs, block_bytes)
    ranges = max(16, 2 * count)

    def index(block: pa.Table) -> pa.Table:
        return blocks.offers(block.column("block")[0].as_py(), _runs(blocks.in_order(block), length).distinct, ranges)

    def locate(block: pa.Table, shared: pa.Table) -> pa.Table:
        ordered = blocks.in_order(block)
        runs = _runs(ordered, length)
        found = blocks.answers(runs.distinct, shared, ranges)
        places = _sources(ordered, runs, runs.first[found])
        places["check"] = runs.checks[found]
        return blocks.offers(block.column("block")[0].as_py(), runs.distinct[found], ranges, places)

    def remove(block: pa.Table, answered: pa.Table) -> pa.Table:
        ordered = blocks.in_order(block)
        runs = _runs(ordered, length)
        located = answered.column("located")
        found = np.flatnonzero(blocks.answers(runs.distinct, answered.filter(pc.invert(located)), ranges))
        answered = answered.filter(located)
        found = found[blocks.answers(runs.distinct[found], answered, ranges)]
        earlier = np.full(len(runs.distinct) + 1, -1)
        earlier[found] = np.arange(len(found))
        starts = np.flatnonzero(runs.later | (earlier[runs.of_run] >= 0))
        of_start = runs.of_run[starts]
        sources = _sources(ordered, runs, runs.first[of_start])
        elsewhere = earlier[of_start] >= 0
        sources[elsewhere] = blocks.sources(answered)[earlier[of_start[elsewhere]]]
        return _documents(ordered, runs.bounds, *_factors(starts, sources, runs.bounds, length))

    # All uses of the grouped documents share one shuffle of the texts.
    offered = placed.groupBy("block").applyInArrow(index, blocks.OFFERS)
    shared = offered.groupBy("range").applyInArrow(blocks.answer_shared, blocks.ANSWERS)
    places = placed.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(locate, blocks.OFFERS)
    sources = places.groupBy("range").applyInArrow(blocks.answer_sources, blocks.SOURCE_ANSWERS)
    answered = shared.withColumn("located", F.lit(False)).unionByName(
        sources.withColumn("located", F.lit(True)), allowMissingColumns=True
    )
    return placed.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, "
        "factors array<struct<start:int,length:int,source_id:long,source_start:int>>, kept_text string"
    )


class _Runs(NamedTuple):
    """A block's runs of words."""

    distinct: np.ndarray  # fingerprints, ascending
    checks: np.ndarray  # their second hashes
    first: np.ndarray  # where each first starts
    of_run: np.ndarray  # for each run in text order, its place among them; runs that would cross documents have the one after the last
    later: np.ndarray  # for each run in text order, whether it came up before
    bounds: np.ndarray  # where each document's words begin


def _runs(ordered: pa.Table, length: int) -> _Runs:
    found, others, bounds = [], [], [0]
    for column in ordered.column("text").chunks:
        for _, raw, offsets in text_slices(column):
            words, own = word_hashes(raw, offsets)
            others.append(word_hashes(raw, offsets, byte_values=OTHER_VALUES)[0])
            bounds += (own[1:] + bounds[-1]).tolist()
            found.append(words)
    bounds = np.array(bounds)
    words = np.concatenate([*found, np.zeros(0, np.uint64)])
    runs = windows(words, length)
    checks = (windows(np.concatenate([*others, np.zeros(0, np.uint64)]), length) >> np.uint64(32)).astype(np.uint32)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(runs)]
    whole = np.flatnonzero(np.arange(len(runs)) + length <= ends)
    order = whole[np.argsort(runs[whole], kind="stable")]
    first = np.append(True, runs[order][1:] != runs[order][:-1])[: len(order)]
    unlike = np.append(True, checks[order][1:] != checks[order][:-1])[: len(order)]
    if (unlike & ~first).any():  # different runs with one fingerprint
        order = whole[np.lexsort((checks[whole], runs[whole]))]
        first = np.append(True, (runs[order][1:] != runs[order][:-1]) | (checks[order][1:] != checks[order][:-1]))
    distinct = runs[order[first]]
    of_run, later = np.full(len(runs), len(distinct)), np.zeros(len(runs), bool)
    of_run[order] = np.cumsum(first) - 1
    later[order] = ~first
    return _Runs(distinct, checks[order[first]], order[first], of_run, later, bounds)


def _sources(ordered: pa.Table, runs: _Runs, starts: np.ndarray) -> np.ndarray:
    """The document and the place there of runs that start at these words of the block."""
    document = np.searchsorted(runs.bounds, starts, "right") - 1
    ids = ordered.column("doc_id")
    out = np.zeros(len(starts), blocks.SOURCE)
    out["doc_id"] = ids.fill_null(0).to_numpy()[document]
    place = starts - runs.bounds[document]
    out["start"] = np.where(ids.is_null().to_numpy()[document], -1 - place, place)
    return out


def _factors(starts: np.ndarray, sources: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy factors: where they start and end in the block, and their sources.

    ``starts`` are the repeated runs, ascending, each with its source.
    """
    if not len(starts):
        return starts, starts, sources
    # Runs that go on where another's source does, without a gap, are one match.
    document = np.searchsorted(bounds, starts, "right") - 1
    place = np.where(sources["start"] < 0, -1 - sources["start"].astype(np.int64), sources["start"])
    keys = (starts, place - starts, sources["start"] < 0, sources["doc_id"], document)
    order = np.lexsort(keys)
    breaks = np.diff(starts[order]) > length
    for key in keys[1:]:
        breaks |= key[order][1:] != key[order][:-1]
    heads = np.flatnonzero(np.append(True, breaks))
    first, end = starts[order[heads]], starts[order[np.append(heads[1:], len(order)) - 1]] + length
    by_start = np.argsort(first, kind="stable")
    first, end, source = first[by_start], end[by_start], sources[order[heads]][by_start]
    # Of the matches that begin up to each one's start, the one that reaches farthest.
    reach = np.maximum.accumulate(end)
    farthest = np.maximum.accumulate(np.where(end == reach, np.arange(len(end)), 0))
    best = farthest[np.searchsorted(first, starts, "right") - 1]
    following = np.searchsorted(starts, end[best] - length, "right").tolist()
    chosen, run = [], 0
    while run < len(starts):
        chosen.append(run)
        run = following[run]  # the next repeated run that the factor does not hold whole
    begin, best = starts[chosen], best[chosen]
    skipped = (begin - first[best]).astype(np.int32)
    source = source[best]
    source["start"] += np.where(source["start"] < 0, -skipped, skipped)
    return begin, end[best], source


def _documents(ordered: pa.Table, bounds: np.ndarray, begin: np.ndarray, end: np.ndarray, sources: np.ndarray) -> pa.Table:
    change = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    gone = np.cumsum(change) > 0
    removed, kept = [], []
    for text, start, stop in zip(ordered.column("text"), bounds[:-1], bounds[1:], strict=True):
        own, words = gone[start:stop], (text.as_py() or b"").split()
        removed.append(int(own.sum()))
        kept.append(b" ".join(compress(words, ~own) if removed[-1] else words))
    document = np.searchsorted(bounds, begin, "right") - 1
    without_id = sources["start"] < 0
    factors = pa.StructArray.from_arrays(
        [pa.array((begin - bounds[document]).astype(np.int32)), pa.array((end - begin).astype(np.int32)),
         pa.array(sources["doc_id"], mask=without_id),
         pa.array(np.where(without_id, -1 - sources["start"], sources["start"]).astype(np.int32))],
        ["start", "length", "source_id", "source_start"],
    )
    return pa.table(
        [ordered.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64()),
         pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, bounds).astype(np.int32)), factors),
         pa.array(kept, pa.binary()).cast(pa.string())],
        ["doc_id", "n_words", "n_removed", "factors", "kept_text"],
    )
