"""Documents in blocks of bounded size that follow the order of their ids.

Finding what occurs earlier in a corpus then needs no ids: a block is earlier if its number is
smaller, and within a block all is known. Blocks exchange sorted fingerprints, cut into ranges so
that equal ones meet in one task, and get back one bit for each: does another block have it?
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

# Where a number's text stands: a second hash of it, the document, and the place there. In documents
# without an id, the place is counted down from -1.
SOURCE = np.dtype([("check", "<u4"), ("doc_id", "<i8"), ("start", "<i4")])
NO_SOURCES = np.zeros(0, SOURCE)


def in_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """(block, doc_id, text as bytes), and how many blocks of ``block_bytes`` the texts would fill.

    No block has over twice that size, unless one id alone does. Rows with a null doc_id join the last.
    """
    ids = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    cuts, count = _cuts(ids, block_bytes)
    if not cuts:
        return ids.select(F.lit(0).alias("block"), "doc_id", "text"), count
    splits = [-math.inf, *cuts, math.inf]
    # Equal ids share a block. Ids beyond 2^53 may round to a neighbour's, which keeps their order.
    place = Bucketizer(splits=splits, inputCol="place", outputCol="block")
    placed = place.transform(ids.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(math.inf))))
    return placed.select(F.col("block").cast("int").alias("block"), "doc_id", "text"), count


def _cuts(ids: DataFrame, block_bytes: int) -> tuple[list[float], int]:
    """The first id of each block but the first, where the bytes up to an id pass a multiple of ``block_bytes``.

    Only ids and sizes are sorted, in ranges; one row a range carries the bytes forward, and one
    number a block reaches the driver.
    """
    sizes = ids.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    ranged = stored(
        sizes.where("doc_id is not null").repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "text-sizes"
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.sum("size").alias("bytes")).select("part", F.sum("bytes").over(before).alias("before"))
    until = Window.partitionBy("part").orderBy("doc_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ranged.withColumn("until", F.sum("size").over(until)).join(parts, "part")
    filled = F.floor((F.coalesce("before", F.lit(0)) + F.col("until")) / block_bytes)
    firsts = ends.groupBy(filled.alias("filled")).agg(F.min("doc_id").alias("first")).orderBy("filled").collect()
    return sorted({float(row["first"]) for row in firsts[1:]}), firsts[-1]["filled"] + 1 if firsts else 1


def in_order(block: pa.Table) -> pa.Table:
    """The block's documents by id; rows that repeat an id by their text."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def planes(records: np.ndarray) -> bytes:
    """The records' first bytes, then their second bytes and so on, so that compression helps."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()


def from_planes(packed: bytes, dtype: np.dtype) -> np.ndarray:
    by_record = np.frombuffer(packed, np.uint8).reshape(dtype.itemsize, -1).T
    return np.ascontiguousarray(by_record).reshape(-1).view(dtype)


def pack(numbers: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as differences."""
    return planes(np.diff(numbers, prepend=np.uint64(0)))


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(from_planes(packed, np.dtype(np.uint64)), dtype=np.uint64)


def offers(block: int, numbers: np.ndarray, ranges: int, sources: np.ndarray = NO_SOURCES) -> pa.Table:
    """One row for each range that ``numbers``, ascending and distinct, have something in.

    ``sources``, one for each number, go along for :func:`answer_sources`.
    """
    parts = np.append(np.searchsorted(numbers, range_starts(ranges)), len(numbers))
    rows = [(i, pack(numbers[a:b]), planes(sources[a:b])) for i, (a, b) in enumerate(zip(parts[:-1], parts[1:], strict=True)) if b > a]
    return pa.table(
        [pa.array([i for i, *_ in rows], pa.int32()), pa.array([block] * len(rows), pa.int32()),
         *(pa.array([row[i] for row in rows], pa.binary()) for i in (1, 2))],
        ["range", "block", "numbers", "sources"],
    )


OFFERS = "range int, block int, numbers binary, sources binary"
ANSWERS = "range int, block int, bits binary"
SOURCE_ANSWERS = f"{ANSWERS}, sources binary"


def answer_shared(offered: pa.Table) -> pa.Table:
    """For a range's offers: which of each block's numbers any other block has offered too."""
    offered = offered.sort_by("block")
    lists = [unpack(x.as_py()) for x in offered.column("numbers")]
    numbers = np.concatenate(lists)
    order = np.argsort(numbers, kind="stable")
    starts = np.flatnonzero(np.append(True, numbers[order][1:] != numbers[order][:-1]))
    sizes = np.diff(np.append(starts, len(order)))
    shared = np.empty(len(numbers), bool)
    shared[order] = np.repeat(sizes > 1, sizes)
    bits = [np.packbits(part).tobytes() for part in np.split(shared, np.cumsum([len(x) for x in lists])[:-1])]
    return pa.table([offered.column("range"), offered.column("block"), pa.array(bits, pa.binary())], ["range", "block", "bits"])


def answer_sources(offered: pa.Table) -> pa.Table:
    """For a range's offers: which numbers an earlier block has too, with an equal check, and the first such source."""
    offered = offered.sort_by("block")
    lists = [unpack(x.as_py()) for x in offered.column("numbers")]
    numbers = np.concatenate(lists)
    sources = np.concatenate([from_planes(x.as_py(), SOURCE) for x in offered.column("sources")])
    order = np.lexsort((sources["check"], numbers))
    ordered, checks = numbers[order], sources["check"][order]
    first = np.append(True, (ordered[1:] != ordered[:-1]) | (checks[1:] != checks[:-1]))
    earliest, known = np.empty(len(order), np.int64), np.empty(len(order), bool)
    earliest[order] = order[first][np.cumsum(first) - 1]
    known[order] = ~first
    bits, found, start = [], [], 0
    for own in lists:
        part = slice(start, start := start + len(own))
        bits.append(np.packbits(known[part]).tobytes())
        found.append(planes(sources[earliest[part][known[part]]]))
    return pa.table(
        [offered.column("range"), offered.column("block"), pa.array(bits, pa.binary()), pa.array(found, pa.binary())],
        ["range", "block", "bits", "sources"],
    )


def answers(numbers: np.ndarray, answered: pa.Table, ranges: int) -> np.ndarray:
    """The answers to ``offers(block, numbers, ranges)``, one boolean for each number."""
    parts = np.append(np.searchsorted(numbers, range_starts(ranges)), len(numbers))
    out = np.zeros(len(numbers), bool)
    for i, bits in zip(answered.column("range").to_pylist(), answered.column("bits"), strict=True):
        a, b = parts[i], parts[i + 1]
        out[a:b] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=b - a)
    return out


def sources(answered: pa.Table) -> np.ndarray:
    """The sources of all numbers answered with yes, ascending by number."""
    packed = answered.sort_by("range").column("sources")
    return np.concatenate([NO_SOURCES, *(from_planes(x.as_py(), SOURCE) for x in packed)])


def range_starts(ranges: int) -> np.ndarray:
    return np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
