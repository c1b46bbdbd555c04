"""Near-duplicate documents by SuperMinHash signatures, banding, verification and grouping.

A document's signature has one number for each of 131 places. Every shingle visits the places in
an order of its own, and on its j-th visit offers j plus a random fraction; each place keeps its
smallest offer. Two signatures agree in a place with a probability equal to the sets' similarity,
with less variance than independent hashes give. All shingles take a step at a time, and a
document is done as soon as no later offer could win, mostly after two or three steps.

Documents whose signatures agree in a whole band become candidates. Links are confirmed on the
full shingle sets. Copies of one set are merged before, and a bucket's members are compared with
one leader, not each with each. Leaders connect most of what belongs together.

A bucket may then still hold several groups, mostly because its documents share a passage such as
a license. Linked sets have too much in common to differ in all of their rarest shingles, so only
members of a bucket that share one of these are compared, in blocks. A passage that many documents
share is not among their rarest shingles, and so makes no work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components, least_linked
from .storage import stored
from .wordhash import mix, text_slices, windows, word_hashes

PLACES = 131  # a prime, so that start and stride give each shingle its order of visits
BANDS, ROWS = 32, 4  # at similarity 0.75, a pair misses all bands once in 190,000
LEADER_ROUNDS = 2
BINS = 1 << 20  # for counting shingles; only the order in which they are tried depends on it
QUERY_BLOCK, MEMBER_BLOCK = 256, 2048


def shingle_sets(column: pa.Array, length: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``length`` lower-cased words, as sorted 64-bit hashes.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    for _, raw, offsets in text_slices(column):
        words, bounds = word_hashes(raw, offsets, lower=True)
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(windows(words[start:stop], min(length, max(1, stop - start))))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures of non-empty sets of 64-bit hashes, one row for each set."""
    out = np.full((len(sets), PLACES), np.iinfo(np.uint64).max, np.uint64)
    if not sets:
        return out
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    draws = mix(items)
    place = (draws % np.uint64(PLACES)).astype(np.int64)
    stride = (draws // np.uint64(PLACES) % np.uint64(PLACES - 1)).astype(np.int64) + 1
    flat = out.reshape(-1)
    for step in range(PLACES):
        offer = (mix(items + np.uint64((step + 1) * 0xD1342543DE82EF95 % 2**64)) >> np.uint64(8)) | np.uint64(step << 56)
        np.minimum.at(flat, owner * PLACES + place, offer)
        open_sets = out.max(1) >= np.uint64((step + 1) << 56)
        if not open_sets.any():
            break
        left = open_sets[owner]
        items, owner, place, stride = items[left], owner[left], place[left], stride[left]
        place = (place + stride) % PLACES
    return out


def near_duplicates(docs: DataFrame, percent: int = 75, length: int = 5) -> DataFrame:
    """The group of near-duplicates that every row of ``docs`` belongs to.

    Two documents are linked when their sets of ``length``-word shingles have 100 * intersection
    >= ``percent`` * union; groups are what links connect. Null, empty and blank texts have no
    shingles and no links. Rows that repeat a doc_id are linked through any of their texts.
    Columns: doc_id, n_shingles, component_id (the group's smallest doc_id), kept (is it this one).
    """
    sketched = stored(_sketches(docs, length), "sketches")
    same_set = ["print_a", "print_b", "n_shingles"]
    sets = stored(
        sketched.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id")), "distinct-sets"
    )
    buckets = _buckets(sketched.join(sets.select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi"))
    groups, joined = _groups(docs, buckets, percent, length)
    return (
        sketched.join(sets, same_set, "left")
        .join(groups.toDF("of", "own_group"), F.col("id") == F.col("of"), "left")
        .withColumn("own_group", F.coalesce("own_group", "id", "doc_id"))
        .join(joined.toDF("joined", "whole_group"), F.col("own_group") == F.col("joined"), "left")
        .select("doc_id", F.col("n_shingles").cast("long"), F.coalesce("whole_group", "own_group").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _sketches(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, two 64-bit fingerprints of the whole set, and the keys of its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, keys = list(shingle_sets(batch.column(1), length)), []
            for start in range(0, len(sets), 512):
                signed = signatures([s for s in sets[start : start + 512] if len(s)])
                band = np.zeros((len(signed), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    band = mix(band * np.uint64(31) + signed[:, row : BANDS * ROWS : ROWS])
                keys.append(band.view(np.int64))
            sizes = np.array([len(s) for s in sets])
            bounds = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            prints = [np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *map(pa.array, prints),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(keys).reshape(-1)))],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>")


def _buckets(sketched: DataFrame) -> DataFrame:
    """bucket, id, size for every band key that two or more sets share."""
    members = sketched.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return stored(members.join(shared.select("bucket"), "bucket"), "buckets")


def _groups(docs: DataFrame, buckets: DataFrame, percent: int, length: int) -> tuple[DataFrame, DataFrame]:
    """Two tables (id, component): groups that leaders connect, and which of these belong together."""
    sets = stored(_sets(docs, buckets.select("id").distinct(), length), "shingle-sets")
    links = tested = None
    for turn in range(LEADER_ROUNDS):
        if links is None:
            members = buckets.withColumn("component", F.col("id"))
        else:
            # Sets linked to the same set are connected already.
            members = buckets.join(least_linked(links).toDF("of", "least"), F.col("id") == F.col("of"), "left").select(
                "bucket", "id", "size", F.coalesce("least", "id").alias("component")
            )
        order = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
        leaders = (
            members.groupBy("bucket")
            .agg(
                F.min("component").alias("low"), F.max("component").alias("high"),
                F.min(F.struct(order.alias("order"), "id", "size", "component")).alias("leader"),
            )
            .where("low < high")
            .select("bucket", "leader.id", "leader.size", "leader.component")
            .toDF("bucket", "other", "other_size", "other_component")
        )
        pairs = (
            members.join(leaders, "bucket").where(F.col("component") != F.col("other_component"))
            .select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()
        )
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        result = stored(_verify(pairs, sets, percent), "tested-pairs")
        tested = result if tested is None else tested.unionByName(result)
        new = result.where("linked").select("a", "b")
        if new.isEmpty():
            break
        links = new if links is None else links.unionByName(new)
    groups = components(tested.where("linked"))
    return groups, components(_compare_rest(buckets, groups, sets, percent))


def _compare_rest(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of groups with a link between them, among members of buckets that hold several groups.

    Members of one bucket that share one of their rarest shingles form families. In each family, all
    members outside its largest group are compared with all members.
    """
    placed = buckets.join(groups.toDF("of", "component"), F.col("id") == F.col("of"), "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component")
    )
    placed = stored(_among_groups(placed, "bucket").drop("least"), "mixed-buckets")
    members = placed.select("id", "component").distinct()
    rare = stored(_rarest_shingles(members.join(sets, "id"), _frequencies(sets), percent), "rarest-shingles")
    rare = _among_groups(rare, "shingle").select("id", "shingle")
    rare = _among_groups(stored(placed.join(rare, "id"), "rare-in-buckets"), "bucket", "shingle")
    families = components(rare.select(F.col("id").alias("a"), F.col("least").alias("b"))).toDF("id", "family")
    members = stored(families.join(members, "id"), "families")
    sizes = (
        members.groupBy("family", "component").count().groupBy("family")
        .agg(F.sum("count").alias("members"), F.max(F.struct("count", "component")).alias("largest"))
        .where("members > largest.count")
        .select(
            "family", F.col("largest.component").alias("largest"),
            F.ceil((F.col("members") - F.col("largest.count")) / QUERY_BLOCK).cast("int").alias("query_blocks"),
            F.ceil(F.col("members") / MEMBER_BLOCK).cast("int").alias("member_blocks"),
        )
    )
    compared = members.join(sizes, "family").join(sets, "id")
    # A block of queries meets each block of members in a task of its own.
    block = lambda name, count: F.pmod(F.xxhash64("id", F.lit(name)), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asked = compared.where("component <> largest").select(
        F.col("family").alias("of"), block("query", "query_blocks").alias("q"), each("member_blocks").alias("m"),
        F.col("component").alias("asked_component"), F.col("shingles").alias("asked_shingles"),
    )
    offered = compared.select("family", each("query_blocks").alias("q"), block("member", "member_blocks").alias("m"), "component", "shingles")

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        found: set[tuple[int, int]] = set()
        if len(queries) and len(others):
            own = [np.frombuffer(x.as_buffer(), np.uint64) for x in others.column("shingles")]
            sizes = np.array([len(x) for x in own])
            shingles, owner = np.concatenate(own), np.repeat(np.arange(len(own)), sizes)
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            groups = others.column("component").to_numpy()
            for group, asked in zip(queries.column("asked_component").to_pylist(), queries.column("asked_shingles"), strict=True):
                asked = np.frombuffer(asked.as_buffer(), np.uint64)
                first, last = np.searchsorted(shingles, asked), np.searchsorted(shingles, asked, "right")
                spans = last - first
                places = np.arange(spans.sum()) + np.repeat(first - np.cumsum(spans) + spans, spans)
                common = np.bincount(owner[places], minlength=len(own))
                near = (100 * common >= percent * (len(asked) + sizes - common)) & (groups != group)
                found.update((group, other) for other in groups[near].tolist())
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return asked.groupBy("of", "q", "m").cogroup(offered.groupBy("family", "q", "m")).applyInArrow(compare, "a long, b long")


def _among_groups(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose ``keys`` occur in several groups, with ``least``, the smallest id that has these keys."""
    seen = rows.groupBy(*keys).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("least"))
    return rows.join(seen.where("low < high").select(*keys, "least"), [*keys])


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each of ``BINS`` bins."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            shingles = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            total += np.bincount((shingles % np.uint64(BINS)).astype(np.int64), minlength=BINS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bin", "n"])

    counted = sets.select("shingles").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BINS, np.int64)  # at most one row a bin reaches the driver
    out[counted.column("bin").to_numpy()] = counted.column("n").to_numpy()
    return out


def _rarest_shingles(members: DataFrame, frequency: np.ndarray, percent: int) -> DataFrame:
    """id, component, shingle: as many of each set's rarest shingles as a linked set can't lack altogether.

    Linked sets have at least ``percent`` of either set's shingles in common. So the rarest of the
    common ones is, in both sets, among the first n - percent * n + 1 in order of frequency.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = [np.zeros(0, np.uint64)]
            for packed in batch.column("shingles"):
                own = np.frombuffer(packed.as_buffer(), np.uint64)  # sorted, which decides ties
                order = np.argsort(frequency[(own % np.uint64(BINS)).astype(np.int64)], kind="stable")
                picked.append(own[order[: len(own) + percent * len(own) // -100 + 1]])
            rows = np.repeat(np.arange(len(batch)), [len(x) for x in picked[1:]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), batch.column("component").take(pa.array(rows)),
                 pa.array(np.concatenate(picked).view(np.int64))],
                ["id", "component", "shingle"],
            )

    return members.mapInArrow(pick, "id long, component long, shingle long")


def _sets(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """id and ``shingles``, the sorted hashes as bytes, of the wanted documents."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), length)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    return rows.join(wanted, "id", "left_semi").mapInArrow(pack, "id long, shingles binary")


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """a, b, and whether their full sets are linked."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                common = len(np.intersect1d(left, right, assume_unique=True))
                union = len(left) + len(right) - common
                linked.append(100 * common >= percent * union)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    return (
        pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
        .select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long, linked boolean")
    )
