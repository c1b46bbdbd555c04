"""Exact top-k search by inner product: a Voronoi join of a set of queries with all vectors.

Vectors are dealt to the cells of a few pivots. Small summaries (each cell's extent and its
members nearest to the pivot) bound how far a query's k-th best match can be, and by the triangle
inequality which members of which cells can come that near. Only those are copied to a group of
queries, where the search is solved exactly. Query cells close to each other share a group, so that
a vector is copied once for some thousand queries and not once a cell. Large groups and their
candidates are split into blocks of bounded size, so a cell holding much of the data is no burden
to any one task.

Inner products become distances by giving every vector x one more coordinate, sqrt(M - |x|^2),
with M the largest |x|^2, and every query a 0 there: a larger product is then a smaller distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

PIVOTS = 32
QUERIES_A_GROUP = 2048
CANDIDATES_A_BLOCK = 8192


def integer_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``vector``: each component x of ``embedding`` as floor(scale * x).

    Vectors that are null or hold a null, NaN or infinite component are left out. Rows that repeat
    a vec_id count once, with the smallest of their vectors.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (
        vectors.where(F.forall("embedding", finite))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors of highest integer inner product for each row of ``vectors`` that is a query.

    ``vectors`` has vec_id and vector (whole numbers). A query never matches its own row; equal
    scores go to the smaller vec_id; with fewer than k others, all are returned. Shorter vectors
    count as filled up with zeros. Columns: query_id, rank (from 1), vec_id, score.
    """
    vectors = stored(vectors.select("vec_id", "vector", is_query.alias("is_query")), "search-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    seen = vectors.agg(
        F.max(square).alias("reach"), F.max(F.size("vector")).alias("width"), F.count("*").alias("rows"),
        F.count_if("is_query").alias("queries"),
    ).first()
    width, reach = max(1, seen["width"] or 0), seen["reach"] or 0.0
    pivots = np.zeros((PIVOTS, width + 1))
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    for i, row in enumerate(picked):
        pivots[i, : len(row.vector)] = row.vector
        pivots[i, width] = math.sqrt(max(0.0, reach - float((pivots[i] ** 2).sum())))
    pivots = pivots[: max(1, len(picked))]

    placed = stored(_place(vectors, pivots, reach), "search-cells")
    data, queries = placed.where("not as_query"), placed.where("as_query")
    groups, ranges = _bounds(data, queries, pivots, k)
    blocks = max(1, math.ceil(seen["rows"] / CANDIDATES_A_BLOCK))
    spark = vectors.sparkSession
    # At most PIVOTS rows, and PIVOTS * PIVOTS.
    grouped = spark.createDataFrame(groups, "cell int, group int, parts int")
    needed = spark.createDataFrame(ranges, "cell int, group int, parts int, least double, most double")
    part = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.col("parts")).cast("int")
    asked = (
        queries.join(F.broadcast(grouped), "cell")
        .select(
            F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "group", part.alias("part"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        )
    )
    offered = (
        data.join(F.broadcast(needed), "cell").where("distance between least and most")
        .select(
            "vec_id", "vector", "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int").alias("block"),
        )
    )
    keys = ["group", "part", "block"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        lambda own, others: _solve(own, others, width, k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix, short ones filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _place(vectors: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """Each vector's nearest pivot and its distance, once as data and, if asked for, as a query."""
    width = pivots.shape[1] - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = _matrix(batch.column("vector"), width)
            norms = (plain**2).sum(1)
            for as_query in (False, True):
                rows = np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False)) if as_query else np.arange(len(plain))
                extra = np.zeros(len(rows)) if as_query else np.sqrt(np.maximum(0, reach - norms))
                full = np.column_stack([plain[rows], extra])
                far = np.sqrt(np.maximum(0, (full**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * full @ pivots.T))
                cell = far.argmin(1)
                kept = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [kept.column("vec_id"), kept.column("vector"), pa.array([as_query] * len(rows), pa.bool_()),
                     pa.array(cell, pa.int32()), pa.array(far[np.arange(len(rows)), cell])],
                    ["vec_id", "vector", "as_query", "cell", "distance"],
                )

    return vectors.mapInArrow(place, "vec_id long, vector array<long>, as_query boolean, cell int, distance double")


def _bounds(data: DataFrame, queries: DataFrame, pivots: np.ndarray, k: int) -> tuple[list, list]:
    """Each query cell's group and the group's parts, and the distances from its pivot at which a cell's members matter to a group."""
    # A query's own row may be among the nearest, so one more than k must lie within the bound.
    near = Window.partitionBy("cell").orderBy("distance")
    heads = data.select("cell", "distance", F.row_number().over(near).alias("place")).where(F.col("place") <= k + 1).collect()
    extents = queries.groupBy("cell").agg(F.max("distance").alias("extent"), F.count("*").alias("rows")).collect()
    apart = np.sqrt(np.maximum(0, ((pivots[:, None] - pivots[None]) ** 2).sum(2)))
    cells = sorted({row.cell for row in heads})
    sizes = {row.cell: row.rows for row in extents}
    chain: list[int] = []  # each query cell followed by the nearest of those left
    while len(chain) < len(sizes):
        chain.append(min(sizes.keys() - chain, key=lambda cell: (apart[chain[-1], cell] if chain else 0.0, cell)))
    groups: list[list[int]] = []
    for cell in chain:
        if not groups or sum(sizes[other] for other in groups[-1]) + sizes[cell] > QUERIES_A_GROUP:
            groups.append([])
        groups[-1].append(cell)
    parts = [math.ceil(sum(sizes[cell] for cell in group) / QUERIES_A_GROUP) for group in groups]
    reach = {}
    for i, extent in ((row.cell, row.extent) for row in extents):
        reachable = sorted(extent + apart[i, row.cell] + row.distance for row in heads)
        bound = reachable[k] if len(reachable) > k else math.inf
        reach[i] = extent + bound + 1e-6 * (1 + extent + apart.max())
    ranges = [
        (cell, n, parts[n], float(min(apart[i, cell] - reach[i] for i in group)), float(max(apart[i, cell] + reach[i] for i in group)))
        for n, group in enumerate(groups) for cell in cells
    ]
    return [(cell, n, parts[n]) for n, group in enumerate(groups) for cell in group], ranges


def _solve(own: pa.Table, others: pa.Table, width: int, k: int) -> pa.Table:
    """The best k of ``others`` for each row of ``own``, by exact integer products."""
    ids, candidates = own.column("query_id").to_numpy(), others.column("vec_id").to_numpy()
    out: list[np.ndarray] = [np.zeros((3, 0), np.int64)]
    if len(ids) and len(candidates):
        order = np.argsort(candidates)
        candidates = candidates[order]
        left, right = _matrix(own.column("query"), width), _matrix(others.column("vector"), width)[order]
        if np.abs(left).max() * np.abs(right).max() * width >= 2**53:  # beyond what doubles add exactly
            left, right = left.astype(np.int64), right.astype(np.int64)
        for start in range(0, len(ids), 64):
            scores = (left[start : start + 64] @ right.T).astype(np.int64)
            for query, row in zip(ids[start : start + 64], scores, strict=True):
                row[candidates == query] = np.iinfo(np.int64).min
                if len(row) > k:  # all that tie with the k-th stay until the ids decide
                    kept = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                else:
                    kept = np.arange(len(row))
                kept = kept[candidates[kept] != query]
                kept = kept[np.argsort(-row[kept], kind="stable")][:k]
                out.append(np.stack([np.full(len(kept), query), candidates[kept], row[kept]]))
    rows = np.concatenate(out, axis=1)
    return pa.table([pa.array(column, pa.int64()) for column in rows], ["query_id", "vec_id", "score"])
