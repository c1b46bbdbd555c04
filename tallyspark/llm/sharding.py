"""Weighted rendezvous hashing: each record picks its shard by its own key alone.

Every shard draws a score for the record from a hash of the record's key and the shard's number,
scaled by the shard's weight; the highest score wins. Adding a shard therefore moves only the
records that the new shard wins, and removing one moves only the records it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered within this many hash buckets, each by a task of its own.
SLOT_BUCKETS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 .. len(weights) - 1) that ``key`` belongs to; shares follow the weights.

    A null key is a key like any other. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    bids = []
    for shard, weight in enumerate(weights):
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        bids.append(F.struct((F.lit(-float(weight)) / F.log(draw)).alias("bid"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*bids))["shard"] if len(bids) > 1 else F.lit(0)


def shard_documents(docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """Assign every row of ``docs`` to a shard by ``doc_id`` and number each shard's rows from 0.

    ``size`` is the text's UTF-8 length plus 1 (a null text has none: 1), ``text_crc32`` its
    checksum (0 for null), ``grown_shard`` the shard the row would have after adding one shard of
    weight ``new_weight``. Rows that repeat a doc_id share its shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, new_weight]).alias("grown_shard"),
    ).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(SLOT_BUCKETS)))
    # At most len(weights) * SLOT_BUCKETS counts, whatever the number of documents.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "bucket").count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")
    )
