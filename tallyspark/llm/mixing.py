"""Mix sources to target weights with hash thresholds instead of a sort.

Every document has a fixed hash. A source's budget is met by taking each document whose hash lies
below the source's threshold. The threshold comes from a histogram of words by source and hash
bucket; only the bucket in which the budget runs out is split further. A larger budget has a
higher threshold, so the mix for a smaller budget is always part of the one for a larger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Three levels of 12 bits: a source's threshold is exact to 2^-36 of its hash range.
LEVEL_BITS = 12
LEVELS = 3


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], cap: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size): the words each source should give.

    Sources in code point order, null last, take ``weights`` in turn and divide ``share`` times
    all words by weight; none gives over ``cap`` times its own words, and what it leaves is
    divided among the others, again by weight.
    """
    if not 0 <= share <= cap:
        raise ValueError("share must lie between 0 and cap, or the sources can't fill it")
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(listed) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    # Sources fill up in the order of their limit per weight. If all before a source are full, the
    # rest divided by the remaining weight is the level; the true level is the highest of these.
    limit = F.lit(float(cap)) * F.col("source_size")
    order = [(limit / F.col("weight")).asc(), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (
        weighed.withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("target", F.least(limit, F.greatest(F.lit(0.0), F.max("level").over(whole)) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), cap: int = 2) -> DataFrame:
    """How many words the mix takes from every row of ``docs`` (doc_id, text, source).

    A source whose target exceeds its words is taken whole once or more, then the remainder comes
    from the documents below its hash threshold. ``repeats`` is how often a document is taken, at
    most ``cap`` times. Words are runs free of ASCII white space; a null text has none. Repeated
    rows are taken alike. Columns: doc_id, size, source_size, target, taken, repeats.
    """
    return _mixed(docs, share, weights, cap).drop("source")


def source_repeats(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), cap: int = 2) -> DataFrame:
    """One row for each doc_id and source, null or not, with the ``repeats`` of :func:`mix_sources`."""
    return _mixed(docs, share, weights, cap).select("doc_id", "source", "repeats").distinct()


def _mixed(docs: DataFrame, share: float, weights: Sequence[float], cap: int) -> DataFrame:
    rows = stored(
        docs.select(
            "doc_id",
            "source",
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 64 - LEVEL_BITS * LEVELS).alias("draw"),
        ),
        "mix-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(
        source_targets(sizes, share, weights, cap)
        .withColumn("rounds", whole.cast("long"))
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long")),
        "mix-targets",
    )
    for level in range(LEVELS):
        plan = stored(_refine(rows, plan, LEVEL_BITS * (LEVELS - 1 - level), level == LEVELS - 1), "mix-thresholds")
    repeats = F.col("rounds") + (F.col("draw") < F.col("below")).cast("long")
    return _of_source(rows, plan).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * repeats).alias("taken"), repeats.alias("repeats")
    )


def _of_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "of")
    return rows.join(plan, rows["source"].eqNullSafe(plan["of"])).drop("of")


def _refine(rows: DataFrame, plan: DataFrame, shift: int, last: bool) -> DataFrame:
    """Move each source's threshold up to the bucket of 2^shift hashes in which its budget ends.

    The first level sums all rows; the later ones only those of the bucket found before.
    """
    span = 1 << (shift + LEVEL_BITS)
    inside = (F.col("draw") >= F.col("below")) & (F.col("draw") < F.col("below") + span)
    sums = (
        _of_source(rows, plan.select("source", "below"))
        .where(inside)
        .groupBy("source", F.shiftright("draw", shift).alias("bucket"))
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
    )
    named = plan.select(F.col("source").alias("of"), "rest")
    # In the last level, a bucket that passes the budget still counts if that comes nearer to it.
    reach = F.col("upto") - F.col("words") / 2 if last else F.col("upto")
    ends = (
        sums.join(named, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("of")
        .agg(
            F.max(F.when(reach <= F.col("rest"), F.col("upto"))).alias("used"),
            F.min(F.when(reach > F.col("rest"), F.col("bucket"))).alias("bucket"),
        )
        .withColumnRenamed("of", "ending")
    )
    return plan.join(ends, F.col("source").eqNullSafe(F.col("ending")), "left").select(
        "source", "source_size", "target", "rounds",
        (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"),
        F.coalesce(F.shiftleft("bucket", shift), F.col("below") + span).alias("below"),
    )
