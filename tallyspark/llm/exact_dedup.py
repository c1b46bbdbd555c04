"""Exact deduplication that no group of copies, however large, can skew.

Each task first merges its own equal texts, then the groups are merged per digest and salt, and
last the salts' winners are merged per digest. A text's full content is part of the grouping key
at every one of these steps, so texts that merely share a digest are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_RUN = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per row of ``docs``: the copy that stays for its text, and the group's size.

    Texts are equal when they are identical after each run of ASCII white space becomes one
    space; a null text counts as empty. Of equal texts the smallest ``doc_id`` stays (a null one
    only if all are null). Repeated rows count each time; rows repeating the smallest id are all
    kept. Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text).
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_RUN, " ")
    rows = docs.select("doc_id", content.alias("content")).select(
        "doc_id", "content", F.unhex(F.sha2("content", 256)).alias("digest")
    )
    salted = (
        rows.groupBy("digest", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    winners = (
        salted.groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("digest", *_second_look(), "keep_id", "group_size")
    )
    # The way back to the rows needs no text: a second hash and the length guard the digest.
    return (
        rows.select("doc_id", "digest", *_second_look())
        .join(winners, ["digest", "check", "length"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def _second_look():
    return F.xxhash64("content").alias("check"), F.length("content").alias("length")
