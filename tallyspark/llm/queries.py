"""Each operator applied to a folder of tables: ``documents``, ``embeddings`` and ``labels``.

Every function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` whole and returns a
row for each document or query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources import read_table

from . import (
    alignment,
    exact_dedup,
    lm_score,
    mixing,
    near_dedup,
    nearest,
    passage_dedup,
    pieces,
    quality,
    sharding,
    substring_dedup,
    toxicity,
    vocabulary,
)


def _id_remainder(divisor: int) -> Column:
    """The CRC-32 of the document's id, written as text, modulo ``divisor``: a stable split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to eight equal shards by id, and show where a ninth would take them."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), [1.0] * 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, sources weighing 5, 2, 1."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality; one id in three is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = quality.train_quality(docs, read_table(spark, folder, "labels"), _id_remainder(3) != 1)
    return quality.quality_scores(docs, model).select(
        "doc_id", (_id_remainder(3) == 1).alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all others, by integer inner product."""
    vectors = nearest.integer_vectors(read_table(spark, folder, "embeddings"))
    return nearest.top_matches(vectors, F.col("vec_id") % 20 == 0, 20)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near-duplicates (five-word shingles, similarity 0.75)."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 20 words that occur earlier in the corpus."""
    return passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that earlier documents hold."""
    return substring_dedup.remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model learned from the rest; one id in seven is held out."""
    docs = read_table(spark, folder, "documents")
    scored = lm_score.score_documents(docs, _id_remainder(7) != 2, vocabulary.read_pieces())
    return scored.select("doc_id", (_id_remainder(7) == 2).alias("held_out"), *scored.columns[1:])


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, how many there are, and the text decoded from them."""
    known = vocabulary.read_pieces()
    encoded = pieces.encode_documents(read_table(spark, folder, "documents"), known)
    return pieces.decode_documents(encoded, known).select("doc_id", F.size("ids").alias("n_pieces"), "ids", "text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity and name the offending sentences; one id in five is held out."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"), _id_remainder(5) != 0)
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", (_id_remainder(5) == 0).alias("held_out"), "score", "predicted", "offending"
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how its byte-level tokens and its pieces overlap, and how common that is."""
    return alignment.align_documents(read_table(spark, folder, "documents"), alignment.read_vocabularies())
