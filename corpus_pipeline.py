"""Turn raw documents into token ids for training, in five stages.

``STAGES`` names them in order. Each takes ``(spark, docs, folder)``, works on all documents that
the stage before has kept, and returns documents with the same columns; the last returns piece ids.
``run`` applies them to ``<folder>/documents.parquet`` and writes what each stage keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import exact_dedup, mixing, near_dedup, pieces, quality, vocabulary
from tallyspark.llm.storage import stored
from tallyspark.sources import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose doc_id is in ``rejected``; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` takes for bad."""
    model = quality.train_quality(docs, read_table(spark, folder, "labels"))
    return _without(docs, quality.quality_scores(docs, model).where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the one with the smallest doc_id."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest doc_id."""
    return _without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for: not at all, once or twice.

    Of each source, all documents without an id are taken equally often.
    """
    repeats = mixing.source_repeats(docs).toDF("of_id", "of", "repeats")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & F.col("source").eqNullSafe(F.col("of"))
    taken = docs.join(repeats, same).where("repeats > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "repeats"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and the ids of the text's pieces, a row for each time the document is taken."""
    return pieces.encode_documents(docs, vocabulary.read_pieces())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("piece ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
