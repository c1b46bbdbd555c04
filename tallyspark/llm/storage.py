"""Intermediate tables in the shared folder, which outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    Cuts the lineage: what follows reads the written files and recomputes nothing before them.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
