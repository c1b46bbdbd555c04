"""Connected components of a graph whose links are spread over the cluster.

Links are rewired in turns: first every larger neighbour of a node to the smallest neighbour, then
the node and its smaller neighbours to the smallest of them. Both keep what is connected, and soon
every node is linked to its component's smallest node alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """Columns id, component for every node of ``links`` (a, b); component is its smallest node."""
    links = stored(_tidy(links.select("a", "b")), "links")
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(least_linked(links), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
        links = stored(_tidy(small), "links")
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def least_linked(links: DataFrame) -> DataFrame:
    """a, least: for every node, the smallest of itself and the nodes linked to it."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))


def _settled(links: DataFrame) -> bool:
    """Is every node linked to one smaller node, or only to larger ones?"""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        links.select(F.col("b").alias("id"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))
    )
    counts = ends.groupBy("id").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller + larger > 1 and smaller > 0").agg(F.count("*")).first()[0] == 0


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end; none from a node to itself."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
