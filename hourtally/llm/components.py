"""Connected components of a link table, computed where the links lie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Writes a step's rows to the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) of longs: one row (node, component) for every linked node but the smallest of its component.

    ``component`` is the smallest node that can be reached.  Alternates the two star
    contractions of Kiveris et al. (2014): each round attaches a node's larger, then its
    smaller neighbours to the smallest one.  Self links and repeated links are harmless.
    """
    stars = saved(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .where("node <> component").distinct()
    )
    while not _are_stars(stars):
        both = stars.union(stars.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min("component").alias("low")).withColumn("low", F.least("low", "node"))
        large = (
            both.join(smallest, "node").where("component > node")
            .select(F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        )
        smallest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = (
            large.join(smallest, "node").where("component <> low")
            .select(F.col("component").alias("node"), F.col("low").alias("component"))
        )
        stars = saved(small.union(smallest).distinct())
    return stars


def _are_stars(stars: DataFrame) -> bool:
    """Whether every node hangs on one centre only and no centre hangs on another."""
    ends = stars.select(F.col("node").alias("end"), F.lit(1).alias("ups")).union(stars.select("component", F.lit(0)))
    mixed = ends.groupBy("end").agg(F.sum("ups").alias("ups"), F.min("ups").alias("least"))
    return mixed.where("ups > 1 or ups = 1 and least = 0").isEmpty()
