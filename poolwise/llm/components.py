"""Connected components of a graph given as links, computed by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolwise.llm.frames import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """node and root for every node that is linked to a smaller one; root is its component's smallest node.

    `links` has two long columns. Each round hangs every node's neighbours on the smallest node it knows, first the
    larger neighbours and then the smaller ones, until only stars around the roots are left. Rounds grow with the
    logarithm of a component's size. No node's neighbours are gathered in one place: minima are aggregated and
    joined back.
    """
    stars = checkpointed(_downward(links.toDF("node", "root")))
    state = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), "least")
        larger = _downward(larger.toDF("node", "root"))
        nearest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(nearest, "node").where("root > least").select(F.col("root").alias("node"), "least")
        stars = checkpointed(_downward(smaller.unionByName(nearest).toDF("node", "root")))
        if state == (state := _fingerprint(stars)):
            return stars


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links, each from the larger node to the smaller."""
    return links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).where(
        "node > root"
    ).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
