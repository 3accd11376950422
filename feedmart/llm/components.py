"""Connected components of a link table, found by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.workspace import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a long, b long).

    The component is the smallest node that can be reached. Self-links, repeated links and
    both directions are allowed; rows with a null end are ignored; no links give no rows.

    Each round points larger neighbours, then smaller ones, at the least node known
    nearby, until every node hangs directly under its component's least node. Minima are
    reduced before they are shuffled. Joined back to its minimum, a node with very many links is
    split over tasks by adaptive execution, which must be on. Every round is stored, so a
    lost executor repeats one round at most.
    """
    links = stored(_downward(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    before = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select("u", F.least("u", "m").alias("m"))
        wide = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        wide = _downward(wide)
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        near = near.unionByName(least.withColumnRenamed("m", "v"))
        links = stored(_downward(near), "links")
        after = _digest(links)
        if after == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = after


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller end."""
    return (
        links.where("u != v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of a link table."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
