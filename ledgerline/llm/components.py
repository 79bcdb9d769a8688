"""Connected components of a table of links, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.writers import write_and_reload


def least_neighbours(links: DataFrame) -> DataFrame:
    """Every node ``u`` with each neighbour ``v`` and ``m``, the smallest of the node and its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node that isn't its own root.

    Alternates two steps that tie each node's larger, then its smaller neighbours
    to the smallest one.  Both keep components whole and never add links; the
    longest path shrinks by a constant factor, so a chain of n nodes takes about
    log n steps.  Each step is stored, so lost executors repeat one step at most.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    links, before = write_and_reload(links, "links"), None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = least_neighbours(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = least_neighbours(large.filter("u <> v").distinct())
        tied = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        links = write_and_reload(tied.filter("u <> v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
