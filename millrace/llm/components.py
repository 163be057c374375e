"""Connected components of a link table, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every linked node with the smallest node it can reach: `node`, `component`.

    Alternates two steps until the links stay as they are: every node sends its larger
    neighbours to its smallest one, then its smaller neighbours. Each round is an
    aggregation and a join on the link table, which is checkpointed; nothing but a
    count and a checksum reaches the driver.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        large = (both.join(_lowest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        low = _lowest(large)
        small = (large.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low).distinct())
        edges = small.checkpoint()
