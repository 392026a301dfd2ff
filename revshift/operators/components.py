"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revshift.sources.shared import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every id in columns ``a`` and ``b``.

    ``component`` is the smallest id that links reach from the node. Links with
    a null end and links from an id to itself say nothing and are ignored, so
    an id that has no other links is not returned.

    Each round replaces the links by shorter ones to the smallest neighbour,
    first those to larger ids, then those to smaller ones, until every id
    hangs directly on its component. Rounds grow with the logarithm of the
    longest chain, and no round holds more links than came in, plus one for
    each id. All work is grouping and joining; nothing is gathered on the
    driver but a count and a checksum for each round.
    """
    shared_dir(links.sparkSession)
    edges = (links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .distinct().checkpoint())
    state = None
    while (now := _checksum(edges)) != state:
        state = now
        both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("low"))
        nearest = nearest.select("node", F.least("node", "low").alias("low"))
        outward = (both.where("other > node").join(nearest, "node")
                   .select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct())
        nearest = outward.groupBy("hi").agg(F.min("lo").alias("low"))
        inward = outward.join(nearest, "hi").where("lo != low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        edges = inward.union(nearest.toDF("hi", "lo")).distinct().checkpoint()
    roots = edges.select(F.col("lo").alias("hi"), "lo").distinct()
    return edges.union(roots).toDF("node", "component")


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
