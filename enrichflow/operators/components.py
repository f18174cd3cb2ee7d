"""Connected components of links, by repeatedly hanging nodes on their least neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.operators.intermediates import kept


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _hung(links: DataFrame, only_larger: bool) -> DataFrame:
    """Each node's neighbours, hung on the least of them (or on the node, if that is less)."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = links.join(least, "a")
    if only_larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).where("a <> b"))


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of ``links`` (a, b).

    The number of passes grows with the logarithm of the longest chain. Every pass keeps at most
    as many links as there were and writes them to the shared folder.
    """
    links = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        spread = _hung(_both_ways(links), only_larger=True).distinct()
        links = _hung(spread, only_larger=False).distinct()
        links = kept(links, "links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        seen = state
