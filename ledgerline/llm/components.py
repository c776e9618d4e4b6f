"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """For each ``a``, the smallest ``b``. Sums up before the shuffle, so a vertex with many edges is no burden."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every vertex in ``links`` (columns ``a`` and ``b``).

    A component is named by its smallest vertex. Each round points all larger
    neighbours of a vertex at its smallest neighbour, then all smaller ones, and
    writes the edges, until every edge leads straight to the component's name.
    The number of rounds grows with the logarithm of the longest chain.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest(both).select("a", F.least("a", "least").alias("least"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        inward = outward.join(_smallest(outward), "a")
        pointed = inward.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
        following = materialize(pointed.select("edge.*").where("a > b").distinct())
        # Done once no vertex is both an edge's end and another's start and the edges no longer change.
        same = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if same == following.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first():
            break
        edges = following
    names = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(names)
