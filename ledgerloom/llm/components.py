"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import stable


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with, for every node
    of ``links`` (columns ``a`` and ``b``) but those smallest ones themselves.

    Each round hangs all neighbours of a node on its smallest neighbour, first the larger
    ones, then the smaller ones, until only stars are left. The rounds grow with the
    logarithm of the longest chain.
    """

    def rehang(links: DataFrame, rows: DataFrame) -> DataFrame:
        """For each node, its neighbours in ``rows`` on the smallest of them and itself."""
        lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        return rows.join(lowest, "a")

    links = stable(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (rehang(both, both).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = stable(large)
        small = rehang(large, large)
        links = stable(small.select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*").filter("a != b").distinct())
