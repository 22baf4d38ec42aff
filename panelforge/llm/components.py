"""Connected components of a graph given by its links, for any number of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component_id`` (smallest node reachable) for every node of ``links`` (columns ``a, b``) but the smallest ones.

    Large-star and small-star steps by turns: each node hands its smallest
    neighbour to its other neighbours, the larger ones and then the smaller
    ones, until every node hangs on its component's smallest. Only aggregates and joins, each step stored.
    """

    def star(pairs: DataFrame) -> DataFrame:
        """Pairs ``a > b``, smallest neighbours handed on to the larger neighbours, then to the smaller."""
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        pairs = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        handed = pairs.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return handed.unionByName(least.withColumnRenamed("m", "b")).distinct()

    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        pairs, seen = stored(star(pairs)), state
