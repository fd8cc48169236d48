"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    ``links`` has long columns ``a`` and ``b``.  Each round hangs all larger
    neighbours of a node on its smallest one, then does the same for smaller
    neighbours; the links turn into stars after about log(n) rounds.  Minima
    are taken before the shuffle, so a node with very many links is no burden.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
                 .select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).filter("a != b").distinct())
        after = stored(small, "links")
        # done when every node has one link and no node is both hung up and hung on
        tops = after.select(F.col("b").alias("a")).distinct()
        open_nodes = after.groupBy("a").count().filter("count > 1").select("a").union(after.select("a").join(tops, "a", "left_semi"))
        edges = after
        if open_nodes.isEmpty():
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
