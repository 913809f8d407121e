"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applause.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for each node in ``links``.

    ``links`` has ``a`` and ``b``, without nulls. Each round hangs the
    neighbours of a node on the smallest of them, first the larger ones and then
    all smaller ones, until every component is a star around its smallest node.
    Rounds grow with the logarithm of the longest chain. Minima are taken before
    the shuffle, so the hub of a large component is no hot spot.
    """
    links = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links, last = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == last:
            return links
        last = state
        links = stored(_hang_smaller(_hang_larger(links)), "links")


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
    larger = both.filter(F.col("root") > F.col("node")).join(least, "node")
    return larger.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    others = links.join(least, "node").filter(F.col("root") != F.col("least")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    return others.unionAll(least.select("node", F.col("least").alias("root"))).distinct()
