"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.runtime import cut_lineage


def _with_least(links: DataFrame, least: Column) -> DataFrame:
    """``links`` with the ``least`` of all links of their ``a``.

    Both sides are dealt anew by node and a coin, so that Spark can split the join
    of a node with very many links over several tasks.
    """
    found = links.groupBy("a").agg(least.alias("least")).select("a", "least", F.explode(F.array(F.lit(0), F.lit(1))).alias("coin"))
    return links.withColumn("coin", F.pmod(F.hash("b"), F.lit(2))).join(found, ["a", "coin"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one, itself included."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = _with_least(both, F.least("a", F.min("b"))).where("b > a")
    return found.select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    found = _with_least(down, F.min("b"))
    moved = found.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return moved.unionByName(found.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, whole numbers)
    but the smallest of each component, which names it.

    Stars are formed in alternating rounds until nothing changes; the number of
    rounds grows with the logarithm of the longest path.
    """
    links, before = links.where("a != b"), None
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
