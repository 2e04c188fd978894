"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored


def _hang(links: DataFrame, smaller: bool) -> DataFrame:
    """Join the neighbours of each node to the least one.

    With ``smaller``, the smaller neighbours and the node itself are joined to the
    least; otherwise the larger neighbours are. Alternating both keeps components
    whole and ends with one star around each component's least node. Links may repeat.
    """
    if smaller:
        sides = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        sides = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = sides.join(least, "u")
    if smaller:
        hung = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        hung = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return hung.where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its least node) for every node of ``links`` (a, b), both integers.

    Links to itself, repeats and NULLs are ignored. Each round is stored; the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        links = stored(_hang(_hang(links, smaller=False), smaller=True).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
