"""Connected components of a table of links, as repeated joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.corpus import spread, stored


def _pull_to_least(links: DataFrame, towards_smaller: bool) -> DataFrame:
    """Link every neighbour of a node to the least node around it.

    ``towards_smaller`` takes each node's smaller neighbours, else its larger
    ones. A node with very many neighbours is summed up before it is shuffled,
    and the join that follows can be split.
    """
    if towards_smaller:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
    least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    pulled = around.join(spread(least), "node")
    if towards_smaller:
        moved = pulled.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    else:
        moved = pulled.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and
    ``component``, the least node that can be reached. Alternates two star
    operations (Kiveris et al., 2014) until the links no longer change, in a
    number of rounds that grows with the logarithm of the size. Links of a node
    to itself or to null are ignored.
    """
    links = stored(links.where("a != b").distinct(), "links")
    state = None
    while True:
        links = stored(_pull_to_least(_pull_to_least(links, False), True), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        state = now
