"""Connected components of links that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.llm.storage import stored


def _hang_on_least(links: DataFrame, only_greater: bool) -> DataFrame:
    """Link the neighbours of each node (only the greater ones, if asked) to the least of them."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    hung = links.join(least, "a")
    if only_greater:
        return hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.where(F.col("b") != F.col("least")).select(
        F.col("b").alias("a"), F.col("least").alias("b")).union(
        hung.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (least node of its component) for all nodes in ``links`` (a, b).

    Alternates two steps that shorten paths until every node links to its root directly.
    Links are grouped by sums and joins only, so a node with very many links is no burden.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        links = stored(_hang_on_least(_hang_on_least(both, True), False).where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
