"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclock.llm.staging import staged


def _to_least(links: DataFrame) -> DataFrame:
    """Point every ``b`` at the least node that shares its ``a``; nodes with many neighbours are summed before they are joined."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def _are_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` only, which points nowhere itself."""
    ends = links.select(F.expr("inline(array(struct(a as node, 1 as out), struct(b as node, 0 as out)))"))
    counted = ends.groupBy("node").agg(F.sum("out").alias("out"), F.min("out").alias("least"))
    return counted.where("out > 1 or out > least").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the least node that can be reached.

    Links are turned in rounds towards the least neighbour, first from the nodes
    above, then from those below, until every component is a star around its root.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_least(large)
        turned = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        links = staged(turned.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
