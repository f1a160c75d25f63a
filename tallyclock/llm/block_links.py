"""Connecting similar items that were gathered in blocks, with work in line with the size of a block.

A block may hold any share of all items, so it is cut into parts that fit in a
task.  A few items of each large block, the pivots, join all of its parts: a group
of items that are all alike becomes one group through them at once.  What
is still apart from the block's largest group afterwards, and only that, is then
compared with the whole block, so that no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclock.llm.components import components
from tallyclock.llm.staging import staged

# Expected number of pivots of a large block.
PIVOTS = 32
# Times that a row may be sent for comparison with what is still apart; beyond that it pays to cut the block again.
MOST_SENT = 16
LINKS = "a bigint, b bigint"


class Groups:
    """Which names belong together."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def find(self, name: int) -> int:
        above = self.above
        while (up := above.get(name, name)) != name:
            above[name] = above.get(up, up)
            name = up
        return name

    def join(self, one: int, other: int) -> None:
        one, other = self.find(one), self.find(other)
        if one != other:
            self.above[max(one, other)] = min(one, other)

    def links(self) -> list[tuple[int, int]]:
        """Each name with the least of its group."""
        return [(name, self.find(name)) for name in list(self.above)]


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def link_blocks(
    members: DataFrame, most: int, search: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    cut: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """(node, root) for all nodes of ``members`` (node, block, size, ...) that have links; the root is the least node reached.

    ``search`` is a ``mapInArrow`` function that gets the rows of a ``part`` one
    after the other, those to be ``searched`` first, and returns links (a, b)
    of similar nodes with different ``root``.  Blocks of which too many nodes are
    still apart have met by chance; ``cut`` turns their rows into smaller ones.
    """
    carried = [c for c in members.columns if c not in ("node", "block", "size")]

    def dealt(column: str, parts: Column) -> Column:
        return F.pmod(F.xxhash64("node", "block", F.lit(column)), parts).cast("int")

    def every(parts: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), parts - 1))

    def found(rows: DataFrame) -> DataFrame:
        rows = rows.repartition("part").sortWithinPartitions("part", F.desc("searched"))
        return rows.mapInArrow(search, LINKS)

    parts = F.ceil(F.col("size") / most).cast("int")
    pivot = (parts > 1) & (F.pmod(F.xxhash64("block", "node"), F.col("size")) < PIVOTS)
    places = F.when(pivot, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(dealt("own", parts)))
    first = members.withColumn("place", F.explode(places))
    known = staged(components(found(
        first.select(F.xxhash64("block", "place").alias("part"), "node", F.col("node").alias("root"), F.lit(True).alias("searched"), *carried)
    )), "linked")

    large = members.where(F.col("size") > most).select("node", "block", "size").join(known, "node", "left")
    large = staged(large.withColumn("root", F.coalesce("root", "node")), "large-blocks")
    leading = large.groupBy("block", "root").agg(F.count("*").alias("n")).groupBy("block").agg(
        F.max(F.struct("n", "root")).alias("lead"), F.sum("n").alias("all")
    ).where("lead.n < all").select("block", F.col("lead.root").alias("lead"), (F.col("all") - F.col("lead.n")).alias("apart"))
    apart = staged(large.join(leading, "block"), "apart")
    if apart.isEmpty():
        return known
    links = known.select(F.col("node").alias("a"), F.col("root").alias("b"))
    if cut:
        loose = staged(apart.where(F.col("apart") > MOST_SENT * most).select("block").distinct(), "loose-blocks")
        if not loose.isEmpty():
            smaller = link_blocks(cut(members.join(loose, "block", "left_semi")), most, search)
            links = links.unionByName(smaller.select(F.col("node").alias("a"), F.col("root").alias("b")))
            apart = apart.join(loose, "block", "left_anti")
    trees, asking = F.ceil(F.col("apart") / most).cast("int"), parts
    outside = apart.where("root != lead").select("*", dealt("tree", trees).alias("tree"), every(asking).alias("asks"), F.lit(True).alias("searched"))
    whole = apart.select("*", every(trees).alias("tree"), dealt("asks", asking).alias("asks"), F.lit(False).alias("searched"))
    again = outside.unionByName(whole).withColumn("part", F.xxhash64("block", "tree", "asks"))
    if carried:
        again = again.join(members.select("node", "block", *carried), ["node", "block"])
    return components(found(again.select("part", "node", "root", "searched", *carried)).unionByName(links))
