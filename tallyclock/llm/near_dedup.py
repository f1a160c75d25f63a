"""Grouping near copies: an exact similarity join of word n-gram sets with a prefix tree.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  N-grams are ordered by hash, everywhere alike.

1. The order is cut into so many ranges that two similar sets must agree
   completely in one of them, even among the fullest ranges of each.  Sets with
   an equal range are candidates, and
   candidates of candidates form a block.  Similar sets share a block in any
   order, so large blocks that prove to be no group are cut again in other orders.
2. Each block's sets go into a prefix tree in that order.  A search walks it once
   for all sets that begin alike, carrying the overlap so far, and leaves a
   subtree when the remaining lengths cannot reach the threshold.  Blocks over
   ``BLOCK`` sets are cut into parts, each small enough for a task, and only what is
   not in the block's largest group yet is compared across parts (``block_links``).
3. The links found connect groups.

Documents with equal sets (by 64-bit hash) are one node from the start, so
copies cost nothing.  A null or wordless text has an empty set and no links; one
with fewer words than an n-gram has its whole sequence as the only member.
Repeated rows are in one group.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm.block_links import Groups, link_batch, link_blocks
from tallyclock.llm.components import components
from tallyclock.llm.staging import staged, whole_row
from tallyclock.llm.words import SMALL_BATCHES, mix, run_hashes, run_starts, slices, split_words
from tallyclock.session import settings
from tallyclock.tables import read_table

BLOCK = 512
# Cutting large blocks again ends once it leaves more than this share of their sets together.
STEADY = 0.9
# Sizes from each of these up to the next share one number of ranges.
SIZE_STEPS = np.unique(np.round(1.5 ** np.arange(0, 60)).astype(np.int64))
# Ranges for every hundred that are needed; with some to spare, a set can leave out its emptiest.
SPARE_RANGES = 135


def ngram_sets(texts: pa.Array, n: int, order_by: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and where each text's begin.

    Each number ``order_by`` gives another hash and thus another order.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes, owner, count = words.hashes(), words.owners(), np.diff(words.starts)
    grams, texts_of = [], []
    for size in range(1, n + 1):
        at = np.flatnonzero(run_starts(words.starts, size))
        if size < n:  # the whole of a short text
            at = at[count[owner[at]] == size]
        if len(at):
            grams.append(mix(run_hashes(hashes, size)[at], np.uint64(size + n * order_by)))
            texts_of.append(owner[at])
    if not grams:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    gram, text = np.concatenate(grams), np.concatenate(texts_of)
    order = np.lexsort((gram, text))
    gram, text = gram[order], text[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
    return gram[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def size_step(size: np.ndarray) -> np.ndarray:
    return np.searchsorted(SIZE_STEPS, size, side="right") - 1


def set_hashes(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams, grams))])
    return mix(sums[starts[1:]] - sums[starts[:-1]], np.diff(starts).astype(np.uint64))


def range_hashes(grams: np.ndarray, starts: np.ndarray, step: np.ndarray, percent: int) -> pa.ListArray:
    """Hashes of each text's fullest ranges, with as many ranges as sizes of its ``step`` need (-1: none).

    Similar sets differ in at most (100 - percent) / percent of the smaller one's
    size.  Of one more range than that, one has no difference, so a set needs only
    that many of its ranges, and takes the fullest: those with few n-grams or none
    agree by chance.  All ranges as full as the last one needed are taken, so that
    a range equal in both sets, and full enough for the choosier one, is taken by both.
    """
    most = SIZE_STEPS[np.minimum(step + 1, len(SIZE_STEPS) - 1)] - 1
    size = np.diff(starts)
    used = (step >= 0) & (size > 0)
    ranges = np.where(used, (most * (100 - percent) // percent + 1) * SPARE_RANGES // 100 + 1, 0)
    differences = np.minimum(size, most) * (100 - percent) // percent
    first = np.concatenate([[0], np.cumsum(ranges)])
    text = np.repeat(np.arange(len(ranges)), size)
    grams, text = grams[used[text]], text[used[text]]
    cell = first[text] + ((grams >> np.uint64(32)) * ranges[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams, grams))])
    edges = np.searchsorted(cell, np.arange(first[-1] + 1))
    of, held = np.repeat(np.arange(len(ranges)), ranges), np.diff(edges)
    fullest_first = held[np.lexsort((-held, of))]
    enough = np.zeros(len(ranges), np.int64)
    enough[used] = fullest_first[first[:-1][used] + differences[used]]
    taken = held >= enough[of]
    place = np.arange(first[-1]) - first[of] + (step[of] << 40)
    hashes = mix(sums[edges[1:]] - sums[edges[:-1]], place.astype(np.uint64))[taken]
    offsets = np.concatenate([[0], np.cumsum(taken)])[first]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))


def signatures(texts: pa.Array, n: int, percent: int, order_by: int = 0) -> pa.Array:
    """Size, set hash and range hashes of each text.

    A set meets larger ones in the ranges of its own size and smaller ones in
    those of the smallest size that is similar enough; ``other`` has the latter if they differ.
    """
    grams, starts = ngram_sets(texts, n, order_by)
    size = np.diff(starts)
    own = size_step(size)
    least = size_step(-(-size * percent // 100))
    return pa.StructArray.from_arrays(
        [
            pa.array(size, pa.int64()), pa.array(set_hashes(grams, starts).view(np.int64)),
            range_hashes(grams, starts, own, percent), range_hashes(grams, starts, np.where(least < own, least, -1), percent),
        ],
        ["n_shingles", "node", "own", "other"],
    )


class Branch:
    """A node of the prefix tree: sets below it by their next n-gram, their least and greatest size, and those that end here."""

    __slots__ = ("below", "least", "most", "ends")

    def __init__(self) -> None:
        self.below, self.least, self.most, self.ends = {}, 1 << 60, 0, []


def joined(sets: list[np.ndarray], roots: list[int], searched: int, percent: int) -> list[tuple[int, int]]:
    """Each root that has a set similar to one of the first ``searched`` sets, with the least root of its group."""
    every, places = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.cumsum([0, *map(len, sets)])
    ordered = [places[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    masks = []
    for members in ordered:
        bits = np.zeros(len(every), np.uint8)
        bits[members] = 1
        masks.append(int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little"))
    groups = Groups()

    def needed(a: int, b: int) -> int:
        return -(-percent * (a + b) // (100 + percent))

    def search(i: int) -> Iterator[int]:
        """Sets in the tree that are similar to set ``i``."""
        mine, size = ordered[i], len(ordered[i])
        open_branches = [(tree, 0, 0, 0)]
        while open_branches:
            branch, depth, at, common = open_branches.pop()
            if common + min(size - at, branch.most - depth) < needed(size, branch.least):
                continue
            for other in branch.ends:
                if groups.find(roots[other]) != groups.find(roots[i]) and (masks[i] & masks[other]).bit_count() >= needed(size, len(ordered[other])):
                    yield other
            for gram, child in branch.below.items():
                place = bisect_left(mine, gram, at)
                same = place < size and mine[place] == gram
                open_branches.append((child, depth + 1, place + same, common + same))

    def insert(i: int) -> None:
        branch, members = tree, ordered[i]
        for depth in range(len(members) + 1):
            branch.least, branch.most = min(branch.least, len(members)), max(branch.most, len(members))
            if depth == len(members) or not branch.below and not branch.ends:
                branch.ends.append(i)
                return
            for other in branch.ends:  # a set that stood here alone moves on by one n-gram
                if len(ordered[other]) > depth:
                    moved = branch.below.setdefault(ordered[other][depth], Branch())
                    moved.ends.append(other)
                    moved.least = moved.most = len(ordered[other])
            branch.ends = [other for other in branch.ends if len(ordered[other]) == depth]
            branch = branch.below.setdefault(members[depth], Branch())

    tree = Branch()
    for i in range(len(sets)):
        for other in search(i):
            groups.join(roots[i], roots[other])
        if i < searched:
            insert(i)
    return groups.links()


def search_trees(n: int, percent: int):
    """A ``mapInArrow`` function that links the similar texts of each part; see ``link_blocks``."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, sets, roots, searched = None, [], [], 0
        for batch in batches:
            found = []
            for a, b in slices(batch.column("text")):
                some = batch.slice(a, b - a)
                grams, starts = ngram_sets(some.column("text"), n)
                rows = zip(*(some.column(c).to_pylist() for c in ("part", "root", "searched")), starts, starts[1:])
                for part, root, tree, first, last in rows:
                    if part != present:
                        found += joined(sets, roots, searched, percent) if len(sets) > 1 else []
                        present, sets, roots, searched = part, [], [], 0
                    sets.append(grams[first:last].copy())
                    roots.append(root)
                    searched += tree
            yield link_batch(found)
        yield link_batch(joined(sets, roots, searched, percent) if len(sets) > 1 else [])

    return links


def sign(text: str, n: int, percent: int, order_by: int = 0) -> Column:
    """``signatures`` of a text column."""

    @F.arrow_udf("n_shingles bigint, node bigint, own array<bigint>, other array<bigint>")
    def signed(texts: pa.Array) -> pa.Array:
        parts = [signatures(texts.slice(a, b - a), n, percent, order_by) for a, b in slices(texts)]
        return pa.concat_arrays(parts or [signatures(texts, n, percent, order_by)])

    return signed(text)


def blocks(signed: DataFrame) -> DataFrame:
    """(node, block) for all rows of ``signed`` (node, block, own, other) that share a range inside their present block."""
    ranges = signed.select("node", F.explode(F.concat("own", "other")).alias("range"), "block")
    shared = ranges.groupBy("range", "block").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    found = components(ranges.join(shared, ["range", "block"]).select(F.col("node").alias("a"), F.col("least").alias("b")))
    return found.withColumnRenamed("root", "block")


def with_sizes(texts: DataFrame) -> DataFrame:
    return texts.join(staged(texts.groupBy("block").agg(F.count("*").alias("size")), "block-sizes"), "block")


def smaller_blocks(n: int, percent: int):
    """A function that cuts blocks (node, block, size, text) again in other orders, until they fit in a task or hardly shrink."""

    def cut(texts: DataFrame) -> DataFrame:
        order_by, large = 0, texts.count()
        while True:
            order_by += 1
            again = texts.where(F.col("size") > BLOCK).select("node", "block", sign("text", n, percent, order_by).alias("s"))
            found = blocks(staged(again.select("node", "block", "s.own", "s.other"), "signatures"))
            whole = texts.where(F.col("size") <= BLOCK).select("node", "block", "text")
            parted = texts.where(F.col("size") > BLOCK).select("node", "text").join(found, "node")
            texts = staged(with_sizes(staged(whole.unionByName(parted), "candidates")), "candidates")
            left = texts.where(F.col("size") > BLOCK).count()
            if not left or left > STEADY * large:
                return texts
            large = left

    return cut


def group_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Documents (doc_id, key, n_shingles) with ``component_id``, the least doc_id of their group.

    ``key`` is a hash of id and text, ``keeper`` that of the group's first document
    by (doc_id, key), null ids last.  ``n`` is the number of words in an n-gram,
    ``percent`` the least similarity.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    with settings(docs.sparkSession, SMALL_BATCHES):
        signed = staged(keyed.select("doc_id", "key", sign("text", n, percent).alias("s")).select("doc_id", "key", "s.*"), "signatures")
        filled = signed.where("n_shingles > 0")
        nodes = staged(filled.groupBy("node").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias("first"), F.min("key").alias("key")), "nodes")
        chosen = blocks(filled.withColumn("block", F.lit(0))).join(nodes, "node").select("node", "block", "key")
        texts = with_sizes(staged(chosen.join(keyed.select("key", "text"), "key").select("node", "block", "text"), "candidates"))
        found = link_blocks(texts, BLOCK, search_trees(n, percent), smaller_blocks(n, percent))
        linked = staged(found.join(nodes, "node").select("node", "root", "first"), "linked")
    least = linked.groupBy("root").agg(F.min("first").alias("keeper"))
    merged = linked.join(least, "root").select("node", "keeper")
    groups = nodes.select("node", "first").join(merged, "node", "left").select("node", F.coalesce("keeper", "first").alias("keeper"))
    alone = signed.where("n_shingles = 0").select("doc_id", "key", "n_shingles", F.col("doc_id").alias("component_id"), F.col("key").alias("keeper"))
    named = filled.join(groups, "node").select("doc_id", "key", "n_shingles", F.col("keeper.doc_id").alias("component_id"), F.col("keeper.key").alias("keeper"))
    return named.unionByName(alone)


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, that of the least doc_id, then key; repeated rows are one document."""
    dropped = group_near_copies(docs, n, percent).where("key != keeper").select(F.col("key").alias("dropped"))
    rows = docs.select(whole_row(docs).alias("doc"), F.xxhash64("doc_id", "text").alias("key"))
    return rows.join(dropped, F.col("key") == F.col("dropped"), "left_anti").select("doc.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return group_near_copies(read_table(spark, root, "documents"), 3, 90).drop("key", "keeper")
