"""SimHash near-duplicate groups, found with BK-trees.

A fingerprint has 64 bits, each set if it is set in over half of the XXH64
hashes of the text's word runs.  Fingerprints that differ in few bits link.

Fingerprints are cut into blocks of bits.  Two that differ in at most ``radius``
bits agree in all but ``radius`` blocks, so they meet in a bucket for those
blocks; more blocks are cut as the table grows, which keeps buckets small.
Every bucket, or part of a large one, goes into a BK-tree: a child hangs below
its parent by their Hamming distance, and a search follows only edges whose
distance is within the radius of its own.  Trees travel to the tasks that search
them with the shuffle, a bounded number of fingerprints each; no task and no
broadcast holds them all.

Equal fingerprints are one node from the start, so copies cost nothing.  Texts
without words, null included, have the fingerprint zero and are linked like any
others.  Repeated rows are in one group; a null doc_id names a group only if
all its documents have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm.block_links import Groups, link_batch, link_blocks
from tallyclock.llm.staging import staged
from tallyclock.llm.words import slices, split_words
from tallyclock.tables import read_table

BITS = 64
SHINGLE = 4
SEED = 42
RADIUS = 4
# Fingerprints in one BK-tree.
TREE = 256
# Fingerprints that may share a bucket by chance.
BY_CHANCE = 16
# Shingles hashed at once.
AT_ONCE = 1 << 18


def shingle_hashes(words: pa.Array, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """XXH64 of the words from ``first`` up to and without ``last``, joined by single spaces."""
    spaced = pc.binary_join_element_wise(words, "", " ")
    _, offsets, data = spaced.buffers()
    ends = np.frombuffer(offsets, np.int32)[spaced.offset : spaced.offset + len(spaced) + 1]
    raw, digest = data.to_pybytes(), xxhash.xxh64_intdigest
    hashes = np.zeros(len(first), np.uint64)
    for at in range(0, len(first), AT_ONCE):
        spans = zip(ends[first[at : at + AT_ONCE]].tolist(), (ends[last[at : at + AT_ONCE]] - 1).tolist())
        hashes[at : at + AT_ONCE] = np.fromiter((digest(raw[a:b], SEED) for a, b in spans), np.uint64)
    return hashes


def fingerprints(texts: pa.Array) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    prints = np.zeros(len(texts), np.uint64)
    count = np.diff(words.starts)
    filled = np.flatnonzero(count)
    if not len(filled):
        return prints
    shingles = np.maximum(count[filled] - SHINGLE + 1, 1)
    edges = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(edges[-1]) + np.repeat(words.starts[:-1][filled] - edges[:-1], shingles)
    last = first + np.repeat(np.minimum(count[filled], SHINGLE), shingles)
    hashes = shingle_hashes(words.distinct.take(pa.array(words.codes)), first, last)
    both = np.uint64(1 << 32 | 1)
    found = np.zeros(len(filled), np.uint64)
    for bit in range(32):  # bits ``bit`` and ``bit + 32`` are counted in the two halves of one number
        sums = np.add.reduceat(hashes >> np.uint64(bit) & both, edges[:-1])
        for place, half in ((bit, sums & np.uint64(2**32 - 1)), (bit + 32, sums >> np.uint64(32))):
            found |= (2 * half.astype(np.int64) > shingles).astype(np.uint64) << np.uint64(place)
    prints[filled] = found
    return prints


def fingerprint(text: Column) -> Column:
    @F.arrow_udf("bigint")
    def printed(texts: pa.Array) -> pa.Array:
        parts = [fingerprints(texts.slice(a, b - a)) for a, b in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return printed(text)


def bucket_masks(rows: int, radius: int) -> list[int]:
    """Bits that similar fingerprints may agree in: all choices of whole blocks that leave out ``radius`` of them."""
    blocks = radius + 2
    while rows >> BITS * (blocks - radius) // blocks > BY_CHANCE:
        blocks += 1
    edges = [BITS * b // blocks for b in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]


class BKTree:
    """Integers by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.below: dict[int, dict[int, int]] = {}
        self.top: int | None = None

    def add(self, value: int) -> None:
        if self.top is None:
            self.top = value
        elif value not in self.below:
            at = self.top
            while (child := self.below[at].get(distance := (at ^ value).bit_count())) is not None:
                at = child
            self.below[at][distance] = value
        self.below.setdefault(value, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        ahead = [] if self.top is None else [self.top]
        while ahead:
            at = ahead.pop()
            distance = (at ^ value).bit_count()
            if distance <= radius:
                yield at
            below = self.below[at]
            if below:
                ahead += [child for edge, child in below.items() if -radius <= edge - distance <= radius]


def search_trees(radius: int):
    """A ``mapInArrow`` function that links the fingerprints of each part; see ``link_blocks``."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, groups = None, Groups()
        for batch in batches:
            found = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("part", "node", "root", "searched")))
            for part, members in groupby(rows, lambda row: row[0]):
                if part != present:
                    found += groups.links()
                    present, tree, groups, roots = part, BKTree(), Groups(), {}
                for _, node, root, searched in members:
                    value = node & (1 << BITS) - 1
                    for other in tree.within(value, radius):
                        groups.join(root, roots[other])
                    if searched:
                        tree.add(value)
                        roots[value] = root
            yield link_batch(found)
        yield link_batch(groups.links())

    return links


def group_by_fingerprint(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Documents (doc_id, fingerprint) with ``component_id``, the least doc_id that links reach."""
    printed = staged(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), "fingerprints")
    nodes = staged(printed.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first")), "nodes")
    masks = bucket_masks(nodes.count(), radius)
    keys = [F.xxhash64(F.lit(i), F.col("node").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]
    buckets = nodes.select("node", F.explode(F.array(*keys)).alias("block"))
    shared = staged(buckets.groupBy("block").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = staged(buckets.join(shared, "block").select("node", "block", "size"), "members")
    linked = staged(link_blocks(members, TREE, search_trees(radius)).join(nodes, "node"), "linked")
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    groups = staged(linked.join(least, "root").select("node", F.col("least").alias("component_id")), "groups")
    named = nodes.join(groups, "node", "left").select("node", F.coalesce("component_id", "first").alias("component_id"))
    return printed.join(staged(named, "names"), F.col("fingerprint") == F.col("node")).drop("node")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the group it belongs to."""
    found = group_by_fingerprint(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
