"""Removing long passages that occur more than once, wherever they start, by compacting a De Bruijn graph.

A passage is a window of ``WINDOW`` consecutive words.  The graph's nodes are
short runs of words: of every window the run with the smallest hash, so equal
windows have equal nodes and only about one word in fourteen begins one.  Its
edges are the words from one node to the next.

1. Every document is cut into nodes and edges; joining them by node shows which
   nodes repeat, and which of those have the same edges wherever they occur.
2. Chains of such nonbranching nodes compact into one path.  A window inside the
   path around its node occurs wherever that node does, so it repeats.
3. Windows at branches are left open.  They are compared by two hashes of all
   their words, each with its coordinates in its document.

Both places of an equal pair of windows come to the same step, so no repeat is
lost, and no pair of documents is ever formed.  Documents are keyed by a hash of
id and text; repeated rows count as places of their own.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm.staging import kept_on_disk
from tallyclock.llm.words import SMALL_BATCHES, Words, mix, run_hashes, run_starts, slices, split_words
from tallyclock.session import settings
from tallyclock.tables import read_table

WINDOW = 35
NODE = 8
# Windows whose nodes are chosen at once; each takes 28 hashes of memory.
CHOSEN_AT_ONCE = 1 << 14
BASE = np.uint64(0xD6E8FEB86659FD93)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


@dataclass
class Graph:
    """The nodes and windows of some texts; all positions count words from the first text's first word.

    ``windows`` are starts of whole windows and ``node_of`` the number of each
    one's node.  ``left`` and ``right`` bound the words of a node's two edges.
    """

    words: Words
    hashes: np.ndarray
    owner: np.ndarray
    windows: np.ndarray
    node_of: np.ndarray
    nodes: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray
    powers: np.ndarray

    def span_hash(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words ``first:last``, whatever their place in the text."""
        return (self.sums[last] - self.sums[first]) * self.powers[first]


def graph(texts: pa.Array) -> Graph:
    words = split_words(texts)
    hashes, owner, starts = words.hashes(), words.owners(), words.starts
    windows = np.flatnonzero(run_starts(starts, WINDOW))
    grams = run_hashes(hashes, NODE)
    at = windows.copy()
    for part in range(0, len(windows), CHOSEN_AT_ONCE):
        some = slice(part, part + CHOSEN_AT_ONCE)
        at[some] += sliding_window_view(grams, WINDOW - NODE + 1)[windows[some]].argmin(axis=1)
    new = np.diff(at, prepend=-1) > 0
    nodes = at[new]
    text = owner[nodes]
    same = text[1:] == text[:-1]
    left, right = starts[text], starts[text + 1]
    left[1:][same] = nodes[:-1][same]
    right[:-1][same] = nodes[1:][same] + NODE
    powers = np.cumprod(np.full(len(hashes) + 1, BASE_INVERSE))
    weights = np.cumprod(np.full(len(hashes), BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes, hashes) * weights)])
    return Graph(words, hashes, owner, windows, np.cumsum(new) - 1, nodes, left, right, sums, powers)


def edge_rows(keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row per node: its hash, one hash of both its edges, and where it is."""
    g = graph(texts)
    text = g.owner[g.nodes]
    ends = (g.left == g.words.starts[text]) + np.uint64(2) * (g.right == g.words.starts[text + 1])
    edges = mix(mix(g.span_hash(g.left, g.nodes + NODE), g.span_hash(g.nodes, g.right)), ends.astype(np.uint64))
    node = run_hashes(g.hashes, NODE)[g.nodes] if len(g.nodes) else np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(text)), pa.array((g.nodes - g.words.starts[text]).astype(np.int32)), pa.array(node.view(np.int64)), pa.array(edges.view(np.int64))],
        ["key", "place", "node", "edges"],
    )


def located(lists: pa.ListArray, starts: np.ndarray) -> np.ndarray:
    """Places inside each text as positions among all words."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(starts[:-1], counts) + lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def judge_windows(g: Graph, repeated: pa.ListArray, nonbranching: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that compacted paths show to repeat, and of those left open at branches.

    The lists have, for each text, the places of its repeated nodes and of the nonbranching ones among them.
    """
    again, plain = (np.isin(g.nodes, located(places, g.words.starts)) for places in (repeated, nonbranching))
    text = g.owner[g.nodes]
    joined = plain[1:] & plain[:-1] & (text[1:] == text[:-1])
    path = np.cumsum(np.insert(~joined, 0, True)[: len(g.nodes)]) - 1
    first = np.flatnonzero(np.diff(path, prepend=-1))
    last = np.append(first[1:], len(path)) - 1 if len(first) else first
    left, right = g.left[first][path], g.right[last][path]
    node = g.node_of
    sure = plain[node] & (g.windows >= left[node]) & (g.windows + WINDOW <= right[node])
    return g.windows[sure], g.windows[again[node] & ~sure]


def open_windows(keys: pa.Array, texts: pa.Array, repeated: pa.ListArray, nonbranching: pa.ListArray) -> pa.RecordBatch:
    g = graph(texts)
    _, undecided = judge_windows(g, repeated, nonbranching)
    text = g.owner[undecided]
    whole = run_hashes(g.hashes, WINDOW)[undecided] if len(undecided) else np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays(
        [
            keys.take(pa.array(text)), pa.array((undecided - g.words.starts[text]).astype(np.int32)),
            pa.array(whole.view(np.int64)), pa.array(g.span_hash(undecided, undecided + WINDOW).view(np.int64)),
        ],
        ["key", "place", "window", "check"],
    )


def kept_words(texts: pa.Array, repeated: pa.ListArray, nonbranching: pa.ListArray, matched: pa.ListArray) -> pa.Array:
    """Each text's words outside all repeated windows, joined by one space."""
    g = graph(texts)
    sure, _ = judge_windows(g, repeated, nonbranching)
    change = np.zeros(len(g.hashes) + 1, np.int32)
    for found in (sure, np.unique(located(matched, g.words.starts))):
        change[found] += 1
        change[found + WINDOW] -= 1
    keep = np.cumsum(change[:-1]) == 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[g.words.starts]
    kept = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), g.words.distinct.take(pa.array(g.words.codes[keep])))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(g.words.starts), pa.int64()), pa.array(np.diff(g.words.starts) - np.diff(bounds), pa.int64()), pc.binary_join(kept, " ")],
        ["n_words", "n_removed", "kept"],
    )


def by_slices(make, schema: str, *columns: str):
    """A ``mapInArrow`` function that calls ``make`` with the named ``columns`` of each slice of rows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                yield make(*(batch.column(c).slice(a, b - a) for c in columns))

    return rows, schema


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``n_words``, ``n_removed`` and the ``kept`` words."""
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    with settings(docs.sparkSession, SMALL_BATCHES):
        edges = kept_on_disk(
            keyed.select("key", "text").mapInArrow(*by_slices(edge_rows, "key bigint, place int, node bigint, edges bigint", "key", "text"))
        )
    nodes = edges.groupBy("node").agg(
        F.count("*").alias("times"), F.min("edges").alias("least"), F.max("edges").alias("most")
    ).where("times > 1").select("node", (F.col("least") == F.col("most")).alias("plain"))
    places = kept_on_disk(edges.join(nodes, "node").groupBy("key").agg(
        F.collect_list("place").alias("repeated"), F.collect_list(F.when(F.col("plain"), F.col("place"))).alias("nonbranching")
    ))
    edges.unpersist()
    # Joined with all columns, as in the last step: Spark then shuffles the texts once for both.
    opened = keyed.join(places, "key").mapInArrow(
        *by_slices(open_windows, "key bigint, place int, window bigint, check bigint", "key", "text", "repeated", "nonbranching")
    )
    equal = opened.groupBy("window", "check").agg(F.count("*").alias("times")).where("times > 1").drop("times")
    matched = opened.join(equal, ["window", "check"]).groupBy("key").agg(F.collect_list("place").alias("matched"))

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def remaining(*columns: pa.Array) -> pa.Array:
        parts = [kept_words(*[c.slice(a, b - a) for c in columns]) for a, b in slices(columns[0])]
        empty = pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()})
        return pa.concat_arrays(parts) if parts else pa.array([], empty)

    found = keyed.join(places.join(matched, "key", "left"), "key", "left")
    return found.select("doc_id", remaining("text", "repeated", "nonbranching", "matched").alias("result")).select("doc_id", "result.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that occur anywhere else."""
    found = remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
