"""Finding stretches of text that repeat with a period, by internal pattern matching.

A run is a stretch of words in which words one period apart are equal, at least
two periods long, that cannot be extended.  A run contains a dyadic block (2, 4,
8, ... times two words, at every half block) that occurs again one period later.
So for each block the suffix array, ranked by prefix doubling, gives the suffixes
that begin with it, and a wavelet tree over that array the next of them in the
neighbouring window.  Occurrences that overlap by half a block or more form an arithmetic
progression; of them only those that can line up with the block's own progression
are candidates.  Each candidate period is then extended to both sides
by the ranks, which settles exactly where its run begins and ends.

Everything works on whole texts; memory grows with the longest one (about 100
bytes a word, 300 in texts that repeat themselves).  Null and wordless texts have
no runs.  Rows do not influence each other, so repeated rows get equal results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclock.llm.staging import whole_row
from tallyclock.llm.words import Words, mix, run_hashes, run_starts, slices, split_words

SHORTEST = 12
# Words that a run of ``SHORTEST`` words or more has in a row one period apart.
REPEATED = SHORTEST // 2
RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Suffixes:
    """Suffix array of symbols; ``ranks[k][i]`` is the first place in it whose suffix begins with the ``2**k`` symbols at ``i``."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.size = len(symbols)
        self.ranks: list[np.ndarray] = []
        places = np.arange(self.size)
        keys, width = symbols, 1
        while True:
            self.order = np.argsort(keys, kind="stable")
            inside = keys[self.order]
            new = np.insert(inside[1:] != inside[:-1], 0, True)
            rank = np.empty(self.size, np.int64)
            rank[self.order] = np.maximum.accumulate(np.where(new, places, 0))
            self.ranks.append(rank.astype(np.int32))
            if new.all():
                return
            after = np.zeros(self.size, np.int64)
            after[:-width] = rank[width:] + 1
            keys, width = rank * (self.size + 1) + after, 2 * width

    def ahead(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols are equal from two different places on."""
        length = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.ranks))):
            a, b = one + length, other + length
            inside = np.maximum(a, b) < self.size
            same = inside & (self.ranks[k][np.where(inside, a, 0)] == self.ranks[k][np.where(inside, b, 0)])
            length += same.astype(np.int64) << k
        return length

    def behind(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols are equal before two different places."""
        length = np.zeros(len(one), np.int64)
        for k in reversed(range(len(self.ranks))):
            a, b = one - length - (1 << k), other - length - (1 << k)
            inside = np.minimum(a, b) >= 0
            same = inside & (self.ranks[k][np.where(inside, a, 0)] == self.ranks[k][np.where(inside, b, 0)])
            length += same.astype(np.int64) << k
        return length


class WaveletTree:
    """Answers range successor queries over the numbers from 0 to n - 1 in any order."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        self.zeros: list[np.ndarray] = []
        self.bits = range(self.size.bit_length() - 1, -1, -1)
        for bit in self.bits:
            ones = values >> bit & 1 == 1
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, first: np.ndarray, last: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The least number from ``least`` on among the places from ``first`` up to ``last``; the size if there is none."""
        bound = np.minimum(least, self.size)
        a, b, below = first, last, np.zeros(len(first), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            one = bound >> bit & 1 == 1
            za, zb = zeros[a], zeros[b]
            below += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        none = below >= last - first
        rank, found, a, b = np.where(none, 0, below), np.zeros(len(first), np.int64), first, last
        for bit, zeros in zip(self.bits, self.zeros):
            za, zb = zeros[a], zeros[b]
            one = rank >= zb - za
            rank = np.where(one, rank - (zb - za), rank)
            found += one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return np.where(none, self.size, found)


def candidates(suffixes: Suffixes, tree: WaveletTree, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places whose distance may be the period of a run, for blocks of ``2**k`` symbols.

    Blocks of four find the periods up to 10, every other size those from 3/2 to 3 times its own.
    """
    block, rank = 1 << k, suffixes.ranks[k]
    nearest, farthest = (1 if k == 2 else 3 * block // 2 - 1), 3 * block - 2
    here = np.arange(0, suffixes.size, block // 2)
    first = rank[here].astype(np.int64)
    last = first + np.bincount(rank, minlength=suffixes.size)[first]
    least = here + nearest
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    going = last - first > 1
    while True:
        here, first, last, least = (v[going] for v in (here, first, last, least))
        next_one = tree.successor(first, last, least)
        near = next_one <= np.minimum(here + farthest, suffixes.size - 1)
        if not near.any():
            return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])
        here, first, last, found = (v[near] for v in (here, first, last, next_one))
        step = tree.successor(first, last, found + 1) - found
        alone = (step > block // 2) | (found + step >= suffixes.size)
        pairs.append((here[alone], found[alone]))
        least = found + 1
        many = np.flatnonzero(~alone)
        if len(many):
            at, there, by = here[many], found[many], step[many]
            begin, end = at - suffixes.behind(at, at + by), at + by + suffixes.ahead(at, at + by)
            other_begin, other_end = there - suffixes.behind(there, there + by), there + by + suffixes.ahead(there, there + by)
            for shift in (other_begin - begin, other_end - end):
                lined_up = tree.successor(first[many], last[many], at + np.maximum(shift, 1))
                fits = lined_up <= other_end - block
                pairs.append((at[fits], lined_up[fits]))
            # Where both progressions touch, each step of the other up to either shift is a period around that point.
            most = np.minimum(np.minimum(other_begin - begin, other_end - end), np.minimum(farthest, other_end - block - at))
            steps = np.where(end >= other_begin, np.maximum((most - (there - at)) // by + 1, 0), 0)
            number = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
            pairs.append((np.repeat(at, steps), np.repeat(there, steps) + number * np.repeat(by, steps)))
            least[many] = other_end - block + 1
        going = np.ones(len(here), bool)


def find_runs(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period; no run is over ``longest`` symbols."""
    suffixes = Suffixes(symbols)
    tree = WaveletTree(suffixes.order)
    levels = [k for k in range(2, len(suffixes.ranks)) if k == 2 or 3 * (1 << k) // 2 - 1 <= longest // 2]
    pairs = [candidates(suffixes, tree, k) for k in levels]
    one, other = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    period = other - one
    start, end = one - suffixes.behind(one, other), other + suffixes.ahead(one, other)
    runs = np.stack([start, end, period])[:, end - start >= np.maximum(SHORTEST, 2 * period)]
    runs = runs[:, np.lexsort(runs[::-1])]
    smallest = np.insert((runs[:2, 1:] != runs[:2, :-1]).any(0), 0, True)[: runs.shape[1]]
    start, end, period = runs[:, smallest]
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def may_repeat(words: Words) -> np.ndarray:
    """Texts in which some ``REPEATED`` words in a row occur again; no other text has a run."""
    owner = words.owners()
    inside = np.flatnonzero(run_starts(words.starts, REPEATED))
    runs = mix(run_hashes(words.codes.astype(np.uint64), REPEATED)[inside], owner[inside].astype(np.uint64))
    order = np.argsort(runs)
    again = order[1:][runs[order][1:] == runs[order][:-1]] if len(runs) else order
    return np.unique(owner[inside[again]])


def text_runs(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    chosen = may_repeat(words)
    count = np.diff(words.starts)[chosen]
    edges = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(edges[-1]) + np.repeat(words.starts[chosen] - edges[:-1], count)
    symbols = np.repeat(np.arange(len(chosen)), count) * max(1, len(words.distinct)) + words.codes[place]
    start, end, period = find_runs(symbols, int(count.max())) if len(place) else (place, place, place)
    text = np.searchsorted(edges, start, side="right") - 1

    change = np.zeros(len(place) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    keep = np.ones(len(words.codes), bool)
    keep[place] = np.cumsum(change[:-1]) == 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.starts]
    kept = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.distinct.take(pa.array(words.codes[keep])))

    found = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (start - edges[text], end - start, period)], ["start", "length", "period"])
    offsets = np.searchsorted(chosen[text] if len(text) else text, np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found), pc.binary_join(kept, " ")], ["runs", "collapsed"])


def periodic(text: Column) -> Column:
    """Struct of the ``runs`` of each text, by start and period, and the ``collapsed`` text."""

    @F.arrow_udf(RESULT)
    def searched(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([text_runs(texts.slice(a, b - a)) for a, b in slices(texts)] or [text_runs(texts)])

    return searched(text)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its ``runs`` and its words joined by spaces, but for all repeats inside a run after the first period."""
    return docs.select(whole_row(docs).alias("doc"), periodic(docs.text).alias("found")).select("doc", "found.*")


def summarised(found: DataFrame) -> DataFrame:
    """For each document the number of its runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.select("doc.doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"), lines.alias("lines"), "collapsed")
    return best.select(
        "doc_id", "n_runs", (-F.col("best.col2")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.col3")).alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
