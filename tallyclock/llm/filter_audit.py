"""How five document filters interact: what each one removes in every order in which they can be applied.

Each document has a mask of the filters that it fails.  Orders are numbered by
Lehmer rank, that is alphabetically, so all orders that begin alike have
consecutive ranks.  What becomes of a mask at a step depends only on how the
order begins; each mask's outcome therefore covers whole intervals of ranks.
Counts are added where intervals begin and taken away where they end, and a
running sum over the 120 ranks gives the totals of every order at once.

Only one row for each part and mask reaches the last step, whatever the size of
the table.  A null text counts as empty and a null part as the empty string.
Repeated rows count each time; of equal texts those with the least doc_id come
first (a null id is less than any other) and do not fail as copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm.exact_dedup import fingerprint
from tallyclock.llm.host_rules import per_text
from tallyclock.llm.staging import staged
from tallyclock.llm.words import slices, split_words
from tallyclock.tables import read_table

# A: too short, B: repetitive, C: many capitals, D: markup characters, E: copy of an earlier document.
FILTERS = "ABCDE"
FEWEST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
COUNTS = ("docs", "good", "toxic")
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
# Parts whose reports are made at once inside a task.
PARTS_AT_ONCE = 500


def text_mask(texts: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each text fails."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    count = np.diff(words.starts)
    pairs = np.unique(words.owners() * max(1, len(words.distinct)) + words.codes)
    distinct = np.bincount(pairs // max(1, len(words.distinct)), minlength=len(texts))
    failed = (
        count < FEWEST_WORDS,
        100 * distinct < LEAST_DISTINCT_PERCENT * count,
        100 * per_text(texts, CAPITALS) > MOST_CAPITALS_PERCENT * pc.utf8_length(texts).to_numpy(),
        per_text(texts, MARKUP) > 0,
    )
    return sum(f.astype(np.int32) << bit for bit, f in enumerate(failed))


def mask(text: Column) -> Column:
    @F.arrow_udf("int")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int32), *[text_mask(texts.slice(a, b - a)) for a, b in slices(texts)]]), pa.int32())

    return masked(text)


def interval_ends() -> np.ndarray:
    """For each outcome, mask and step, +1 at every rank where an interval of orders with that outcome begins and -1 where it ends."""
    size = len(FILTERS)
    ends = np.zeros((len(OUTCOMES), 1 << size, size, factorial(size) + 1), np.int64)
    masks = np.arange(1 << size)
    for step in range(size):
        width = factorial(size - step - 1)
        for index, begun in enumerate(permutations(range(size), step + 1)):
            earlier = masks & sum(1 << f for f in begun[:-1]) > 0
            fails = masks >> begun[-1] & 1 > 0
            outcomes = (~earlier & ~fails, ~earlier & fails, earlier & fails, masks == 1 << begun[-1])
            for outcome, those in enumerate(outcomes):
                ends[outcome, those, step, index * width] += 1
                ends[outcome, those, step, (index + 1) * width] -= 1
    return ends


def report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """600 rows for each part from its counts by mask."""
    ends, size = interval_ends(), len(FILTERS)
    orders = list(permutations(range(size)))
    letters = np.array(orders)
    for batch in batches:
        for first in range(0, len(batch), PARTS_AT_ONCE):
            some = batch.slice(first, PARTS_AT_ONCE)
            lists = some.column("masks")
            of, entries = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
            docs, good, toxic = held = np.zeros((len(COUNTS), len(some), 1 << size), np.int64)
            for table, name in zip(held, COUNTS):
                np.add.at(table, (of, entries.field("mask").to_numpy()), entries.field(name).to_numpy())

            def totals(counts: np.ndarray, outcome: str) -> np.ndarray:
                """By part, rank and step."""
                return np.tensordot(counts, ends[OUTCOMES.index(outcome)], 1).cumsum(-1)[..., :-1].swapaxes(1, 2)

            removed = totals(docs, "removed")
            by_filter = np.stack([removed[:, letters == f].sum(1) for f in range(size)], 1)
            rows = removed.size
            columns = {
                "part": some.column("part").take(pa.array(np.repeat(np.arange(len(some)), len(orders) * size))),
                "filter_order": pa.array(np.tile(np.repeat(["".join(FILTERS[f] for f in o) for o in orders], size), len(some))),
                "step": pa.array(np.tile(np.arange(1, size + 1), rows // size), pa.int32()),
            } | {outcome: totals(docs, outcome).ravel() for outcome in OUTCOMES}
            columns |= {"good_lost": totals(good, "removed").ravel(), "toxic_lost": totals(toxic, "removed").ravel(), "shapley": by_filter[:, letters].ravel()}
            yield pa.RecordBatch.from_pydict(columns)


def failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, mask, docs, good, toxic): how many documents fail exactly the filters in ``mask``."""
    rated = labels.groupBy(F.col("doc_id").alias("of")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = docs.select(
        "doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), fingerprint(F.col("text")).alias("key"), mask(F.col("text")).alias("mask")
    ).join(rated, F.col("doc_id") == F.col("of"), "left")
    sums = [F.count("*").alias("docs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:]]]
    each = rows.groupBy("key", "part", "mask", "doc_id").agg(*sums)
    texts = staged(
        each.groupBy("key", "part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS], F.min(F.struct("doc_id", *COUNTS)).alias("first")), "texts"
    )
    least = texts.groupBy("key").agg(F.min(F.struct("first.doc_id")).alias("least"))
    here = F.col("first.doc_id").eqNullSafe(F.col("least.doc_id")).cast("long")
    original = F.struct("mask", *[(here * F.col(f"first.{c}")).alias(c) for c in COUNTS])
    copies = F.struct(F.col("mask").bitwiseOR(COPY).alias("mask"), *[(F.col(c) - here * F.col(f"first.{c}")).alias(c) for c in COUNTS])
    split = texts.join(least, "key").select("part", F.explode(F.array(original, copies)).alias("some"))
    return split.groupBy("part", "some.mask").agg(*[F.sum(f"some.{c}").alias(c) for c in COUNTS])


def audit(counts: DataFrame) -> DataFrame:
    """The report of every part, order and step from ``counts`` (part, mask, docs, good, toxic)."""
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("masks"))
    numbers = ", ".join(f"{c} bigint" for c in (*OUTCOMES, "good_lost", "toxic_lost", "shapley"))
    return parts.mapInArrow(report_rows, f"part string, filter_order string, step int, {numbers}")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each filter removes from every source, in all orders."""
    return audit(failures(read_table(spark, root, "documents"), read_table(spark, root, "labels")))
