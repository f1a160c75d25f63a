"""Mixing sources to target weights by hash thresholds, without sorting documents.

Each source has a budget of words.  Whole rounds of the source are taken first;
the rest of the budget is filled by the documents whose hash lies below a
threshold.  Sums of words by source and hash bucket show in which bucket the
threshold falls, and only that bucket is summed again, in finer buckets.  The
hash does not depend on the budget, so what a smaller budget takes is part of
what a larger one takes, and reruns take the same documents.

A source may be null.  Documents without words and repeated rows are taken with
their equals.  A source's words differ from its target by half a document at most,
unless equal rows share the boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyclock.llm.staging import staged, whole_row
from tallyclock.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Bits of the hash that each refinement resolves, and the number of refinements.
LEVEL_BITS = 12
LEVELS = 4
HASH_BITS = LEVEL_BITS * LEVELS
# A source repeats at most this many times.
MOST_ROUNDS = 3
CYCLED_WEIGHTS = (5.0, 2.0, 1.0)


def cycled_weights(sizes: DataFrame) -> DataFrame:
    """(source, weight): weights 5, 2, 1, repeating, over the sources in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*[F.lit(w) for w in CYCLED_WEIGHTS])
    return sizes.select("source", F.element_at(weights, (rank - 1) % len(CYCLED_WEIGHTS) + 1).alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Share out all words by weight; no source gets over ``MOST_ROUNDS`` times its words, the excess goes to the others.

    ``sizes`` (source, source_size) has one row per source.  In order of the level at which a
    source is full, the water level with all earlier sources full peaks at the true one.
    """
    full = F.col("source_size") * F.lit(float(MOST_ROUNDS))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0))
    named = weights.select(F.col("source").alias("of"), "weight")
    joined = sizes.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    levels = joined.withColumn("level", left / F.sum("weight").over(later))
    highest = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least(full, F.col("weight") * highest).alias("target"))


def prefix(level: int) -> Column:
    """The leading bits of the hash that ``level`` refinements resolve."""
    return F.shiftrightunsigned("hash", HASH_BITS - LEVEL_BITS * level)


def thresholds(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to each source its whole rounds and the hash below which a document is taken once more."""
    rounds = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(MOST_ROUNDS))
    found = plan.select(
        F.col("source").alias("of"), "source_size", "target", rounds.alias("rounds"),
        (F.col("target") - rounds * F.col("source_size")).alias("missing"), F.lit(0).cast("long").alias("boundary"),
    )
    for level in range(1, LEVELS + 1):
        inside = F.col("source").eqNullSafe(F.col("of")) & (prefix(level - 1) == F.col("boundary"))
        buckets = (
            sized.join(found.select("of", "boundary", "missing"), inside)
            .groupBy("of", "missing", prefix(level).alias("bucket")).agg(F.sum("size").alias("words"))
        )
        order = Window.partitionBy("of").orderBy("bucket")
        before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        # The last bucket that begins within the budget holds the threshold.
        reached = buckets.withColumn("before", before).where("before <= missing").groupBy("of").agg(
            F.max_by(F.struct("bucket", "before", "words"), "bucket").alias("last")
        )
        here = found.alias("f").join(reached.alias("r"), F.col("f.of").eqNullSafe(F.col("r.of")), "left")
        rest = F.col("missing") - F.coalesce("last.before", F.lit(0))
        edge = F.coalesce(F.col("last.bucket"), F.shiftleft("boundary", LEVEL_BITS))
        if level == LEVELS:  # the boundary document is taken if that comes nearer to the target
            edge = edge + F.when(2 * rest > F.coalesce("last.words", F.lit(0)), 1).otherwise(0)
        found = staged(
            here.select("f.of", "source_size", "target", "rounds", rest.alias("missing"), edge.cast("long").alias("boundary")), "thresholds"
        )
    return found


def measured(docs: DataFrame) -> tuple[Column, Column]:
    """``size``, the words of a document, and ``hash``, its place in the order in which the mix takes documents."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    return size, F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash")


def taken(rows: DataFrame, sized: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Add to ``rows`` (source, hash, ...) their source's size and target, and how many ``times`` the mix takes them.

    ``sized`` (source, size, hash) is read several times.  ``weights`` (source,
    weight) has one row for each source; by default they cycle.
    """
    sizes = staged(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    found = thresholds(sized, targets(sizes, cycled_weights(sizes) if weights is None else weights))
    times = F.col("rounds") + F.when(F.col("hash") < F.col("boundary"), 1).otherwise(0)
    joined = rows.join(found.drop("missing"), F.col("source").eqNullSafe(F.col("of")))
    return joined.select(*rows.columns, "source_size", "target", times.alias("times"))


def mix(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as many times as its source's target asks for."""
    rows = docs.select(whole_row(docs).alias("doc"), "source", *measured(docs))
    sized = staged(rows.select("source", "size", "hash"), "sizes")
    chosen = taken(rows.drop("size"), sized, weights).where("times > 0")
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("doc.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = read_table(spark, root, "documents")
    rows = staged(docs.select("doc_id", "source", *measured(docs)), "sizes")
    return taken(rows, rows).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
