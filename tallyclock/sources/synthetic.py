"""Synthetic alternating punch logs for load tests, reproducible from a seed.

For each entity, position 1 is an ``in`` at ``start``; positions alternate
``in``/``out``.  Each later instant adds ``floor(12600 * u)`` seconds, where u
is uniform on [0, 2) and comes from a hash of (seed, entity, position) alone,
so the rows do not depend on partitioning.  Gaps are whole seconds from 0 to
25199 and the mean gap is 12600 s.
"""

from __future__ import annotations

from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyclock.functions.instants import to_micros

GAP_SCALE_S = 12_600
HASH_BITS = 53
# Punches that one task makes, give or take those of one entity.
TASK_ROWS = 2_000_000
# Positions whose gaps are added up in one row.
RUN = 10


def gap_s(seed: int, seq: Column) -> Column:
    """Seconds between the punch at ``seq`` and the one before it; 0 for the first."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("entity_id"), seq), F.lit(1 << HASH_BITS))
    u = h.cast("double") / float(1 << HASH_BITS) * 2.0
    return F.when(seq == 1, F.lit(0)).otherwise(F.floor(u * GAP_SCALE_S)).cast("long")


def generate_log(entities: DataFrame, start: str = "2024-01-01T00:00:00Z", count: int = 10_000, seed: int = 0) -> DataFrame:
    """entity_id, seq, entry_type, ts: ``count`` alternating punches per entity.

    A few ids become very many rows, so the ids are dealt to tasks by the rows
    they will have.  Gaps are added up within runs of ``RUN`` positions first, and
    only the runs, one row each, are sorted and added up per entity.
    """
    ids = entities.select("entity_id")
    tasks = max(1, -(-ids.count() * count // TASK_ROWS))
    runs = ids.repartition(tasks, "entity_id").distinct().select(
        "entity_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(count).cast("long"), F.lit(RUN).cast("long"))).alias("first")
    )
    gaps = [f"gap_{i}" for i in range(RUN)]
    gapped = runs.select("entity_id", "first", *[gap_s(seed, F.col("first") + i).alias(gap) for i, gap in enumerate(gaps)])
    summed = gapped.select("entity_id", "first", F.array(*accumulate(map(F.col, gaps), add)).alias("sums"))
    earlier = Window.partitionBy("entity_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    before_s = F.coalesce(F.sum(F.element_at("sums", -1)).over(earlier), F.lit(0))
    rows = summed.withColumn("before_s", before_s).select("entity_id", "first", "before_s", F.posexplode("sums").alias("place", "sum_s"))
    seq = F.col("first") + F.col("place")
    return rows.filter(seq <= count).select(
        "entity_id",
        seq.alias("seq"),
        F.when(seq % 2 == 1, F.lit("in")).otherwise(F.lit("out")).alias("entry_type"),
        F.timestamp_micros(F.lit(to_micros(start)) + (F.col("before_s") + F.col("sum_s")) * 1_000_000).alias("ts"),
    )
