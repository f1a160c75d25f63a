"""Recomputing totals after new punches arrive, touching only what they can change.

A new punch changes the shift that ends at it and the shift that ends at the
next punch.  Both end on or after the new punch's local date, so buckets on or
after a per-entity cutoff (the earliest new punch's local day or week) are
recomputed from the punches from that cutoff on, plus each entity's last punch
before it.  Earlier buckets keep their stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclock.functions.zones import local_date, week_of
from tallyclock.operators import shifts as shift_ops
from tallyclock.operators import totals
from tallyclock.sources.roster import join_per_entity

BUCKET_COLUMNS = {"day": "work_date", "week": "week_of"}


def cutoffs(new_valid: DataFrame, zoned: DataFrame, grain: str) -> DataFrame:
    """entity_id, tz, cutoff: start of the earliest bucket each entity's new punches fall in."""
    first = new_valid.groupBy("entity_id").agg(F.min("ts").alias("_first"))
    first = join_per_entity(first, zoned.select("entity_id", "tz")).withColumn(
        "tz", F.coalesce("tz", F.lit("America/Los_Angeles"))
    )
    day = local_date(F.col("_first"), F.col("tz"))
    cut = day if grain == "day" else week_of(day)
    return first.select("entity_id", "tz", cut.alias("cutoff"))


def recompute(all_valid: DataFrame, cut: DataFrame, grain: str) -> DataFrame:
    """Buckets on or after each entity's cutoff, from the punches that can affect them.

    ``all_valid`` holds valid punch rows (copies allowed); ``cut`` comes from
    :func:`cutoffs`.  Returns daily or weekly total rows with ``tz``.
    """
    v = join_per_entity(all_valid, cut, how="inner").withColumn(
        "_date", local_date(F.col("ts"), F.col("tz"))
    )
    v = v.withColumn("_bucket", v._date if grain == "day" else week_of(v._date))
    later = v.filter(F.col("_bucket") >= F.col("cutoff")).select("entity_id", "seq", "entry_type", "ts")
    last_before = (
        v.filter(F.col("_bucket") < F.col("cutoff"))
        .groupBy("entity_id")
        .agg(F.max(F.struct("ts", "seq", "entry_type")).alias("p"))
        .select("entity_id", "p.seq", "p.entry_type", "p.ts")
    )
    linked = shift_ops.linked_punches(later.unionByName(last_before))
    shifts = join_per_entity(shift_ops.shift_table(linked), cut)
    local = totals.localize_shifts(shifts)
    if grain == "day":
        local = local.filter(F.col("end_date") >= F.col("cutoff"))
        return totals.daily_totals(local)
    local = local.filter(F.col("week_of") >= F.col("cutoff"))
    return totals.weekly_totals(local)


def replace_from_cutoff(stored: DataFrame, fresh: DataFrame, cut: DataFrame, grain: str) -> DataFrame:
    """Stored buckets before each cutoff, then the recomputed ones; buckets left with no shift vanish."""
    bucket = BUCKET_COLUMNS[grain]
    kept = stored.join(cut.select("entity_id", "cutoff"), "entity_id", "left").filter(
        F.col("cutoff").isNull() | (F.col(bucket) < F.col("cutoff"))
    )
    return kept.drop("cutoff").unionByName(fresh.select(*stored.columns))


def changes(stored: DataFrame, fresh: DataFrame, cut: DataFrame, grain: str) -> DataFrame:
    """Upserts and deletions (``deleted`` true) that turn ``stored`` into the refreshed table."""
    bucket = BUCKET_COLUMNS[grain]
    keys = ["entity_id", bucket]
    stale = (
        stored.join(cut.select("entity_id", "cutoff"), "entity_id", "inner")
        .filter(F.col(bucket) >= F.col("cutoff"))
        .select(*keys)
        .join(fresh.select(*keys), keys, "left_anti")
    )
    tomb = stale
    for c in stored.columns:
        if c not in keys:
            tomb = tomb.withColumn(c, F.lit(None).cast(stored.schema[c].dataType))
    return fresh.select(*stored.columns).withColumn("deleted", F.lit(False)).unionByName(
        tomb.select(*stored.columns).withColumn("deleted", F.lit(True))
    )
