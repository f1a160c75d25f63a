"""Clocked in or out at an instant: single-instant status, probe tables, headcount and concurrency.

The state at instant ``t`` is the type of the last valid punch with
``ts <= t`` in ``(ts, seq)`` order; before any punch it is ``out``.  ``until``
is the first punch after that last punch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyclock.functions.instants import elapsed_us, instant
from tallyclock.functions.zones import local_date, local_midnight
from tallyclock.operators.sequence import CHUNK, CHUNK_ROWS, running_total, with_chunks

def punch_struct() -> Column:
    """The fields that identify and describe a punch, ordered so that max() is the latest."""
    return F.struct(F.col("ts"), F.col("seq"), F.col("entry_type"))


def latest_at(valid_rows: DataFrame, as_of: str) -> DataFrame:
    """Per entity with punches: ``last`` punch struct at or before ``as_of`` and ``after``, the first ts after it.

    One aggregate that combines map-side, so a busy entity never lands whole in one task.
    """
    t = instant(as_of)
    return valid_rows.groupBy("entity_id").agg(
        F.max(F.when(F.col("ts") <= t, punch_struct())).alias("last"),
        F.min(F.when(F.col("ts") > t, F.col("ts"))).alias("after"),
    )


def status_columns(last: Column, after: Column) -> list[Column]:
    has = last.isNotNull()
    return [
        F.coalesce(last["entry_type"], F.lit("out")).alias("state"),
        has.alias("has_entries"),
        last["ts"].alias("since_ts"),
        F.when(has, after).alias("until_ts"),
    ]


def status_at(valid_rows: DataFrame, entities: DataFrame, as_of: str) -> DataFrame:
    """One row per entity in ``entities``: entity_id, as_of, state, has_entries, since_ts, until_ts."""
    latest = latest_at(valid_rows, as_of)
    joined = entities.select("entity_id").join(latest, "entity_id", "left")
    return joined.select(
        "entity_id", instant(as_of).alias("as_of"), *status_columns(F.col("last"), F.col("after"))
    )


def open_shifts(valid_rows: DataFrame, as_of: str) -> DataFrame:
    """Entities whose last punch at or before ``as_of`` is ``in``: since_ts, open_us, next_ts."""
    latest = latest_at(valid_rows, as_of)
    return latest.filter(F.col("last.entry_type") == "in").select(
        "entity_id",
        F.col("last.ts").alias("since_ts"),
        elapsed_us(instant(as_of), F.col("last.ts")).alias("open_us"),
        F.col("after").alias("next_ts"),
    )


def status_for_probes(
    valid_rows: DataFrame, probes: DataFrame, payload: list[str], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Answer many (entity_id, as_of) probes in one pass over punches and probes together.

    Punches and probes are unioned and sorted per (entity, chunk); a punch
    at the probe's instant sorts first, so it counts.  A running ``last`` gives
    the punch at or before each probe and a running ``last`` in reverse order
    the first punch after it.  A per-chunk summary carries both across chunk
    boundaries.  Output: ``payload`` columns, entity_id, as_of, ``last`` and ``next``.
    """
    punch_type = valid_rows.select(punch_struct().alias("p")).schema["p"].dataType
    payload_struct = F.struct(*[F.col(c) for c in payload])
    payload_type = probes.select(payload_struct.alias("q")).schema["q"].dataType
    p = valid_rows.select(
        "entity_id",
        F.col("ts").alias("t"),
        F.lit(0).alias("kind"),
        punch_struct().alias("punch"),
        F.lit(None).cast(payload_type).alias("probe"),
    )
    q = probes.filter(F.col("as_of").isNotNull()).select(
        "entity_id",
        F.col("as_of").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast(punch_type).alias("punch"),
        payload_struct.alias("probe"),
    )
    u = with_chunks(p.unionByName(q), "entity_id", "t", chunk_rows)
    fwd = (
        Window.partitionBy("entity_id", CHUNK)
        .orderBy("t", "kind", "punch.seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bwd = (
        Window.partitionBy("entity_id", CHUNK)
        .orderBy(F.col("t").desc(), F.col("kind").desc(), F.col("punch.seq").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    answered = (
        u.withColumn("_last", F.last("punch", ignorenulls=True).over(fwd))
        .withColumn("_next", F.last("punch", ignorenulls=True).over(bwd))
        .filter(F.col("kind") == 1)
    )
    summary = u.groupBy("entity_id", CHUNK).agg(
        F.max("punch").alias("_chunk_last"), F.min("punch").alias("_chunk_first")
    )
    before = Window.partitionBy("entity_id").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    after = (
        Window.partitionBy("entity_id").orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = summary.select(
        "entity_id",
        CHUNK,
        F.last("_chunk_last", ignorenulls=True).over(before).alias("_carry_last"),
        F.last("_chunk_first", ignorenulls=True).over(after).alias("_carry_next"),
    )
    out = answered.join(carries, ["entity_id", CHUNK], "inner")
    return out.select(
        *[F.col("probe")[c].alias(c) for c in payload],
        "entity_id",
        F.col("t").alias("as_of"),
        F.coalesce("_last", "_carry_last").alias("last"),
        F.coalesce("_next", "_carry_next").alias("next"),
    )


def status_asof(valid_rows: DataFrame, probes: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per probe with an instant: probe_id, entity_id, as_of, state, has_entries, since_ts, until_ts."""
    answered = status_for_probes(valid_rows, probes, ["probe_id"], chunk_rows)
    return answered.select(
        "probe_id", "entity_id", "as_of", *status_columns(F.col("last"), F.col("next.ts"))
    )


def daily_snapshots(
    valid_rows: DataFrame, zoned_entities: DataFrame, from_date: str, to_date: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """State at each local midnight from ``from_date`` to ``to_date`` for every entity (needs ``tz``)."""
    grid = zoned_entities.select(
        "entity_id",
        "tz",
        F.explode(F.sequence(F.to_date(F.lit(from_date)), F.to_date(F.lit(to_date)))).alias("day"),
    ).withColumn("as_of", local_midnight(F.col("day"), F.col("tz")))
    answered = status_for_probes(valid_rows, grid, ["day"], chunk_rows)
    return answered.select(
        "entity_id",
        "day",
        "as_of",
        F.coalesce(F.col("last.entry_type"), F.lit("out")).alias("state"),
        F.col("last.ts").alias("since_ts"),
    )


def in_intervals(linked: DataFrame) -> DataFrame:
    """Intervals [start, end) during which an entity is clocked in; ``end`` null means still in."""
    return linked.filter(F.col("entry_type") == "in").select(
        "entity_id", F.col("ts").alias("start"), F.col("next_ts").alias("end")
    )


def hourly_headcount(intervals_with_site: DataFrame, sites: DataFrame, from_ts: str, to_ts: str) -> DataFrame:
    """site_code, hour_start, clocked_in for every site and UTC hour in [from_ts, to_ts).

    Each clocked-in interval is expanded into the hour starts it covers within
    the range, which is proportional to time clocked in, and counted per site
    and hour with a map-side combined aggregate.
    """
    lo, hi = instant(from_ts), instant(to_ts)
    hour_us = 3_600_000_000
    start_us = F.greatest(F.unix_micros("start"), F.unix_micros(lo))
    first_hour = F.call_function("div", start_us + (hour_us - 1), F.lit(hour_us)) * hour_us
    end_us = F.least(F.coalesce(F.unix_micros("end"), F.unix_micros(hi)), F.unix_micros(hi))
    last_hour = F.call_function("div", end_us - 1, F.lit(hour_us)) * hour_us
    hours = F.when(
        first_hour <= last_hour, F.sequence(first_hour, last_hour, F.lit(hour_us))
    ).otherwise(F.array().cast("array<bigint>"))
    counts = (
        intervals_with_site.select("site_code", F.explode(hours).alias("h"))
        .groupBy("site_code", "h")
        .agg(F.count(F.lit(1)).alias("clocked_in"))
    )
    first_grid = F.call_function("div", F.unix_micros(lo) + (hour_us - 1), F.lit(hour_us)) * hour_us
    last_grid = F.call_function("div", F.unix_micros(hi) - 1, F.lit(hour_us)) * hour_us
    grid = sites.select(
        "site_code", F.explode(F.sequence(first_grid, last_grid, F.lit(hour_us))).alias("h")
    )
    return grid.join(counts, ["site_code", "h"], "left").select(
        "site_code",
        F.timestamp_micros("h").alias("hour_start"),
        F.coalesce("clocked_in", F.lit(0)).cast("long").alias("clocked_in"),
    )


def peak_concurrency(
    intervals_with_site: DataFrame, sites: DataFrame, from_date: str, to_date: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """site_code, day, peak, peak_at: most entities clocked in at once per site and local day.

    Interval starts add one and ends subtract one; deltas at one instant are
    summed first, so the count at an instant includes every punch at it.  A
    chunked running sum gives the count after each instant.  Each day's peak
    also considers the count carried in at local midnight, unless punches at
    midnight itself have changed it.
    """
    site_tz = F.broadcast(sites.select("site_code", F.col("tz").alias("site_tz")))
    starts = intervals_with_site.select("site_code", F.col("start").alias("t"), F.lit(1).alias("d"))
    ends = intervals_with_site.filter(F.col("end").isNotNull()).select(
        "site_code", F.col("end").alias("t"), F.lit(-1).alias("d")
    )
    deltas = starts.unionByName(ends).groupBy("site_code", "t").agg(F.sum("d").alias("d"))
    counts = running_total(deltas, "d", "site_code", "t", chunk_rows, out="value")
    days = counts.join(site_tz, "site_code").withColumn("day", local_date(F.col("t"), F.col("site_tz")))
    per_day = days.groupBy("site_code", "day").agg(
        F.max(F.struct(F.col("value"), (-F.unix_micros("t")).alias("neg_us"))).alias("top"),
        F.max_by("value", "t").alias("day_last"),
        F.min("t").alias("day_first"),
    )
    grid = sites.select(
        "site_code",
        F.explode(F.sequence(F.to_date(F.lit(from_date)), F.to_date(F.lit(to_date)))).alias("day"),
        F.lit(True).alias("in_range"),
    )
    timeline = per_day.join(grid, ["site_code", "day"], "full_outer")
    before = Window.partitionBy("site_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = timeline.withColumn(
        "carried", F.coalesce(F.last("day_last", ignorenulls=True).over(before), F.lit(0)).cast("long")
    )
    result = carried.filter(F.col("in_range")).join(site_tz, "site_code")
    day_max = F.col("top.value")
    unchanged = F.col("day_first") > local_midnight(F.col("day"), F.col("site_tz"))
    carried_wins = day_max.isNull() | (unchanged & (F.col("carried") >= day_max))
    return result.select(
        "site_code",
        "day",
        F.when(carried_wins, F.col("carried")).otherwise(day_max).cast("long").alias("peak"),
        F.when(carried_wins, local_midnight(F.col("day"), F.col("site_tz")))
        .otherwise(F.timestamp_micros(-F.col("top.neg_us")))
        .alias("peak_at"),
    )


def stale_entities(valid_rows: DataFrame, roster: DataFrame, as_of: str, days: int = 14) -> DataFrame:
    """Employed entities with no punch in the ``days`` before ``as_of``: entity_id, site_code, last_ts."""
    t = instant(as_of)
    since = F.timestamp_micros(F.unix_micros(t) - F.lit(days * 86_400_000_000))
    on = F.to_date(t)
    employed = roster.filter(
        (F.col("hired_on") <= on) & (F.col("left_on").isNull() | (F.col("left_on") >= on))
    ).select("entity_id", "site_code")
    activity = valid_rows.groupBy("entity_id").agg(
        F.max(F.when(F.col("ts") <= t, F.col("ts"))).alias("last_ts"),
        F.count(F.when((F.col("ts") >= since) & (F.col("ts") <= t), F.lit(1))).alias("recent"),
    )
    joined = employed.join(activity, "entity_id", "left")
    return joined.filter(F.coalesce(F.col("recent"), F.lit(0)) == 0).select("entity_id", "site_code", "last_ts")
