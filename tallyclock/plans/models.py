"""Learned views of each person's pattern: weekly-hours forecasts, unusual shifts and forgotten clock-outs.

All are per-entity statistics computed with mergeable aggregates (sums,
counts, approximate percentiles), so a very busy entity is summarised across
many tasks instead of being gathered in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.functions.instants import instant
from tallyclock.functions.zones import local_wall
from tallyclock.plans import inputs, reports
from tallyclock.plans.inputs import DEFAULT_AS_OF
from tallyclock.sources import roster
from tallyclock.tables import read_table

HISTORY_WEEKS = 8
HORIZON_WEEKS = 4


def _weekly_grid(weekly: DataFrame, entities: DataFrame, first_week, weeks: int) -> DataFrame:
    """Every entity × each of ``weeks`` weeks from ``first_week``, with total_us (0 when absent)."""
    grid = entities.select(
        "entity_id",
        F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("_k"),
    ).withColumn("week_of", F.date_add(first_week, F.col("_k") * 7))
    return grid.join(weekly.select("entity_id", "week_of", "total_us"), ["entity_id", "week_of"], "left").select(
        "entity_id", "week_of", F.coalesce("total_us", F.lit(0)).alias("total_us")
    )


def forecast_weekly_hours(spark: SparkSession, root: str, cutoff_week: str = "2024-12-02") -> DataFrame:
    """Predicted worked time for each of the four weeks from ``cutoff_week``, per active roster entity.

    Trained only on weeks before the cutoff.  The prediction is the entity's
    median weekly total over the last eight weeks (missing weeks count as
    zero): under absolute error the median is the best constant, and it
    ignores the odd week inflated by a forgotten clock-out.
    """
    cutoff = F.to_date(F.lit(cutoff_week))
    weekly = reports.weekly_report(spark, root, DEFAULT_AS_OF, "all")
    history_start = F.date_sub(cutoff, HISTORY_WEEKS * 7)
    recent = weekly.filter((F.col("week_of") >= history_start) & (F.col("week_of") < cutoff))
    known = read_table(spark, root, "roster").select("entity_id")
    active = recent.select("entity_id").distinct().join(known, "entity_id", "inner")
    history = _weekly_grid(recent, active, history_start, HISTORY_WEEKS)
    model = history.groupBy("entity_id").agg(
        F.percentile("total_us", 0.5).alias("median_us")
    )
    horizon = active.select(
        "entity_id", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_WEEKS - 1))).alias("_k")
    ).withColumn("week_of", F.date_add(cutoff, F.col("_k") * 7))
    return horizon.join(model, "entity_id").select(
        "entity_id",
        "week_of",
        F.greatest(F.round("median_us").cast("long"), F.lit(0).cast("long")).alias("predicted_us"),
    )


def unusual_shift_detection(
    spark: SparkSession, root: str, length_mads: float = 4.0, start_hours: float = 4.0, min_shifts: int = 8
) -> DataFrame:
    """Shifts that depart from the person's usual length or start time.

    Per entity, the usual length is the median shift length and its spread the
    median absolute deviation; the usual start is the median local start hour.
    A shift is unusual when its length is more than ``length_mads`` deviations
    from the median, or when it starts more than ``start_hours`` hours (on the
    24-hour circle) from the usual start.  Entities with fewer than
    ``min_shifts`` known lengths have no usual pattern yet: all their shifts are
    returned with ``scored`` false and null scores and flags, for people to judge.
    """
    shifts = inputs.local_shifts(spark, root).filter(F.col("duration_us").isNotNull())
    shifts = shifts.withColumn(
        "start_hour", F.hour(local_wall(F.col("start_ts"), F.col("tz"))) + F.minute(local_wall(F.col("start_ts"), F.col("tz"))) / 60.0
    )
    usual = shifts.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_shifts"),
        F.percentile_approx("duration_us", 0.5, 10_000).alias("usual_us"),
        F.percentile_approx("start_hour", 0.5, 10_000).alias("usual_start_hour"),
    )
    j = roster.join_per_entity(shifts, usual, how="inner")
    dev = F.abs(F.col("duration_us") - F.col("usual_us"))
    spread = j.withColumn("_dev", dev).groupBy("entity_id").agg(
        F.percentile_approx("_dev", 0.5, 10_000).alias("mad_us")
    )
    j = roster.join_per_entity(j, spread, how="inner").withColumn("scored", F.col("n_shifts") >= min_shifts)
    hour_gap = F.abs(F.col("start_hour") - F.col("usual_start_hour"))
    circ = F.least(hour_gap, F.lit(24.0) - hour_gap)
    score = (F.col("duration_us") - F.col("usual_us")) / F.greatest(F.col("mad_us"), F.lit(60_000_000))

    def if_scored(value: Column) -> Column:
        return F.when(F.col("scored"), value)

    judged = j.select(
        "entity_id",
        "seq",
        "start_ts",
        "end_ts",
        "duration_us",
        if_scored(F.col("usual_us")).alias("usual_duration_us"),
        if_scored(score.cast("double")).alias("length_score"),
        if_scored(circ.cast("double")).alias("start_shift_hours"),
        if_scored(F.abs(score) > length_mads).alias("unusual_length"),
        if_scored(circ > start_hours).alias("unusual_start"),
        "scored",
    )
    return judged.filter(~F.col("scored") | F.col("unusual_length") | F.col("unusual_start"))


def suggest_clock_outs(
    spark: SparkSession, root: str, cutoff: str = "2024-11-01T00:00:00Z", limit_hours: float = 16, min_shifts: int = 5
) -> DataFrame:
    """Every clock-in from ``cutoff`` on with the time at which the person probably left.

    ``missing`` tells that no clock-out follows directly within ``limit_hours``.
    The usual length of a shift is learned from the completed ones before
    ``cutoff``: the person's median, or that of all people for those with fewer than
    ``min_shifts``.  A missing clock-out is placed no later than the next punch.
    """
    limit_us = int(round(limit_hours * 3_600_000_000))
    since = instant(cutoff)
    lasts_us = F.unix_micros("next_ts") - F.unix_micros("ts")
    completed = F.coalesce((F.col("next_type") == "out") & (lasts_us <= limit_us), F.lit(False))
    ins = inputs.linked(spark, root).filter("entry_type = 'in'").select("entity_id", "seq", "ts", "next_ts", completed.alias("completed"), lasts_us.alias("lasts_us"))
    past = ins.filter(F.col("completed") & (F.col("next_ts") < since))
    median = F.percentile_approx("lasts_us", 0.5, 10_000)
    own = past.groupBy("entity_id").agg(median.alias("own_us"), F.count("*").alias("n")).filter(F.col("n") >= min_shifts)
    everyone = past.agg(F.coalesce(median, F.lit(0)).alias("all_us")).scalar()
    known = roster.join_per_entity(ins.filter(F.col("ts") >= since), own.drop("n"))
    usual = F.timestamp_micros(F.unix_micros("ts") + F.coalesce(F.col("own_us"), everyone))
    return known.select(
        "entity_id", "seq", "ts", (~F.col("completed")).alias("missing"),
        F.when(F.col("completed"), usual).otherwise(F.least(usual, "next_ts")).alias("suggested_out"),
    )
