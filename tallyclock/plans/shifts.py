"""Shift-level audits: pairing, long and short rests, alternation, clock changes, late and repeated punches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.functions.instants import elapsed_us
from tallyclock.functions.zones import local_date, local_wall, utc_offset_minutes
from tallyclock.operators import shifts as shift_ops
from tallyclock.operators.sequence import max_before, seq_chunk
from tallyclock.plans import inputs
from tallyclock.sources import punch_log, roster


def paired_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Shifts whose clock-out directly follows a clock-in."""
    return shift_ops.paired_shifts(inputs.linked(spark, root))


def long_shifts(spark: SparkSession, root: str, min_hours: float = 16) -> DataFrame:
    """Shifts of at least ``min_hours``, which suggest a forgotten clock-out."""
    return shift_ops.long_shifts(inputs.shifts(spark, root), min_hours)


def alternation_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Punches that break in/out alternation."""
    return shift_ops.alternation_breaks(inputs.linked(spark, root))


def rest_periods(spark: SparkSession, root: str, min_rest_hours: float = 11) -> DataFrame:
    """Rest between a clock-out and the next clock-in, flagging short rests."""
    return shift_ops.rest_periods(inputs.linked(spark, root), min_rest_hours)


def near_duplicate_punches(spark: SparkSession, root: str, window_s: float = 120) -> DataFrame:
    """Same-type punches of one entity at most ``window_s`` seconds apart."""
    return shift_ops.near_duplicate_punches(inputs.linked(spark, root), window_s)


def _zoned_shifts(spark: SparkSession, root: str, tz: str | None = None) -> DataFrame:
    return roster.with_zone(inputs.shifts(spark, root), inputs.zones(spark, root), tz).filter(
        F.col("start_ts").isNotNull()
    )


def cross_midnight_shifts(spark: SparkSession, root: str, tz: str | None = None) -> DataFrame:
    """Shifts that start on an earlier local date than they end."""
    z = _zoned_shifts(spark, root, tz)
    z = z.withColumn("start_date", local_date(F.col("start_ts"), F.col("tz"))).withColumn(
        "end_date", local_date(F.col("end_ts"), F.col("tz"))
    )
    return z.filter(F.col("start_date") < F.col("end_date")).select(
        "entity_id",
        "seq",
        "start_date",
        "end_date",
        F.datediff("end_date", "start_date").cast("int").alias("days_spanned"),
        "duration_us",
    )


def dst_shifts(spark: SparkSession, root: str, tz: str | None = None) -> DataFrame:
    """Shifts crossing a clock change: elapsed time against wall-clock difference."""
    z = _zoned_shifts(spark, root, tz)
    start_off = utc_offset_minutes(F.col("start_ts"), F.col("tz"))
    end_off = utc_offset_minutes(F.col("end_ts"), F.col("tz"))
    wall = F.unix_micros(local_wall(F.col("end_ts"), F.col("tz")).cast("timestamp")) - F.unix_micros(
        local_wall(F.col("start_ts"), F.col("tz")).cast("timestamp")
    )
    return z.filter(start_off != end_off).select(
        "entity_id",
        "seq",
        "duration_us",
        wall.alias("wall_us"),
        (end_off - start_off).cast("int").alias("offset_change_min"),
    )


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Punches that reached the log after a later-timed punch, with how far back they reach."""
    valid = punch_log.valid_punch_rows(inputs.raw_log(spark, root), ("loaded_at",)).dropDuplicates(
        ["entity_id", "seq"]
    )
    with_max = max_before(valid, "ts", "entity_id", "seq", seq_chunk("seq"), "max_prior_ts")
    return with_max.filter(F.col("ts") < F.col("max_prior_ts")).select(
        "entity_id",
        "seq",
        "ts",
        "max_prior_ts",
        elapsed_us(F.col("max_prior_ts"), F.col("ts")).alias("backdate_us"),
        elapsed_us(F.col("loaded_at"), F.col("ts")).alias("load_delay_us"),
    )


def first_in_last_out(spark: SparkSession, root: str, tz: str | None = None) -> DataFrame:
    """Per entity and local day: first clock-in, last clock-out and number of punches."""
    valid = punch_log.normalize_log(inputs.raw_log(spark, root))
    z = roster.with_zone(valid, inputs.zones(spark, root), tz)
    z = z.withColumn("local_date", local_date(F.col("ts"), F.col("tz")))
    return z.groupBy("entity_id", "local_date").agg(
        F.min(F.when(F.col("entry_type") == "in", F.col("ts"))).alias("first_in"),
        F.max(F.when(F.col("entry_type") == "out", F.col("ts"))).alias("last_out"),
        F.count(F.lit(1)).alias("n_punches"),
    )
