"""Elapsed time by what the local clock reads: night hours, and time in each hour of the day.

Both follow clock changes: an hour that the clock shows twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclock.functions.zones import local_date

HALF_HOUR_US = 1_800_000_000
NIGHT_STARTS, NIGHT_ENDS = 22, 6


def night_us(start: Column, end: Column, tz: Column) -> Column:
    """The part of [start, end) in which the clock of ``tz`` reads 22:00 or later, or before 06:00."""

    def at(day: Column, hour: int) -> Column:
        return F.unix_micros(F.to_utc_timestamp(F.to_timestamp(day) + F.make_dt_interval(hours=F.lit(hour)), tz))

    def with_night(total: Column, day: Column) -> Column:
        since = F.greatest(F.unix_micros(start), at(day, NIGHT_STARTS))
        until = F.least(F.unix_micros(end), at(F.date_add(day, 1), NIGHT_ENDS))
        return total + F.greatest(until - since, F.lit(0))

    evenings = F.sequence(F.date_sub(local_date(start, tz), 1), local_date(end, tz))
    return F.aggregate(evenings, F.lit(0).cast("long"), with_night)


def time_by_hour(intervals: DataFrame, *keys: str) -> DataFrame:
    """``us`` for each of ``keys`` and local ``hour``, from intervals (start_ts, end_ts, tz).

    Intervals are cut at every half hour of the local clock, since clocks change by
    whole half hours; the pieces are summed before they are shuffled.
    """
    start, end = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    past_half = F.pmod(F.unix_micros(F.from_utc_timestamp("start_ts", F.col("tz"))), F.lit(HALF_HOUR_US))
    first = start - past_half
    pieces = intervals.filter(end > start).select(*keys, "tz", start.alias("_start"), end.alias("_end"), F.explode(F.sequence(first, end - 1, F.lit(HALF_HOUR_US))).alias("_piece"))
    since = F.greatest("_start", "_piece")
    until = F.least(F.col("_end"), F.col("_piece") + HALF_HOUR_US)
    hour = F.hour(F.from_utc_timestamp(F.timestamp_micros(since), F.col("tz")))
    return pieces.groupBy(*keys, hour.alias("hour")).agg(F.sum(until - since).alias("us"))
