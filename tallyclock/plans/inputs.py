"""Frames that many jobs start from: raw and linked punches, shifts, zones and sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.operators import shifts as shift_ops
from tallyclock.operators import totals
from tallyclock.operators.sequence import CHUNK_ROWS
from tallyclock.session import use_utc
from tallyclock.sources import punch_log, roster
from tallyclock.tables import read_table

DEFAULT_AS_OF = "2024-12-18T20:00:00Z"


def raw_log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "punch_log")


def valid_rows(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid punches with copies still present (see :func:`punch_log.valid_punch_rows`)."""
    return punch_log.valid_punch_rows(raw_log(spark, root), extra)


def linked(spark: SparkSession, root: str, extra: tuple[str, ...] = (), chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Valid punches, copies dropped, with previous and next punch attached."""
    return shift_ops.linked_punches(valid_rows(spark, root, extra), chunk_rows)


def zones(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return roster.entity_zones(read_table(spark, root, "roster"), read_table(spark, root, "sites"))


def sites_of(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return roster.entity_sites(read_table(spark, root, "roster"), read_table(spark, root, "sites"))


def shifts(spark: SparkSession, root: str) -> DataFrame:
    return shift_ops.shift_table(linked(spark, root))


def local_shifts(
    spark: SparkSession, root: str, tz: str | None = None, period: tuple[Column, Column] | None = None
) -> DataFrame:
    """Shifts with ``tz``, local ``end_date`` and ``week_of``; with ``period`` only those that end between its instants."""
    valid = valid_rows(spark, root)
    if period is not None:
        valid = shift_ops.punches_for_period(valid, *period)
    found = shift_ops.shift_table(shift_ops.linked_punches(valid))
    if period is not None:
        found = found.filter(F.col("end_ts") >= period[0])
    return totals.localize_shifts(roster.with_zone(found, zones(spark, root), tz))


def weekly_all_from(valid: DataFrame, zoned: DataFrame) -> DataFrame:
    """Weekly totals over all history for the given valid punch rows, in each entity's zone."""
    shifts_df = shift_ops.shift_table(shift_ops.linked_punches(valid))
    return totals.weekly_totals(totals.localize_shifts(roster.with_zone(shifts_df, zoned)))
