"""Shift tables and the daily and weekly reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.functions.zones import local_date, local_wall, utc_offset_minutes, week_of
from tallyclock.operators import publish, totals
from tallyclock.operators import shifts as shift_ops
from tallyclock.plans import inputs
from tallyclock.plans.inputs import DEFAULT_AS_OF
from tallyclock.session import new_output_dir
from tallyclock.sources import punch_log, roster

WEEKLY_COLUMNS = ("entity_id", "week_of", "total_us", "week_end", "n_shifts", "avg_us")


def normalize_log(spark: SparkSession, root: str) -> DataFrame:
    """Valid punches of the punch log, one per (entity_id, seq), with UTC instants."""
    return punch_log.normalize_log(inputs.raw_log(spark, root))


def validate_punch_log(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every malformed punch-log row with its reason; ``strict`` fails on the first."""
    return punch_log.validate_punch_log(inputs.raw_log(spark, root), strict=strict)


def dedupe_log(spark: SparkSession, root: str) -> DataFrame:
    """The compacted log: one row per real punch (entity_id, ts, entry_type)."""
    return punch_log.dedupe_log(inputs.valid_rows(spark, root, ("source",)))


def entity_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each roster entity's reporting zone and where it came from."""
    return inputs.zones(spark, root)


def order_log(spark: SparkSession, root: str) -> DataFrame:
    """Position of every valid punch in its entity's time order."""
    return shift_ops.order_log(inputs.valid_rows(spark, root))


def punch_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time since the previous punch of any type, for every valid punch."""
    return shift_ops.punch_gaps(inputs.linked(spark, root))


def shift_table(spark: SparkSession, root: str) -> DataFrame:
    """Every valid clock-out with the time since the punch before it."""
    return inputs.shifts(spark, root)


def localize_punches(spark: SparkSession, root: str, tz: str | None = None) -> DataFrame:
    """Valid punches in each entity's zone: local wall time, date, week and UTC offset."""
    valid = punch_log.normalize_log(inputs.raw_log(spark, root)).drop("source")
    zoned = roster.with_zone(valid, inputs.zones(spark, root), tz)
    return zoned.select(
        "entity_id",
        "seq",
        "ts",
        "tz",
        local_wall(F.col("ts"), F.col("tz")).alias("local_ts"),
        local_date(F.col("ts"), F.col("tz")).alias("local_date"),
        week_of(local_date(F.col("ts"), F.col("tz"))).alias("week_of"),
        utc_offset_minutes(F.col("ts"), F.col("tz")).alias("utc_offset_min"),
    )


def weekly_report(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    month: str = "current",
    tz: str | None = None,
    spill_over: bool = False,
) -> DataFrame:
    """Hours per entity in each week of the selected month.

    Without ``spill_over`` only shifts ending in the month count, so edge weeks
    are partial.  With it, whole weeks that touch the month are kept.
    """
    return weekly_buckets(spark, root, as_of, month, tz, spill_over).select(*WEEKLY_COLUMNS)


def weekly_buckets(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    month: str = "current",
    tz: str | None = None,
    spill_over: bool = False,
) -> DataFrame:
    """The weekly report with each entity's reporting zone ``tz`` kept alongside."""
    local = inputs.local_shifts(spark, root, tz, totals.month_period(month, as_of))
    if spill_over:
        weekly = totals.weekly_totals(local, keep=("tz",))
        return totals.filter_spill_over(weekly, month, as_of)
    return totals.weekly_totals(totals.filter_month(local, month, as_of), keep=("tz",))


def weekly_report_spill_over(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, month: str = "current", tz: str | None = None
) -> DataFrame:
    """Weekly report keeping whole weeks that touch the selected month."""
    return weekly_report(spark, root, as_of, month, tz, spill_over=True)


def daily_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str | None = None) -> DataFrame:
    """Each worked day of the local week holding ``as_of``."""
    local = totals.filter_week_of(inputs.local_shifts(spark, root, tz, totals.week_period(as_of)), as_of)
    return totals.daily_totals(local)


def daily_totals(spark: SparkSession, root: str, tz: str | None = None) -> DataFrame:
    """Hours per entity per local day over all history."""
    return totals.daily_totals(inputs.local_shifts(spark, root, tz))


def grand_total(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    month: str = "current",
    tz: str | None = None,
    spill_over: bool = False,
) -> DataFrame:
    """Per entity, the total over all buckets of a weekly report."""
    return totals.grand_total(weekly_report(spark, root, as_of, month, tz, spill_over))


def latest_periods(
    spark: SparkSession, root: str, n: int | str | None = 10, as_of: str = DEFAULT_AS_OF, tz: str | None = None
) -> DataFrame:
    """Each entity's ``n`` latest weekly buckets over all history."""
    report = weekly_report(spark, root, as_of, "all", tz)
    return totals.latest_periods(report, n).withColumn("rank", F.col("rank").cast("int"))


def format_report(spark: SparkSession, root: str, exact: bool = False) -> DataFrame:
    """The weekly report as people read it: display headings, long dates, rounded or exact durations."""
    return publish.format_weekly(weekly_report(spark, root), exact)


def format_report_exact(spark: SparkSession, root: str) -> DataFrame:
    """The weekly report for people, with unrounded durations."""
    return format_report(spark, root, exact=True)


def export_report(spark: SparkSession, root: str) -> DataFrame:
    """The formatted weekly report written as headered CSV and read back as text columns."""
    report = format_report(spark, root)
    path = new_output_dir(spark, "report")
    publish.export_report(report, path)
    columns = ", ".join(f"`{name}` string" for name in report.columns)
    return spark.read.schema(columns).option("header", True).csv(path)
