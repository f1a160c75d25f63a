"""Daily and weekly totals of shifts, period filters, latest periods and grand totals.

Buckets are local calendar days, or weeks starting on Monday, in the reporting
zone.  ``n_shifts`` counts shifts of known length, ``total_us`` sums them (0
when there are none) and ``avg_us`` is the truncated mean, null for a bucket
that holds only shifts of unknown length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyclock.functions.durations import idiv
from tallyclock.functions.instants import instant
from tallyclock.functions.months import resolve_month, selector_error
from tallyclock.functions.zones import local_date, week_of

# Zones whose local dates at one instant are all that any zone can have.
ZONE_RANGE = ("Etc/GMT+12", "UTC", "Pacific/Kiritimati")


def localize_shifts(shifts: DataFrame) -> DataFrame:
    """Adds ``end_date`` (local date of end_ts in ``tz``) and its ``week_of``; needs a ``tz`` column."""
    return shifts.withColumn("end_date", local_date(F.col("end_ts"), F.col("tz"))).withColumn(
        "week_of", week_of(F.col("end_date"))
    )


def bucket_aggs() -> list[Column]:
    return [
        F.coalesce(F.sum("duration_us"), F.lit(0)).cast("long").alias("total_us"),
        F.count("duration_us").alias("n_shifts"),
    ]


def with_average(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "avg_us", F.when(F.col("n_shifts") > 0, idiv(F.col("total_us"), F.col("n_shifts")))
    )


def weekly_totals(localized: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """entity_id, week_of, total_us, week_end, n_shifts, avg_us; ``week_end`` is the next Monday."""
    agg = localized.groupBy("entity_id", *keep, "week_of").agg(*bucket_aggs())
    return with_average(agg.withColumn("week_end", F.date_add("week_of", 7))).select(
        "entity_id", *keep, "week_of", "total_us", "week_end", "n_shifts", "avg_us"
    )


def daily_totals(localized: DataFrame) -> DataFrame:
    """entity_id, work_date, total_us, n_shifts, avg_us; days without a shift give no row."""
    agg = localized.groupBy("entity_id", F.col("end_date").alias("work_date")).agg(*bucket_aggs())
    return with_average(agg).select("entity_id", "work_date", "total_us", "n_shifts", "avg_us")


def check_selector(month: str) -> None:
    error = selector_error(month)
    if error is not None:
        raise ValueError(f"month selector {month!r}: {error}")


def month_bounds(month: str, as_of: str, tz: Column) -> Column:
    """Struct of the month range for selector ``month`` at ``as_of``'s local date in ``tz``."""
    return resolve_month(F.lit(month), local_date(instant(as_of), tz))


def month_period(month: str, as_of: str) -> tuple[Column, Column] | None:
    """Instants between which every zone's selected month lies, with the weeks that touch it; None for ``all``."""
    check_selector(month)
    if month.strip().lower() == "all":
        return None
    bounds = [month_bounds(month, as_of, F.lit(tz)) for tz in ZONE_RANGE]
    start, end = F.least(*[b["month_start"] for b in bounds]), F.greatest(*[b["next_start"] for b in bounds])
    return F.date_sub(start, 8).cast("timestamp"), F.date_add(end, 8).cast("timestamp")


def week_period(as_of: str) -> tuple[Column, Column]:
    """Instants between which every zone's week holding ``as_of`` lies."""
    mondays = [week_of(local_date(instant(as_of), F.lit(tz))) for tz in ZONE_RANGE]
    return F.date_sub(F.least(*mondays), 1).cast("timestamp"), F.date_add(F.greatest(*mondays), 8).cast("timestamp")


def filter_month(localized: DataFrame, month: str, as_of: str) -> DataFrame:
    """Shifts whose local end date lies in the selected month; ``all`` keeps every shift."""
    check_selector(month)
    if month.strip().lower() == "all":
        return localized
    b = month_bounds(month, as_of, F.col("tz"))
    return localized.filter((F.col("end_date") >= b["month_start"]) & (F.col("end_date") < b["next_start"]))


def filter_spill_over(weekly: DataFrame, month: str, as_of: str) -> DataFrame:
    """Whole weeks touching the selected month: week_of before its end and week_end on or after its start.

    ``week_end`` is the next Monday, so a month starting on Monday keeps the
    whole previous week too.  Needs a ``tz`` column.
    """
    check_selector(month)
    if month.strip().lower() == "all":
        return weekly
    b = month_bounds(month, as_of, F.col("tz"))
    return weekly.filter((F.col("week_of") < b["next_start"]) & (F.col("week_end") >= b["month_start"]))


def filter_week_of(localized: DataFrame, as_of: str) -> DataFrame:
    """Shifts ending in the local week (Monday to Monday) holding ``as_of``, later ones included."""
    monday = week_of(local_date(instant(as_of), F.col("tz")))
    return localized.filter((F.col("end_date") >= monday) & (F.col("end_date") < F.date_add(monday, 7)))


def parse_quantity(n: int | str | None) -> int | None:
    """``all``/None keeps everything; otherwise a positive integer.  Zero or less is an error."""
    if n is None or (isinstance(n, str) and n.strip().lower() == "all"):
        return None
    value = int(n)
    if value <= 0:
        raise ValueError(f"the number of periods must be positive, not {n!r}")
    return value


def latest_periods(report: DataFrame, n: int | str | None = 10, period: str = "week_of") -> DataFrame:
    """The report rows of each entity's ``n`` latest periods, with ``rank`` 1 for the latest."""
    limit = parse_quantity(n)
    w = Window.partitionBy("entity_id").orderBy(F.col(period).desc())
    ranked = report.withColumn("rank", F.row_number().over(w))
    return ranked if limit is None else ranked.filter(F.col("rank") <= limit)


def grand_total(report: DataFrame) -> DataFrame:
    """Per entity: total_us over all buckets, n_buckets and n_shifts."""
    return report.groupBy("entity_id").agg(
        F.sum("total_us").cast("long").alias("total_us"),
        F.count(F.lit(1)).alias("n_buckets"),
        F.sum("n_shifts").cast("long").alias("n_shifts"),
    )
