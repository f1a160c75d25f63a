"""Workforce analytics per site, month and entity, built on shifts and daily or weekly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyclock.functions.durations import idiv
from tallyclock.functions.zones import DEFAULT_ZONE, local_date, local_midnight, local_wall
from tallyclock.operators.quantiles import exact_quantiles
from tallyclock.plans import inputs, reports
from tallyclock.plans.inputs import DEFAULT_AS_OF
from tallyclock.sources import roster
from tallyclock.tables import read_table

QUANTILES = (0.5, 0.9, 0.99)
MINUTE_US = 60_000_000
HALF_HOUR_US = 1_800_000_000
TOP_BUCKET = 48


def _weekly_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_report(spark, root, DEFAULT_AS_OF, "all")


def _with_site(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    return roster.with_site(df, inputs.sites_of(spark, root))


def site_weekly_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours, shifts and headcount per site and local week."""
    weekly = _with_site(spark, root, _weekly_all(spark, root))
    return weekly.groupBy("site_code", "week_of").agg(
        F.sum("total_us").cast("long").alias("total_us"),
        F.sum("n_shifts").cast("long").alias("n_shifts"),
        F.count(F.lit(1)).alias("n_entities"),
    )


def _monthly_daily(spark: SparkSession, root: str) -> DataFrame:
    daily = _with_site(spark, root, reports.daily_totals(spark, root))
    return daily.withColumn("month", F.trunc("work_date", "month"))


def site_hours_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly hours with subtotals by country and site and a grand total (grouping sets)."""
    d = _monthly_daily(spark, root)
    rolled = d.rollup("month", "country_code", "site_code").agg(
        F.sum("total_us").cast("long").alias("total_us"),
        F.sum("n_shifts").cast("long").alias("n_shifts"),
        F.grouping_id("month", "country_code", "site_code").alias("_gid"),
    )
    # Kept sets: (country, site, month), (country, month), (month) and ().
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 7, 0)
    )
    return rolled.withColumn("level", level.cast("int")).filter(F.col("level").isNotNull()).select(
        "country_code", "site_code", "month", "level", "total_us", "n_shifts"
    )


def month_over_month_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours per site and month with the change from the previous calendar month."""
    d = _monthly_daily(spark, root)
    per = d.groupBy("site_code", "month").agg(F.sum("total_us").cast("long").alias("total_us"))
    prev = per.select(
        "site_code", F.add_months("month", 1).alias("month"), F.col("total_us").alias("prev_total_us")
    )
    j = per.join(prev, ["site_code", "month"], "left")
    change = F.col("total_us") - F.col("prev_total_us")
    return j.select(
        "site_code",
        "month",
        "total_us",
        "prev_total_us",
        change.alias("change_us"),
        F.when(F.col("prev_total_us") != 0, change / F.col("prev_total_us")).alias("change_ratio"),
    )


def overtime_weeks(spark: SparkSession, root: str, default_hours: float = 40) -> DataFrame:
    """Entity-weeks above contracted weekly hours, with the excess."""
    weekly = _weekly_all(spark, root)
    contract = read_table(spark, root, "roster").select("entity_id", "contract_hours")
    j = roster.join_per_entity(weekly, contract)
    limit = F.round(F.coalesce(F.col("contract_hours"), F.lit(float(default_hours))) * 3_600_000_000).cast("long")
    return (
        j.withColumn("limit_us", limit)
        .filter(F.col("total_us") > F.col("limit_us"))
        .select("entity_id", "week_of", "total_us", "limit_us", (F.col("total_us") - F.col("limit_us")).alias("excess_us"))
    )


def top_workers_by_site(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` entities with the most hours per site and month; ties go to the smaller id."""
    d = _monthly_daily(spark, root)
    per = d.groupBy("site_code", "month", "entity_id").agg(F.sum("total_us").cast("long").alias("total_us"))
    w = Window.partitionBy("site_code", "month").orderBy(F.col("total_us").desc(), F.col("entity_id"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("site_code", "month", "rank", "entity_id", "total_us")
    )


def _worked_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_totals(spark, root).filter(F.col("n_shifts") > 0).select("entity_id", "work_date")


def attendance_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Days worked per entity and month, with the sorted list of dates (at most 31 per row)."""
    days = _worked_days(spark, root).withColumn("month", F.trunc("work_date", "month"))
    return days.groupBy("entity_id", "month").agg(
        F.count(F.lit(1)).cast("int").alias("days_worked"),
        F.sort_array(F.collect_set("work_date")).alias("dates"),
    )


def longest_work_streak(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's longest run of consecutive worked local days (earliest on ties).

    Gaps-and-islands: a date minus its rank among the entity's worked dates is
    constant along a run.  Worked days per entity are bounded by the calendar.
    """
    days = _worked_days(spark, root)
    w = Window.partitionBy("entity_id").orderBy("work_date")
    islands = days.withColumn("_island", F.date_sub("work_date", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("entity_id", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("streak_days"), F.min("work_date").alias("streak_start")
    )
    best = runs.groupBy("entity_id").agg(
        F.max(F.struct(F.col("streak_days"), F.negative(F.unix_date("streak_start")).alias("neg"))).alias("b")
    )
    return best.select(
        "entity_id",
        F.col("b.streak_days").alias("streak_days"),
        F.date_from_unix_date(F.negative(F.col("b.neg"))).alias("streak_start"),
    )


def rolling_four_week_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and week: time worked over that week and the three before it."""
    weekly = _weekly_all(spark, root).withColumn("_w", F.unix_date("week_of"))
    w = Window.partitionBy("entity_id").orderBy("_w").rangeBetween(-21, 0)
    total = F.sum("total_us").over(w).cast("long")
    return weekly.select(
        "entity_id",
        "week_of",
        total.alias("total_4w_us"),
        F.count(F.lit(1)).over(w).cast("int").alias("weeks_present"),
        idiv(total, 4).alias("avg_week_us"),
    )


def _site_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Shifts of known length with site_code and the month of the local end date."""
    local = inputs.local_shifts(spark, root).filter(F.col("duration_us").isNotNull())
    return _with_site(spark, root, local).withColumn("month", F.trunc("end_date", "month"))


def shift_length_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 90th and 99th percentile shift length per site and month.

    Each value is the smallest duration with at least that share of the shifts
    at or below it.
    """
    percents = {"p50_us": 50, "p90_us": 90, "p99_us": 99}
    found = exact_quantiles(_site_shifts(spark, root), ["site_code", "month"], "duration_us", percents, MINUTE_US)
    return found.select("site_code", "month", F.col("n").alias("n_shifts"), *percents)


def approx_shift_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Shift-length quantiles per site and month from a mergeable sketch (rank error about 1/accuracy)."""
    s = _site_shifts(spark, root)
    q = F.percentile_approx("duration_us", list(QUANTILES), accuracy)
    per = s.groupBy("site_code", "month").agg(F.count(F.lit(1)).alias("n_shifts"), q.alias("q"))
    return per.select(
        "site_code",
        "month",
        "n_shifts",
        *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("p50_us", "p90_us", "p99_us"))],
    )


def approx_active_workers(spark: SparkSession, root: str, log_size: int = 14) -> DataFrame:
    """Distinct entities who worked per site and local day, from a theta sketch: exact up to 2**log_size, about 1 % off beyond."""
    days = _with_site(spark, root, _worked_days(spark, root))
    return days.groupBy("site_code", "work_date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("entity_id", log_size)).alias("approx_entities")
    )


def shift_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Shift lengths per site in half-hour buckets, 24 h and longer merged into one."""
    s = _site_shifts(spark, root)
    bucket = F.least(idiv(F.col("duration_us"), HALF_HOUR_US), F.lit(TOP_BUCKET)).cast("int")
    counts = s.groupBy("site_code", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("site_code").agg(F.sum("n").alias("_site_n"))
    return counts.join(totals, "site_code").select(
        "site_code", "bucket", "n", (F.col("n") / F.col("_site_n")).cast("double").alias("share")
    )


def shift_start_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shift starts per site by local weekday (1 = Monday) and hour."""
    local = roster.with_zone(inputs.shifts(spark, root), inputs.zones(spark, root)).filter(
        F.col("start_ts").isNotNull()
    )
    local = _with_site(spark, root, local)
    wall = local_wall(F.col("start_ts"), F.col("tz"))
    weekday = ((F.dayofweek(wall) + 5) % 7 + 1).cast("int")
    return local.groupBy("site_code", weekday.alias("weekday"), F.hour(wall).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("duration_us"), F.lit(0)).cast("long").alias("total_us")
    )


def split_by_day(intervals: DataFrame) -> DataFrame:
    """Cuts intervals (start_ts, end_ts) at the midnights of their zone ``tz``: one row per ``day`` touched, with its ``day_us``.

    The parts of an interval add up to its elapsed time, also on days that a
    clock change makes shorter or longer.
    """
    tz = F.col("tz")
    days = F.sequence(local_date(F.col("start_ts"), tz), local_date(F.col("end_ts"), tz))
    by_day = intervals.withColumn("day", F.explode(days))
    since = F.greatest("start_ts", local_midnight(F.col("day"), tz))
    until = F.least("end_ts", local_midnight(F.date_add("day", 1), tz))
    return by_day.withColumn("day_us", F.unix_micros(until) - F.unix_micros(since))


def shift_overlaps_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Clocked-in time per site and day of the site's own zone; people at work at the same time each count in full.

    Unlike in the reports, a shift past midnight counts on every day it touches.
    """
    zones = read_table(spark, root, "sites").select("site_code", F.col("tz").alias("site_tz"))
    shifts = _with_site(spark, root, inputs.shifts(spark, root).filter(F.col("duration_us") > 0))
    zoned = shifts.join(F.broadcast(zones), "site_code", "left").withColumn("tz", F.coalesce("site_tz", F.lit(DEFAULT_ZONE)))
    total = split_by_day(zoned).groupBy("site_code", "day").agg(F.sum("day_us").alias("total_us")).filter("total_us > 0")
    return total.withColumn("person_hours", F.col("total_us") / F.lit(3.6e9))
