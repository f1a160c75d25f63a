"""Report requests: month selectors per request, every request's report at once, and timesheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyclock.functions.durations import idiv
from tallyclock.functions.instants import instant
from tallyclock.functions.months import resolve_month, trimmed, whole_number
from tallyclock.functions.zones import DEFAULT_ZONE, local_date, week_of, zone_names_frame
from tallyclock.operators import publish, totals
from tallyclock.plans import inputs, reports
from tallyclock.plans.inputs import DEFAULT_AS_OF
from tallyclock.session import use_utc
from tallyclock.sources import roster
from tallyclock.tables import read_table

REPORT_KINDS = ("weekly", "daily", "timesheet")


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    """Report requests with their zone, base date and resolved month (struct ``m``)."""
    use_utc(spark)
    req = read_table(spark, root, "report_requests")
    names = F.broadcast(zone_names_frame(spark))
    zones = inputs.zones(spark, root).select("entity_id", F.col("tz").alias("entity_tz"))
    r = req.join(names, req.tz == names.zone_name, "left")
    r = roster.join_per_entity(r, zones)
    r = r.withColumn("zone", F.coalesce("zone_name", "entity_tz", F.lit(DEFAULT_ZONE)))
    r = r.withColumn("base", local_date(F.col("as_of"), F.col("zone")))
    return r.withColumn("m", resolve_month(F.col("month_text"), F.col("base")))


def resolve_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per report request: zone, month bounds and label, or an error code."""
    r = _resolved(spark, root)
    return r.select(
        "request_id",
        F.col("zone").alias("tz"),
        F.col("m.month_start").alias("month_start"),
        F.col("m.next_start").alias("next_start"),
        F.col("m.label").alias("label"),
        F.col("m.error").alias("error"),
    )


def _checked_requests(spark: SparkSession, root: str) -> DataFrame:
    r = _resolved(spark, root)
    q = trimmed(F.col("quantity"))
    is_all = F.lower(q) == "all"
    as_int = whole_number(q)
    known = read_table(spark, root, "roster").select(F.col("entity_id").alias("_known"))
    r = r.join(known, r.entity_id == known._known, "left")
    error = (
        F.when(F.col("m.error").isNotNull(), F.col("m.error"))
        .when(~F.coalesce(F.col("kind").isin(*REPORT_KINDS), F.lit(False)), F.lit("unknown_kind"))
        .when(~(F.coalesce(is_all, F.lit(False)) | F.coalesce(as_int >= 1, F.lit(False))), F.lit("bad_quantity"))
        .when(F.col("_known").isNull(), F.lit("unknown_entity"))
    )
    return r.withColumn("error", error).withColumn("keep_n", F.when(~F.coalesce(is_all, F.lit(False)), as_int))


def rejected_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Side output of requests that give no report: request_id, entity_id and the error code."""
    return _checked_requests(spark, root).filter(F.col("error").isNotNull()).select(
        "request_id", "entity_id", "error"
    )


def report_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every valid request's buckets, each for its own entity, zone, month, kind and quantity.

    Shifts are first summed per (entity, zone, local day) for just the zones
    the requests ask for; requests then pick their days or weeks from those
    daily sums, so the work per request is bounded by days, not punches.
    """
    req = _checked_requests(spark, root).filter(F.col("error").isNull())
    start, nxt = F.col("m.month_start"), F.col("m.next_start")
    daily_kind = F.col("kind") == "daily"
    monday = week_of(F.col("base"))
    req = req.select(
        "request_id",
        "entity_id",
        F.col("zone").alias("tz"),
        "keep_n",
        (~daily_kind).alias("by_week"),
        F.when(daily_kind, monday).when(~F.col("spill_over"), start).alias("day_lo"),
        F.when(daily_kind, F.date_add(monday, 7)).when(~F.col("spill_over"), nxt).alias("day_hi"),
        F.when(~daily_kind & F.col("spill_over"), F.date_sub(start, 7)).alias("week_lo"),
        F.when(~daily_kind & F.col("spill_over"), nxt).alias("week_hi"),
    )
    pairs = req.select("entity_id", "tz").distinct()
    shifts = roster.join_per_entity(inputs.shifts(spark, root), pairs, how="inner")
    local = totals.localize_shifts(shifts)
    days = local.groupBy("entity_id", "tz", "end_date", "week_of").agg(*totals.bucket_aggs())
    r = req.withColumnRenamed("entity_id", "r_entity").withColumnRenamed("tz", "r_tz")
    cond = (
        (F.col("entity_id") == F.col("r_entity"))
        & (F.col("tz") == F.col("r_tz"))
        & (F.col("day_lo").isNull() | (F.col("end_date") >= F.col("day_lo")))
        & (F.col("day_hi").isNull() | (F.col("end_date") < F.col("day_hi")))
        & (F.col("week_lo").isNull() | (F.col("week_of") >= F.col("week_lo")))
        & (F.col("week_hi").isNull() | (F.col("week_of") < F.col("week_hi")))
    )
    picked = days.join(r, cond, "inner").select(
        "request_id",
        "entity_id",
        F.when(F.col("by_week"), F.col("week_of")).otherwise(F.col("end_date")).alias("period"),
        "total_us",
        "n_shifts",
        "keep_n",
    )
    buckets = picked.groupBy("request_id", "entity_id", "period").agg(
        F.sum("total_us").cast("long").alias("total_us"),
        F.sum("n_shifts").cast("long").alias("n_shifts"),
        F.first("keep_n").alias("keep_n"),
    )
    w = Window.partitionBy("request_id").orderBy(F.col("period").desc())
    ranked = buckets.withColumn("_rank", F.row_number().over(w))
    kept = ranked.filter(F.col("keep_n").isNull() | (F.col("_rank") <= F.col("keep_n")))
    return kept.select(
        "request_id",
        "entity_id",
        "period",
        "total_us",
        "n_shifts",
        F.when(F.col("n_shifts") > 0, idiv(F.col("total_us"), F.col("n_shifts"))).alias("avg_us"),
    )


def timesheets(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    month: str = "current",
    spill_over: bool = False,
    tz: str | None = None,
    n: int | str | None = 10,
    exact: bool = False,
) -> DataFrame:
    """One Markdown timesheet per entity with at least one weekly bucket."""
    keep = totals.parse_quantity(n)
    weekly = reports.weekly_buckets(spark, root, as_of, month, tz, spill_over)
    report_date = F.date_format(local_date(instant(as_of), F.col("tz")), "yyyy-MM-dd")
    return publish.timesheet_documents(weekly, report_date, keep, exact)
