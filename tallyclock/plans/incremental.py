"""Stored report tables kept current: incremental weekly totals and a monthly backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.functions.instants import instant
from tallyclock.operators import incremental, totals
from tallyclock.plans import inputs
from tallyclock.session import new_output_dir
from tallyclock.sources import punch_log


def incremental_weekly_totals(
    spark: SparkSession, root: str, cutoff: str = "2024-12-01T00:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """Weekly totals (month ``all``) stored after a first load and refreshed after a second.

    Run 1 stores the weekly table from rows loaded before ``cutoff``.  Run 2
    recomputes only the buckets the later rows can touch (per entity, from the
    week of its earliest new punch on), merges them in, drops buckets left
    empty, and records the load watermark.
    """
    out_dir = out_dir or new_output_dir(spark, "weekly_totals")
    raw = inputs.raw_log(spark, root)
    zoned = inputs.zones(spark, root)
    t = instant(cutoff)
    old_rows = punch_log.valid_punch_rows(raw.filter(F.col("loaded_at") < t))
    inputs.weekly_all_from(old_rows, zoned).write.mode("overwrite").parquet(f"{out_dir}/run1")
    stored = spark.read.parquet(f"{out_dir}/run1")

    all_rows = punch_log.valid_punch_rows(raw)
    new_rows = punch_log.valid_punch_rows(raw.filter(F.col("loaded_at") >= t))
    cut = incremental.cutoffs(new_rows, zoned, "week")
    fresh = incremental.recompute(all_rows, cut, "week")
    merged = incremental.replace_from_cutoff(stored, fresh, cut, "week")
    merged.write.mode("overwrite").parquet(f"{out_dir}/run2")
    raw.filter(F.col("loaded_at") >= t).agg(F.max("loaded_at").alias("loaded_up_to")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/watermark")
    return spark.read.parquet(f"{out_dir}/run2")


def monthly_reports(spark: SparkSession, root: str, first_month: str, last_month: str) -> DataFrame:
    """Weekly report rows of every month in [first_month, last_month], tagged with ``month_start``.

    A shift ends in exactly one month, so one grouping by (month, entity, week)
    gives every month's report at once; a week spanning two months appears
    under both with the shifts ending in each.
    """
    local = inputs.local_shifts(spark, root).withColumn("month_start", F.trunc("end_date", "month"))
    local = local.filter(
        (F.col("month_start") >= F.to_date(F.lit(first_month))) & (F.col("month_start") <= F.to_date(F.lit(last_month)))
    )
    weekly = totals.weekly_totals(local, keep=("month_start",))
    return weekly.select("month_start", "entity_id", "week_of", "total_us", "week_end", "n_shifts", "avg_us")


def backfill_monthly_reports(
    spark: SparkSession, root: str, first_month: str = "2023-10-01", last_month: str = "2024-12-01",
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the monthly weekly reports into a table partitioned by month_start.

    Only the partitions of the months rebuilt are replaced.
    """
    out_dir = out_dir or new_output_dir(spark, "monthly_reports")
    write_months(monthly_reports(spark, root, first_month, last_month), out_dir)
    return spark.read.parquet(out_dir).select(
        "month_start", "entity_id", "week_of", "total_us", "week_end", "n_shifts", "avg_us"
    )


def write_months(report: DataFrame, path: str) -> None:
    """Write month partitions, replacing only those present in ``report``."""
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_start").parquet(path)
