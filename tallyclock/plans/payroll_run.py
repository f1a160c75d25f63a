"""The monthly payroll run: paid hours and night hours per employee, and which months must wait for a correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.functions.instants import elapsed_us
from tallyclock.functions.zones import local_date
from tallyclock.operators import shifts as shift_ops
from tallyclock.operators.clock_hours import night_us
from tallyclock.plans import inputs, reports
from tallyclock.session import new_output_dir
from tallyclock.sources import roster, versions
from tallyclock.tables import read_table, stored

LONG_SHIFT_HOURS = 16
PAYROLL_COLUMNS = ("month", "entity_id", "n_shifts", "total_us", "night_us", "n_issues", "status")


def payroll_items(linked: DataFrame) -> DataFrame:
    """What a month's pay is made of, from linked punches with ``tz``: shifts, and issues to correct.

    A shift is a clock-out directly after a clock-in.  ``issue`` is ``long_shift``,
    ``unpaired_out`` or ``unpaired_in``, or null for a shift that is fine.  Each item
    has its punches and belongs to the local month in which it ends.
    """
    is_out = F.col("entry_type") == "out"
    after_in = F.coalesce(F.col("prev_type") == "in", F.lit(False))
    before_out = F.coalesce(F.col("next_type") == "out", F.lit(False))
    is_shift = is_out & after_in
    length = elapsed_us(F.col("ts"), F.col("prev_ts"))
    issue = (
        F.when(is_shift, F.when(length > LONG_SHIFT_HOURS * 3_600_000_000, "long_shift"))
        .when(is_out, "unpaired_out").otherwise("unpaired_in")
    )
    return linked.filter(is_out | ~before_out).select(
        F.trunc(local_date(F.col("ts"), F.col("tz")), "month").alias("month"),
        "entity_id",
        F.when(is_shift, F.col("prev_seq")).when(~is_out, F.col("seq")).alias("in_seq"),
        F.when(is_shift, F.col("prev_ts")).when(~is_out, F.col("ts")).alias("in_ts"),
        F.when(is_out, F.col("seq")).alias("out_seq"),
        F.when(is_out, F.col("ts")).alias("out_ts"),
        F.when(is_shift, length).alias("duration_us"),
        F.when(is_shift, night_us(F.col("prev_ts"), F.col("ts"), F.col("tz"))).alias("night_us"),
        issue.alias("issue"),
    )


def employed_months(people: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Every (month, entity_id) between two months in which the person is employed on at least one day."""
    first, last = F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month))
    since = F.greatest(F.trunc("hired_on", "month"), first)
    until = F.least(F.trunc("left_on", "month"), last)
    employed = people.filter((since <= until) & F.coalesce(F.col("left_on") >= F.col("hired_on"), F.lit(True)))
    return employed.select(F.explode(F.sequence(since, until, F.expr("interval 1 month"))).alias("month"), "entity_id")


def payroll_run(
    spark: SparkSession, root: str, first_month: str = "2023-10-01", last_month: str = "2024-12-01", out_dir: str | None = None
) -> DataFrame:
    """One row per month and person with a shift, an issue or employment in it.

    ``status`` is ``ready`` for an employed person without an issue, else ``hold``.
    Publishes ``payroll`` and ``issues``, each by month.  A run for some months
    replaces those alone; the others are carried over as they are.
    """
    out_dir = out_dir or new_output_dir(spark, "payroll")
    linked = roster.with_zone(shift_ops.linked_punches(reports.dedupe_log(spark, root)), inputs.zones(spark, root))
    asked = F.col("month").between(F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month)))
    items = stored(payroll_items(linked).filter(asked), "payroll-items")
    sums = items.groupBy("month", "entity_id").agg(
        F.count("duration_us").alias("n_shifts"),
        F.coalesce(F.sum("duration_us"), F.lit(0)).alias("total_us"),
        F.coalesce(F.sum("night_us"), F.lit(0)).alias("night_us"),
        F.count("issue").alias("n_issues"),
    )
    employed = employed_months(read_table(spark, root, "roster"), first_month, last_month).withColumn("employed", F.lit(True))
    rows = sums.join(employed, ["month", "entity_id"], "full").fillna(0, ["n_shifts", "total_us", "night_us", "n_issues"])
    ready = F.coalesce("employed", F.lit(False)) & (F.col("n_issues") == 0)
    tables = {
        "payroll": rows.withColumn("status", F.when(ready, "ready").otherwise("hold")).select(*PAYROLL_COLUMNS),
        "issues": items.filter("issue is not null").drop("night_us"),
    }
    for name, table in tables.items():
        before = versions.read_current(spark, out_dir, name)
        if before is not None:
            tables[name] = table.unionByName(before.filter(~asked))
    versions.publish(spark, out_dir, tables, dict.fromkeys(tables, "month"))
    return versions.read_current(spark, out_dir, "payroll").select(*PAYROLL_COLUMNS)
