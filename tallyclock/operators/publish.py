"""Publishing reports for people: long dates, rounded or exact durations, Markdown timesheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclock.functions.durations import exact_duration, rounded_duration

# Long-form report dates, e.g. 29 January 2024.
REPORT_DATE = "dd MMMM yyyy"

WEEKLY_HEADINGS = ("Week Of", "Total Hours", "Week End", "Number of Shifts", "Avg. Shift Duration")
DAILY_HEADINGS = ("Date", "Total Hours", "Number of Shifts", "Avg. Shift Duration")


def duration_text(us: Column, exact: bool | Column) -> Column:
    if isinstance(exact, bool):
        return exact_duration(us) if exact else rounded_duration(us)
    return F.when(exact, exact_duration(us)).otherwise(rounded_duration(us))


def format_weekly(report: DataFrame, exact: bool = False) -> DataFrame:
    """Weekly report with display headings, long dates and formatted durations."""
    return report.select(
        "entity_id",
        F.date_format("week_of", REPORT_DATE).alias(WEEKLY_HEADINGS[0]),
        duration_text(F.col("total_us"), exact).alias(WEEKLY_HEADINGS[1]),
        F.date_format("week_end", REPORT_DATE).alias(WEEKLY_HEADINGS[2]),
        F.col("n_shifts").alias(WEEKLY_HEADINGS[3]),
        duration_text(F.col("avg_us"), exact).alias(WEEKLY_HEADINGS[4]),
    )


def format_daily(report: DataFrame, exact: bool = False) -> DataFrame:
    """Daily report with display headings, long dates and formatted durations."""
    return report.select(
        "entity_id",
        F.date_format("work_date", REPORT_DATE).alias(DAILY_HEADINGS[0]),
        duration_text(F.col("total_us"), exact).alias(DAILY_HEADINGS[1]),
        F.col("n_shifts").alias(DAILY_HEADINGS[2]),
        duration_text(F.col("avg_us"), exact).alias(DAILY_HEADINGS[3]),
    )


def export_report(formatted: DataFrame, path: str) -> None:
    """Write a formatted report as headered CSV, replacing what is at ``path``."""
    formatted.write.mode("overwrite").option("header", True).csv(path)


def _md_row(cells: list[Column]) -> Column:
    return F.concat(F.lit("| "), F.concat_ws(" | ", *[F.coalesce(c.cast("string"), F.lit("")) for c in cells]), F.lit(" |"))


def timesheet_documents(weekly: DataFrame, report_date: Column, n: int | None, exact: bool) -> DataFrame:
    """One Markdown document per entity from its weekly buckets (needs ``tz`` for the report date).

    The table shows the last ``n`` buckets in ascending week order; the total
    covers every bucket and is always rounded.  Buckets per entity are bounded
    by the weeks in the report's period, so gathering them is cheap.
    """
    line = _md_row(
        [
            F.date_format("week_of", REPORT_DATE),
            duration_text(F.col("total_us"), exact),
            F.date_format("week_end", REPORT_DATE),
            F.col("n_shifts"),
            F.coalesce(duration_text(F.col("avg_us"), exact), F.lit("")),
        ]
    )
    rows = weekly.withColumn("line", line).withColumn("report_date", report_date)
    grouped = rows.groupBy("entity_id").agg(
        F.first("report_date").alias("report_date"),
        F.sort_array(F.collect_list(F.struct("week_of", "line"))).alias("buckets"),
        F.sum("total_us").cast("long").alias("total_us"),
    )
    count = F.size("buckets")
    shown = grouped.buckets if n is None else F.slice("buckets", F.greatest(count - n + 1, F.lit(1)), F.lit(n))
    header = _md_row([F.lit(h) for h in WEEKLY_HEADINGS])
    rule = F.lit("| " + " | ".join("---" for _ in WEEKLY_HEADINGS) + " |")
    total_text = rounded_duration(F.col("total_us"))
    document = F.concat_ws(
        "\n",
        F.concat(F.lit("# Report from "), F.col("report_date")),
        F.lit(""),
        header,
        rule,
        F.array_join(F.transform(shown, lambda b: b["line"]), "\n"),
        F.lit(""),
        F.concat(F.lit("**Total Hours:** "), total_text),
    )
    return grouped.select(
        "entity_id",
        "report_date",
        F.size(shown).cast("int").alias("n_rows"),
        "total_us",
        total_text.alias("total_text"),
        document.alias("document"),
    )
