"""Status jobs: who is clocked in when, boards, snapshots, headcount and concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.functions.durations import rounded_duration, signed
from tallyclock.functions.instants import elapsed_us
from tallyclock.operators import status as status_ops
from tallyclock.plans import inputs
from tallyclock.plans.inputs import DEFAULT_AS_OF
from tallyclock.sources import punch_log, roster
from tallyclock.tables import read_table

# How the board prints instants: 12-hour clock, then the long date.
BOARD_PATTERN = "hh:mm:ss a dd MMMM yyyy"


def status_at(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every roster entity's state at one instant."""
    return status_ops.status_at(
        inputs.valid_rows(spark, root), read_table(spark, root, "roster"), as_of
    )


def status_asof(spark: SparkSession, root: str) -> DataFrame:
    """Answers to every status probe, each at its own instant."""
    return status_ops.status_asof(inputs.valid_rows(spark, root), read_table(spark, root, "status_probes"))


def open_shifts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Who is clocked in at ``as_of``, since when and for how long so far."""
    return status_ops.open_shifts(inputs.valid_rows(spark, root), as_of)


def _board_time(ts):
    return F.coalesce(F.date_format(F.from_utc_timestamp(ts, F.col("tz")), BOARD_PATTERN), F.lit("N/A"))


def status_board(spark: SparkSession, root: str) -> DataFrame:
    """Probe answers printed for people: state, since and until in the entity's zone, and elapsed time."""
    answers = roster.with_zone(status_asof(spark, root), inputs.zones(spark, root))
    d = elapsed_us(F.col("since_ts"), F.col("as_of"))
    return answers.select(
        "probe_id",
        "state",
        _board_time(F.col("since_ts")).alias("since_text"),
        _board_time(F.col("until_ts")).alias("until_text"),
        F.coalesce(signed(d, rounded_duration(d)), F.lit("N/A")).alias("elapsed_text"),
    )


def status_daily_snapshots(
    spark: SparkSession, root: str, from_date: str = "2024-10-01", to_date: str = "2024-12-31"
) -> DataFrame:
    """State of every roster entity at each local midnight in the date range."""
    zoned = inputs.zones(spark, root).select("entity_id", "tz")
    return status_ops.daily_snapshots(inputs.valid_rows(spark, root), zoned, from_date, to_date)


def _site_intervals(spark: SparkSession, root: str) -> DataFrame:
    intervals = status_ops.in_intervals(inputs.linked(spark, root))
    known = inputs.sites_of(spark, root).filter(F.col("site_code") != roster.UNASSIGNED)
    return roster.join_per_entity(intervals, known.select("entity_id", "site_code"), how="inner")


def headcount_timeline(
    spark: SparkSession, root: str, from_ts: str = "2024-12-01T00:00:00Z", to_ts: str = "2025-01-01T00:00:00Z"
) -> DataFrame:
    """People clocked in per site at the top of every UTC hour in the range."""
    sites = read_table(spark, root, "sites")
    return status_ops.hourly_headcount(_site_intervals(spark, root), sites, from_ts, to_ts)


def peak_concurrency(
    spark: SparkSession, root: str, from_date: str = "2023-10-02", to_date: str = "2024-12-31"
) -> DataFrame:
    """Most people clocked in at once per site and local day, and when it first happened."""
    sites = read_table(spark, root, "sites")
    return status_ops.peak_concurrency(_site_intervals(spark, root), sites, from_date, to_date)


def stale_entities(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Employed entities with no punch in the days before ``as_of``."""
    return status_ops.stale_entities(
        inputs.valid_rows(spark, root), read_table(spark, root, "roster"), as_of, days
    )


def punches_after_leaving(spark: SparkSession, root: str) -> DataFrame:
    """Valid punches dated, in the entity's zone, after its last employment day or before its first."""
    valid = punch_log.normalize_log(inputs.raw_log(spark, root))
    emp = read_table(spark, root, "roster").select("entity_id", "hired_on", "left_on")
    zoned = roster.with_zone(roster.join_per_entity(valid, emp, how="inner"), inputs.zones(spark, root))
    local = zoned.withColumn("local_date", F.to_date(F.from_utc_timestamp("ts", F.col("tz"))))
    kind = (
        F.when(F.col("local_date") > F.col("left_on"), F.lit("after_leaving"))
        .when(F.col("local_date") < F.col("hired_on"), F.lit("before_hiring"))
    )
    return (
        local.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("entity_id", "seq", "ts", "local_date", "kind")
    )
