"""Hours for payroll: from all sources of punches at once, and as they were known when payroll closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.functions.instants import elapsed_us
from tallyclock.functions.zones import local_date, week_of
from tallyclock.operators import shifts as shift_ops
from tallyclock.operators import totals
from tallyclock.operators.sequence import CHUNK, CHUNK_ROWS, max_before, with_chunks
from tallyclock.plans import inputs, legacy, requests
from tallyclock.session import new_output_dir
from tallyclock.sources import log_files, punch_log, roster, versions
from tallyclock.tables import stored

PUNCH_KEY = ["entity_id", "ts", "entry_type"]


def combined_log(log: DataFrame, legacy_punches: DataFrame, accepted: DataFrame) -> DataFrame:
    """One log of the compacted punch log, legacy punches it lacks and accepted requests.

    ``place`` orders punches of one instant: legacy ones by file and line, then
    those of the log, then requests, both by ``seq``.
    """

    def placed(df: DataFrame, source: str, rank: int, file_name: Column, number: str) -> DataFrame:
        place = F.struct(F.lit(rank).alias("rank"), file_name.alias("file_name"), F.col(number).cast("long").alias("number"))
        return df.select(*PUNCH_KEY, F.lit(source).alias("source"), place.alias("place"))

    missing = legacy_punches.join(log.select(*PUNCH_KEY), PUNCH_KEY, "left_anti")
    return (
        placed(missing, "legacy", 0, F.col("file_name"), "line_no")
        .unionByName(placed(log, "log", 1, F.lit(""), "seq"))
        .unionByName(placed(accepted, "request", 2, F.lit(""), "seq"))
    )


def weekly_hours_all_sources(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Everyone's weekly hours from the punch log, the legacy CSV logs and the accepted requests.

    Publishes five tables together in ``out_dir``: the weekly hours, the combined log
    behind them, and what did not count with its reason: malformed log rows, malformed
    legacy lines and refused requests.  Another run on the same input gives the same tables.
    """
    out_dir = out_dir or new_output_dir(spark, "weekly-hours")
    # Each source is parsed once, and the compacted log made once, for all tables that need them.
    parsed = stored(punch_log.parsed_rows(inputs.raw_log(spark, root)), "parsed-log")
    valid = parsed.filter("reason is null").select("entity_id", "seq", "entry_type", "ts")
    judged = stored(requests.verdicts(spark, root, valid), "verdicts")
    lines = stored(legacy.parsed_lines(spark, root), "parsed-lines")
    log = stored(punch_log.dedupe_log(valid), "compacted-log")
    whole = stored(combined_log(log, log_files.ingest_log_files(lines), judged.filter("accepted")), "combined-log")
    numbered = whole.select(*PUNCH_KEY, "place", F.col("place.number").alias("seq"))
    linked = shift_ops.linked_punches(numbered, order=("ts", "place"), drop_copies=False, written=True)
    shifts = roster.with_zone(shift_ops.shift_table(linked), inputs.zones(spark, root))
    versions.publish(spark, out_dir, {
        "weekly_hours": totals.weekly_totals(totals.localize_shifts(shifts)),
        "combined_log": whole,
        "malformed_rows": punch_log.malformed_rows(parsed),
        "malformed_lines": log_files.validate_log_lines(lines),
        "refused_requests": judged.filter("not accepted"),
    })
    return versions.read_current(spark, out_dir, "weekly_hours")


def known_at_close(punches: DataFrame, close_days: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Shifts (entity_id, week_of, duration_us) as they were known when their week closed.

    ``punches`` are distinct, with ``tz``, ``week_of`` and ``loaded_at``.  A shift starts
    at the last earlier punch that had arrived by then.  A punch in time for its own
    week was known to all later weeks too.  A late one counts from the first week that
    closed after it arrived; it is placed at the start of that week.  The latest punch
    placed before a clock-out is then its start, so one pass serves all weeks.
    """
    closes = F.date_add("week_of", 7 + close_days).cast("timestamp")
    in_time = F.col("loaded_at") < closes
    # The first Monday whose week closes after the punch arrived.
    known_from = week_of(F.date_add(F.to_date("loaded_at"), 1 - 7 - close_days + 6))
    punch = F.struct("ts", "seq").alias("punch")
    placed = punches.select(
        "entity_id", "entry_type", "week_of", punch, in_time.alias("in_time"),
        F.when(in_time, F.from_utc_timestamp("ts", F.col("tz"))).otherwise(known_from.cast("timestamp")).alias("wall"),
        F.when(in_time, F.col("week_of")).otherwise(known_from).alias("place_week"),
    ).withColumn("place", F.struct("place_week", "in_time", "punch"))
    chunked = with_chunks(placed, "entity_id", "wall", chunk_rows)
    started = max_before(chunked, "punch", "entity_id", "place", F.col(CHUNK), "start")
    shifts = started.filter("in_time and entry_type = 'out'")
    return shifts.select("entity_id", "week_of", elapsed_us(F.col("punch.ts"), F.col("start.ts")).alias("duration_us"))


def payroll_restatements(spark: SparkSession, root: str, close_days: int = 7) -> DataFrame:
    """Weeks whose hours or shifts differ from what was known when they closed, ``close_days`` days after their end (UTC)."""
    valid = inputs.valid_rows(spark, root, ("loaded_at",)).dropDuplicates(["entity_id", "seq"])
    zoned = roster.with_zone(valid, inputs.zones(spark, root))
    punches = stored(zoned.withColumn("week_of", week_of(local_date(F.col("ts"), F.col("tz")))), "punches")
    ends = shift_ops.linked_punches(punches).filter("entry_type = 'out'")
    now = totals.weekly_totals(ends.select("entity_id", "week_of", F.col("gap_us").alias("duration_us")))
    then = totals.weekly_totals(known_at_close(punches, close_days))
    both = then.select("entity_id", "week_of", F.col("total_us").alias("closed_us"), F.col("n_shifts").alias("closed_shifts")).join(
        now.select("entity_id", "week_of", F.col("total_us").alias("current_us"), F.col("n_shifts").alias("current_shifts")),
        ["entity_id", "week_of"], "full",
    )
    same = F.col("closed_us").eqNullSafe(F.col("current_us")) & F.col("closed_shifts").eqNullSafe(F.col("current_shifts"))
    change = F.coalesce("current_us", F.lit(0)) - F.coalesce("closed_us", F.lit(0))
    return both.filter(~same).withColumn("change_us", change)
