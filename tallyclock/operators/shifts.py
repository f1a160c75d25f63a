"""Punch gaps and shifts.

A shift is a valid ``out`` punch together with the time since the punch
before it, of any type.  A leading ``out`` is a shift of unknown length;
``out, out`` is a shift starting at the first ``out``; a trailing ``in`` is no
shift yet.  A shift belongs wholly to the local day and week in which it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclock.functions.instants import elapsed_us
from tallyclock.operators.sequence import CHUNK_ROWS, link_neighbours


def linked_punches(
    valid_rows: DataFrame, chunk_rows: int = CHUNK_ROWS, order: tuple[str, ...] = ("ts", "seq"), drop_copies: bool = True,
    written: bool = False,
) -> DataFrame:
    """Valid punches, copies dropped, each with its previous and next punch in ``order``.

    Adds ``gap_us``, ``prev_type``, ``prev_seq``, ``prev_ts``, ``next_ts``,
    ``next_type`` and ``next_seq``; other input columns pass through.  ``written``
    says that the rows come from finished files and need not be written again.
    """
    linked = link_neighbours(valid_rows, carry=["entry_type"], order=order, chunk_rows=chunk_rows, drop_copies=drop_copies, written=written)
    return (
        linked.withColumn("gap_us", elapsed_us(F.col("ts"), F.col("prev.ts")))
        .withColumn("prev_type", F.col("prev.entry_type"))
        .withColumn("prev_seq", F.col("prev.seq"))
        .withColumn("prev_ts", F.col("prev.ts"))
        .withColumn("next_ts", F.col("next.ts"))
        .withColumn("next_type", F.col("next.entry_type"))
        .withColumn("next_seq", F.col("next.seq"))
        .drop("prev", "next")
    )


def punches_for_period(valid_rows: DataFrame, since: Column, until: Column) -> DataFrame:
    """The punches that shifts ending in [since, until) depend on: those inside, and each entity's last one before.

    Earlier punches are reduced to one per entity before the shuffle.
    """
    inside = valid_rows.filter((F.col("ts") >= since) & (F.col("ts") < until)).select("entity_id", "seq", "entry_type", "ts")
    last = valid_rows.filter(F.col("ts") < since).groupBy("entity_id").agg(F.max(F.struct("ts", "seq", "entry_type")).alias("p"))
    return inside.unionByName(last.select("entity_id", "p.seq", "p.entry_type", "p.ts"))


def punch_gaps(linked: DataFrame) -> DataFrame:
    """entity_id, seq, ts, entry_type, gap_us, prev_type: the gap to the previous punch of any type."""
    return linked.select("entity_id", "seq", "ts", "entry_type", "gap_us", "prev_type")


def shift_table(linked: DataFrame) -> DataFrame:
    """One row per valid ``out``: entity_id, seq, start_ts, end_ts, duration_us, prev_type."""
    return linked.filter(F.col("entry_type") == "out").select(
        "entity_id",
        "seq",
        F.col("prev_ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        F.col("gap_us").alias("duration_us"),
        "prev_type",
    )


def order_log(valid_rows: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """entity_id, seq, ts, entry_type, position: dense 1-based position in ``(ts, seq)`` order."""
    linked = link_neighbours(
        valid_rows, carry=[], chunk_rows=chunk_rows, drop_copies=True, positions=True
    )
    return linked.select("entity_id", "seq", "ts", "entry_type", "position")


def paired_shifts(linked: DataFrame) -> DataFrame:
    """Shifts whose previous punch is an ``in``: entity_id, in_seq, out_seq, start_ts, end_ts, duration_us."""
    return linked.filter((F.col("entry_type") == "out") & (F.col("prev_type") == "in")).select(
        "entity_id",
        F.col("prev_seq").alias("in_seq"),
        F.col("seq").alias("out_seq"),
        F.col("prev_ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        F.col("gap_us").alias("duration_us"),
    )


def long_shifts(shifts: DataFrame, min_hours: float = 16) -> DataFrame:
    """Shifts of at least ``min_hours``, with their length in hours; unknown lengths left out."""
    limit = F.lit(int(round(min_hours * 3_600_000_000)))
    return shifts.filter(F.col("duration_us") >= limit).withColumn(
        "hours", F.col("duration_us") / F.lit(3.6e9)
    )


def alternation_breaks(linked: DataFrame) -> DataFrame:
    """Punches that break in/out alternation: ``leading_out``, ``repeated_in`` or ``repeated_out``."""
    kind = (
        F.when(F.col("prev_type").isNull() & (F.col("entry_type") == "out"), F.lit("leading_out"))
        .when(F.col("prev_type") == F.col("entry_type"), F.concat(F.lit("repeated_"), F.col("entry_type")))
    )
    return (
        linked.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("entity_id", "seq", "ts", "kind", "prev_seq")
    )


def rest_periods(linked: DataFrame, min_rest_hours: float = 11) -> DataFrame:
    """Each ``in`` that follows an ``out``: the rest between them and whether it was short."""
    limit = F.lit(int(round(min_rest_hours * 3_600_000_000)))
    return linked.filter((F.col("entry_type") == "in") & (F.col("prev_type") == "out")).select(
        "entity_id",
        "seq",
        F.col("prev_ts").alias("out_ts"),
        F.col("ts").alias("in_ts"),
        F.col("gap_us").alias("rest_us"),
        (F.col("gap_us") < limit).alias("short"),
    )


def near_duplicate_punches(linked: DataFrame, window_s: float = 120) -> DataFrame:
    """Punches repeating the previous punch's type at most ``window_s`` seconds later."""
    limit = F.lit(int(round(window_s * 1_000_000)))
    return linked.filter(
        (F.col("prev_type") == F.col("entry_type")) & (F.col("gap_us") <= limit)
    ).select("entity_id", "seq", "prev_seq", "entry_type", "gap_us")
