"""Settling punch requests that came late: judged again in the order in which the punches took effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.operators import admission, totals
from tallyclock.operators import shifts as shift_ops
from tallyclock.operators.sequence import CHUNK_ROWS, link_neighbours
from tallyclock.plans import inputs, kept_tables, requests
from tallyclock.session import new_output_dir
from tallyclock.sources import roster, versions
from tallyclock.tables import read_table, stored

WEEK = ["entity_id", "week_of"]
# Refusals that depend on the requests judged before.
BY_ORDER = ("out_of_order", "already_in", "already_out")


def settled_verdicts(live: DataFrame, seeds: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Verdicts like ``live``, one per request, with each entity's requests judged in (ts, seq) order.

    The admission rules are those of live requests: each request takes part under
    its position in time.  Requests refused for what they say stay refused.
    """
    by_order = F.col("accepted") | F.col("reason").isin(*BY_ORDER)
    asked = live.filter(by_order).select("entity_id", "seq", "action", "submitted_at", "offset_us", "ts", "channel")
    placed = stored(link_neighbours(asked, carry=[], chunk_rows=chunk_rows, positions=True).drop("prev", "next"), "placed-requests")
    in_time = placed.select(
        "entity_id", F.col("position").alias("seq"), "action", F.col("ts").alias("submitted_at"),
        F.lit(None).cast("string").alias("offset_text"), "channel",
    )
    judged = admission.admit_punches(in_time, seeds).select("entity_id", F.col("seq").alias("position"), "entry_type", "accepted", "reason")
    settled = placed.join(judged, ["entity_id", "position"]).drop("position")
    return settled.unionByName(live.filter(~by_order))


def weeks_of_requests(accepted: DataFrame, last: DataFrame, zones: DataFrame) -> DataFrame:
    """Weekly totals of the shifts that accepted requests end; ``last`` has each entity's last punch before them."""
    place = F.struct(F.lit(1).alias("rank"), "seq").alias("place")
    before = last.select("entity_id", F.timestamp_micros("seed_us").alias("ts"), F.col("seed_type").alias("entry_type"), F.struct(F.lit(0).alias("rank"), F.lit(0).cast("long").alias("seq")).alias("place"))
    punches = before.unionByName(accepted.select("entity_id", "ts", "entry_type", place))
    linked = shift_ops.linked_punches(punches.withColumn("seq", F.col("place.seq")), order=("ts", "place"), drop_copies=False)
    ended = shift_ops.shift_table(linked.filter("place.rank = 1"))
    return totals.weekly_totals(totals.localize_shifts(roster.with_zone(ended, zones))).select(*WEEK, "total_us", "n_shifts")


def settle_late_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Weeks whose hours or shifts change when late requests count in the order in which they took effect.

    Accepted requests are never earlier than the log's last punch of their entity, so
    only the shifts that requests end are compared; the log's own part of a week is
    added for the weeks that differ.  Publishes in ``out_dir`` ``changed_weeks``, the
    live ``verdicts`` and the ``settled_verdicts``, and replaces ``admitted_punches`` by
    the settled ones (see :func:`kept_tables.log_with_requests`).
    """
    out_dir = out_dir or new_output_dir(spark, "settled-requests")
    valid, zones = inputs.valid_rows(spark, root), inputs.zones(spark, root)
    last = stored(admission.last_state(valid), "last-states")
    live = stored(admission.admit_punches(read_table(spark, root, "punch_requests"), last), "live-verdicts")
    settled = stored(settled_verdicts(live, last), "settled-verdicts")
    sides = {
        name: weeks_of_requests(judged.filter("accepted"), last, zones).select(*WEEK, F.struct("total_us", "n_shifts").alias(name))
        for name, judged in {"live": live, "settled": settled}.items()
    }
    differ = stored(sides["live"].join(sides["settled"], WEEK, "full").filter("not (live <=> settled)"), "changed-weeks")
    own = inputs.weekly_all_from(valid.join(differ.select("entity_id").distinct(), "entity_id", "left_semi"), zones)
    whole = differ.join(own.select(*WEEK, F.struct("total_us", "n_shifts").alias("own")), WEEK, "left")

    def with_own(side: str, field: str):
        exists = F.col(side).isNotNull() | F.col("own").isNotNull()
        return F.when(exists, F.coalesce(f"{side}.{field}", F.lit(0)) + F.coalesce(f"own.{field}", F.lit(0)))

    both = whole.select(
        *WEEK, with_own("live", "total_us").alias("live_us"), with_own("live", "n_shifts").alias("live_shifts"),
        with_own("settled", "total_us").alias("settled_us"), with_own("settled", "n_shifts").alias("settled_shifts"),
    )
    same = F.col("live_us").eqNullSafe(F.col("settled_us")) & F.col("live_shifts").eqNullSafe(F.col("settled_shifts"))
    change = F.coalesce("settled_us", F.lit(0)) - F.coalesce("live_us", F.lit(0))
    versions.publish(spark, out_dir, {
        "changed_weeks": both.filter(~same).withColumn("change_us", change),
        "verdicts": live.select(*requests.VERDICT_COLUMNS),
        "settled_verdicts": settled.select(*requests.VERDICT_COLUMNS),
        "admitted_punches": kept_tables.as_log_rows(spark, root, settled.filter("accepted")),
    })
    return versions.read_current(spark, out_dir, "changed_weeks")
