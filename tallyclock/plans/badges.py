"""Jobs for badges that several people share, such as an agency pool's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.functions.instants import elapsed_us
from tallyclock.operators.shared_badges import match_in_turn
from tallyclock.plans import reports
from tallyclock.session import new_output_dir
from tallyclock.sources import versions
from tallyclock.tables import stored


def shared_badge_shifts(spark: SparkSession, root: str, limit_hours: float = 16, out_dir: str | None = None) -> DataFrame:
    """Shifts when several people may be clocked in on one badge: a clock-out ends the oldest open one.

    Clock-ins older than ``limit_hours`` are taken as forgotten.  Publishes ``shifts``,
    and for review ``unpaired_punches``, in ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "shared-badges")
    matched = stored(match_in_turn(reports.dedupe_log(spark, root), limit_hours), "matched-punches")
    paired = F.col("in_seq").isNotNull() & F.col("out_seq").isNotNull()
    versions.publish(spark, out_dir, {
        "shifts": matched.filter(paired).withColumn("duration_us", elapsed_us(F.col("end_ts"), F.col("start_ts"))),
        "unpaired_punches": matched.filter(~paired).select(
            "entity_id", F.coalesce("in_seq", "out_seq").alias("seq"), F.coalesce("start_ts", "end_ts").alias("ts"),
            F.when(F.col("in_seq").isNotNull(), "in").otherwise("out").alias("entry_type"),
        ),
    })
    return versions.read_current(spark, out_dir, "shifts")
