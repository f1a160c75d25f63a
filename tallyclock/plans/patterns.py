"""Learned habits: the days on which people usually come, and the hours of the day they work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.operators import shifts as shift_ops
from tallyclock.operators.clock_hours import time_by_hour
from tallyclock.plans import inputs, reports
from tallyclock.session import new_output_dir
from tallyclock.sources import roster, versions
from tallyclock.tables import read_table, stored

BAND_HOURS = 4
# Share of people who may lie nearer to another group's centre, and by how much to count, when the grouping is taken as settled.
UNSETTLED_PERCENT = 1
NEARER_BY = 1e-9


def attendance_model(people: DataFrame, worked: DataFrame, cutoff: Column, weeks: int) -> DataFrame:
    """The probability ``p`` that a person comes on a weekday: entity_id, days_back (1 to 7 before ``cutoff``) and p.

    A person's own share of days worked, over up to ``weeks`` weeks of employment, is
    drawn towards everyone's share on that weekday.  How strongly follows from how
    much people differ: a beta prior fitted to their shares by its moments.
    """
    past = worked.filter(worked.work_date.between(F.date_sub(cutoff, 7 * weeks), F.date_sub(cutoff, 1)))
    log_starts = past.agg(F.coalesce(F.min("work_date"), cutoff)).scalar()
    since = F.greatest("hired_on", log_starts)
    chances = people.select("entity_id", since.alias("since"), F.explode(F.sequence(F.lit(1), F.lit(7))).alias("days_back"))
    last = F.date_sub(cutoff, F.col("days_back"))
    chances = chances.withColumn("n", F.when(last >= F.col("since"), F.least(F.floor(F.datediff(last, "since") / 7) + 1, F.lit(weeks))).otherwise(0))
    days_back = F.pmod(F.datediff(cutoff, "work_date") - 1, F.lit(7)) + 1
    came = past.join(people.select("entity_id", since.alias("since")), "entity_id").filter("work_date >= since")
    counts = came.groupBy("entity_id", days_back.alias("days_back")).agg(F.count("*").alias("came"))
    known = stored(chances.join(counts, ["entity_id", "days_back"], "left").fillna(0, ["came"]), "attendance-counts")
    share = F.col("came") / F.col("n")
    prior = known.filter("n > 0").groupBy("days_back").agg(F.avg(share).alias("mean"), F.var_pop(share).alias("spread"))
    strength = F.when(F.col("spread") > 0, F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(0.1))).otherwise(1.0)
    fitted = F.broadcast(prior.select("days_back", "mean", strength.alias("strength")))
    p = (F.col("came") + F.col("strength") * F.col("mean")) / (F.col("n") + F.col("strength"))
    return known.join(fitted, "days_back", "left").select("entity_id", "days_back", F.coalesce(p, F.lit(0.0)).alias("p"))


def find_absences(spark: SparkSession, root: str, cutoff: str = "2024-12-02", days: int = 28, history_weeks: int = 52) -> DataFrame:
    """Every employed person and date of the ``days`` from ``cutoff`` on: expected with probability ``p``, and whether they came.

    Only days before ``cutoff`` are learned from.  ``absent`` marks a person who was more
    likely than not to come and didn't.
    """
    start = F.to_date(F.lit(cutoff))
    people = read_table(spark, root, "roster").select("entity_id", "hired_on", "left_on")
    people = people.filter((F.col("hired_on") < F.date_add(start, days)) & F.coalesce(F.col("left_on") >= start, F.lit(True)))
    worked = stored(reports.daily_totals(spark, root).filter("n_shifts > 0").select("entity_id", "work_date"), "worked-days")
    ahead = people.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_ahead")).withColumn("day", F.date_add(start, F.col("_ahead")))
    employed = ahead.filter(F.col("day").between(F.col("hired_on"), F.coalesce("left_on", "day")))
    expected = employed.withColumn("days_back", 7 - F.col("_ahead") % 7).join(attendance_model(people, worked, start, history_weeks), ["entity_id", "days_back"])
    came = worked.filter(F.col("work_date") >= start).select("entity_id", F.col("work_date").alias("day"), F.lit(True).alias("came"))
    both = expected.join(came, ["entity_id", "day"], "left").withColumn("worked", F.coalesce("came", F.lit(False)))
    return both.select("entity_id", "day", "p", "worked", ((F.col("p") >= 0.5) & ~F.col("worked")).alias("absent"))


def hour_profiles(hours: DataFrame) -> DataFrame:
    """Each person's share of time in every hour of the day, and the ``band`` of hours, from 1, that holds most of it."""
    by_hour = [F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("us"))), F.lit(0)) for h in range(24)]
    sums = hours.groupBy("entity_id").agg(F.array(*by_hour).alias("us"), F.sum("us").alias("total_us"))
    bands = F.array(*[sum((F.col("us")[h] for h in range(b, b + BAND_HOURS)), F.lit(0)) for b in range(0, 24, BAND_HOURS)])
    return sums.select(
        "entity_id", F.transform("us", lambda us: us / F.col("total_us")).alias("profile"),
        F.array_position(bands, F.array_max(bands)).cast("int").alias("band"),
    )


def distance_to(centre: list[float]) -> Column:
    """Squared Euclidean distance from ``profile`` to a centre."""
    return F.aggregate(F.zip_with("profile", F.lit(centre), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, part: total + part)


def group_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of people with like profiles, and the groups' centres.

    The groups start as the bands of hours.  Each round moves everyone to the nearest
    centre and takes the centres anew, which only ever brings people and centres
    closer together, until nearly all people are with their nearest centre.  A round
    is computed from the profiles and the few centres before it.
    """
    group = F.col("band")
    while True:
        means = profiles.groupBy(group.alias("group")).agg(F.array(*[F.avg(F.col("profile")[h]) for h in range(24)]).alias("centre"), F.count("*").alias("n_entities"))
        found = sorted(means.collect())
        if not found:
            break
        centres = {r.group: r.centre for r in found}
        own = F.coalesce(*[F.when(group == g, distance_to(c)) for g, c in centres.items()])
        nearest = F.array_min(F.array(*[F.struct(distance_to(c).alias("distance"), F.lit(g).alias("group")) for g, c in centres.items()]))
        unsettled = profiles.filter(own - nearest["distance"] > NEARER_BY).count()
        if 100 * unsettled <= UNSETTLED_PERCENT * sum(r.n_entities for r in found):
            break
        group = nearest["group"]
    numbered = [(number, r.centre, r.n_entities) for number, r in enumerate(found, 1)]
    patterns = profiles.sparkSession.createDataFrame(numbered, "pattern int, centre array<double>, n_entities long")
    number = F.coalesce(*[F.when(group == r.group, F.lit(i)) for i, r in enumerate(found, 1)], F.lit(None).cast("int"))
    distance = F.coalesce(*[F.when(group == r.group, distance_to(r.centre)) for r in found], F.lit(None).cast("double"))
    return profiles.select("entity_id", "profile", number.alias("pattern"), distance.alias("distance")), patterns


def shift_patterns(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """People grouped by the hours of the day they work, in their own zone, by paired shifts.

    Publishes ``people`` and, with centre and number of people, ``patterns`` in ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "shift-patterns")
    shifts = roster.with_zone(shift_ops.paired_shifts(inputs.linked(spark, root)), inputs.zones(spark, root))
    people, patterns = group_profiles(stored(hour_profiles(time_by_hour(shifts, "entity_id")), "hour-profiles"))
    versions.publish(spark, out_dir, {"people": people, "patterns": patterns})
    return versions.read_current(spark, out_dir, "people")
