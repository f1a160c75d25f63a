"""The monthly payroll run against a plain replay of the log, and clock hours minute by minute."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tallyclock.operators.clock_hours import night_us, time_by_hour
from tallyclock.plans import inputs, payroll_run, reports

UTC = dt.timezone.utc
STEP = dt.timedelta(minutes=5)
MICRO = dt.timedelta(microseconds=1)
ZONES = ["America/New_York", "Asia/Kathmandu", "Australia/Lord_Howe", "America/Havana", "Pacific/Easter", "Europe/Berlin"]


def local(ts, tz):
    return ts.replace(tzinfo=UTC).astimezone(ZoneInfo(tz))


def test_time_by_what_the_clock_reads(spark):
    """Across clock changes, also by half an hour, at midnight and at ten in the evening."""
    make, rows = random.Random(5), []
    for i in range(240):
        start = dt.datetime(2024, make.choice((3, 4, 9, 10, 11)), make.choice((1, 2, 3, 5, 6, 7, 9, 10, 26, 27, 30)), make.randrange(24), 5 * make.randrange(12))
        rows.append((i, start, start + make.randrange(0, 500) * STEP, ZONES[i % 6]))
    hours, nights = defaultdict(int), defaultdict(int)
    for i, start, end, tz in rows:
        while start < end:
            hour = local(start, tz).hour
            hours[i, hour] += STEP // MICRO
            nights[i] += STEP // MICRO * (hour >= 22 or hour < 6)
            start += STEP
    df = spark.createDataFrame(rows, "id long, start_ts timestamp, end_ts timestamp, tz string")
    assert {(r.id, r.hour): r.us for r in time_by_hour(df, "id").collect()} == hours
    found = df.select("id", night_us(F.col("start_ts"), F.col("end_ts"), F.col("tz")).alias("us")).collect()
    assert {r.id: r.us for r in found} == {i: nights[i] for i, *_ in rows}


@pytest.fixture(scope="module")
def replayed(spark, small_root):
    """(month, entity) to [shifts, total_us, issues], from the compacted log in order."""
    zones = {r.entity_id: r.tz for r in inputs.zones(spark, small_root).collect()}
    log = sorted((r.entity_id, r.ts, r.seq, r.entry_type) for r in reports.dedupe_log(spark, small_root).collect())
    found = defaultdict(lambda: [0, 0, 0])
    for entity, punches in groupby(log, key=lambda p: p[0]):
        punches = list(punches)
        for before, (_, ts, _, kind), after in zip([None, *punches], punches, [*punches[1:], None]):
            month = local(ts, zones.get(entity, "America/Los_Angeles")).date().replace(day=1)
            if not dt.date(2023, 10, 1) <= month <= dt.date(2024, 12, 1):
                continue
            if kind == "out" and before and before[3] == "in":
                shift = [1, (ts - before[1]) // MICRO, int(ts - before[1] > dt.timedelta(hours=16))]
            elif kind == "out" or not after or after[3] == "in":
                shift = [0, 0, 1]
            else:
                continue
            found[month, entity] = [a + b for a, b in zip(found[month, entity], shift)]
    return found
