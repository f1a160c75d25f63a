"""Quantiles, hours by day and suggested clock-outs against plain Python, on small made-up shifts."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from tallyclock.operators.quantiles import exact_quantiles
from tallyclock.plans import inputs, models, sites

UTC = dt.timezone.utc
MICRO = dt.timedelta(microseconds=1)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_exact_quantiles(spark, width):
    make = random.Random(4)
    rows = [("a", make.randrange(300)) for _ in range(500)] + [("b", 5)] * 100 + [("b", 9), ("c", 3), (None, 4), ("d", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    percents = {"low": 1, "half": 50, "high": 99, "most": 100}
    want = {
        (key, len(v), *(min(d for d in v if 100 * sum(x <= d for x in v) >= p * len(v)) for p in percents.values()))
        for key, v in groups.items() if key is not None
    }
    got = exact_quantiles(spark.createDataFrame(rows, "key string, value long"), ["key"], "value", percents, width)
    assert {tuple(r) for r in got.filter("key is not null").collect()} == want


def test_shifts_are_cut_at_local_midnights(spark):
    """Across both clock changes of a year, and in zones where one skips or repeats midnight."""
    zones = ["America/New_York", "Asia/Kolkata", "Africa/Cairo", "America/Havana", "Asia/Beirut"]
    make, rows = random.Random(8), []
    for i in range(300):
        start = dt.datetime(2024, make.choice((3, 4, 10, 11)), make.randrange(1, 31), make.randrange(24), 30)
        rows.append((i, start, start + dt.timedelta(minutes=30 * make.randrange(0, 120)), zones[i % 5]))
    want = defaultdict(int)
    for i, start, end, tz in rows:
        while start < end:
            day = start.replace(tzinfo=UTC).astimezone(ZoneInfo(tz)).date()
            want[i, day] += dt.timedelta(minutes=30) // MICRO
            start += dt.timedelta(minutes=30)
    cut = sites.split_by_day(spark.createDataFrame(rows, "id long, start_ts timestamp, end_ts timestamp, tz string"))
    assert {(r.id, r.day): r.day_us for r in cut.collect() if r.day_us} == want


def test_hours_by_site_and_day_lose_nothing(spark, small_root):
    by_day = sites.shift_overlaps_by_site(spark, small_root).collect()
    shifts = inputs.shifts(spark, small_root).collect()
    assert sum(r.total_us for r in by_day) == sum(r.duration_us or 0 for r in shifts)
    assert len({(r.site_code, r.day) for r in by_day}) == len(by_day)


def test_suggested_clock_outs(spark, root):
    """No worse than adding everyone's mean shift, and never after the next punch."""
    cutoff, limit = dt.datetime(2024, 11, 1), dt.timedelta(hours=16)
    ins = [r for r in inputs.linked(spark, root).collect() if r.entry_type == "in"]
    done = {(r.entity_id, r.seq): r.next_ts - r.ts for r in ins if r.next_type == "out" and r.next_ts - r.ts <= limit}
    past = defaultdict(list)
    for r in ins:
        if (r.entity_id, r.seq) in done and r.next_ts < cutoff:
            past[r.entity_id].append((r.next_ts - r.ts) / MICRO)
    mean = {entity: statistics.fmean(v) for entity, v in past.items()}
    everyone = statistics.fmean(x for v in past.values() for x in v)
    nexts = {(r.entity_id, r.seq): r.next_ts for r in ins if r.ts >= cutoff}
    got = models.suggest_clock_outs(spark, root).collect()
    assert {(r.entity_id, r.seq) for r in got} == nexts.keys() and len(got) == len(nexts)
    ours, plain = [], []
    for r in got:
        key = (r.entity_id, r.seq)
        assert r.missing == (key not in done) and r.suggested_out >= r.ts
        if r.missing:
            assert nexts[key] is None or r.suggested_out <= nexts[key]
        else:
            ours.append(abs((r.suggested_out - r.ts - done[key]) / MICRO))
            plain.append(abs(mean.get(r.entity_id, everyone) - done[key] / MICRO))
    assert statistics.fmean(ours) <= 1.05 * statistics.fmean(plain)
