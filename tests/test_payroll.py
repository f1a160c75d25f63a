"""Payroll jobs against plain recomputation from the same rows."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

import pytest

from tallyclock.plans import inputs, payroll

DAY = dt.timedelta(days=1)
UTC = dt.timezone.utc
SITES = [("S1", "One", "America/New_York", "US"), ("S2", "Two", "Asia/Kolkata", "IN")]


def monday(ts, tz):
    day = ts.replace(tzinfo=UTC).astimezone(ZoneInfo(tz)).date()
    return day - day.weekday() * DAY


def weekly(ordered, zones):
    """(entity, Monday) to [total, shifts] from punches (entity, ts, type) in order."""
    found, last = {}, {}
    for entity, ts, kind in ordered:
        if kind == "out":
            bucket = found.setdefault((entity, monday(ts, zones.get(entity, "America/Los_Angeles"))), [0, 0])
            if entity in last:
                bucket[0] += (ts - last[entity]) // dt.timedelta(microseconds=1)
                bucket[1] += 1
        last[entity] = ts
    return found


@pytest.mark.parametrize("chunk_rows", [100_000, 20])
def test_restatements_equal_one_report_for_each_closing_week(spark, tmp_path, monkeypatch, chunk_rows):
    """A made-up log in which every third punch is late by up to two months."""
    make = random.Random(11)
    zones, rows = {1: "America/New_York", 2: "Asia/Kolkata"}, []
    for entity in (1, 2, 3):
        ts = dt.datetime(2024, 2, 19, 3)
        for seq in range(160):
            ts += dt.timedelta(minutes=make.choice((0, 30, 300, 900, 1500)))
            late = dt.timedelta(hours=make.choice((0, 0, make.randrange(1440))))
            rows.append((entity, 500 - seq if seq % 5 else seq, make.choice(("in", "out")), ts, ts + late))
    rows.append((2, 900, "out", dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 18)))
    text = [(e, s, k, t.strftime("%Y-%m-%dT%H:%M:%S+0000"), "web", seen) for e, s, k, t, seen in rows]
    spark.createDataFrame(text + text[:50], "entity_id long, seq long, entry_type string, timestamp string, source string, loaded_at timestamp").write.parquet(f"{tmp_path}/punch_log.parquet")
    people = [(1, "A", "S1", None), (2, "B", "S2", None)]
    spark.createDataFrame(people, "entity_id long, display_name string, site_code string, tz string").write.parquet(f"{tmp_path}/roster.parquet")
    spark.createDataFrame(SITES, "site_code string, site_name string, tz string, country_code string").write.parquet(f"{tmp_path}/sites.parquet")
    monkeypatch.setattr(payroll.known_at_close, "__defaults__", (chunk_rows,))

    ordered = sorted(rows, key=lambda r: (r[0], r[3], r[1]))
    now = weekly([(e, t, k) for e, _, k, t, _ in ordered], zones)
    then = {}
    for week in {week for _, week in now}:
        closes = dt.datetime.combine(week + 14 * DAY, dt.time())
        known = weekly([(e, t, k) for e, _, k, t, seen in ordered if seen < closes], zones)
        then |= {key: bucket for key, bucket in known.items() if key[1] == week}
    none = [None, None]
    want = {
        (*key, *then.get(key, none), *now.get(key, none), now.get(key, [0])[0] - then.get(key, [0])[0])
        for key in now.keys() | then.keys() if now.get(key) != then.get(key)
    }
    assert {tuple(r) for r in payroll.payroll_restatements(spark, str(tmp_path)).collect()} == want and len(want) > 20


def test_the_log_is_read_once_for_all_tables(spark, small_root, tmp_path, monkeypatch):
    read, raw = spark.sparkContext.accumulator(0), inputs.raw_log(spark, small_root)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(inputs, "raw_log", lambda spark, root: raw.mapInArrow(counted, raw.schema))
    assert payroll.weekly_hours_all_sources(spark, small_root, str(tmp_path)).count() > 0
    assert read.value == raw.count()
