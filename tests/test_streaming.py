"""Streaming jobs restarted from their checkpoints, on small made-up feeds."""

from __future__ import annotations

import datetime as dt

from tallyclock.streaming import jobs

T0 = dt.datetime(2025, 1, 6, 8)


def hours(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def test_late_requests_get_a_verdict_once(spark, tmp_path):
    parts = [
        [(1, 10, "in", hours(0)), (1, 10, "in", hours(0)), (1, 20, "out", hours(8)), (2, 5, "toggle", hours(1))],
        # A request that arrives late, its copy, and copies of requests judged before.
        [(1, 15, "out", hours(9)), (1, 15, "out", hours(9)), (1, 10, "in", hours(0)), (1, 20, "out", hours(8)), (1, 30, "in", hours(10))],
        [(1, 15, "out", hours(9)), (1, 12, "nap", hours(9)), (2, 6, "toggle", hours(1))],
    ]
    seeds = spark.createDataFrame([(2, "in", 0)], "entity_id long, seed_type string, seed_us long")
    for part in parts:
        rows = [(e, s, a, t, None, "web", None) for e, s, a, t in part]
        spark.createDataFrame(rows, jobs.REQUEST_SCHEMA).write.mode("append").parquet(f"{tmp_path}/source")
        out = jobs.admit_stream(spark, f"{tmp_path}/source", seeds, f"{tmp_path}/out", f"{tmp_path}/checkpoint", None)
    assert {(r.entity_id, r.seq): (r.entry_type, r.reason) for r in out.collect()} == {
        (1, 10): ("in", None), (1, 12): (None, "bad_action"), (1, 15): ("out", "out_of_order"), (1, 20): ("out", None),
        (1, 30): ("in", None), (2, 5): ("out", None), (2, 6): ("in", None),
    }
    assert out.count() == 7


def test_status_counts_copies_once(spark, tmp_path):
    for day in range(4):
        # The punches of a day are loaded in its evening; one is a late entry for the day before.
        loaded = hours(24 * day + 12)
        rows = [(1, 3 * day, "in", hours(24 * day)), (1, 3 * day + 1, "out", hours(24 * day + 8)), (1, 3 * day + 2, "in", hours(24 * day - 10))]
        text = [(e, s, k, t.strftime("%Y-%m-%dT%H:%M:%S+0000"), "web", loaded) for e, s, k, t in rows]
        spark.createDataFrame(text * 2, jobs.PUNCH_LOG_SCHEMA).write.mode("append").parquet(f"{tmp_path}/source")
        out = jobs.status_stream(spark, f"{tmp_path}/source", f"{tmp_path}/out", f"{tmp_path}/checkpoint", None)
    assert [tuple(r) for r in out.collect()] == [(1, "out", hours(80), 12)]
