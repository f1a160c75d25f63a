"""Shifts on shared badges against a plain queue, on a small made-up log."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tallyclock.operators.shared_badges import match_in_turn
from tallyclock.plans import badges


def queue_pairs(rows, limit):
    """(entity, in_seq, out_seq) of every pair, and the (entity, seq) left alone."""
    waiting, pairs, alone = defaultdict(list), set(), set()
    for entity, ts, seq, kind in sorted(rows):
        queue = waiting[entity]
        if kind == "in":
            queue.append((ts, seq))
            continue
        while queue and ts - queue[0][0] > limit:
            alone.add((entity, queue.pop(0)[1]))
        if queue:
            pairs.add((entity, queue.pop(0)[1], seq))
        else:
            alone.add((entity, seq))
    return pairs, alone | {(entity, seq) for entity, queue in waiting.items() for _, seq in queue}


@pytest.mark.parametrize("chunk_rows", [100_000, 40, 1])
@pytest.mark.parametrize("limit_hours", [16, 3])
def test_clock_outs_close_the_oldest_open_clock_in(spark, chunk_rows, limit_hours):
    make, rows = random.Random(3), []
    for entity in (1, 2, 3):
        ts = dt.datetime(2024, 3, 1)
        for seq in make.sample(range(1000), 400):
            ts += dt.timedelta(minutes=make.choice((0, 0, 20, 60, 60, 180, 960 if entity == 1 else 30)))
            rows.append((entity, ts, seq, make.choice(("in", "out"))))
    want, alone = queue_pairs(rows, dt.timedelta(hours=limit_hours))
    log = spark.createDataFrame(rows, "entity_id long, ts timestamp, seq long, entry_type string")
    got = match_in_turn(log, limit_hours, chunk_rows).collect()
    assert {(r.entity_id, r.in_seq, r.out_seq) for r in got if r.in_seq is not None and r.out_seq is not None} == want and len(want) > 100
    lone = [(r.entity_id, r.out_seq if r.in_seq is None else r.in_seq) for r in got if r.in_seq is None or r.out_seq is None]
    assert set(lone) == alone and len(lone) == len(alone)
