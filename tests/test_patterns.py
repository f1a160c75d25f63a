"""Learned habits against plain baselines: expected days, and groups by hours of the day."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tallyclock.plans import patterns, reports
from tallyclock.tables import read_table

DAY = dt.timedelta(days=1)
CUTOFF = dt.date(2024, 12, 2)


def test_expected_days_beat_the_last_eight_weeks(spark, root):
    came = {(r.entity_id, r.work_date) for r in reports.daily_totals(spark, root).collect() if r.n_shifts}
    people = read_table(spark, root, "roster").collect()
    want = {
        (r.entity_id, CUTOFF + i * DAY) for r in people for i in range(28)
        if r.hired_on <= CUTOFF + i * DAY and (r.left_on is None or r.left_on >= CUTOFF + i * DAY)
    }
    got = patterns.find_absences(spark, root).collect()
    assert {(r.entity_id, r.day) for r in got} == want and len(got) == len(want)
    ours = plain = 0
    for r in got:
        assert r.worked == ((r.entity_id, r.day) in came) and r.absent == (r.p >= 0.5 and not r.worked) and 0 <= r.p <= 1
        first = r.day - ((r.day - CUTOFF).days // 7 + 1) * 7 * DAY
        share = sum((r.entity_id, first - 7 * k * DAY) in came for k in range(8)) / 8
        ours, plain = ours + (r.p - r.worked) ** 2, plain + (share - r.worked) ** 2
    assert ours <= plain


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def centres_of(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r.profile)
    return {g: [sum(hour) / len(members) for hour in zip(*members)] for g, members in groups.items()}
