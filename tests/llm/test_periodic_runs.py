"""Periodic runs against a search over all periods, on made-up words."""

from __future__ import annotations

import hashlib

import numpy as np
from plain import words

from tallyclock.llm import periodic_runs


def plain_runs(w):
    """(start, length, smallest period) by start, then period."""
    found = {}
    for period in range(1, len(w) // 2 + 1):
        at = 0
        while at + period < len(w):
            end = at
            while end + period < len(w) and w[end] == w[end + period]:
                end += 1
            if end > at and end + period - at >= max(12, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_of_random_sequences():
    random = np.random.default_rng(7)
    for _ in range(1500):
        size = int(random.integers(1, 150))
        w = random.integers(0, random.integers(1, 5), size)
        for _ in range(random.integers(0, 4)):
            period, first = int(random.integers(1, max(2, size // 2))), int(random.integers(0, size))
            for i in range(first + period, int(random.integers(first, size + 1))):
                w[i] = w[i - period]
        start, end, period = periodic_runs.find_runs(w, size)
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == plain_runs(w.tolist())


def test_runs_and_collapsed_texts(spark):
    refrain = "la le lu man schaut zu "
    texts = [
        None, "", " \n\t", "one", "a " * 11, "a " * 12, " b" * 4000, refrain * 3 + "end", "start\n" + refrain * 2 + "la le lu", "a b\tc " * 9 + "a b x" + " b c" * 8,
        "Ünï 漢字 " * 50, "x" * 5000, " ".join(f"w{i}" for i in range(3000)), " ".join(f"w{i % 700}" for i in range(3000)),
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts * 2)], "doc_id long, text string, runs string").repartition(2)
    found = periodic_runs.collapse_runs(docs)
    rows = {r.doc.doc_id: r for r in found.collect()}
    digests = {r.doc_id: r for r in periodic_runs.summarised(found).collect()}
    assert len(rows) == len(digests) == 2 * len(texts)
    for i, text in enumerate(texts * 2):
        w = words(text)
        want = plain_runs(w)
        dropped = {place for start, length, period in want for place in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == want and rows[i].doc.runs == "clash"
        assert rows[i].collapsed == " ".join(x for place, x in enumerate(w) if place not in dropped)
        best = min(want, key=lambda run: (-run[1], run[0], run[2]), default=None)
        row = digests[i]
        assert (row.start, row.length, row.period, row.exponent_milli) == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in want).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(rows[i].collapsed.encode()).hexdigest() and row.n_runs == len(want)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
