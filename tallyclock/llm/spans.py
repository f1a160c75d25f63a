"""Positions of regular-expression matches in texts, with SQL functions only.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def running_totals(lengths: Column) -> Column:
    """Sum of each element and all before it: each pass adds the sum that ends 1, 2, 4, ... elements earlier."""
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda s: s < F.size(lengths))
    return F.aggregate(
        steps, lengths, lambda sums, step: F.transform(sums, lambda v, i: v + F.coalesce(F.get(sums, i - step), F.lit(0)))
    )


def add_matches(df: DataFrame, text: str, patterns: Mapping[str, str], groups: Mapping[str, int] = {}) -> DataFrame:
    """Add a column per pattern: its leftmost non-overlapping matches, as structs (start, end, found, inner, before).

    ``inner`` is what the capture group named in ``groups`` matched (else the
    whole match) and ``before`` the text since the previous match.
    """
    kept = df.columns
    cut = df
    for kind, pattern in patterns.items():
        cut = cut.withColumns({
            f"{kind}__between": F.split(text, pattern, -1),
            f"{kind}__found": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        })
        if kind in groups:
            cut = cut.withColumn(f"{kind}__inner", F.regexp_extract_all(text, F.lit(pattern), F.lit(groups[kind])))
    placed = {}
    for kind in patterns:
        between, found = F.col(f"{kind}__between"), F.col(f"{kind}__found")
        inner = F.col(f"{kind}__inner") if kind in groups else found
        ends = running_totals(F.transform(found, lambda f, i: F.length(f) + F.length(F.get(between, i))))
        placed[kind] = F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(F.get(found, i))).alias("start"), end.alias("end"), F.get(found, i).alias("found"),
                F.get(inner, i).alias("inner"), F.get(between, i).alias("before"),
            ),
        )
    return cut.select(*kept, *[column.alias(kind) for kind, column in placed.items()])


def labelled(kind: str, matches: Column, order: int) -> Column:
    """Matches as (start, end, order, kind), which sort by place."""
    return F.transform(
        matches,
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(order).alias("order"), F.lit(kind).alias("kind")),
    )


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlapping(start: Column, end: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < end) & (s["end"] > start))
