"""Shifts on badges that several people share, where more than one person may be clocked in at once.

Each clock-out closes the oldest clock-in that is still open and not older than a
limit.  Clock-ins are numbered in time order; those closed or too old always form
a run from the first one on, so its length is the whole state.  With ``arrived``
clock-ins before a clock-out and ``expired`` of them too old, the clock-out closes
number ``max(state, expired)`` if that has arrived, and the state becomes
``min(max(state, expired) + 1, arrived)``.

Such steps chain: a chunk with n clock-outs turns any state s into
``min(max(s + n, low), high)``.  Busy badges are cut into chunks, these three numbers
give each chunk's starting state, and all chunks are then matched side by side.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyclock.operators.sequence import CHUNK, CHUNK_ROWS, with_chunks
from tallyclock.session import split_hot_keys
from tallyclock.tables import stored

# Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BADGE_CHUNK = ["entity_id", CHUNK]


def close_in_turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The number of the clock-in that each clock-out closes (null: none), from rows in chunk and time order."""
    present, state = None, 0
    for pdf in batches:
        closed = []
        for entity, chunk, start, arrived, expired in zip(*(pdf[c].tolist() for c in (*BADGE_CHUNK, "start", "arrived", "expired"))):
            if (entity, chunk) != present:
                present, state = (entity, chunk), start
            state = max(state, expired)
            closed.append(state if state < arrived else None)
            state = min(state + 1, arrived)
        yield pdf[["entity_id", "seq", "ts"]].assign(number=pd.array(closed, dtype="Int64"))


def sum_up_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each chunk: its number of clock-outs and the least and greatest state that it can end in."""
    present, n, low, high = None, 0, 0, 0
    columns = [*BADGE_CHUNK, "n", "low", "high"]
    for pdf in batches:
        done = []
        for entity, chunk, arrived, expired in zip(*(pdf[c].tolist() for c in (*BADGE_CHUNK, "arrived", "expired"))):
            if (entity, chunk) != present:
                if present:
                    done.append((*present, n, low, high))
                present, n, low, high = (entity, chunk), 0, 0, arrived
            n += 1
            low, high = min(max(low, expired) + 1, arrived), min(max(high, expired) + 1, arrived)
        yield pd.DataFrame(done, columns=columns)
    if present:
        yield pd.DataFrame([(*present, n, low, high)], columns=columns)


def chain_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The state that each chunk starts from, from the sums of :func:`sum_up_turns` in order."""
    present, state = None, 0
    for pdf in batches:
        starts = []
        for entity, n, low, high in zip(*(pdf[c].tolist() for c in ("entity_id", "n", "low", "high"))):
            if entity != present:
                present, state = entity, 0
            starts.append(state)
            state = min(max(state + n, low), high)
        yield pdf[BADGE_CHUNK].assign(start=starts)


def numbered_punches(punches: DataFrame, limit_us: int, chunk_rows: int) -> DataFrame:
    """Punches with ``arrived`` and ``expired``: the clock-ins before each, and those of them older than the limit."""
    expiry = punches.filter("entry_type = 'in'").select(
        "entity_id", F.lit(-1).cast("long").alias("seq"), F.lit("expiry").alias("entry_type"),
        F.timestamp_micros(F.unix_micros("ts") + limit_us + 1).alias("ts"),
    )
    events = with_chunks(punches.select(expiry.columns).unionByName(expiry), "entity_id", "ts", chunk_rows)
    counts = {"arrived": "in", "expired": "expiry"}
    of_chunk = events.groupBy(*BADGE_CHUNK).agg(*[F.count_if(F.col("entry_type") == kind).alias(name) for name, kind in counts.items()])
    earlier = Window.partitionBy("entity_id").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = of_chunk.select(*BADGE_CHUNK, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in counts])
    # An expiry comes before the punches of its instant.
    is_punch = F.col("entry_type") != "expiry"
    before = Window.partitionBy(*BADGE_CHUNK).orderBy("ts", is_punch, "seq").rowsBetween(Window.unboundedPreceding, -1)
    inside = events.select("*", *[F.count_if(F.col("entry_type") == kind).over(before).alias(f"{name}_inside") for name, kind in counts.items()])
    return inside.filter(is_punch).join(before_chunk, BADGE_CHUNK).select(
        "entity_id", "seq", "entry_type", "ts", CHUNK, *[(F.col(f"{name}_before") + F.col(f"{name}_inside")).alias(name) for name in counts]
    )


def match_in_turn(punches: DataFrame, limit_hours: float = 16, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every punch of a compacted log once: closed clock-ins with their clock-outs, and punches without a partner.

    Returns entity_id, in_seq, out_seq, start_ts and end_ts; a punch without a
    partner has nulls on the other side.
    """
    split_hot_keys(punches.sparkSession)
    numbered = stored(numbered_punches(punches, round(limit_hours * 3_600_000_000), chunk_rows), "numbered-punches")
    outs = numbered.filter("entry_type = 'out'")
    busy = stored(numbered.filter(F.col(CHUNK) > 0).select("entity_id").distinct(), "busy-badges")
    ordered = outs.join(busy, "entity_id", "left_semi").repartition(*BADGE_CHUNK).sortWithinPartitions(*BADGE_CHUNK, "ts", "seq")
    sums = ordered.mapInPandas(sum_up_turns, f"entity_id long, {CHUNK} long, n long, low long, high long")
    chained = sums.repartition("entity_id").sortWithinPartitions(*BADGE_CHUNK)
    starts = stored(chained.mapInPandas(chain_turns, f"entity_id long, {CHUNK} long, start long"), "badge-states")
    known = outs.join(starts, BADGE_CHUNK, "left").withColumn("start", F.coalesce("start", F.lit(0)))
    in_order = known.repartition(*BADGE_CHUNK).sortWithinPartitions(*BADGE_CHUNK, "ts", "seq")
    closing = in_order.mapInPandas(close_in_turn, "entity_id long, seq long, ts timestamp, number long")
    opened = numbered.filter("entry_type = 'in'").select("entity_id", F.col("arrived").alias("number"), F.col("seq").alias("in_seq"), F.col("ts").alias("start_ts"))
    ended = closing.select("entity_id", "number", F.col("seq").alias("out_seq"), F.col("ts").alias("end_ts"))
    return opened.join(ended, ["entity_id", "number"], "full").select("entity_id", "in_seq", "out_seq", "start_ts", "end_ts")
