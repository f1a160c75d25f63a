"""Neighbours in a per-entity time order, without putting a whole entity into one task.

A window partitioned by entity alone sends every row of an entity to one task.
One badge can hold a large share of all punches, so each entity's order is cut
into chunks of about ``CHUNK_ROWS`` rows: the window runs per (entity, chunk),
and a small per-chunk summary (its first and last row, its row count) carries
the neighbours and offsets across chunk boundaries.  Most entities fit in one
chunk, so the summary has little more than one row per entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyclock.session import split_hot_keys
from tallyclock.tables import stored

# Rows of one entity that a task sorts at once, give or take the rows of one hour.
CHUNK_ROWS = 100_000
HOUR_US = 3_600_000_000

CHUNK = "_chunk"


def chunk_of(ts: Column, chunk_us: int) -> Column:
    """Floor of the instant's microseconds over the chunk length."""
    us = F.unix_micros(ts)
    return F.call_function("div", us - F.pmod(us, F.lit(chunk_us)), F.lit(chunk_us))


def with_chunks(df: DataFrame, key: str, ts: str, chunk_rows: int = CHUNK_ROWS, written: bool = False) -> DataFrame:
    """Adds the chunk of each row: the number of earlier rows of its key, by whole hours, over ``chunk_rows``.

    The rows are written first, unless ``written`` says that they come from finished
    files, so that counting them does not repeat the work that made them.  Keys with more rows than a chunk are counted by hour, and
    only their hours after the first chunk are looked up.
    """
    rows = df if written else stored(df, "rows")
    long = stored(rows.groupBy(key).count().filter(F.col("count") > chunk_rows), "long-keys")
    hours = rows.join(long, key, "left_semi").groupBy(key, chunk_of(F.col(ts), HOUR_US).alias("_hour")).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    numbered = hours.select(key, "_hour", F.call_function("div", F.sum("_rows").over(earlier), F.lit(chunk_rows)).alias("_later"))
    split_hot_keys(df.sparkSession)
    later = stored(numbered.filter(F.col("_later") > 0), "chunks")
    placed = rows.withColumn("_hour", chunk_of(F.col(ts), HOUR_US)).join(later, [key, "_hour"], "left")
    return placed.withColumn(CHUNK, F.coalesce("_later", F.lit(0))).select(*df.columns, CHUNK)


def link_neighbours(
    df: DataFrame,
    carry: Sequence[str],
    key: str = "entity_id",
    order: Sequence[str] = ("ts", "seq"),
    chunk: Column | None = None,
    chunk_rows: int = CHUNK_ROWS,
    drop_copies: bool = False,
    positions: bool = False,
    identity: str = "seq",
    written: bool = False,
) -> DataFrame:
    """Adds ``prev`` and ``next``: structs ``(*order, *carry)`` of the rows before and after.

    Rows are ordered by ``order`` within ``key``; the first order column must
    not decrease from one chunk to the next.  ``chunk`` defaults to chunks of
    about ``chunk_rows`` rows by the first order column, an instant.  ``prev`` is null on a key's first
    row and ``next`` on its last.  With ``drop_copies`` rows repeating the
    previous row's ``identity`` are removed first.  With ``positions`` a dense
    1-based ``position`` is added too.  ``written`` is for :func:`with_chunks`.
    """
    fields = list(dict.fromkeys([*order, identity, *carry]))
    rec = F.struct(*[F.col(c) for c in fields])
    chunked = with_chunks(df, key, order[0], chunk_rows, written) if chunk is None else df.withColumn(CHUNK, chunk)
    w = Window.partitionBy(key, CHUNK).orderBy(*order)
    if drop_copies:
        chunked = (
            chunked.withColumn("_same", F.lag(F.col(identity)).over(w) == F.col(identity))
            .filter(~F.coalesce(F.col("_same"), F.lit(False)))
            .drop("_same")
        )
    linked = chunked.withColumn("_prev", F.lag(rec).over(w)).withColumn("_next", F.lead(rec).over(w))
    if positions:
        linked = linked.withColumn("_pos", F.row_number().over(w))
        summary_src = linked
        aggs = [F.count(F.lit(1)).alias("_rows")]
    else:
        # The summary reads the rows after the exchange, which Spark reuses, so
        # the scan and its parsing run once.
        summary_src = chunked
        aggs = []
    summary = summary_src.groupBy(key, CHUNK).agg(
        F.min(rec).alias("_first"), F.max(rec).alias("_last"), *aggs
    )
    ws = Window.partitionBy(key).orderBy(CHUNK)
    carried = [
        F.lag("_last").over(ws).alias("_carry_prev"),
        F.lead("_first").over(ws).alias("_carry_next"),
    ]
    if positions:
        carried.append(
            F.coalesce(
                F.sum("_rows").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_offset")
        )
    carries = summary.select(key, CHUNK, *carried)
    out = linked.join(carries, [key, CHUNK], "inner")
    out = out.withColumn("prev", F.coalesce("_prev", "_carry_prev")).withColumn(
        "next", F.coalesce("_next", "_carry_next")
    )
    if positions:
        out = out.withColumn("position", (F.col("_offset") + F.col("_pos")).cast("long"))
    return out.drop("_prev", "_next", "_carry_prev", "_carry_next", "_pos", "_offset", CHUNK)


def seq_chunk(col: str = "seq", width: int = 65_536) -> Column:
    """Chunks of consecutive sequence numbers, for orders by arrival rather than time."""
    c = F.col(col)
    return F.call_function("div", c - F.pmod(c, F.lit(width)), F.lit(width))


def max_before(df: DataFrame, value: str, key: str, order: str, chunk: Column, out: str) -> DataFrame:
    """Adds ``out``: the largest ``value`` over the key's rows strictly earlier in ``order``.

    Runs per (key, chunk) and carries each chunk's maximum forward through a
    small per-chunk summary.
    """
    chunked = df.withColumn(CHUNK, chunk)
    w = Window.partitionBy(key, CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = chunked.withColumn("_inner", F.max(value).over(w))
    maxes = chunked.groupBy(key, CHUNK).agg(F.max(value).alias("_chunk_max"))
    ws = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = maxes.select(key, CHUNK, F.max("_chunk_max").over(ws).alias("_carry"))
    return (
        inner.join(carried, [key, CHUNK], "inner")
        .withColumn(out, F.greatest("_inner", "_carry"))
        .drop("_inner", "_carry", CHUNK)
    )


def running_total(
    df: DataFrame,
    value: str,
    key: str,
    ts: str,
    chunk_rows: int = CHUNK_ROWS,
    out: str = "running",
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the key's rows up to and including this one in ``ts`` order.

    ``ts`` must be unique within the key.  Chunked like :func:`link_neighbours`.
    """
    chunked = with_chunks(df, key, ts, chunk_rows)
    w = Window.partitionBy(key, CHUNK).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    inner = chunked.withColumn("_inner", F.sum(value).over(w))
    sums = chunked.groupBy(key, CHUNK).agg(F.sum(value).alias("_chunk_sum"))
    ws = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(key, CHUNK, F.coalesce(F.sum("_chunk_sum").over(ws), F.lit(0)).alias("_base"))
    return (
        inner.join(offsets, [key, CHUNK], "inner")
        .withColumn(out, F.col("_base") + F.col("_inner"))
        .drop("_base", "_inner", CHUNK)
    )
