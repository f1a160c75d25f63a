"""The punch log: raw rows as devices wrote them, and the valid punches derived from them.

A raw row holds ``entity_id``, ``seq`` (arrival position in that entity's log),
``entry_type`` and ``timestamp`` text.  A row is a valid punch when its type is
exactly ``in`` or ``out`` and its timestamp is a complete offset-bearing
instant.  Exact repeated rows share ``(entity_id, seq)`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclock.functions.instants import parse_instant, shaped_instant

ENTRY_TYPES = ("in", "out")


class MalformedLogError(ValueError):
    """Raised by a strict read when the log holds malformed rows."""


def with_parsed_instant(raw: DataFrame) -> DataFrame:
    """Adds ``ts`` (null when invalid) and ``type_ok`` to raw punch-log rows."""
    return raw.withColumn("ts", parse_instant(F.col("timestamp"))).withColumn(
        "type_ok", F.col("entry_type").isin(*ENTRY_TYPES) & F.col("entry_type").isNotNull()
    )


def parsed_rows(raw: DataFrame) -> DataFrame:
    """Every row with its parse, copies still present, for jobs that need both the valid and the malformed rows.

    Columns are entity_id, seq, entry_type, ``ts`` and ``reason`` (null for a valid
    punch), and the ``timestamp`` text of malformed rows only.
    """
    parsed = with_parsed_instant(raw.select("entity_id", "seq", "entry_type", "timestamp"))
    reason = F.when(~F.col("type_ok"), F.lit("bad_entry_type")).when(F.col("ts").isNull(), F.lit("bad_timestamp"))
    return parsed.withColumn("reason", reason).select(
        "entity_id", "seq", "entry_type", "ts", "reason", F.when(F.col("reason").isNotNull(), F.col("timestamp")).alias("timestamp")
    )


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """One row per distinct malformed ``(entity_id, seq)`` of :func:`parsed_rows`, with its reason."""
    bad = parsed.filter(F.col("reason").isNotNull()).dropDuplicates(["entity_id", "seq"])
    return bad.select("entity_id", "seq", "entry_type", "timestamp", "reason")


def valid_punch_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid punches, with repeated copies still present.

    Later steps that sort by ``(ts, seq)`` drop the copies themselves (they sit
    next to each other), which saves a separate shuffle for de-duplication.
    """
    valid = raw.filter(F.col("entry_type").isin(*ENTRY_TYPES) & parse_instant(F.col("timestamp")).isNotNull())
    # Text that passed the filter needs no second look at its shape.
    return valid.select("entity_id", "seq", "entry_type", shaped_instant(F.col("timestamp")).alias("ts"), *extra)


def normalize_log(raw: DataFrame) -> DataFrame:
    """One row per distinct ``(entity_id, seq)`` that is a valid punch: entity_id, seq, entry_type, ts, source."""
    return valid_punch_rows(raw, ("source",)).dropDuplicates(["entity_id", "seq"])


def validate_punch_log(raw: DataFrame, strict: bool = False) -> DataFrame:
    """One row per distinct malformed ``(entity_id, seq)`` with a reason.

    ``bad_entry_type`` when the type is null or not exactly ``in``/``out``
    (checked first), else ``bad_timestamp``.  With ``strict`` the call fails
    when any malformed row exists, as a strict reader must.
    """
    bad = malformed_rows(parsed_rows(raw))
    if strict:
        first = bad.limit(1).collect()
        if first:
            row = first[0]
            raise MalformedLogError(
                f"malformed punch log row: entity {row.entity_id}, seq {row.seq}: {row.reason}"
            )
    return bad


def dedupe_log(valid: DataFrame) -> DataFrame:
    """One row per distinct ``(entity_id, ts, entry_type)``, keeping the smallest seq and, if there is one, its source.

    The same punch recorded again by an import has a new seq; exact copies
    share their seq.  Both collapse here.  The aggregate combines map-side, so
    an entity with a very large log is spread over many tasks by ``ts``.
    """
    punches = valid.groupBy("entity_id", "ts", "entry_type")
    if "source" not in valid.columns:
        # The least of a plain number needs no sort.
        return punches.agg(F.min("seq").alias("seq")).select("entity_id", "seq", "entry_type", "ts")
    kept = punches.agg(F.min(F.struct("seq", "source")).alias("first"))
    return kept.select(
        "entity_id", F.col("first.seq").alias("seq"), "entry_type", "ts", F.col("first.source").alias("source")
    )
