"""Audit jobs over the raw tables: entities missing from the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.session import use_utc
from tallyclock.tables import read_table

# Each table that names entities, with the instant that dates its rows.
ENTITY_SOURCES = (
    ("punch_log", "loaded_at"),
    ("punch_requests", "submitted_at"),
    ("report_requests", "as_of"),
    ("status_probes", "as_of"),
)


def unknown_entities(spark: SparkSession, root: str) -> DataFrame:
    """Per table and entity id absent from the roster: row count and first instant seen.

    Rows are counted per (table, entity) with a map-side combined aggregate
    first, so the anti-join against the roster only sees one row per pair.
    """
    use_utc(spark)
    parts = [
        read_table(spark, root, name).select(
            F.lit(name).alias("source"), "entity_id", F.col(col).alias("t")
        )
        for name, col in ENTITY_SOURCES
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counted = rows.groupBy("source", "entity_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("t").alias("first_seen")
    )
    known = read_table(spark, root, "roster").select("entity_id")
    return counted.join(known, "entity_id", "left_anti").select("source", "entity_id", "n_rows", "first_seen")
