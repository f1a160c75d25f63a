"""The roster and the sites: each entity's reporting zone and home site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclock.functions.zones import DEFAULT_ZONE, is_region_zone, zone_names_frame
from tallyclock.session import split_hot_keys
from tallyclock.tables import stored

UNASSIGNED = "unassigned"
UNKNOWN_COUNTRY = "??"


def entity_zones(roster: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per roster entity: entity_id, tz, source (``roster``, ``site`` or ``default``).

    The roster's own zone wins when it is exactly an Area/Location zone name;
    otherwise the home site's zone; otherwise the default zone.
    """
    spark = roster.sparkSession
    names = F.broadcast(zone_names_frame(spark))
    site_zones = F.broadcast(sites.select("site_code", F.col("tz").alias("site_tz")))
    r = roster.select("entity_id", "site_code", F.col("tz").alias("roster_tz"))
    r = r.join(names, r.roster_tz == names.zone_name, "left").join(site_zones, "site_code", "left")
    tz = F.coalesce(F.col("zone_name"), F.col("site_tz"), F.lit(DEFAULT_ZONE))
    source = (
        F.when(F.col("zone_name").isNotNull(), F.lit("roster"))
        .when(F.col("site_tz").isNotNull(), F.lit("site"))
        .otherwise(F.lit("default"))
    )
    return r.select("entity_id", tz.alias("tz"), source.alias("source"))


def entity_sites(roster: DataFrame, sites: DataFrame) -> DataFrame:
    """entity_id, site_code, country_code: the roster site if it is a known site, else ``unassigned``."""
    known = F.broadcast(sites.select(F.col("site_code").alias("known_site"), "country_code"))
    r = roster.select("entity_id", "site_code")
    r = r.join(known, r.site_code == known.known_site, "left")
    return r.select(
        "entity_id",
        F.coalesce(F.col("known_site"), F.lit(UNASSIGNED)).alias("site_code"),
        F.coalesce(F.col("country_code"), F.lit(UNKNOWN_COUNTRY)).alias("country_code"),
    )


def join_small(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "left") -> DataFrame:
    """Join a table whose size tracks keys (entities, files) onto a large table.

    The small side is written first, so the planner knows its size: up to
    ``spark.sql.autoBroadcastJoinThreshold`` it goes to every task, beyond that
    both sides shuffle and adaptive execution splits hot keys.
    """
    split_hot_keys(big.sparkSession)
    return big.join(stored(small, "join-side"), on, how)


def join_per_entity(big: DataFrame, per_entity: DataFrame, how: str = "left") -> DataFrame:
    """Join a per-entity table onto a large table by ``entity_id`` (see :func:`join_small`)."""
    return join_small(big, per_entity, "entity_id", how)


def with_zone(df: DataFrame, zones: DataFrame, tz: str | None = None) -> DataFrame:
    """Adds ``tz``: the given zone for every row, or each entity's zone (default for unknown entities)."""
    if tz is not None:
        if not is_region_zone(tz):
            raise ValueError(f"not an Area/Location time zone name: {tz!r}")
        return df.withColumn("tz", F.lit(tz))
    joined = join_per_entity(df, zones.select("entity_id", F.col("tz").alias("_entity_tz")))
    return joined.withColumn("tz", F.coalesce(F.col("_entity_tz"), F.lit(DEFAULT_ZONE))).drop(
        "_entity_tz"
    )


def with_site(df: DataFrame, sites_of: DataFrame) -> DataFrame:
    """Adds ``site_code`` and ``country_code`` (``unassigned``/``??`` for unknown entities)."""
    joined = join_per_entity(
        df, sites_of.select("entity_id", F.col("site_code").alias("_s"), F.col("country_code").alias("_c"))
    )
    return (
        joined.withColumn("site_code", F.coalesce("_s", F.lit(UNASSIGNED)))
        .withColumn("country_code", F.coalesce("_c", F.lit(UNKNOWN_COUNTRY)))
        .drop("_s", "_c")
    )
