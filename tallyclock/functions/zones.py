"""Time zones: which names are accepted, and local views of instants."""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Los_Angeles"

# Areas of the IANA database whose names have the form Area/Location.
IANA_AREAS = (
    "Africa",
    "America",
    "Antarctica",
    "Arctic",
    "Asia",
    "Atlantic",
    "Australia",
    "Europe",
    "Indian",
    "Pacific",
)


@lru_cache(maxsize=1)
def region_zone_names() -> tuple[str, ...]:
    """All Area/Location zone names known to the installed zone database."""
    names = zoneinfo.available_timezones()
    return tuple(sorted(n for n in names if "/" in n and n.split("/", 1)[0] in IANA_AREAS))


def is_region_zone(name: str | None) -> bool:
    return name is not None and name in region_zone_names()


def zone_names_frame(spark: SparkSession) -> DataFrame:
    """One row per accepted zone name; a few hundred rows, fixed by the zone database."""
    return spark.createDataFrame([(n,) for n in region_zone_names()], "zone_name string")


def local_wall(ts: Column, tz: Column) -> Column:
    """Wall-clock time of ``ts`` in zone ``tz`` as a zone-less timestamp."""
    return F.from_utc_timestamp(ts, tz).cast("timestamp_ntz")


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of ``ts`` in zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def week_of(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.trunc(date, "week")


def utc_offset_minutes(ts: Column, tz: Column) -> Column:
    """Offset of zone ``tz`` from UTC at instant ``ts``, in minutes."""
    return ((F.unix_micros(F.from_utc_timestamp(ts, tz)) - F.unix_micros(ts)) / 60_000_000).cast(
        "int"
    )


def local_midnight(date: Column, tz: Column) -> Column:
    """The instant of 00:00 on ``date`` in ``tz``; if a clock change skips it, the first valid instant."""
    return F.to_utc_timestamp(F.to_timestamp(date), tz)
