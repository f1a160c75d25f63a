"""Offset-bearing instants as written in punch logs.

Two dialects occur: ``2024-03-09T22:00:00.123456789-0800`` and
``2024-03-09T22:00:00.123-08:00``.  Both carry a UTC offset; text without one is
rejected rather than guessed.  Parsing is plain column arithmetic, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole text: date, 'T', time, optional 1-9 fraction digits, then an offset
# written as +hhmm, -hhmm, +hh:mm or -hh:mm.  \A and \z anchor the whole input
# (a bare $ would also match before a trailing line break).
INSTANT_PATTERN = (
    r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?([+-])(\d{2}):?(\d{2})\z"
)

# How instants are written back to logs: UTC with nine fraction digits.
STORAGE_SUFFIX = "000+0000"


# Offsets that a cast does not know, and the hours of any offset.
WIDE_OFFSET = r"([+-])(?:1[89]|2[0-3]):?([0-5]\d)\z"
OFFSET_HOURS = r"([+-]\d{2}):?\d{2}\z"


def shaped_instant(text: Column) -> Column:
    """The UTC instant of text that matches :data:`INSTANT_PATTERN`, or null when it names no real time or offset.

    A cast reads the text at once, but knows no offsets beyond 18 hours.  Only
    text that it refuses is looked at again: without the offset's hours, which
    are subtracted afterwards.
    """
    near = F.unix_micros(F.regexp_replace(text, WIDE_OFFSET, "$100:$2").try_cast("timestamp"))
    hours = F.regexp_extract(text, OFFSET_HOURS, 1).try_cast("long")
    return F.coalesce(text.try_cast("timestamp"), F.timestamp_micros(near - hours * F.lit(3_600_000_000)))


def parse_instant(text: Column) -> Column:
    """The UTC instant written in ``text``, or null when the text is not valid.

    Valid text matches :data:`INSTANT_PATTERN` in full and names a real
    calendar date and time (hour 00-23, minute and second 00-59) and an offset of
    at most 23:59.  The shape check runs first because a plain cast also accepts
    text without an offset, bare dates and spaces; the cast then rejects
    impossible dates and times, subtracts the offset and cuts the fraction to
    microseconds.
    """
    return F.when(text.rlike(INSTANT_PATTERN), shaped_instant(text))


def format_storage_instant(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.fffffffff+0000`` in UTC (needs a UTC session)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(STORAGE_SUFFIX))


def to_micros(value: str | datetime) -> int:
    """Microseconds since the epoch of an ISO-8601 text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value: str | datetime) -> Column:
    """A timestamp literal that does not depend on the session zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def elapsed_us(later: Column, earlier: Column) -> Column:
    """Elapsed microseconds between two instants, independent of zones and clock changes."""
    return F.unix_micros(later) - F.unix_micros(earlier)
