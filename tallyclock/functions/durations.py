"""Printing durations held as microseconds.

Reports round to whole minutes (``17 hours 41 minutes``); exact output lists
every non-zero unit (``24days 12h 6m 3s``).  Both drop the sign; the signed
forms add ``in `` or `` ago``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit lengths used by the exact form, in seconds: a year is 365.25 days and a
# month is a twelfth of that year.
YEAR_S = 31_557_600
MONTH_S = 2_630_016
DAY_S = 86_400


def idiv(a: Column, b: Column | int) -> Column:
    """Integer division truncated toward zero, exact for any long."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def _counted(value: Column, singular: str, plural: str) -> Column:
    return F.when(
        value > 0,
        F.concat(value.cast("string"), F.when(value == 1, F.lit(singular)).otherwise(F.lit(plural))),
    )


def rounded_duration(us: Column) -> Column:
    """Whole hours and minutes, sign and sub-second part dropped, minutes rounded half up.

    Hours never roll into days; zero parts are left out and zero reads
    ``0 minutes``.  Null stays null.
    """
    seconds = F.abs(idiv(us, 1_000_000))
    minutes = idiv(seconds + 30, 60)
    text = F.concat_ws(
        " ",
        _counted(idiv(minutes, 60), " hour", " hours"),
        _counted(minutes % 60, " minute", " minutes"),
    )
    return F.when(us.isNull(), F.lit(None)).when(text == "", F.lit("0 minutes")).otherwise(text)


def exact_duration(us: Column) -> Column:
    """Every non-zero unit from years down to microseconds, sign dropped; zero reads ``0s``."""
    seconds = F.abs(idiv(us, 1_000_000))
    sub_us = F.abs(us % 1_000_000)
    in_year = seconds % YEAR_S
    in_month = in_year % MONTH_S
    in_day = in_month % DAY_S
    text = F.concat_ws(
        " ",
        _counted(idiv(seconds, YEAR_S), "year", "years"),
        _counted(idiv(in_year, MONTH_S), "month", "months"),
        _counted(idiv(in_month, DAY_S), "day", "days"),
        _counted(idiv(in_day, 3600), "h", "h"),
        _counted(idiv(in_day % 3600, 60), "m", "m"),
        _counted(in_day % 60, "s", "s"),
        _counted(idiv(sub_us, 1000), "ms", "ms"),
        _counted(sub_us % 1000, "us", "us"),
    )
    return F.when(us.isNull(), F.lit(None)).when(text == "", F.lit("0s")).otherwise(text)


def signed(us: Column, form: Column) -> Column:
    """``in <form>`` for zero or more, ``<form> ago`` for negative values."""
    return F.when(us.isNull(), F.lit(None)).when(
        us >= 0, F.concat(F.lit("in "), form)
    ).otherwise(F.concat(form, F.lit(" ago")))
