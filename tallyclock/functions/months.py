"""Month selectors: ``current``, ``previous``, ``next``, ``all``, a number or an English name.

A selector resolves against a base date to the half-open range
[month_start, next_start) of local dates.  Named and numbered months lie in the
base's year; ``previous`` and ``next`` cross year ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
RELATIVE = ("previous", "current", "next")
SPACES = " \t\n\x0b\f\r"


def trimmed(text: Column) -> Column:
    """``text`` without spaces, tabs and line ends around it."""
    return F.trim(text, F.lit(SPACES))


def whole_number(text: Column) -> Column:
    """A decimal integer of any length, with an optional plus sign; the largest int stands for all above it."""
    digits = F.regexp_replace(text, r"\A\+?0*(?=[0-9])", "")
    return F.when(text.rlike(r"\A\+?[0-9]+\z"), F.coalesce(digits.try_cast("int"), F.lit(2**31 - 1)))


def resolve_month(selector: Column, base: Column) -> Column:
    """Struct ``(month_start date, next_start date, label string, error string)``.

    The selector is trimmed and compared without case.  Numbers 1-12 and full
    names pick a month of the base's year; other integers 0-255 are
    ``invalid_number``; anything else, null and empty included, is
    ``unknown_month``.  ``all`` has no bounds and the label ``all``.
    """
    s = F.lower(trimmed(selector))
    as_int = whole_number(s)
    name_index = F.array_position(F.array(*[F.lit(m.lower()) for m in MONTH_NAMES]), s).cast("int")
    this_month = F.trunc(base, "month")
    year_start = F.trunc(base, "year")
    numbered = F.when((as_int >= 1) & (as_int <= 12), as_int).when(name_index > 0, name_index)
    start = (
        F.when(s == "current", this_month)
        .when(s == "previous", F.add_months(this_month, -1))
        .when(s == "next", F.add_months(this_month, 1))
        .when(numbered.isNotNull(), F.add_months(year_start, numbered - 1))
    )
    error = (
        F.when(s == "all", F.lit(None))
        .when(start.isNotNull(), F.lit(None))
        .when((as_int >= 0) & (as_int <= 255), F.lit("invalid_number"))
        .otherwise(F.lit("unknown_month"))
    )
    name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(start))
    label = (
        F.when(s == "all", F.lit("all"))
        .when(s.isin(*RELATIVE), F.concat(name, F.lit(" ("), s, F.lit(")")))
        .when(start.isNotNull(), name)
    )
    return F.struct(
        start.alias("month_start"),
        F.add_months(start, 1).alias("next_start"),
        label.alias("label"),
        error.alias("error"),
    )


def selector_error(text: str | None) -> str | None:
    """The error a single selector gives (``invalid_number``/``unknown_month``), or None if it is valid."""
    s = (text or "").strip(SPACES).lower()
    if s in ("all", *RELATIVE) or s in (m.lower() for m in MONTH_NAMES):
        return None
    digits = s[1:] if s.startswith("+") else s
    if digits.isdigit() and digits.isascii():
        value = int(digits)
        if 1 <= value <= 12:
            return None
        if value <= 255:
            return "invalid_number"
    return "unknown_month"
