"""Calendar and fiscal-calendar Column builders.

All of these are native Catalyst expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day of month after which a ticket belongs to the next fiscal month.
FISCAL_CUTOFF_DAY = 25


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_month(c, cutoff: int = FISCAL_CUTOFF_DAY) -> Column:
    """First day of the fiscal month of a date or timestamp.

    Days 1 to ``cutoff`` belong to their own calendar month, later days to
    the next one (December 26 goes to January 1 of the next year).  The
    result is a ``date``; null stays null.
    """
    c = _col(c)
    shift = F.when(F.dayofmonth(c) > F.lit(cutoff), 1).otherwise(0)
    return F.add_months(F.trunc(F.to_date(c), "MM"), shift)


def month_start(c) -> Column:
    """First day of the calendar month."""
    return F.trunc(F.to_date(_col(c)), "MM")


def month_end(c) -> Column:
    """Last day of the calendar month."""
    return F.last_day(F.to_date(_col(c)))


def days_in_month(c) -> Column:
    """Number of days of the calendar month, leap years included."""
    return F.dayofmonth(F.last_day(F.to_date(_col(c))))


def quarter_label(c) -> Column:
    """Calendar quarter as text, such as ``2024Q1``."""
    c = _col(c)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def month_label(c) -> Column:
    """Calendar month as text, such as ``2024-01``."""
    return F.date_format(_col(c), "yyyy-MM")


def period_label(c, grain: str) -> Column:
    """``quarter`` or ``month`` label of a date."""
    if grain == "quarter":
        return quarter_label(c)
    if grain == "month":
        return month_label(c)
    raise ValueError(f"unknown grain {grain!r}")


def parse_year_month(c) -> Column:
    """First day of the month named by ``yyyy/M`` text (``2023/4`` or ``2023/04``).

    Text that does not parse gives null rather than an error.
    """
    c = _col(c)
    parts = F.split(F.trim(c), "/")
    year = F.try_element_at(parts, F.lit(1)).try_cast("int")
    month = F.try_element_at(parts, F.lit(2)).try_cast("int")
    valid = (F.size(parts) == 2) & month.between(1, 12) & year.isNotNull()
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def inclusive_days(start, end) -> Column:
    """Calendar days from the start date to the end date, both counted."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))) + 1


def duration_days(start, end) -> Column:
    """Elapsed time from start to end in fractional, signed days."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(86_400_000_000.0)
