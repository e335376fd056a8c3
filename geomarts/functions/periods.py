"""Week and month labels for period aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_label(date, week_year: str = "calendar") -> Column:
    """Label such as ``2024-W05``: a year, ``-W`` and the two-digit ISO week.

    With ``week_year='calendar'`` (the marts' rule) the year is the calendar
    year of the date, so 2024-12-30 (ISO week 1 of 2025) becomes ``2024-W01``
    and shares a label with the first days of January 2024. With
    ``week_year='iso'`` the ISO week-year is used and it becomes ``2025-W01``.
    """
    d = F.col(date) if isinstance(date, str) else date
    if week_year == "calendar":
        year = F.year(d)
    elif week_year == "iso":
        year = F.extract(F.lit("YEAROFWEEK"), d)
    else:
        raise ValueError(f"week_year must be 'calendar' or 'iso', not {week_year!r}")
    return F.concat(year.cast("string"), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def month_label(date) -> Column:
    """Label ``yyyy-MM`` of a date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "yyyy-MM")
