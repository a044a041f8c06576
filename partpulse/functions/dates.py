"""Date rules of the demand charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chart_day(year: Column, zero_based_month: Column, day: Column) -> Column:
    """Chart dates give the month from 0; an impossible date gives null."""
    ts = F.try_make_timestamp_ntz(years=year, months=zero_based_month + F.lit(1), days=day,
                                  hours=F.lit(0), mins=F.lit(0), secs=F.lit(0))
    return ts.cast("date")


def months_before(day: Column, months: int) -> Column:
    """Calendar month offset; a day beyond the target month's end clamps to it."""
    return F.add_months(day, -months)
