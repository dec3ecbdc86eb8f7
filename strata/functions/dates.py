"""Column expressions for dates, including compact ``yyyymmdd`` integers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col

LOWEST_PLAUSIBLE_INT_DATE = 19000101
HIGHEST_PLAUSIBLE_INT_DATE = 20500101


def days_in_month(year: Column, month: Column) -> Column:
    """Days of a month in the proleptic Gregorian calendar."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def parse_int_date(c: str | Column, strict: bool = False) -> Column:
    """A ``yyyymmdd`` integer as a date.

    NULL when the value is NULL, 0, its decimal text (minus sign counted) is
    not 8 characters long, or it is not a real calendar date. With
    ``strict=True`` an impossible 8-character date raises instead.

    Eight characters with a minus sign never form a date, so only values from
    10000000 to 99999999 can parse. The digits are split arithmetically and
    the calendar checked before building the date, which keeps the parse in
    generated code without per-row parse failures.
    """
    c = col(c)
    if strict:
        text = c.cast("string")
        return F.when((c != 0) & (F.length(text) == 8), F.to_date(text, "yyyyMMdd"))
    year = (c / 10000).cast("int")
    month = (c / 100).cast("int") % 100
    day = c % 100
    valid = (
        c.between(10000000, 99999999)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= days_in_month(year, month))
    )
    return F.when(valid, F.make_date(year, month, day))


def implausible_int_date(c: str | Column, low: int = LOWEST_PLAUSIBLE_INT_DATE, high: int = HIGHEST_PLAUSIBLE_INT_DATE) -> Column:
    """True for a non-NULL integer that cannot be a plausible ``yyyymmdd`` date:
    zero or below, not 8 characters long, above ``high`` or below ``low``."""
    c = col(c)
    return c.isNotNull() & ((c <= 0) | (F.length(c.cast("string")) != 8) | (c > high) | (c < low))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(c), "month")


def as_timestamp(value: str | dt.datetime) -> Column:
    """A timestamp literal without time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def as_date(value: str | dt.date | dt.datetime) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value)
