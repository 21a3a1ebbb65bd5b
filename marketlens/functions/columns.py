"""Column expressions used across reports.

All are compositions of built-in ``pyspark.sql.functions`` so they stay in
whole-stage code generation.  Money stays DECIMAL until a report's output,
where it becomes DOUBLE, so sums do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: str = "quantity", price: str = "price_per_unit") -> Column:
    """quantity × unit price, exact to the cent; NULL if either is NULL."""
    return F.col(quantity) * F.col(price)


def as_double(col: Column) -> Column:
    return col.cast("double")


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name; a NULL part reads as empty."""
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit("")))


def percentage(part: Column, whole: Column) -> Column:
    """part ÷ whole × 100 in double precision; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def count_if(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))


def day_first_date(raw: Column) -> Column:
    """Parse ``dd/MM/yy`` text (year 20yy) into a DATE; NULL unless exactly valid.

    Only two-digit day, month and year separated by ``/`` qualify, and the
    date must exist in the calendar (no 31/02, no month 13).
    """
    shape_ok = raw.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z")
    day = F.substring(raw, 1, 2).try_cast("int")
    month = F.substring(raw, 4, 2).try_cast("int")
    year = F.lit(2000) + F.substring(raw, 7, 2).try_cast("int")
    month_ok = shape_ok & month.between(1, 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    valid = F.when(month_ok, (day >= 1) & (day <= last_day)).otherwise(F.lit(False))
    return F.when(valid, F.make_date(year, month, day))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def months_before(as_of: str, months: int) -> Column:
    """The date ``months`` calendar months before ``as_of`` (a literal date)."""
    return F.add_months(F.to_date(F.lit(as_of)), -months)


def text_length(col: Column) -> Column:
    """Characters after removing trailing spaces (leading spaces count)."""
    return F.char_length(F.rtrim(col))
