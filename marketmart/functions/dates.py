"""Date arithmetic on timezone-naive timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, month, trunc, when, year


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def month_start(date: Column) -> Column:
    return trunc(date, "month")


def month_key(date: Column) -> Column:
    """Return the month as an integer in yyyymm format."""
    return year(date) * 100 + month(date)


def date_key(date: Column) -> Column:
    """Return the date as an integer in yyyymmdd format."""
    return month_key(date) * 100 + dayofmonth(date)


def calendar_months_between(start: Column, end: Column) -> Column:
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def elapsed_seconds(start: str, end: str) -> Column:
    """Return whole seconds from ``start`` to ``end``; null if either is null or ``end < start``."""
    return when(col(end) >= col(start), (col(end) - col(start)).cast("bigint"))
