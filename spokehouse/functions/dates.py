"""Date and timestamp expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, datediff, last_day, lit, trunc


def in_year(column: str, year: int) -> Column:
    """Return whether a date is in ``year``. Unlike ``year(d) = y``, a range allows Parquet predicate pushdown."""
    return col(column).between(date(year, 1, 1), date(year, 12, 31))


def in_month(column: str, month: date) -> Column:
    """Return whether a date is in the same calendar month as ``month``, using a range predicate."""
    return col(column).between(month.replace(day=1), last_day(lit(month)))


def month_start(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def hour_partition_value(column: str) -> Column:
    """Format a timestamp as an hourly partition value, such as 2020-01-06_14."""
    return date_format(column, "yyyy-MM-dd_HH")


def days_between(start: str, end: str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start)
