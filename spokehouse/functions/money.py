"""Exact decimal arithmetic for prices, revenue and their means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, try_divide, when
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(10, 2)
MONEY_TYPE = DecimalType(38, 2)
REVENUE_TYPE = DecimalType(38, 4)


def line_amount() -> Column:
    """Compute an order line's net amount from its own quantity, list price and discount."""
    return col("quantity") * col("list_price") * (1 - col("discount"))


def net_revenue() -> Column:
    """Sum a group's line amounts as an exact decimal."""
    return F.sum(line_amount()).cast(REVENUE_TYPE)


def mean_from_total(total: Column, count: Column) -> Column:
    """Compute the mean as a double from an exact total. Return null if the count is 0.

    Spark's ``avg`` would round a decimal mean to the input scale plus four digits.
    """
    return try_divide(total.cast("double"), count)


def mean(column: str) -> Column:
    """Compute the unrounded mean of a group's non-null values."""
    return mean_from_total(F.sum(column), F.count(column))


def mean_price(total: Column, count: Column) -> Column:
    """Compute the mean price, rounded to cents with ties away from zero.

    Uses integer division in cents, because double rounding can put the result off by one cent.
    """
    numerator = F.abs(total) * 200 + count
    cents = when(count > 0, call_function("div", numerator, count * 2))
    return (
        when(total < 0, -cents).otherwise(cents).cast(DecimalType(18, 0)) / 100
    ).cast(PRICE_TYPE)


def exceeds_mean(value: Column, total: Column, count: Column) -> Column:
    """Return whether ``value`` is strictly greater than ``total / count``, without dividing."""
    return value.cast(DecimalType(24, 4)) * count > total
