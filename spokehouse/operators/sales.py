"""Joins and aggregations over orders and order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse.functions.money import net_revenue
from spokehouse.operators.joins import repartition_by_row_count

# DuckDB SQL equivalent: every line with a matching order, plus the order's columns and the line amount.
SOLD_LINES_SQL = """
    SELECT *, quantity * list_price::DECIMAL(24, 2) * (1 - discount) AS amount
    FROM order_items JOIN retail_orders USING (order_id)
"""
ORDER_VALUES_SQL = """
    SELECT order_id, sum(quantity * list_price::DECIMAL(24, 2) * (1 - discount)) AS order_value
    FROM order_items GROUP BY order_id
"""


def compute_order_values(lines: DataFrame) -> DataFrame:
    """Compute ``order_value`` for each order that has lines."""
    return lines.groupBy("order_id").agg(net_revenue().alias("order_value"))


def join_order_values(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``order_value`` to each order, dropping orders without lines.

    The lines are partially aggregated before the shuffle, and the join reuses that shuffle.
    """
    return orders.join(compute_order_values(lines), "order_id")


def join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join order lines to the given orders, for product-level reports.

    Each join task holds both its orders and its lines, so rows are counted first to scale the partition count.
    """
    orders, lines = repartition_by_row_count(orders, lines, "order_id")
    return lines.join(orders, "order_id")


def filter_lines_by_order_range(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter lines to the ``order_id`` range of the given orders, as a cheap pre-filter for a join.

    IDs mostly increase over time, so for the orders of one period this keeps the lines of other
    periods out of the shuffle, and lets the scan skip most of them.
    """
    min_id, max_id = (
        orders.agg(agg_func("order_id")).scalar() for agg_func in (F.min, F.max)
    )
    return lines.where(col("order_id").between(min_id, max_id))


def units_sold(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``units`` sold per store and product, net of returns."""
    return (
        join_order_lines(orders, lines)
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
