"""Partitioned, sorted table copies used in place of indexes, and the lookups that read them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, year

from spokehouse.plans.layout import SortedCopy
from spokehouse.plans.materialize import create_work_folder
from spokehouse.sources.tables import read_table

# Brands are bucketed so the partition count stays bounded regardless of brand cardinality.
BRAND_PARTITIONS = 16


def _brand_sorted_copy(spark: SparkSession, path: str) -> SortedCopy:
    return SortedCopy(spark, path, "brand_group")


def _date_sorted_copy(spark: SparkSession, path: str) -> SortedCopy:
    return SortedCopy(spark, path, "order_year")


def arrange_by_brand(products: DataFrame, copy: str) -> None:
    """Write the columns needed for brand lookups, sorted by brand."""
    projected = products.select("brand_id", "product_id", "product_name", "list_price")
    bucket = pmod("brand_id", lit(BRAND_PARTITIONS))
    _brand_sorted_copy(products.sparkSession, copy).write(
        projected, bucket, ["brand_id", "product_id"]
    )


def look_up_brand(spark: SparkSession, copy: str, brand_id: int) -> DataFrame:
    """Read one brand's products from the brand-sorted copy."""
    return (
        _brand_sorted_copy(spark, copy)
        .find([brand_id % BRAND_PARTITIONS], col("brand_id") == brand_id)
        .drop("brand_id")
    )


def brand_lookup_layout(
    spark: SparkSession, data_dir: str, brand_id: int = 3
) -> DataFrame:
    """Build a brand-sorted copy and look up one brand's products."""
    copy_path = create_work_folder(spark, "by-brand")
    arrange_by_brand(read_table(spark, data_dir, "products"), copy_path)
    return look_up_brand(spark, copy_path, brand_id)


BRAND_LOOKUP_LAYOUT_SQL = (
    "SELECT product_id, product_name, list_price FROM products WHERE brand_id = 3"
)


def arrange_by_date(orders: DataFrame, copy: str) -> None:
    """Write all orders, partitioned by year and sorted by date and customer."""
    _date_sorted_copy(orders.sparkSession, copy).write(
        orders, year("order_date"), ["order_date", "customer_id", "order_id"]
    )


def look_up_dates(
    spark: SparkSession, copy: str, first_date: date, last_date: date
) -> DataFrame:
    """Read the orders in an inclusive date range from the date-sorted copy."""
    years = range(first_date.year, last_date.year + 1)
    orders = _date_sorted_copy(spark, copy).find(
        years, col("order_date").between(first_date, last_date)
    )
    return orders.select("order_id", "customer_id", "order_date")


def order_date_layout(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2018, 1, 1),
    last_date: date = date(2018, 6, 30),
) -> DataFrame:
    """Build a date-sorted copy and look up the orders in an inclusive date range."""
    copy_path = create_work_folder(spark, "by-date")
    arrange_by_date(read_table(spark, data_dir, "retail_orders"), copy_path)
    return look_up_dates(spark, copy_path, first_date, last_date)


ORDER_DATE_LAYOUT_SQL = """
    SELECT order_id, customer_id, order_date FROM retail_orders
    WHERE order_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'
"""


def arrange_unshipped(orders: DataFrame, copy: str) -> None:
    """Write only the unshipped orders, partitioned by year and sorted by date."""
    unshipped = orders.where(col("shipped_date").isNull())
    _date_sorted_copy(orders.sparkSession, copy).write(
        unshipped, year("order_date"), ["order_date", "order_id"]
    )


def look_up_backlog(spark: SparkSession, copy: str, ordered_before: date) -> DataFrame:
    """Read the orders placed before ``ordered_before`` from the copy of unshipped orders."""
    backlog = _date_sorted_copy(spark, copy).find(
        range(ordered_before.year + 1), col("order_date") < ordered_before
    )
    return backlog.select("order_id", "store_id", "order_status", "order_date")


def unshipped_orders_layout(
    spark: SparkSession, data_dir: str, ordered_before: date = date(2019, 12, 1)
) -> DataFrame:
    """Build a sorted copy of the unshipped orders and look up the backlog."""
    copy_path = create_work_folder(spark, "unshipped")
    arrange_unshipped(read_table(spark, data_dir, "retail_orders"), copy_path)
    return look_up_backlog(spark, copy_path, ordered_before)


UNSHIPPED_ORDERS_LAYOUT_SQL = """
    SELECT order_id, store_id, order_status, order_date FROM retail_orders
    WHERE shipped_date IS NULL AND order_date < DATE '2019-12-01'
"""
