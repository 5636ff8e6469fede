"""Listings and counts of orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, grouping, lit, when

from spokehouse.functions.dates import in_year
from spokehouse.functions.labels import (
    OPEN_STATUSES,
    ORDER_STATUSES,
    decode_label,
    shipping_band,
)
from spokehouse.functions.text import full_name
from spokehouse.operators.joins import left_join_skewed
from spokehouse.operators.quantified import compare_any_all
from spokehouse.operators.sales import join_order_lines
from spokehouse.sources.tables import read_table, read_tables


def shipping_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order with its shipping speed."""
    orders = read_table(spark, data_dir, "retail_orders")
    return orders.select(
        "order_id",
        "order_date",
        "shipped_date",
        shipping_band().alias("shipping_speed"),
    )


SHIPPING_SPEED_SQL = """
    SELECT order_id, order_date, shipped_date,
        CASE WHEN shipped_date - order_date > 5 THEN 'Delayed' WHEN shipped_date - order_date > 2 THEN 'Normal'
            WHEN shipped_date IS NOT NULL THEN 'Fast' ELSE 'Pending' END AS shipping_speed
    FROM retail_orders
"""


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a matching customer, with the customer's name, newest first."""
    orders, customers = read_tables(
        spark, data_dir, "retail_orders", "retail_customers"
    )
    return (
        orders.join(
            customers.select("customer_id", full_name().alias("full_name")),
            "customer_id",
        )
        .select("order_id", "customer_id", "full_name", "order_date")
        .orderBy(desc("order_date"), "order_id")
    )


CUSTOMER_ORDER_HISTORY_SQL = """
    SELECT order_id, customer_id, first_name || ' ' || last_name AS full_name, order_date
    FROM retail_orders JOIN retail_customers USING (customer_id)
    ORDER BY order_date DESC, order_id
"""


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with their customer, order date and product, sorted by date and customer name."""
    customers, orders, lines, products = read_tables(
        spark, data_dir, "retail_customers", "retail_orders", "order_items", "products"
    )
    enriched_orders = orders.join(
        customers.select("customer_id", full_name().alias("full_name")), "customer_id"
    )
    enriched_lines = lines.join(
        products.select("product_id", "product_name"), "product_id"
    )
    return (
        join_order_lines(enriched_orders, enriched_lines)
        .select(
            "order_id",
            "item_id",
            "full_name",
            "order_date",
            "product_name",
            "list_price",
        )
        .orderBy("order_date", "full_name", "order_id", "item_id")
    )


ORDER_LINE_DETAILS_SQL = """
    SELECT order_id, item_id, first_name || ' ' || last_name AS full_name, order_date, product_name,
        order_items.list_price
    FROM order_items JOIN products USING (product_id) JOIN retail_orders USING (order_id)
        JOIN retail_customers USING (customer_id)
    ORDER BY order_date, full_name NULLS FIRST, order_id, item_id
"""


def store_order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each store's orders, sorted by store. A store without orders gets one row with null order columns."""
    stores, orders = read_tables(spark, data_dir, "stores", "retail_orders")
    # Including order_id in the sort key lets range partitioning split a skewed store across partitions.
    return left_join_skewed(
        stores.select("store_id", "store_name"),
        orders.select("store_id", "order_id", "order_date"),
        "store_id",
    ).orderBy("store_id", "order_id")


STORE_ORDER_LISTING_SQL = """
    SELECT stores.store_id, store_name, order_id, order_date
    FROM retail_orders RIGHT JOIN stores USING (store_id)
    ORDER BY stores.store_id, order_id
"""


def stores_without_orders(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Return stores with no orders in ``year``."""
    stores, orders = read_tables(spark, data_dir, "stores", "retail_orders")
    active_stores = (
        orders.where(in_year("order_date", year)).select("store_id").distinct()
    )
    return stores.select("store_id").subtract(active_stores)


STORES_WITHOUT_ORDERS_SQL = """
    SELECT store_id FROM stores ANTI JOIN (FROM retail_orders WHERE year(order_date) = 2018) USING (store_id)
"""


def city_customer_orders(
    spark: SparkSession, data_dir: str, city: str = "Houston"
) -> DataFrame:
    """Return all orders placed by customers in ``city``."""
    orders, customers = read_tables(
        spark, data_dir, "retail_orders", "retail_customers"
    )
    return orders.join(
        customers.where(col("city") == city), "customer_id", "semi"
    ).select(*orders.columns)


CITY_CUSTOMER_ORDERS_SQL = """
    FROM retail_orders SEMI JOIN (FROM retail_customers WHERE city = 'Houston') USING (customer_id)
"""


def order_staff_continuity(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Flag whether the staff member on each order in ``year`` had served that customer in an earlier year.

    ``served_before`` follows SQL ``= ANY`` semantics and ``new_staff`` follows ``NOT IN``, so a prior order with
    a null ``staff_id`` makes both null unless there is a match. ``new_ignoring_nulls`` excludes such orders.
    """
    orders = read_table(spark, data_dir, "retail_orders")
    prior_staff = (
        orders.where(col("order_date") < date(year, 1, 1))
        .select("customer_id", "staff_id")
        .distinct()
    )

    def with_staff_match_flag(
        df: DataFrame, reference_df: DataFrame, output_column: str
    ) -> DataFrame:
        compared = compare_any_all(df, reference_df, ["customer_id"], "staff_id", "=")
        return compared.withColumnRenamed("any", output_column).drop("all")

    df = orders.where(in_year("order_date", year)).select(
        "order_id", "customer_id", "staff_id"
    )
    df = with_staff_match_flag(df, prior_staff, "served_before").withColumn(
        "new_staff", ~col("served_before")
    )
    df = with_staff_match_flag(df, prior_staff.dropna(subset=["staff_id"]), "is_known")
    return df.withColumn("new_ignoring_nulls", ~col("is_known")).drop("is_known")


_EARLIER_STAFF_SQL = "SELECT staff_id FROM retail_orders WHERE customer_id = o.customer_id AND year(order_date) < 2019"
ORDER_STAFF_CONTINUITY_SQL = f"""
    SELECT order_id, customer_id, staff_id, staff_id = ANY ({_EARLIER_STAFF_SQL}) AS served_before,
        staff_id NOT IN ({_EARLIER_STAFF_SQL}) AS new_staff,
        staff_id NOT IN ({_EARLIER_STAFF_SQL} AND staff_id IS NOT NULL) AS new_ignoring_nulls
    FROM retail_orders o WHERE year(order_date) = 2019
"""


def open_orders_view(
    spark: SparkSession, data_dir: str, view_name: str = "open_orders"
) -> DataFrame:
    """Create and return the support team's temp view of pending and processing orders with contact details."""
    orders, customers = read_tables(
        spark, data_dir, "retail_orders", "retail_customers"
    )
    status = col("order_status")
    orders.where(status.isin(*OPEN_STATUSES)).join(customers, "customer_id").select(
        "order_id",
        full_name().alias("full_name"),
        "phone",
        "email",
        "order_date",
        decode_label(status, ORDER_STATUSES).alias("status_label"),
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)


OPEN_ORDERS_VIEW_SQL = """
    SELECT order_id, first_name || ' ' || last_name AS full_name, phone, email, order_date,
        ['Pending', 'Processing'][order_status] AS status_label
    FROM retail_orders JOIN retail_customers USING (customer_id) WHERE order_status IN (1, 2)
"""


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer ID, sorted by count descending."""
    counts = (
        read_table(spark, data_dir, "retail_orders")
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"))
    )
    return counts.orderBy(desc("order_count"), "customer_id")


CUSTOMER_ORDER_COUNTS_SQL = """
    SELECT customer_id, count(*) AS order_count FROM retail_orders GROUP BY ALL
    ORDER BY order_count DESC, customer_id NULLS FIRST
"""


def frequent_customers(
    spark: SparkSession,
    data_dir: str,
    order_count_threshold: int = 5,
    year: int = 2017,
    min_orders_in_year: int = 2,
) -> DataFrame:
    """Return frequent customers, sorted by order count descending.

    A customer qualifies with more than ``order_count_threshold`` orders overall or at least
    ``min_orders_in_year`` orders in ``year``.
    """
    year_count_column = f"orders_{year}"
    return (
        read_table(spark, data_dir, "retail_orders")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            count_if(in_year("order_date", year)).alias(year_count_column),
        )
        .where(
            (col("order_count") > order_count_threshold)
            | (col(year_count_column) >= min_orders_in_year)
        )
        .orderBy(desc("order_count"), "customer_id")
    )


FREQUENT_CUSTOMERS_SQL = """
    SELECT customer_id, count(*) AS order_count, count(*) FILTER (year(order_date) = 2017) AS orders_2017
    FROM retail_orders GROUP BY ALL HAVING order_count > 5 OR orders_2017 >= 2
    ORDER BY order_count DESC, customer_id NULLS FIRST
"""


def order_counts_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per store, per year and per customer city. City counts include only matched customers.

    Orders are pre-aggregated before the grouping sets expansion and before the customer join.
    """
    orders, customers = read_tables(
        spark, data_dir, "retail_orders", "retail_customers"
    )
    total_orders = F.sum("count").alias("total_orders")
    by_store_and_by_year = (
        orders.groupBy("store_id", F.year("order_date").alias("order_year"))
        .count()
        .groupingSets([["store_id"], ["order_year"]], "store_id", "order_year")
        .agg(
            when(grouping("store_id") == 0, "store")
            .otherwise("year")
            .alias("dimension"),
            total_orders,
        )
    )
    by_city = (
        orders.groupBy("customer_id")
        .count()
        .join(customers, "customer_id")
        .groupBy("city")
        .agg(lit("city").alias("dimension"), total_orders)
    )
    counts = by_store_and_by_year.unionByName(by_city, allowMissingColumns=True)
    return counts.select("dimension", "store_id", "order_year", "city", "total_orders")


ORDER_COUNTS_BY_DIMENSION_SQL = """
    SELECT 'store' AS dimension, store_id, NULL::INT AS order_year, NULL::TEXT AS city, count(*) AS total_orders
    FROM retail_orders GROUP BY store_id
    UNION ALL SELECT 'year', NULL, year(order_date)::INT, NULL, count(*) FROM retail_orders GROUP BY 3
    UNION ALL SELECT 'city', NULL, NULL, city, count(*)
    FROM retail_orders JOIN retail_customers USING (customer_id) GROUP BY city
"""
