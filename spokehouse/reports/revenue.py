"""Net revenue by customer, order, store and product. All order statuses are included, and sums are exact."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    desc,
    grouping_id,
    lit,
    try_divide,
    year,
    zeroifnull,
)

from spokehouse.functions.macros import register_sales_macros
from spokehouse.functions.money import (
    MONEY_TYPE,
    REVENUE_TYPE,
    mean_from_total,
    net_revenue,
)
from spokehouse.functions.text import full_name
from spokehouse.operators.running import (
    KeyedWindow,
    first_value,
    key_total,
    moving_mean,
    running_sum,
)
from spokehouse.operators.sales import (
    ORDER_VALUES_SQL,
    SOLD_LINES_SQL,
    compute_order_values,
    join_order_values,
)
from spokehouse.sources.tables import read_table, read_tables


def customer_spend(
    spark: SparkSession, data_dir: str, spend_threshold: int = 10_000
) -> DataFrame:
    """Return customers whose total spend exceeds ``spend_threshold``, sorted by spend descending.

    Names are joined after aggregating and filtering, so a high-volume customer cannot skew the join.
    """
    customers, orders, lines = read_tables(
        spark, data_dir, "retail_customers", "retail_orders", "order_items"
    )
    totals = (
        join_order_values(orders, lines)
        .groupBy("customer_id")
        .agg(F.sum("order_value").alias("total_spent"))
    )
    return (
        totals.where(col("total_spent") > spend_threshold)
        .join(customers, "customer_id")
        .select("customer_id", full_name().alias("customer_name"), "total_spent")
        .orderBy(desc("total_spent"), "customer_id")
    )


CUSTOMER_SPEND_SQL = f"""
    SELECT customer_id, first_name || ' ' || last_name AS customer_name, sum(amount) AS total_spent
    FROM ({SOLD_LINES_SQL}) JOIN retail_customers USING (customer_id) GROUP BY ALL HAVING total_spent > 10000
    ORDER BY total_spent DESC, customer_id
"""


def customer_running_spend(
    spark: SparkSession, data_dir: str, window_size: int = 3
) -> DataFrame:
    """Return each customer's orders with first store, running total, moving average and share of lifetime spend."""
    orders, lines = read_tables(spark, data_dir, "retail_orders", "order_items")
    order_values = (
        orders.where(col("customer_id").isNotNull())
        .join(compute_order_values(lines), "order_id", "left")
        .withColumn("order_value", zeroifnull("order_value").cast(REVENUE_TYPE))
    )
    windowed = KeyedWindow.of(
        order_values, ["customer_id"], ["order_date", "order_id"]
    ).with_columns(
        first_store_id=first_value("store_id"),
        running_total=running_sum("order_value"),
        recent_mean=moving_mean("order_value", window_size),
        lifetime=key_total("order_value"),
    )
    share = try_divide(
        col("order_value").cast("double"), col("lifetime").cast("double")
    )
    return windowed.rows.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_value",
        "first_store_id",
        "running_total",
        "recent_mean",
        share.alias("spend_share"),
    )


CUSTOMER_RUNNING_SPEND_SQL = f"""
    SELECT order_id, customer_id, order_date, value AS order_value,
        first_value(store_id) OVER history AS first_store_id, sum(value) OVER history AS running_total,
        avg(value) OVER (history ROWS 2 PRECEDING) AS recent_mean,
        value::DOUBLE / nullif(sum(value) OVER (PARTITION BY customer_id), 0)::DOUBLE AS spend_share
    FROM (
        SELECT *, coalesce(order_value, 0) AS value
        FROM retail_orders LEFT JOIN ({ORDER_VALUES_SQL}) USING (order_id) WHERE customer_id IS NOT NULL
    ) WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


def order_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue for each order with at least one line, sorted by revenue descending."""
    order_values = compute_order_values(read_table(spark, data_dir, "order_items"))
    return order_values.withColumnRenamed("order_value", "net_revenue").orderBy(
        desc("net_revenue"), "order_id"
    )


ORDER_NET_REVENUE_SQL = f"""
    SELECT order_id, order_value AS net_revenue FROM ({ORDER_VALUES_SQL})
    ORDER BY net_revenue DESC, order_id
"""


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all order lines into one row, with exact distinct counts of orders and products.

    Two distinct counts in one aggregate would expand every line into three rows, so each runs as a
    single-column scalar subquery instead.
    """
    lines = read_table(spark, data_dir, "order_items")

    def count_distinct(column: str) -> Column:
        return lines.select(column).distinct().agg(count(column)).scalar()

    totals = lines.agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        net_revenue().alias("net_revenue"),
        F.min("list_price").alias("min_price"),
        F.max("list_price").alias("max_price"),
        mean_from_total(F.sum("list_price"), count("*")).alias("mean_price"),
    )
    return totals.select(
        "lines",
        count_distinct("order_id").alias("order_count"),
        count_distinct("product_id").alias("product_count"),
        *totals.columns[1:],
    )


SALES_TOTALS_SQL = """
    SELECT count(*) AS lines, count(DISTINCT order_id) AS order_count,
        count(DISTINCT product_id) AS product_count, sum(quantity)::BIGINT AS units,
        sum(quantity * list_price::DECIMAL(24, 2) * (1 - discount)) AS net_revenue,
        min(list_price) AS min_price, max(list_price) AS max_price, avg(list_price) AS mean_price
    FROM order_items
"""


def store_year_revenue(
    spark: SparkSession, data_dir: str, revenue_threshold: int = 1_000_000
) -> DataFrame:
    """Return revenue per store and year where it exceeds ``revenue_threshold``, rounded to cents after filtering."""
    return (
        join_order_values(*read_tables(spark, data_dir, "retail_orders", "order_items"))
        .groupBy("store_id", year("order_date").alias("year"))
        .agg(F.sum("order_value").alias("total_revenue"))
        .where(col("total_revenue") > revenue_threshold)
        .withColumn("total_revenue", F.round("total_revenue", 2).cast(MONEY_TYPE))
    )


STORE_YEAR_REVENUE_SQL = f"""
    SELECT store_id, year(order_date)::INT AS year, round(sum(amount), 2) AS total_revenue
    FROM ({SOLD_LINES_SQL}) GROUP BY ALL HAVING sum(amount) > 1000000
"""


def store_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot net revenue per store and year into month columns m01 to m12. Months with no order lines are null."""
    months = range(1, 13)
    return (
        join_order_values(*read_tables(spark, data_dir, "retail_orders", "order_items"))
        .withColumns({"year": year("order_date"), "month": F.month("order_date")})
        .groupBy("store_id", "year")
        .pivot("month", list(months))
        .agg(F.sum("order_value"))
        .toDF("store_id", "year", *(f"m{month:02d}" for month in months))
    )


STORE_MONTH_PIVOT_SQL = f"""
    SELECT store_id, year(order_date)::INT AS year,
        {", ".join(f"sum(amount) FILTER (month(order_date) = {m}) AS m{m:02d}" for m in range(1, 13))}
    FROM ({SOLD_LINES_SQL}) GROUP BY ALL
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net revenue by category, brand and model year. ``depth`` counts the levels a row is grouped by.

    Order lines are pre-aggregated per product before the join, and at the finest grain before the rollup.
    """
    lines, products = read_tables(spark, data_dir, "order_items", "products")
    levels = ["category_name", "brand_name", "model_year"]
    sum_exprs = [F.sum(name).alias(name) for name in ("lines", "net_revenue")]
    depth = len(levels) - bit_count(grouping_id())
    return (
        lines.groupBy("product_id")
        .agg(count("*").alias("lines"), net_revenue().alias("net_revenue"))
        .join(products, "product_id")
        .groupBy(*levels)
        .agg(*sum_exprs)
        .rollup(*levels)
        .agg(depth.alias("depth"), *sum_exprs)
        .select("depth", *levels, "lines", "net_revenue")
    )


REVENUE_ROLLUP_SQL = """
    SELECT (3 - grouping(category_name) - grouping(brand_name) - grouping(model_year))::INT AS depth,
        category_name, brand_name, model_year, count(*) AS lines,
        sum(quantity * order_items.list_price::DECIMAL(24, 2) * (1 - discount)) AS net_revenue
    FROM order_items JOIN products USING (product_id)
    GROUP BY ROLLUP (category_name, brand_name, model_year) HAVING count(*) > 0
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of order counts and net revenue over year, store and customer state.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for store and 1 for state. Each order
    belongs to one group per grouping set, so order counts are additive and no distinct count is needed.
    Orders are pre-aggregated per customer before the join, and at the finest grain before the cube.
    """
    orders, lines, customers = read_tables(
        spark, data_dir, "retail_orders", "order_items", "retail_customers"
    )
    dimensions = ["year", "store_id", "state"]
    sum_exprs = [F.sum(name).alias(name) for name in ("order_count", "net_revenue")]
    return (
        join_order_values(orders, lines)
        .groupBy(year("order_date").alias("year"), "store_id", "customer_id")
        .agg(count("*").alias("order_count"), F.sum("order_value").alias("net_revenue"))
        .join(customers, "customer_id", "left")
        .groupBy(*dimensions)
        .agg(*sum_exprs)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sum_exprs)
        .select("rolled_up", *dimensions, "order_count", "net_revenue")
    )


REVENUE_CUBE_SQL = f"""
    SELECT grouping(year, store_id, state)::INT AS rolled_up, year, store_id, state,
        count(DISTINCT order_id) AS order_count, sum(amount) AS net_revenue
    FROM (SELECT *, year(order_date)::INT AS year FROM ({SOLD_LINES_SQL}))
        LEFT JOIN retail_customers USING (customer_id)
    GROUP BY CUBE (year, store_id, state) HAVING count(*) > 0
"""


def discount_macro_report(
    spark: SparkSession,
    data_dir: str,
    min_discounts: Sequence[Decimal] = (
        Decimal("0.05"),
        Decimal("0.10"),
        Decimal("0.20"),
    ),
) -> DataFrame:
    """Compute line count and net revenue per product at or above each discount threshold, using the SQL macros.

    Order lines are scanned once at the lowest threshold and pre-aggregated before being exploded per threshold.
    """
    register_sales_macros(read_table(spark, data_dir, "order_items"))
    return spark.sql(
        """
        SELECT min_discount, product_id, sum(lines) AS lines, sum(net_revenue) AS net_revenue
        FROM (
            SELECT product_id, discount, count(*) AS lines,
                sum(net_amount(quantity, list_price, discount)) AS net_revenue
            FROM discounted_lines(:lowest)
            GROUP BY product_id, discount
        ) LATERAL VIEW explode(array_distinct(CAST(:minimums AS ARRAY<DECIMAL(4, 2)>))) AS min_discount
        WHERE discount >= min_discount
        GROUP BY min_discount, product_id
        """,
        args={
            "lowest": min(min_discounts),
            "minimums": array(*map(lit, min_discounts)),
        },
    )


DISCOUNT_MACRO_REPORT_SQL = """
    SELECT min_discount, product_id, count(*) AS lines,
        sum(quantity * list_price::DECIMAL(24, 2) * (1 - discount)) AS net_revenue
    FROM (SELECT *, unnest([0.05, 0.10, 0.20])::DECIMAL(4, 2) AS min_discount FROM order_items)
    WHERE discount >= min_discount GROUP BY ALL
"""
