"""Reports on the distribution of order values, line amounts and buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)

from spokehouse.functions.money import REVENUE_TYPE, line_amount
from spokehouse.operators.sales import (
    ORDER_VALUES_SQL,
    compute_order_values,
    join_order_lines,
    join_order_values,
)
from spokehouse.operators.statistics import (
    QUARTILES,
    describe,
    estimate_quantiles,
    histogram,
)
from spokehouse.sources.tables import read_table, read_tables

# 2**14 registers give a HyperLogLog sketch a standard error of about 0.8%.
_SKETCH_BITS = 14


def line_amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of line amounts per category, with exact quartiles.

    Lines are pre-aggregated by product and amount before the join, which reduces skew from hot products.
    """
    lines, products = read_tables(spark, data_dir, "order_items", "products")
    amount_counts = lines.groupBy("product_id", line_amount().alias("amount")).count()
    categorized_df = amount_counts.join(
        products.select("product_id", "category_name"), "product_id", "left"
    )
    return describe(
        categorized_df, ["category_name"], "amount", frequency="count"
    ).select(
        "category_name",
        col("count").alias("lines"),
        col("mean").alias("mean_amount"),
        col("stddev").alias("stddev_amount"),
        col("min").cast(REVENUE_TYPE).alias("min_amount"),
        *QUARTILES,
        col("max").cast(REVENUE_TYPE).alias("max_amount"),
    )


LINE_AMOUNT_STATISTICS_SQL = """
    SELECT category_name, count(*) AS lines, avg(amount) AS mean_amount, stddev_samp(amount) AS stddev_amount,
        min(amount) AS min_amount, quantile_cont(amount::DOUBLE, 0.25) AS q1,
        quantile_cont(amount::DOUBLE, 0.5) AS median, quantile_cont(amount::DOUBLE, 0.75) AS q3,
        max(amount) AS max_amount
    FROM (
        SELECT product_id, (quantity * list_price::DECIMAL(24, 2) * (1 - discount))::DECIMAL(38, 4) AS amount
        FROM order_items
    ) LEFT JOIN products USING (product_id) GROUP BY ALL
"""


def order_value_histogram(
    spark: SparkSession, data_dir: str, low: int = 0, width: int = 500, bins: int = 40
) -> DataFrame:
    """Count orders in equal-width bins of order value, plus underflow and overflow bins."""
    order_values = compute_order_values(read_table(spark, data_dir, "order_items"))
    return histogram(order_values, "order_value", low, width, bins).withColumnRenamed(
        "count", "order_count"
    )


ORDER_VALUE_HISTOGRAM_SQL = f"""
    SELECT bin, lower_bound, upper_bound, (
        SELECT count(*) FROM ({ORDER_VALUES_SQL}) WHERE CASE bin
            WHEN 0 THEN order_value < 0 WHEN 40 THEN order_value BETWEEN 19500 AND 20000
            WHEN 41 THEN order_value > 20000 ELSE order_value >= lower_bound AND order_value < upper_bound END
    ) AS order_count
    FROM (
        SELECT b::INT AS bin, CASE WHEN b > 0 THEN 500 * (b - 1) END::INT AS lower_bound,
            CASE WHEN b < 41 THEN 500 * b END::INT AS upper_bound
        FROM range(42) AS bins(b)
    )
"""


def approx_order_value_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate order value quartiles per store and year. Memory use is independent of group size."""
    orders = join_order_values(
        *read_tables(spark, data_dir, "retail_orders", "order_items")
    )
    orders_with_year = orders.select(
        "store_id", year("order_date").alias("year"), "order_value"
    )
    estimates = estimate_quantiles(
        orders_with_year, ["store_id", "year"], "order_value", rank_error=rank_error
    )
    return estimates.withColumnRenamed("count", "order_count")


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per brand and year, plus an overall row per brand with a null year.

    The overall estimate merges the yearly sketches, so the lines are read and shuffled only once.
    """
    orders, lines, products = read_tables(
        spark, data_dir, "retail_orders", "order_items", "products"
    )
    return (
        join_order_lines(orders.where(col("customer_id").isNotNull()), lines)
        .join(products.select("product_id", "brand_name"), "product_id")
        .groupBy("brand_name", year("order_date").alias("year"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
        .groupingSets([["brand_name", "year"], ["brand_name"]], "brand_name", "year")
        .agg(
            F.sum("lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )
