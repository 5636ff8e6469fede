"""Revenue and spending trend reports.

Window functions run over daily or monthly aggregates, so the date range bounds the row count per key.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    make_date,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from spokehouse.functions.dates import in_year, month_start
from spokehouse.functions.money import (
    MONEY_TYPE,
    REVENUE_TYPE,
    line_amount,
    mean_from_total,
    net_revenue,
)
from spokehouse.operators.postings import CURRENT_POSTINGS_SQL, get_current_postings
from spokehouse.operators.ranking import top_per_group
from spokehouse.operators.sales import (
    SOLD_LINES_SQL,
    filter_lines_by_order_range,
    join_order_lines,
    join_order_values,
)
from spokehouse.sources.tables import read_table, read_tables


def monthly_revenue_change(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Return monthly net sales and month-over-month change for ``year``. Months without sales count as 0."""
    orders, lines = read_tables(spark, data_dir, "retail_orders", "order_items")
    orders = orders.where(in_year("order_date", year))
    sales = join_order_lines(orders, filter_lines_by_order_range(orders, lines)).select(
        month_start("order_date").alias("month"), line_amount().alias("amount")
    )
    month_spine = spark.range(1, 13, 1, 1).select(
        make_date(lit(year), "id", lit(1)), lit(0)
    )
    previous_sales = lag("net_sales").over(
        Window.partitionBy(F.year("month")).orderBy("month")
    )
    return (
        sales.union(month_spine)
        .groupBy("month")
        .agg(F.sum("amount").cast(REVENUE_TYPE).alias("net_sales"))
        .withColumn("previous_month_sales", previous_sales)
        .withColumn("difference", col("net_sales") - col("previous_month_sales"))
    )


MONTHLY_REVENUE_CHANGE_SQL = f"""
    SELECT month, net_sales, lag(net_sales) OVER (ORDER BY month) AS previous_month_sales,
        net_sales - previous_month_sales AS difference
    FROM (
        SELECT month, coalesce(sum(amount), 0) AS net_sales
        FROM (SELECT make_date(2017, m, 1) AS month FROM range(1, 13) AS months(m))
            LEFT JOIN ({SOLD_LINES_SQL}) ON date_trunc('month', order_date) = month
        GROUP BY month
    )
    ORDER BY month
"""


def revenue_anomalies(
    spark: SparkSession, data_dir: str, days: int = 7, threshold_pct: int = 200
) -> DataFrame:
    """Return daily revenue per store, flagging deviations of over ``threshold_pct`` percent from the moving average.

    The average covers the preceding ``days`` days. Days without sales between a store's first and last
    sale count as 0. A day is never flagged when its moving average is 0.
    """
    daily_sales = (
        join_order_values(*read_tables(spark, data_dir, "retail_orders", "order_items"))
        .groupBy("store_id", "order_date")
        .agg(F.sum("order_value").alias("takings"))
    )
    store_window = Window.partitionBy("store_id")
    order_date = col("order_date")
    gap_end = coalesce(
        date_sub(lead(order_date).over(store_window.orderBy(order_date)), 1), order_date
    )
    gap_filled = (
        daily_sales.withColumn("quiet_until", gap_end)
        .withColumn("day", explode(sequence(order_date, "quiet_until")))
        .withColumn(
            "revenue",
            when(col("day") == order_date, col("takings"))
            .otherwise(0)
            .cast(REVENUE_TYPE),
        )
        .withColumn(
            "before",
            zeroifnull(
                F.sum("revenue").over(
                    store_window.orderBy("day").rowsBetween(-days, -1)
                )
            ),
        )
    )
    # Cross-multiply instead of dividing to avoid rounding errors.
    trailing_sum = col("before")
    exceeds_threshold = (
        F.abs(col("revenue") * days - trailing_sum) * 100
        > F.abs(trailing_sum) * threshold_pct
    )
    return gap_filled.select(
        "store_id",
        "day",
        "revenue",
        mean_from_total(trailing_sum, lit(days)).alias("moving_average"),
        ((trailing_sum != 0) & exceeds_threshold).alias("is_anomaly"),
    )


REVENUE_ANOMALIES_SQL = f"""
    WITH sold AS (SELECT store_id, order_date AS day, sum(amount) AS takings FROM ({SOLD_LINES_SQL}) GROUP BY ALL),
    calendar AS (
        SELECT store_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM sold GROUP BY store_id
    ), daily AS (
        SELECT store_id, day, coalesce(takings, 0) AS revenue, coalesce(sum(takings) OVER (
            PARTITION BY store_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS week
        FROM calendar LEFT JOIN sold USING (store_id, day)
    )
    SELECT store_id, day, revenue, week::DOUBLE / 7 AS moving_average,
        week <> 0 AND abs(7 * revenue - week) > 2 * abs(week) AS is_anomaly
    FROM daily
"""


def top_growth_products(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each month's top products by revenue growth over the previous calendar month, including ties."""
    monthly_revenue = (
        join_order_lines(*read_tables(spark, data_dir, "retail_orders", "order_items"))
        .groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(net_revenue().alias("revenue"))
    )
    window = Window.partitionBy("product_id").orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    growth = monthly_revenue.withColumn(
        "previous_revenue", when(is_consecutive, lag("revenue").over(window))
    )
    growth = growth.withColumn("growth", col("revenue") - col("previous_revenue"))
    return top_per_group(growth, ["month"], "growth", top, "growth_rank")


TOP_GROWTH_PRODUCTS_SQL = f"""
    WITH monthly AS (
        SELECT date_trunc('month', order_date)::DATE AS month, product_id, sum(amount) AS revenue
        FROM ({SOLD_LINES_SQL}) GROUP BY ALL
    )
    SELECT this.*, prior.revenue AS previous_revenue, this.revenue - prior.revenue AS growth,
        (rank() OVER (PARTITION BY this.month ORDER BY growth DESC))::INT AS growth_rank
    FROM monthly this JOIN monthly prior
        ON prior.product_id = this.product_id AND prior.month + INTERVAL 1 MONTH = this.month
    QUALIFY growth_rank <= 3
"""


def top_trend_products(
    spark: SparkSession,
    data_dir: str,
    end_date: date = date(2019, 12, 31),
    days: int = 90,
    top: int = 3,
) -> DataFrame:
    """Return the products with the steepest upward daily revenue trend over the ``days`` ending on ``end_date``.

    The least-squares slope is the sum of revenue weighted by each day's offset from the midpoint, divided
    by a constant. Days without sales contribute nothing to that sum, so no gap filling is needed.
    """
    if days < 2:
        raise ValueError("A trend needs at least two days")
    orders, lines = read_tables(spark, data_dir, "retail_orders", "order_items")
    start_date = end_date - timedelta(days - 1)
    orders = orders.where(col("order_date").between(start_date, end_date))
    half_days_from_midpoint = 2 * datediff("order_date", lit(start_date)) - (days - 1)
    sort_order = [desc("moment"), "product_id"]
    top_products = (
        join_order_lines(orders, filter_lines_by_order_range(orders, lines))
        .groupBy("product_id")
        .agg(F.sum(line_amount() * half_days_from_midpoint).alias("moment"))
        .where(col("moment") > 0)
        .orderBy(*sort_order)
        .limit(top)
    )
    return top_products.select(
        "product_id",
        (col("moment").cast("double") / (days * (days**2 - 1) / 6)).alias("slope"),
        row_number().over(Window.orderBy(*sort_order)).alias("trend_rank"),
    )


TOP_TREND_PRODUCTS_SQL = f"""
    WITH sold AS (
        SELECT product_id, order_date - DATE '2019-10-03' AS x, sum(amount) AS y
        FROM ({SOLD_LINES_SQL}) WHERE order_date BETWEEN DATE '2019-10-03' AND DATE '2019-12-31' GROUP BY ALL
    ), fitted AS (
        SELECT product_id, regr_slope(coalesce(y, 0), x) AS slope, 90 * sum(x * y) - 4005 * sum(y) AS rise
        FROM (SELECT product_id, unnest(range(90)) AS x FROM (SELECT DISTINCT product_id FROM sold))
            LEFT JOIN sold USING (product_id, x)
        GROUP BY product_id
    )
    SELECT product_id, slope, (row_number() OVER (ORDER BY rise DESC, product_id))::INT AS trend_rank
    FROM fitted WHERE rise > 0 QUALIFY trend_rank <= 3
    ORDER BY trend_rank
"""


def top_spenders(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each month's top users by total debits after applying corrections, including ties."""
    postings = read_table(spark, data_dir, "bank_transactions").drop(
        "account_id", "memo"
    )
    spending = (
        get_current_postings(postings)
        .where((col("txn_type") == "debit") & (col("amount") > 0))
        .dropna(subset=["user_id", "transaction_date"])
        .groupBy(month_start("transaction_date").alias("month"), "user_id")
        .agg(F.sum("amount").cast(MONEY_TYPE).alias("total_amount"))
    )
    return top_per_group(spending, ["month"], "total_amount", top, "spend_rank")


TOP_SPENDERS_SQL = f"""
    SELECT *, (rank() OVER (PARTITION BY month ORDER BY total_amount DESC))::INT AS spend_rank FROM (
        SELECT date_trunc('month', transaction_date)::DATE AS month, user_id, sum(amount) AS total_amount
        FROM ({CURRENT_POSTINGS_SQL})
        WHERE txn_type = 'debit' AND amount > 0 AND user_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ALL
    ) QUALIFY spend_rank <= 3
"""
