"""A materialized summary of revenue per month, store and product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, xxhash64

from spokehouse.functions.dates import month_start
from spokehouse.functions.money import net_revenue
from spokehouse.operators.sales import (
    SOLD_LINES_SQL,
    filter_lines_by_order_range,
    join_order_lines,
)
from spokehouse.plans.materialize import create_work_folder
from spokehouse.sources.catalog import register
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import read_tables


def summary_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, partition_by="month")


def refresh_revenue_summary(
    orders: DataFrame, lines: DataFrame, table: str, name: str = "revenue_summary"
) -> list[date]:
    """Overwrite the month partitions whose orders changed since the last refresh, and return those months.

    A checksum of each month's orders is stored with the summary. Order lines are assumed to arrive with
    their order, so they are read only for the months that have changed.
    """
    summary = summary_table(orders.sparkSession, table)
    checksums = _compute_monthly_checksums(orders)
    stored_checksums = summary.properties.get("fingerprints", {})
    months = sorted(checksums | stored_checksums)
    stale_months = [
        date.fromisoformat(month)
        for month in months
        if checksums.get(month) != stored_checksums.get(month)
    ]
    if not summary.exists():
        summary.replace(
            _summarize(orders, lines), properties={"fingerprints": checksums}
        )
    elif stale_months:
        affected_orders = orders.where(
            (col("order_date") >= stale_months[0])
            & month_start("order_date").isin(stale_months)
        )
        refreshed_df = _summarize(
            affected_orders, filter_lines_by_order_range(affected_orders, lines)
        )
        summary.replace_partitions(
            stale_months, refreshed_df, properties={"fingerprints": checksums}
        )
    register(summary, name)
    return stale_months


def _compute_monthly_checksums(orders: DataFrame) -> dict[str, str]:
    checksum = concat_ws(
        ":", count("*"), bit_xor(xxhash64("order_id", "store_id", "order_date"))
    )
    return dict(
        orders.groupBy(month_start("order_date").cast("string")).agg(checksum).collect()
    )


def _summarize(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        join_order_lines(orders, lines)
        .groupBy(month_start("order_date").alias("month"), "store_id", "product_id")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            net_revenue().alias("net_revenue"),
        )
    )


def revenue_summary_refresh(
    spark: SparkSession, data_dir: str, initial_load_cutoff: date = date(2019, 12, 15)
) -> DataFrame:
    """Build the summary from orders before the cutoff, refresh it incrementally with the rest, and return it."""
    orders, lines = read_tables(spark, data_dir, "retail_orders", "order_items")
    summary_path = create_work_folder(spark, "revenue-summary")
    refresh_revenue_summary(
        orders.where(col("order_date") < initial_load_cutoff), lines, summary_path
    )
    refresh_revenue_summary(orders, lines, summary_path)
    return summary_table(spark, summary_path).read()


REVENUE_SUMMARY_REFRESH_SQL = f"""
    SELECT date_trunc('month', order_date)::DATE AS month, store_id, product_id, count(*) AS lines,
        sum(quantity)::BIGINT AS units, sum(amount) AS net_revenue
    FROM ({SOLD_LINES_SQL}) GROUP BY ALL
"""
