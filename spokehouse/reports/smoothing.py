"""Daily revenue per product, transformed by user-defined Python steps."""

from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.money import REVENUE_TYPE
from spokehouse.operators.python_steps import (
    ArrowStep,
    pandas_step,
    apply_per_batch,
    apply_per_group,
)
from spokehouse.operators.sales import SOLD_LINES_SQL, join_order_lines
from spokehouse.sources.tables import read_tables


def transform_product_sales(
    sales: DataFrame, line_step: ArrowStep, product_step: ArrowStep
) -> DataFrame:
    """Apply ``line_step`` to batches of order lines, sum ``amount`` by product and day, then apply ``product_step``.

    ``line_step`` must return ``product_id``, ``order_date`` and ``amount``. ``product_step`` receives one
    product's ``order_date`` and ``revenue`` sorted by date: one row per day, regardless of sales volume.
    """
    amounts = apply_per_batch(sales, line_step)
    daily = amounts.groupBy("product_id", "order_date").agg(
        F.sum("amount").cast(REVENUE_TYPE).alias("revenue")
    )
    return apply_per_group(daily, ["product_id"], product_step, order=["order_date"])


def make_line_amount_step() -> ArrowStep:
    """Build a step that computes the exact net amount of each order line."""

    def add_amount(lines: pd.DataFrame) -> pd.DataFrame:
        quantity = lines["quantity"].astype(pd.ArrowDtype(pa.decimal128(10, 0)))
        gross = quantity * lines["list_price"]
        return lines[["product_id", "order_date"]].assign(
            amount=gross - gross * lines["discount"]
        )

    return pandas_step(
        add_amount, "product_id bigint, order_date date, amount decimal(27,4)"
    )


def make_exponential_smoothing_step(alpha: float) -> ArrowStep:
    """Build a step that exponentially smooths daily revenue with smoothing factor ``alpha``."""

    def smooth(batch: pa.RecordBatch) -> pa.RecordBatch:
        revenue = batch["revenue"].cast(pa.float64()).to_numpy().tolist()
        smoothed = accumulate(revenue, lambda acc, x: alpha * x + (1 - alpha) * acc)
        return batch.append_column("smoothed", pa.array(smoothed, pa.float64()))

    return ArrowStep(
        smooth,
        "product_id bigint, order_date date, revenue decimal(38,4), smoothed double",
    )


def product_custom_smoothing(
    spark: SparkSession, data_dir: str, alpha: float = 0.3
) -> DataFrame:
    """Return each product's daily revenue and its exponentially smoothed value, for days with sales only."""
    sales = join_order_lines(
        *read_tables(spark, data_dir, "retail_orders", "order_items")
    )
    projected_sales = sales.select(
        "product_id", "order_date", "quantity", "list_price", "discount"
    )
    return transform_product_sales(
        projected_sales, make_line_amount_step(), make_exponential_smoothing_step(alpha)
    )


PRODUCT_CUSTOM_SMOOTHING_SQL = f"""
    SELECT *, list_reduce(
        list(revenue::DOUBLE) OVER (PARTITION BY product_id ORDER BY order_date),
        lambda before, today: 0.3::DOUBLE * today + 0.7::DOUBLE * before) AS smoothed
    FROM (SELECT product_id, order_date, sum(amount) AS revenue FROM ({SOLD_LINES_SQL}) GROUP BY ALL)
"""
