"""Model the retail tables as a star schema: a sales fact table with product, customer and date dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayname,
    dayofmonth,
    explode,
    month,
    quarter,
    sequence,
    year,
)

from spokehouse.functions.dates import month_start
from spokehouse.functions.money import REVENUE_TYPE, line_amount
from spokehouse.operators.constraints import (
    ForeignKey,
    PrimaryKey,
    RowCountMismatch,
    enforce_constraints,
)
from spokehouse.operators.sales import SOLD_LINES_SQL, join_order_lines
from spokehouse.plans.materialize import materialize, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import read_tables


class SalesStar:
    """The tables of the sales star schema. The fact table has one row per order line and is partitioned by month."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.products = StoredTable(spark, f"{warehouse}/dim_product")
        self.customers = StoredTable(spark, f"{warehouse}/dim_customer")
        self.dates = StoredTable(spark, f"{warehouse}/dim_date")
        self.fact = StoredTable(
            spark, f"{warehouse}/fact_sales", partition_by="order_month"
        )
        self.orphans = StoredTable(spark, f"{warehouse}/lines_without_order")

    def build(
        self,
        lines: DataFrame,
        orders: DataFrame,
        products: DataFrame,
        customers: DataFrame,
    ) -> None:
        """Overwrite all tables concurrently, then validate them."""
        run_concurrently(
            self.spark,
            lambda: self.fact.replace(_build_fact_rows(lines, orders)),
            lambda: self.orphans.replace(_find_orphan_lines(lines, orders)),
            lambda: self.products.replace(products),
            lambda: self.customers.replace(customers),
            lambda: self.dates.replace(_build_date_dimension(orders)),
        )
        self.check(lines)

    def check(self, lines: DataFrame) -> None:
        """Verify that no order line is lost and that dimension joins neither drop nor duplicate fact rows.

        Unique dimension keys prevent join fan-out, and only the inner join on date could drop rows.
        Checking these constraints is far cheaper than joining the fact table and counting the result.
        """
        fact_df = self.fact.read()
        dates_df = self.dates.read()
        date_fk = ForeignKey("known_date", "order_date", "dates", "order_date")
        source_count, fact_count, orphan_count, *_ = run_concurrently(
            self.spark,
            lines.count,
            fact_df.count,
            self.orphans.read().count,
            lambda: enforce_constraints(
                self.products.read(), [PrimaryKey("product_key", ["product_id"])]
            ),
            lambda: enforce_constraints(
                self.customers.read(), [PrimaryKey("customer_key", ["customer_id"])]
            ),
            lambda: enforce_constraints(
                dates_df, [PrimaryKey("date_key", ["order_date"])]
            ),
            lambda: enforce_constraints(
                fact_df.select("order_date").distinct(), [date_fk], {"dates": dates_df}
            ),
        )
        if source_count != fact_count + orphan_count:
            raise RowCountMismatch(
                f"Of {source_count} lines, {fact_count} are in the fact and {orphan_count} set aside"
            )

    def described_sales(self) -> DataFrame:
        """Join the fact table to its dimensions, keeping rows with a null or unmatched customer or product."""
        products = self.products.read().select(
            "product_id", "brand_name", "category_name"
        )
        return (
            self.fact.read()
            .join(self.dates.read(), "order_date")
            .join(products, "product_id", "left")
            .join(self.customers.read(), "customer_id", "left")
            .select(
                *(
                    "order_id",
                    "item_id",
                    "order_date",
                    "year",
                    "quarter",
                    "store_id",
                    "customer_id",
                    "state",
                ),
                *(
                    "product_id",
                    "brand_name",
                    "category_name",
                    "quantity",
                    "net_amount",
                ),
            )
        )


def _build_fact_rows(lines: DataFrame, orders: DataFrame) -> DataFrame:
    keys = [
        "order_id",
        "item_id",
        "order_date",
        "store_id",
        "customer_id",
        "product_id",
    ]
    amount = line_amount().cast(REVENUE_TYPE).alias("net_amount")
    return join_order_lines(orders, lines).select(
        *keys, "quantity", amount, month_start("order_date").alias("order_month")
    )


def _find_orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return lines with no matching order. Their IDs are materialized first so a small set avoids shuffling the lines."""
    unmatched_ids = materialize(
        lines.select("order_id").distinct().join(orders, "order_id", "anti")
    )
    return lines.join(unmatched_ids, "order_id", "semi")


def _build_date_dimension(orders: DataFrame) -> DataFrame:
    date_range_df = orders.agg(
        sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    order_date = col("order_date")
    return date_range_df.select(explode("days").alias("order_date")).withColumns(
        {
            "year": year(order_date),
            "quarter": quarter(order_date),
            "month": month(order_date),
            "day_of_month": dayofmonth(order_date),
            "weekday": dayname(order_date),
        }
    )


def build_sales_star(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Write and validate the star schema, and return the fact table joined to its dimensions."""
    star = SalesStar(spark, warehouse)
    star.build(
        *read_tables(
            spark,
            source_dir,
            "order_items",
            "retail_orders",
            "products",
            "retail_customers",
        )
    )
    return star.described_sales()


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new star schema and return every line that has a matching order, with its dimension attributes."""
    return build_sales_star(spark, data_dir, create_work_folder(spark, "star"))


SALES_STAR_SCHEMA_SQL = f"""
    SELECT order_id, item_id, order_date, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
        store_id, customer_id, state, product_id, brand_name, category_name, quantity,
        amount::DECIMAL(38, 4) AS net_amount
    FROM ({SOLD_LINES_SQL}) LEFT JOIN retail_customers USING (customer_id) LEFT JOIN products USING (product_id)
"""
