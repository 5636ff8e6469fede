"""Reporting views registered in the catalog, so any session can query them and see new rows immediately."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.plans.materialize import create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.session import configure_session
from spokehouse.sources.catalog import create_namespace, create_table, identifier
from spokehouse.sources.tables import SCHEMAS, read_table

ORDERS = "retail_orders"
BASE_TABLES = ("stores", "retail_customers", "products", "stocks", ORDERS)

# Views in dependency order. Orders and stock are aggregated by store before the join to the stores table.
VIEWS = {
    "open_orders": """
        SELECT o.* FROM {db}.retail_orders o SEMI JOIN {db}.retail_customers USING (customer_id)
        WHERE order_status IN (1, 2)
    """,
    "known_stock": """
        SELECT s.* FROM {db}.stocks s SEMI JOIN {db}.stores USING (store_id) SEMI JOIN {db}.products USING (product_id)
    """,
    "store_workload": """
        WITH backlog AS (
            SELECT store_id, count_if(order_status = 1) AS pending, count_if(order_status = 2) AS processing,
                min(order_date) AS oldest_open
            FROM {db}.open_orders GROUP BY store_id
        ), shortage AS (
            SELECT store_id, count(*) AS low_stock FROM {db}.known_stock WHERE quantity < 3 GROUP BY store_id
        )
        SELECT store_id, store_name, zeroifnull(pending) AS pending, zeroifnull(processing) AS processing,
            oldest_open, zeroifnull(low_stock) AS low_stock
        FROM {db}.stores LEFT JOIN backlog USING (store_id) LEFT JOIN shortage USING (store_id)
    """,
}


def publish_workload_views(spark: SparkSession, namespace: str) -> None:
    """Create or replace the views of open orders, known stock and store workload over a namespace's tables.

    The views outlive the application if the session uses a persistent catalog, such as a Hive metastore.
    """
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {identifier(namespace, name)} AS {query.format(db=identifier(namespace))}"
        )


def store_workload_views(
    spark: SparkSession,
    data_dir: str,
    namespace: str = "workload",
    published_on: date = date(2019, 12, 1),
) -> DataFrame:
    """Publish the views, insert later orders, and read each store's open orders and low stock from a new session."""
    warehouse = create_work_folder(spark, "workload")
    create_namespace(spark, namespace, warehouse)
    is_before_publish = col("order_date") < published_on

    def load_base_table(name: str) -> None:
        df = read_table(spark, data_dir, name)
        create_table(spark, f"{namespace}.{name}", SCHEMAS[name], f"{warehouse}/{name}")
        (df.where(is_before_publish) if name == ORDERS else df).write.insertInto(
            identifier(namespace, name)
        )

    run_concurrently(spark, *(partial(load_base_table, name) for name in BASE_TABLES))
    publish_workload_views(spark, namespace)
    read_table(spark, data_dir, ORDERS).where(~is_before_publish).write.insertInto(
        identifier(namespace, ORDERS)
    )
    return configure_session(spark.newSession()).table(
        identifier(namespace, "store_workload")
    )


STORE_WORKLOAD_VIEWS_SQL = """
    SELECT store_id, store_name, count(*) FILTER (order_status = 1) AS pending,
        count(*) FILTER (order_status = 2) AS processing, min(order_date) AS oldest_open,
        (SELECT count(*) FROM stocks SEMI JOIN products USING (product_id)
            WHERE stocks.store_id = stores.store_id AND quantity < 3) AS low_stock
    FROM stores LEFT JOIN (
        FROM retail_orders SEMI JOIN retail_customers USING (customer_id) WHERE order_status IN (1, 2)
    ) USING (store_id)
    GROUP BY stores.store_id, store_name
"""
