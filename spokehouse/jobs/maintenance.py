"""Table maintenance jobs: updates, deletes, merges, new constraints and schema evolution."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, zeroifnull

from spokehouse.functions.dates import days_between, in_month
from spokehouse.operators.constraints import (
    Check,
    ConstraintViolation,
    failed,
    passed,
    with_first_violation,
)
from spokehouse.operators.dedupe import get_earliest_per_key
from spokehouse.operators.modify import delete_rows, merge_rows, update_rows
from spokehouse.operators.sales import (
    SOLD_LINES_SQL,
    filter_lines_by_order_range,
    units_sold,
)
from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.catalog import add_columns, create_table, reshape_table
from spokehouse.sources.checked import ConstrainedTable
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import read_table, read_tables

SHIP_DATE_RULE = Check("not_shipped_before_ordered", "shipped_date >= order_date")


def store_table(rows: DataFrame, table: str) -> None:
    """Write a DataFrame as a stored table that the other jobs can modify."""
    StoredTable(rows.sparkSession, table).replace(rows)


def compact_table(spark: SparkSession, table: str) -> list[str]:
    """Compact a stored table's small files and return the paths it no longer references."""
    stored = StoredTable(spark, table)
    stored.compact()
    return stored.unused_paths()


def _create_working_copy(rows: DataFrame, label: str) -> str:
    table = create_work_folder(rows.sparkSession, label)
    store_table(rows, table)
    return table


def mark_down_products(
    spark: SparkSession,
    table: str,
    up_to_year: int = 2017,
    above: int = 1000,
    factor: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Discount old, expensive models, append the previous price to the product name, and return the table.

    Each markdown is idempotent, so a retry does not reduce prices twice.
    """
    products = StoredTable(spark, table)
    price = col("list_price")
    marked_down = update_rows(
        products.read(),
        (col("model_year") <= up_to_year) & (price > above),
        {
            "list_price": F.round(price * factor, 2),
            "product_name": concat(
                "product_name", lit(" (was "), price.cast("string"), lit(")")
            ),
        },
    )
    products.replace(marked_down, batch=f"markdown-{up_to_year}-{above}-{factor}")
    return products.read()


def product_price_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the markdown to a working copy of the products table and return the result."""
    table = _create_working_copy(read_table(spark, data_dir, "products"), "products")
    return mark_down_products(spark, table).select(
        "product_id", "product_name", "model_year", "list_price"
    )


PRODUCT_PRICE_UPDATE_SQL = """
    SELECT product_id, if(is_hit, product_name || ' (was ' || list_price || ')', product_name) AS product_name,
        model_year, if(is_hit, round(list_price * 0.9, 2), list_price)::DECIMAL(10, 2) AS list_price
    FROM (SELECT *, model_year <= 2017 AND list_price > 1000 AS is_hit FROM products)
"""


def purge_orders(
    spark: SparkSession, orders_table: str, lines_table: str, shipped_before: date
) -> None:
    """Delete the orders shipped before a date, and their lines.

    Lines are deleted first, so an interrupted job leaves no orphaned lines and can be retried.
    """
    orders = StoredTable(spark, orders_table)
    lines = StoredTable(spark, lines_table)
    is_expired = col("shipped_date") < shipped_before
    lines.replace(
        lines.read().join(orders.read().where(is_expired), "order_id", "anti")
    )
    orders.replace(delete_rows(orders.read(), is_expired))


def truncate_orders(spark: SparkSession, orders_table: str, lines_table: str) -> None:
    """Truncate the orders and lines tables without scanning them, preserving their schemas."""
    for table in (lines_table, orders_table):
        StoredTable(spark, table).truncate()


def shipped_order_purge(
    spark: SparkSession,
    data_dir: str,
    shipped_before: date = date(2017, 1, 1),
    truncate: bool = False,
) -> DataFrame:
    """Purge or truncate working copies of the orders and lines, and return the remaining orders with line counts."""
    all_orders, all_lines = read_tables(spark, data_dir, "retail_orders", "order_items")
    tables = run_concurrently(
        spark,
        lambda: _create_working_copy(all_orders, "orders"),
        lambda: _create_working_copy(all_lines, "lines"),
    )
    if truncate:
        truncate_orders(spark, *tables)
    else:
        purge_orders(spark, *tables, shipped_before)
    orders, lines = (StoredTable(spark, table).read() for table in tables)
    return orders.join(lines.groupBy("order_id").count(), "order_id", "full").select(
        "order_id", "order_date", "shipped_date", zeroifnull("count").alias("lines")
    )


SHIPPED_ORDER_PURGE_SQL = """
    SELECT order_id, order_date, shipped_date, count(item_id) AS lines
    FROM retail_orders FULL JOIN order_items USING (order_id)
    WHERE shipped_date IS NULL OR shipped_date >= DATE '2017-01-01' GROUP BY ALL
"""


def merge_month_of_sales(
    orders: DataFrame, lines: DataFrame, table: str, month: date
) -> DataFrame:
    """Subtract a month's sales from the stock table and return the table. Idempotent per month.

    Rows that reach exactly 0 are deleted. A store/product pair with sales but no stock row is inserted
    with a negative quantity.
    """
    stocks = StoredTable(orders.sparkSession, table)
    target = stocks.read().select(
        "store_id", "product_id", col("quantity").cast("bigint")
    )
    remaining_quantity = col("target.quantity") - col("source.units")
    orders = orders.where(in_month("order_date", month))
    with cached(
        units_sold(orders, filter_lines_by_order_range(orders, lines))
    ) as sales:
        merged = merge_rows(
            target,
            sales,
            ["store_id", "product_id"],
            update={"quantity": remaining_quantity},
            insert={"quantity": -col("source.units")},
            delete_when=remaining_quantity == 0,
        )
        stocks.replace(merged, batch=f"sales-{month:%Y-%m}")
    return stocks.read()


def stock_merge(
    spark: SparkSession, data_dir: str, month: date = date(2019, 12, 1)
) -> DataFrame:
    """Merge one month's sales into a working copy of the stock table and return the result."""
    stocks, orders, lines = read_tables(
        spark, data_dir, "stocks", "retail_orders", "order_items"
    )
    return merge_month_of_sales(
        orders, lines, _create_working_copy(stocks, "stocks"), month
    )


STOCK_MERGE_SQL = f"""
    WITH sold AS (
        SELECT store_id, product_id, sum(quantity)::BIGINT AS units FROM ({SOLD_LINES_SQL})
        WHERE strftime(order_date, '%Y-%m') = '2019-12' GROUP BY ALL
    )
    SELECT store_id, product_id, quantity - units AS quantity, 'updated' AS action
    FROM stocks JOIN sold USING (store_id, product_id) WHERE stocks.quantity IS DISTINCT FROM units
    UNION ALL SELECT store_id, product_id, -units, 'inserted' FROM sold ANTI JOIN stocks USING (store_id, product_id)
    UNION ALL SELECT *, 'kept' FROM stocks ANTI JOIN sold USING (store_id, product_id)
"""


def add_ship_date_rule(spark: SparkSession, table: str, quarantine: str) -> None:
    """Add the ship date constraint to an orders table. If existing rows violate it, quarantine them and retry."""
    orders = ConstrainedTable(StoredTable(spark, table))
    try:
        orders.add_rule(SHIP_DATE_RULE)
    except ConstraintViolation:
        validated = with_first_violation(orders.stored.read(), [SHIP_DATE_RULE])
        StoredTable(spark, quarantine).append(
            _get_violations(validated, "existing"), batch=SHIP_DATE_RULE.name
        )
        orders.stored.replace(passed(validated))
        orders.add_rule(SHIP_DATE_RULE)


def insert_orders(
    new_orders: DataFrame, table: str, batch: str, quarantine: str | None = None
) -> None:
    """Append the orders that satisfy the table's constraints and quarantine the rest.

    Without a quarantine table, any violation rejects the entire batch.
    """
    spark = new_orders.sparkSession
    orders = ConstrainedTable(StoredTable(spark, table))
    if quarantine is None:
        orders.insert_all(new_orders, batch)
        return
    validated = orders.judge_each(new_orders, order="order_id")
    run_concurrently(
        spark,
        lambda: orders.insert_passed(passed(validated), batch),
        lambda: StoredTable(spark, quarantine).append(
            _get_violations(validated, "insert"), batch
        ),
    )


def _get_violations(validated: DataFrame, stage: str) -> DataFrame:
    return failed(validated).withColumn("stage", lit(stage))


def ship_date_rule(
    spark: SparkSession, data_dir: str, added_on: date = date(2018, 1, 1)
) -> DataFrame:
    """Simulate adding the constraint on ``added_on`` and return violations in existing orders and later inserts."""
    orders = read_table(spark, data_dir, "retail_orders")
    is_existing = col("order_date") < added_on
    table = _create_working_copy(orders.where(is_existing), "orders")
    quarantine = create_work_folder(spark, "quarantine")
    add_ship_date_rule(spark, table, quarantine)
    insert_orders(orders.where(~is_existing), table, "later-orders", quarantine)
    days_early = days_between("shipped_date", "order_date").alias("days_early")
    return (
        StoredTable(spark, quarantine)
        .read()
        .select("order_id", "order_date", "shipped_date", "stage", days_early)
    )


SHIP_DATE_RULE_SQL = """
    SELECT order_id, order_date, shipped_date, if(order_date < DATE '2018-01-01', 'existing', 'insert') AS stage,
        (order_date - shipped_date)::INT AS days_early
    FROM retail_orders WHERE shipped_date < order_date
"""


def customer_table_alter(
    spark: SparkSession, data_dir: str, name: str = "customer_directory"
) -> DataFrame:
    """Create a customer catalog table, evolve its schema, append new sign-ups and return the table."""
    customers, changes = read_tables(
        spark, data_dir, "retail_customers", "customer_changes"
    )
    folder = create_work_folder(spark, "directory")
    create_table(spark, name, customers.schema, f"{folder}/first")
    customers.write.insertInto(name)

    column_renames = {"state": "state_code"}
    reshape_table(
        spark, name, f"{folder}/reshaped", rename=column_renames, drop=["phone"]
    )
    add_columns(spark, name, "created_at timestamp")

    sign_ups = changes.where(col("op") == "I").join(customers, "customer_id", "anti")
    new_customers = get_earliest_per_key(sign_ups, ["customer_id"], ["change_seq"])
    conformed = new_customers.withColumnsRenamed(
        column_renames | {"changed_at": "created_at"}
    )
    conformed.select(*spark.table(name).columns).write.insertInto(name)
    return spark.table(name)


CUSTOMER_TABLE_ALTER_SQL = """
    SELECT customer_id, first_name, last_name, email, city, state AS state_code, NULL::TIMESTAMP AS created_at
    FROM retail_customers
    UNION ALL SELECT customer_id, first_name, last_name, email, city, state, timezone('UTC', changed_at)
    FROM customer_changes ANTI JOIN retail_customers USING (customer_id) WHERE op = 'I'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq) = 1
"""
