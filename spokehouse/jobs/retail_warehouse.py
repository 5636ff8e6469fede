"""Load the retail database into catalog tables, with constraint validation and row count reconciliation."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.constraints import (
    Check,
    ConstraintViolation,
    ForeignKey,
    PrimaryKey,
    RowCountMismatch,
    Rule,
    failed,
    passed,
    enforce_constraints,
    with_first_violation,
)
from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.session import configure_session
from spokehouse.sources.catalog import create_namespace, create_table
from spokehouse.sources.literals import to_struct_type, create_values_df
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import SCHEMAS, table_path


@dataclass(frozen=True)
class TableSpec:
    """The source, name, primary key and row-level validation rules of a warehouse table."""

    source: str
    name: str
    key: Sequence[str]
    rules: Sequence[Rule] = ()


def _foreign_key(column: str, parent_table: str) -> ForeignKey:
    return ForeignKey(f"known_{column}", column, parent_table, column)


# Tables in load order. Foreign keys only reference tables in earlier tiers.
LOAD_TIERS = (
    (
        TableSpec("stores", "sales.stores", ["store_id"]),
        TableSpec("retail_customers", "sales.customers", ["customer_id"]),
        TableSpec("staffs", "sales.staffs", ["staff_id"]),
        TableSpec("products", "production.products", ["product_id"]),
    ),
    (
        TableSpec(
            "retail_orders",
            "sales.orders",
            ["order_id"],
            [
                _foreign_key("store_id", "sales.stores"),
                _foreign_key("customer_id", "sales.customers"),
                _foreign_key("staff_id", "sales.staffs"),
                Check("not_shipped_before_ordered", "shipped_date >= order_date"),
            ],
        ),
        TableSpec(
            "stocks",
            "production.stocks",
            ["store_id", "product_id"],
            [
                _foreign_key("store_id", "sales.stores"),
                _foreign_key("product_id", "production.products"),
            ],
        ),
    ),
    (
        TableSpec(
            "order_items",
            "sales.order_items",
            ["order_id", "item_id"],
            [
                _foreign_key("order_id", "sales.orders"),
                _foreign_key("product_id", "production.products"),
            ],
        ),
    ),
)
TABLES = [table for tier in LOAD_TIERS for table in tier]

VIEWS = {
    "sales.order_revenue": """
        SELECT order_id, order_date, store_id, customer_id, net_revenue
        FROM sales.orders JOIN (
            SELECT order_id, sum(quantity * list_price * (1 - discount)) AS net_revenue
            FROM sales.order_items GROUP BY order_id
        ) USING (order_id)
    """,
    # Brand and category names are denormalized into products. These two views support queries that join them by ID.
    "production.brands": """
        SELECT brand_id, max(brand_name) AS brand_name
        FROM production.products WHERE brand_id IS NOT NULL GROUP BY brand_id
    """,
    "production.categories": """
        SELECT category_id, max(category_name) AS category_name
        FROM production.products WHERE category_id IS NOT NULL GROUP BY category_id
    """,
}


def load_retail_warehouse(
    spark: SparkSession, source_dir: str, warehouse: str
) -> DataFrame:
    """Fully reload the seven tables and return the source, loaded and rejected row counts for each.

    A schema mismatch or primary key violation in any source aborts the load before
    any table is modified.
    """
    configure_session(spark)
    validated_dfs = run_concurrently(
        spark,
        *(
            partial(_read_validated_source, spark, source_dir, table)
            for table in TABLES
        ),
    )
    sources = {table.source: df for table, df in zip(TABLES, validated_dfs)}

    load_id = f"load-{uuid.uuid4().hex}"
    for namespace in ("sales", "production"):
        create_namespace(spark, namespace, warehouse)
    for table in TABLES:
        create_table(
            spark,
            table.name,
            SCHEMAS[table.source],
            f"{warehouse}/{table.name}/{load_id}",
        )

    counts = []
    for tier in LOAD_TIERS:
        counts += run_concurrently(
            spark, *(partial(_load_table, table, sources, warehouse) for table in tier)
        )
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    report = StoredTable(spark, f"{warehouse}/load_report")
    report.replace(
        create_values_df(
            spark,
            counts,
            "table_name string, offered bigint, loaded bigint, rejected bigint",
        )
    )
    return report.read()


def _read_validated_source(
    spark: SparkSession, source_dir: str, table: TableSpec
) -> DataFrame:
    df = spark.read.parquet(table_path(source_dir, table.source))
    expected_dtypes = {
        field.name: field.dataType.simpleString()
        for field in to_struct_type(SCHEMAS[table.source])
    }
    if dict(df.dtypes) != expected_dtypes:
        raise ConstraintViolation(
            f"{table.source} has the columns {dict(df.dtypes)}, not {expected_dtypes}"
        )
    enforce_constraints(df, [PrimaryKey(f"{table.source}_key", table.key)])
    return df.select(*expected_dtypes)


def _load_table(
    table: TableSpec, sources: Mapping[str, DataFrame], warehouse: str
) -> tuple[str, int, int, int]:
    source_df = sources[table.source]
    spark = source_df.sparkSession
    if table.rules:
        quarantine = StoredTable(spark, f"{warehouse}/quarantine/{table.source}")
        parent_dfs = {
            rule.parent: spark.table(rule.parent)
            for rule in table.rules
            if isinstance(rule, ForeignKey)
        }
        with cached(
            with_first_violation(source_df, table.rules, parent_dfs)
        ) as validated_df:
            passed(validated_df).write.insertInto(table.name)
            quarantine.replace(failed(validated_df))
        rejected_count = quarantine.read().count()
    else:
        source_df.write.insertInto(table.name)
        rejected_count = 0
    source_count, loaded_count = run_concurrently(
        spark, source_df.count, spark.table(table.name).count
    )
    if source_count != loaded_count + rejected_count:
        raise RowCountMismatch(
            f"Of {source_count} rows of {table.source}, {loaded_count} loaded and {rejected_count} did not"
        )
    return table.source, source_count, loaded_count, rejected_count


def retail_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source tables into a new retail warehouse and return the load report."""
    return load_retail_warehouse(spark, data_dir, create_work_folder(spark, "retail"))


RETAIL_WAREHOUSE_LOAD_SQL = """
    WITH orders_judged AS (
        SELECT order_id, store_id IN (SELECT store_id FROM stores)
            AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM retail_customers))
            AND (staff_id IS NULL OR staff_id IN (SELECT staff_id FROM staffs))
            AND (shipped_date IS NULL OR shipped_date >= order_date) AS passes
        FROM retail_orders
    ), judged AS (
        SELECT 'stores' AS table_name, true AS passes FROM stores
        UNION ALL SELECT 'retail_customers', true FROM retail_customers
        UNION ALL SELECT 'staffs', true FROM staffs
        UNION ALL SELECT 'products', true FROM products
        UNION ALL SELECT 'retail_orders', passes FROM orders_judged
        UNION ALL SELECT 'order_items', product_id IN (SELECT product_id FROM products)
            AND order_id IN (SELECT order_id FROM orders_judged WHERE passes) FROM order_items
        UNION ALL SELECT 'stocks', product_id IN (SELECT product_id FROM products)
            AND store_id IN (SELECT store_id FROM stores) FROM stocks
        UNION ALL SELECT unnest(
            ['stores', 'retail_customers', 'staffs', 'products', 'retail_orders', 'order_items', 'stocks']), NULL
    )
    SELECT table_name, count(passes) AS offered, count(*) FILTER (passes) AS loaded,
        count(*) FILTER (NOT passes) AS rejected
    FROM judged GROUP BY ALL
"""
