"""Delete rows from the retail tables while enforcing foreign key constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spokehouse.operators.constraints import ForeignKey
from spokehouse.operators.joins import has_match
from spokehouse.plans.materialize import create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.literals import create_values_df
from spokehouse.sources.related import DeleteRestricted, RelatedTables
from spokehouse.sources.tables import read_table

TABLES = ("retail_customers", "retail_orders", "order_items", "products", "stocks")

# A product referenced by order items cannot be deleted (ON DELETE RESTRICT). All other foreign keys cascade.
FOREIGN_KEYS = (
    (
        "retail_orders",
        ForeignKey(
            "known_customer",
            "customer_id",
            "retail_customers",
            "customer_id",
            cascades=True,
        ),
    ),
    (
        "order_items",
        ForeignKey(
            "known_order", "order_id", "retail_orders", "order_id", cascades=True
        ),
    ),
    (
        "order_items",
        ForeignKey("known_product", "product_id", "products", "product_id"),
    ),
    (
        "stocks",
        ForeignKey(
            "known_product", "product_id", "products", "product_id", cascades=True
        ),
    ),
)

_DELETE_RESULT_SCHEMA = "table_name string, outcome string, blocking bigint, deleted bigint, remaining bigint"


def store_related_tables(spark: SparkSession, source_dir: str, warehouse: str) -> None:
    """Write the five related retail tables and register their foreign keys. Existing tables are not overwritten."""
    related_tables = RelatedTables(spark, warehouse)
    missing_tables = (
        name for name in TABLES if not related_tables.table(name).exists()
    )
    run_concurrently(
        spark,
        *(
            partial(
                related_tables.table(name).replace, read_table(spark, source_dir, name)
            )
            for name in missing_tables
        ),
    )
    for child_table, foreign_key in FOREIGN_KEYS:
        related_tables.relate(child_table, foreign_key)


def delete_related_rows(
    spark: SparkSession, warehouse: str, table: str, where: str
) -> None:
    """Delete rows matching a SQL condition from a stored table, applying its cascade and restrict rules."""
    RelatedTables(spark, warehouse).delete(table, expr(where))


def retail_foreign_key_deletes(
    spark: SparkSession, data_dir: str, city: str = "Houston", model_year: int = 2016
) -> DataFrame:
    """Report the per-table effect of deleting a city's customers, a model year's products, then only its unsold ones."""
    related_tables = RelatedTables(spark, create_work_folder(spark, "related"))
    store_related_tables(spark, data_dir, related_tables.warehouse)
    is_target_year = col("model_year") == model_year

    def get_row_counts() -> list[int]:
        return run_concurrently(
            spark, *(related_tables.table(name).read().count for name in TABLES)
        )

    statements = (
        ("retail_customers", lambda: col("city") == city),
        ("products", lambda: is_target_year),
        (
            "products",
            lambda: is_target_year
            & ~has_match(related_tables.table("order_items").read(), "product_id"),
        ),
    )
    results, counts_after = [], get_row_counts()
    for statement_no, (table, build_condition) in enumerate(statements, 1):
        try:
            related_tables.delete(table, build_condition())
            outcome, blocking_counts = "applied", {}
        except DeleteRestricted as exc:
            outcome, blocking_counts = "refused", exc.blocking
        counts_before = counts_after
        counts_after = get_row_counts()
        for name, before, after in zip(TABLES, counts_before, counts_after):
            results.append(
                (
                    statement_no,
                    name,
                    outcome,
                    blocking_counts.get(name, 0),
                    before - after,
                    after,
                )
            )
    return create_values_df(
        spark, results, f"statement_no int, {_DELETE_RESULT_SCHEMA}"
    )


RETAIL_FOREIGN_KEY_DELETES_SQL = f"""
    WITH customers AS (
        SELECT customer_id, CASE city WHEN 'Houston' THEN 1 END AS gone_in FROM retail_customers
    ), sales AS (
        SELECT order_id, gone_in FROM retail_orders LEFT JOIN customers USING (customer_id)
    ), lines AS MATERIALIZED (
        SELECT product_id, gone_in, gone_in IS NULL AND model_year IS NOT DISTINCT FROM 2016 AS blocks
        FROM order_items LEFT JOIN sales USING (order_id) LEFT JOIN products USING (product_id)
    ), models AS (
        SELECT product_id, CASE WHEN model_year = 2016 AND product_id NOT IN (SELECT product_id FROM lines WHERE blocks)
            THEN if(EXISTS (FROM lines WHERE blocks), 3, 2) END AS gone_in
        FROM products
    ), fates AS (
        SELECT 'order_items' AS table_name, gone_in, blocks FROM lines
        UNION ALL SELECT 'retail_customers', gone_in, false FROM customers
        UNION ALL SELECT 'retail_orders', gone_in, false FROM sales
        UNION ALL SELECT 'products', gone_in, false FROM models
        UNION ALL SELECT 'stocks', gone_in, false FROM stocks LEFT JOIN models USING (product_id)
    )
    SELECT statement_no, table_name,
        if(statement_no = 2 AND EXISTS (FROM lines WHERE blocks), 'refused', 'applied') AS outcome,
        count(*) FILTER (statement_no = 2 AND blocks) AS blocking, count(*) FILTER (gone_in = statement_no) AS deleted,
        count(blocks) FILTER (gone_in IS NULL OR gone_in > statement_no) AS remaining
    FROM (SELECT statement_no, unnest({list(TABLES)}) AS table_name FROM (VALUES (1), (2), (3)) AS run(statement_no))
        LEFT JOIN fates USING (table_name)
    GROUP BY statement_no, table_name
"""
