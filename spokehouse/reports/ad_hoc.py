"""Ad hoc Spark SQL queries over the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.macros import register_sales_macros
from spokehouse.sources.tables import SCHEMAS, read_tables

# These lookup tables are denormalized into the products table.
_LOOKUPS = {
    "brands": ("brand_id", "brand_name"),
    "categories": ("category_id", "category_name"),
}


def register_sources(spark: SparkSession, source_dir: str) -> None:
    """Register the SQL macros and temporary views for the source tables, ``brands`` and ``categories``."""
    tables = dict(zip(SCHEMAS, read_tables(spark, source_dir, *SCHEMAS)))
    for name, (key_col, label_col) in _LOOKUPS.items():
        tables[name] = (
            tables["products"]
            .dropna(subset=[key_col])
            .groupBy(key_col)
            .agg(F.max(label_col).alias(label_col))
        )
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_sales_macros(tables["order_items"])


def query(
    spark: SparkSession,
    source_dir: str,
    sql: str,
    bind: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query over the source tables. ``:name`` parameters are bound as values, preventing SQL injection."""
    register_sources(spark, source_dir)
    return spark.sql(sql, args=dict(bind or {}))
