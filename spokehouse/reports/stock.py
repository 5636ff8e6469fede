"""Store inventory and unit sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from spokehouse.functions.labels import stock_band
from spokehouse.operators.joins import full_outer_join_as_structs
from spokehouse.operators.ranking import top_per_group
from spokehouse.operators.sales import SOLD_LINES_SQL, units_sold
from spokehouse.sources.tables import read_table, read_tables


def stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock level and status label per store and product, ordered by store and quantity."""
    return (
        read_table(spark, data_dir, "stocks")
        .orderBy("store_id", "quantity", "product_id")
        .withColumn("stock_status", stock_band(col("quantity")))
    )


STOCK_STATUS_SQL = """
    SELECT stocks.*, coalesce(band.label, 'Well Stocked') AS stock_status
    FROM stocks LEFT JOIN (VALUES (0, 0, 'Out of Stock'), (1, 10, 'Low Stock'), (11, 50, 'Sufficient'))
        AS band(low, high, label) ON quantity BETWEEN low AND high
    ORDER BY store_id, quantity NULLS FIRST, product_id
"""


def low_stock_view(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 3,
    view_name: str = "stock_overview",
) -> DataFrame:
    """Create a temp view of all stock with store and product names, and return the rows below ``threshold``."""
    stocks, stores, products = read_tables(
        spark, data_dir, "stocks", "stores", "products"
    )
    stocks.join(products, "product_id").join(stores, "store_id").select(
        "store_id",
        "product_id",
        "store_name",
        "product_name",
        "brand_name",
        "category_name",
        "quantity",
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name).where(col("quantity") < threshold)


LOW_STOCK_VIEW_SQL = """
    SELECT store_id, product_id, store_name, product_name, brand_name, category_name, quantity
    FROM stocks JOIN stores USING (store_id) JOIN products USING (product_id) WHERE quantity < 3
"""


def stock_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stock with units sold per store and product, keeping unmatched rows from both sides."""
    stocks, orders, lines = read_tables(
        spark, data_dir, "stocks", "retail_orders", "order_items"
    )
    presence = (
        when(col("sales").isNull(), "stock_only")
        .when(col("stock").isNull(), "sales_only")
        .otherwise("both")
    )
    return full_outer_join_as_structs(
        ["store_id", "product_id"], stock=stocks, sales=units_sold(orders, lines)
    ).select(
        "store_id",
        "product_id",
        "stock.quantity",
        col("sales.units").alias("units_sold"),
        presence.alias("presence"),
    )


STOCK_SALES_RECONCILIATION_SQL = f"""
    SELECT store_id, product_id, quantity, units_sold,
        CASE WHEN stocks.store_id IS NULL THEN 'sales_only' WHEN units_sold IS NULL THEN 'stock_only'
            ELSE 'both' END AS presence
    FROM stocks FULL JOIN (
        SELECT store_id, product_id, sum(quantity)::BIGINT AS units_sold FROM ({SOLD_LINES_SQL}) GROUP BY ALL
    ) USING (store_id, product_id)
"""


def store_best_sellers(spark: SparkSession, data_dir: str, top: int = 2) -> DataFrame:
    """Return each store's top products by units sold, including ties."""
    unit_sales = units_sold(
        *read_tables(spark, data_dir, "retail_orders", "order_items")
    )
    best_sellers = top_per_group(unit_sales, ["store_id"], "units", top, "sales_rank")
    return best_sellers.withColumnRenamed("units", "total_quantity")


STORE_BEST_SELLERS_SQL = f"""
    SELECT store_id, product_id, sum(quantity)::BIGINT AS total_quantity,
        (rank() OVER (PARTITION BY store_id ORDER BY sum(quantity) DESC))::INT AS sales_rank
    FROM ({SOLD_LINES_SQL}) GROUP BY store_id, product_id QUALIFY sales_rank <= 2
"""


def store_brand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold for every store and brand combination, with 0 for those without sales."""
    stores, products, orders, lines = read_tables(
        spark, data_dir, "stores", "products", "retail_orders", "order_items"
    )
    product_brands = products.select("product_id", "brand_name").where(
        col("brand_name").isNotNull()
    )
    brand_sales = (
        units_sold(orders, lines)
        .join(product_brands, "product_id")
        .groupBy("store_id", "brand_name")
        .agg(F.sum("units").alias("units"))
    )
    store_brands = stores.select("store_id", "store_name").crossJoin(
        product_brands.select("brand_name").distinct()
    )
    return store_brands.join(brand_sales, ["store_id", "brand_name"], "left").select(
        "store_id", "store_name", "brand_name", zeroifnull("units").alias("units")
    )


STORE_BRAND_GRID_SQL = f"""
    SELECT store_id, store_name, brand_name, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (SELECT *, unnest((SELECT list(DISTINCT brand_name) FROM products)) AS brand_name FROM stores)
        LEFT JOIN (FROM ({SOLD_LINES_SQL}) JOIN products USING (product_id)) USING (store_id, brand_name)
    WHERE brand_name IS NOT NULL GROUP BY ALL
"""
