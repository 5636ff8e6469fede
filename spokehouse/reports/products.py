"""Reports on the product catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    col,
    count,
    desc,
    lit,
    nullifzero,
    pmod,
)

from spokehouse.functions.money import exceeds_mean, mean_price
from spokehouse.functions.text import matches_wildcards
from spokehouse.operators.joins import join_null_safe, left_join_skewed, anti_join
from spokehouse.operators.ordering import paginate, top_percent, with_global_row_number
from spokehouse.operators.quantified import compare_any_all
from spokehouse.operators.ranking import nth_per_group
from spokehouse.operators.running import KeyedWindow, previous_value
from spokehouse.operators.statistics import rescale
from spokehouse.sources.tables import read_table, read_tables

MOUNTAIN_BIKES = "Mountain Bikes"
ROAD_BIKES = "Road Bikes"

# Search terms that break a query if interpolated unescaped into a LIKE pattern or SQL text.
SPECIAL_CHARACTER_TERMS = ("100%", "Pro_X", "Rider's", "S\\M", "' OR '1'='1")


def _aggregate_category_prices(products: DataFrame) -> DataFrame:
    return products.groupBy("category_id").agg(
        F.sum("list_price").alias("price_total"), count("list_price").alias("priced")
    )


def midrange_recent_products(
    spark: SparkSession,
    data_dir: str,
    min_price: int = 500,
    max_price: int = 1500,
    model_years: Sequence[int] = (2019, 2020),
) -> DataFrame:
    """Return products in ``model_years`` priced from ``min_price`` to ``max_price`` inclusive, cheapest first."""
    return (
        read_table(spark, data_dir, "products")
        .where(
            col("list_price").between(min_price, max_price)
            & col("model_year").isin(*model_years)
        )
        .select("product_id", "product_name", "brand_id", "category_id", "list_price")
        .orderBy("list_price", "product_id")
    )


MIDRANGE_RECENT_PRODUCTS_SQL = """
    SELECT product_id, product_name, brand_id, category_id, list_price FROM products
    WHERE list_price BETWEEN 500 AND 1500 AND model_year IN (2019, 2020)
    ORDER BY list_price, product_id
"""


def product_catalog_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with a global row number, ordered by model year descending, then price ascending."""
    products = read_table(spark, data_dir, "products")
    catalog = products.select("product_id", "product_name", "model_year", "list_price")
    return with_global_row_number(
        catalog, [desc("model_year"), "list_price", "product_id"], "sort_position"
    )


PRODUCT_CATALOG_SORTED_SQL = """
    SELECT product_id, product_name, model_year, list_price,
        row_number() OVER (ORDER BY model_year DESC NULLS LAST, list_price NULLS FIRST, product_id)
            AS sort_position
    FROM products
    ORDER BY sort_position
"""


def catalog_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price list of products that have both a brand and a category, sorted by brand and name."""
    return (
        read_table(spark, data_dir, "products")
        .dropna(subset=["brand_name", "category_name"])
        .select(
            "product_id", "product_name", "list_price", "category_name", "brand_name"
        )
        .orderBy("brand_name", "product_name", "product_id")
    )


CATALOG_BY_BRAND_SQL = """
    SELECT product_id, product_name, list_price, category_name, brand_name FROM products
    WHERE brand_name IS NOT NULL AND category_name IS NOT NULL
    ORDER BY brand_name, product_name, product_id
"""


def category_products(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = (MOUNTAIN_BIKES, ROAD_BIKES),
) -> DataFrame:
    """Return products in ``categories``, sorted by name. An empty sequence matches any non-null category."""
    category = col("category_name")
    return (
        read_table(spark, data_dir, "products")
        .where(category.isin(*categories) if categories else category.isNotNull())
        .select("product_id", "product_name", "list_price", "category_name")
        .orderBy("product_name", "product_id")
    )


CATEGORY_PRODUCTS_SQL = """
    SELECT product_id, product_name, list_price, category_name FROM products
    WHERE category_name IN ('Mountain Bikes', 'Road Bikes')
    ORDER BY product_name, product_id
"""


def model_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per model year, sorted by year with nulls first."""
    products = read_table(spark, data_dir, "products")
    return (
        products.groupBy("model_year")
        .agg(count("*").alias("products"))
        .orderBy("model_year")
    )


MODEL_YEARS_SQL = """
    SELECT model_year, count(*) AS products FROM products GROUP BY ALL
    ORDER BY model_year NULLS FIRST
"""


def cheapest_five_percent(
    spark: SparkSession, data_dir: str, percent: float = 5
) -> DataFrame:
    """Return exactly the cheapest ``percent`` of products, rounding the row count up. Null prices sort first."""
    return top_percent(
        read_table(spark, data_dir, "products"),
        "list_price",
        percent,
        ties=["product_id"],
    )


CHEAPEST_FIVE_PERCENT_SQL = """
    SELECT * FROM products
    QUALIFY row_number() OVER (ORDER BY list_price NULLS FIRST, product_id) <= (count(*) OVER () + 19) // 20
    ORDER BY list_price NULLS FIRST, product_id
"""


def product_pages(
    spark: SparkSession,
    data_dir: str,
    first_page: int = 1,
    pages: int = 3,
    page_size: int = 10,
) -> DataFrame:
    """Paginate products by price descending. A first page of size five holds the five most expensive products."""
    products = read_table(spark, data_dir, "products").select(
        "product_id", "product_name", "list_price"
    )
    return paginate(
        products, [desc("list_price"), "product_id"], first_page, pages, page_size
    )


PRODUCT_PAGES_SQL = """
    SELECT ((sort_position + 9) // 10)::INT AS page_no, * FROM (
        SELECT row_number() OVER (ORDER BY list_price DESC NULLS LAST, product_id) AS sort_position,
            product_id, product_name, list_price
        FROM products
    ) WHERE sort_position <= 30
    ORDER BY sort_position
"""


def product_name_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = SPECIAL_CHARACTER_TERMS
) -> DataFrame:
    """Return products whose name contains a search term as a literal substring.

    The terms are bound as a query parameter to prevent SQL injection, and all are matched in a single scan.
    """
    return spark.sql(
        """
        SELECT term, product_id, product_name
        FROM {products} LATERAL VIEW explode(array_distinct(CAST(:terms AS ARRAY<STRING>))) AS term
        WHERE contains(product_name, term)
        """,
        args={"terms": array(*map(lit, terms))},
        products=read_table(spark, data_dir, "products"),
    )


PRODUCT_NAME_SEARCH_SQL = r"""
    SELECT * FROM (
        SELECT unnest(['100%', 'Pro_X', 'Rider''s', 'S\M', ''' OR ''1''=''1']) AS term, product_id, product_name
        FROM products
    ) WHERE strpos(product_name, term) > 0
"""


def product_wildcard_search(
    spark: SparkSession, data_dir: str, pattern: str = "* *Pro_?*"
) -> DataFrame:
    """Return products whose entire name matches ``pattern``: ``*`` matches any text and ``?`` any one character."""
    products = read_table(spark, data_dir, "products").select(
        "product_id", "product_name"
    )
    return products.where(matches_wildcards(col("product_name"), pattern))


PRODUCT_WILDCARD_SEARCH_SQL = """
    SELECT product_id, product_name FROM products WHERE regexp_matches(product_name, '(?s) .*Pro_.')
"""


def products_with_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join products to order lines, sorted by order. An unsold product gets one row with null order columns."""
    products, lines = read_tables(spark, data_dir, "products", "order_items")
    return left_join_skewed(
        products.select("product_id", "product_name"),
        lines.select("product_id", "order_id", "item_id"),
        "product_id",
    ).orderBy("order_id", "item_id", "product_id")


PRODUCTS_WITH_ORDER_LINES_SQL = """
    SELECT product_id, product_name, order_id, item_id FROM products LEFT JOIN order_items USING (product_id)
    ORDER BY order_id NULLS FIRST, item_id, product_id
"""


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no matching order line."""
    products, lines = read_tables(spark, data_dir, "products", "order_items")
    return anti_join(products, lines, "product_id").select("product_id", "product_name")


UNSOLD_PRODUCTS_SQL = "SELECT product_id, product_name FROM products ANTI JOIN order_items USING (product_id)"


def products_above_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced above the exact mean price of the catalogue."""
    products = read_table(spark, data_dir, "products")
    # A price in whole cents exceeds the mean if and only if it exceeds the mean rounded down to cents.
    total_cents = F.sum("list_price") * 100
    price_count = nullifzero(count("list_price"))
    floor_mean_cents = call_function(
        "div", total_cents - pmod(total_cents, price_count), price_count
    )
    is_above_mean = col("list_price") * 100 > products.agg(floor_mean_cents).scalar()
    return products.where(is_above_mean).select(
        "product_id", "product_name", "list_price"
    )


PRODUCTS_ABOVE_MEAN_PRICE_SQL = """
    SELECT product_id, product_name, list_price FROM products
    QUALIFY list_price::DECIMAL(24, 2) * count(list_price) OVER () > sum(list_price) OVER ()
"""


def products_above_category_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products priced above the exact mean of their category, with that mean rounded to cents."""
    products = read_table(spark, data_dir, "products").dropna(
        subset=["category_id", "list_price"]
    )
    total = col("price_total")
    price_count = col("priced")
    categories = _aggregate_category_prices(products).withColumn(
        "category_average", mean_price(total, price_count)
    )
    return (
        join_null_safe(products, categories, ["category_id"])
        .where(exceeds_mean(col("list_price"), total, price_count))
        .select(
            "product_id",
            "category_id",
            "product_name",
            "list_price",
            "category_average",
        )
    )


_CATEGORY_PRICES_SQL = """
    SELECT category_id, (sum(list_price) * 100)::HUGEINT AS cents, count(list_price) AS priced,
        (sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)))::BIGINT * 0.01 AS rounded_mean
    FROM products GROUP BY category_id
"""
PRODUCTS_ABOVE_CATEGORY_MEAN_SQL = f"""
    SELECT product_id, category_id, product_name, list_price, rounded_mean::DECIMAL(10, 2) AS category_average
    FROM products JOIN ({_CATEGORY_PRICES_SQL}) USING (category_id)
    WHERE (list_price * 100)::HUGEINT * priced > cents
"""


def category_mean_prices(
    spark: SparkSession, data_dir: str, premium_threshold: int = 1500
) -> DataFrame:
    """Compute the mean price per category and flag whether the unrounded mean exceeds ``premium_threshold``."""
    total = col("price_total")
    price_count = col("priced")
    return _aggregate_category_prices(read_table(spark, data_dir, "products")).select(
        "category_id",
        mean_price(total, price_count).alias("avg_price"),
        (total > price_count * premium_threshold).eqNullSafe(True).alias("is_premium"),
    )


CATEGORY_MEAN_PRICES_SQL = f"""
    SELECT category_id, rounded_mean::DECIMAL(10, 2) AS avg_price,
        coalesce(cents > 150000 * priced, false) AS is_premium
    FROM ({_CATEGORY_PRICES_SQL})
"""


def price_any_all(
    spark: SparkSession,
    data_dir: str,
    category: str = MOUNTAIN_BIKES,
    reference_category: str = ROAD_BIKES,
) -> DataFrame:
    """Flag whether each product in ``category`` costs more than any, and more than all, reference products.

    Reference products are those in ``reference_category`` with the same brand and model year.
    """
    products = read_table(spark, data_dir, "products")
    df, reference_df = (
        products.where(col("category_name") == name)
        for name in (category, reference_category)
    )
    return compare_any_all(
        df, reference_df, ["brand_id", "model_year"], "list_price", ">"
    ).select(
        "product_id",
        "list_price",
        col("any").alias("above_any"),
        col("all").alias("above_all"),
    )


PRICE_ANY_ALL_SQL = """
    SELECT own.product_id, own.list_price,
        CASE WHEN bool_or(own.list_price > rival.list_price) THEN true
            WHEN count(rival.product_id) = count(own.list_price > rival.list_price) THEN false END AS above_any,
        CASE WHEN bool_or(own.list_price <= rival.list_price) THEN false
            WHEN count(rival.product_id) = count(own.list_price > rival.list_price) THEN true END AS above_all
    FROM products own LEFT JOIN products rival
        ON rival.category_name = 'Road Bikes' AND rival.brand_id = own.brand_id
        AND rival.model_year = own.model_year
    WHERE own.category_name = 'Mountain Bikes' GROUP BY own.product_id, own.list_price
"""


def second_priciest_per_category(
    spark: SparkSession, data_dir: str, rank: int = 2
) -> DataFrame:
    """Return products with the nth-highest distinct price in each category (second-highest by default)."""
    products = read_table(spark, data_dir, "products")
    catalog = products.select("product_id", "category_id", "product_name", "list_price")
    return nth_per_group(catalog, ["category_id"], "list_price", rank, "price_rank")


SECOND_PRICIEST_PER_CATEGORY_SQL = """
    SELECT product_id, category_id, product_name, list_price,
        (dense_rank() OVER (PARTITION BY category_id ORDER BY list_price DESC))::INT AS price_rank
    FROM products WHERE list_price IS NOT NULL QUALIFY price_rank = 2
"""


def next_lower_price(
    spark: SparkSession, data_dir: str, skip_ties: bool = True
) -> DataFrame:
    """Return each product with the next lower price in its category, sorted by category, then price descending.

    If ``skip_ties`` is false, use the price from the next row, which may equal the product's own price.
    """
    products = read_table(spark, data_dir, "products").select(
        "product_id", "category_id", "product_name", "list_price"
    )

    def with_lower_price(df: DataFrame, *order_columns: str) -> DataFrame:
        window = KeyedWindow.of(df, ["category_id"], order_columns)
        return window.with_columns(next_lower_price=previous_value("list_price")).rows

    if skip_ties:
        prices = with_lower_price(
            products.select("category_id", "list_price").distinct(), "list_price"
        )
        result = join_null_safe(products, prices, ["category_id", "list_price"])
    else:
        with_tiebreaker = products.withColumn("reverse_id", bitwise_not("product_id"))
        result = with_lower_price(with_tiebreaker, "list_price", "reverse_id").drop(
            "reverse_id"
        )
    return result.orderBy("category_id", desc("list_price"), "product_id")


NEXT_LOWER_PRICE_SQL = """
    SELECT product_id, category_id, product_name, list_price,
        max(list_price) OVER (PARTITION BY category_id ORDER BY list_price NULLS FIRST
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS next_lower_price
    FROM products
    ORDER BY category_id NULLS FIRST, list_price DESC NULLS LAST, product_id
"""


def product_price_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min-max scaled values (0..1) and z-scores for each product's price and model year."""
    scaled = rescale(
        read_table(spark, data_dir, "products"), price="list_price", year="model_year"
    )
    return scaled.select(
        "product_id", "price_minmax", "price_zscore", "year_minmax", "year_zscore"
    )


PRODUCT_PRICE_SCALING_SQL = """
    SELECT product_id,
        (p - min(p) OVER ()) / nullif(max(p) OVER () - min(p) OVER (), 0) AS price_minmax,
        (p - avg(p) OVER ()) / nullif(stddev_samp(p) OVER (), 0) AS price_zscore,
        (y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0) AS year_minmax,
        (y - avg(y) OVER ()) / nullif(stddev_samp(y) OVER (), 0) AS year_zscore
    FROM (SELECT product_id, (list_price * 100)::DOUBLE AS p, model_year::DOUBLE AS y FROM products)
"""
