"""Reports on customers and their contact details."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from spokehouse.functions.dates import in_year
from spokehouse.functions.text import full_name
from spokehouse.operators.dedupe import find_duplicates
from spokehouse.operators.joins import join_null_safe, semi_join, anti_join
from spokehouse.operators.sales import filter_lines_by_order_range, join_order_lines
from spokehouse.reports.products import MOUNTAIN_BIKES, ROAD_BIKES
from spokehouse.sources.tables import read_table, read_tables

NO_CONTACT = "No Contact Info"


def reachable_customers(
    spark: SparkSession, data_dir: str, state: str = "CA"
) -> DataFrame:
    """Return the customers in ``state`` who have a phone number on record."""
    return (
        read_table(spark, data_dir, "retail_customers")
        .where((col("state") == state) & col("phone").isNotNull())
        .select("customer_id", "first_name", "last_name", "city", "phone")
    )


REACHABLE_CUSTOMERS_SQL = """
    SELECT customer_id, first_name, last_name, city, phone FROM retail_customers
    WHERE state = 'CA' AND phone IS NOT NULL
"""


def customer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer states and cities, sorted, with the city count for each state."""
    locations = (
        read_table(spark, data_dir, "retail_customers")
        .select("state", "city")
        .distinct()
    )
    city_counts = locations.groupBy("state").agg(count("city").alias("state_cities"))
    return join_null_safe(locations, city_counts, ["state"]).orderBy("state", "city")


CUSTOMER_LOCATIONS_SQL = """
    SELECT state, city, count(city) OVER (PARTITION BY state) AS state_cities
    FROM retail_customers GROUP BY state, city
    ORDER BY state NULLS FIRST, city NULLS FIRST
"""


def customer_best_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers sorted by name. A missing phone falls back to the email, then to a placeholder."""
    contact = coalesce("phone", "email", lit(NO_CONTACT))
    return (
        read_table(spark, data_dir, "retail_customers")
        .orderBy("last_name", "first_name", "customer_id")
        .select(
            "customer_id",
            full_name().alias("full_name"),
            contact.alias("phone"),
            "email",
        )
    )


CUSTOMER_BEST_CONTACT_SQL = """
    SELECT customer_id, first_name || ' ' || last_name AS full_name,
        coalesce(phone, email, 'No Contact Info') AS phone, email
    FROM retail_customers
    ORDER BY last_name NULLS FIRST, first_name NULLS FIRST, customer_id
"""


def customer_contact_unpivot(
    spark: SparkSession, data_dir: str, keep_nulls: bool = False
) -> DataFrame:
    """Unpivot phone and email into one row per customer and contact channel."""
    customers = read_table(spark, data_dir, "retail_customers")
    contacts = customers.unpivot(
        "customer_id", ["phone", "email"], "channel", "contact"
    )
    return contacts if keep_nulls else contacts.where(col("contact").isNotNull())


CUSTOMER_CONTACT_UNPIVOT_SQL = """
    SELECT customer_id, channel, contact FROM retail_customers UNPIVOT (contact FOR channel IN (phone, email))
"""


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated names and emails of staff and customers."""
    staff, customers = (
        df.select("first_name", "last_name", "email")
        for df in read_tables(spark, data_dir, "staffs", "retail_customers")
    )
    return staff.union(customers).distinct()


CONTACT_LIST_SQL = """
    SELECT DISTINCT first_name, last_name, email FROM (FROM staffs UNION ALL BY NAME FROM retail_customers)
"""


def states_with_stores_and_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states that have both a store and customers. Null counts as a state."""
    stores, customers = read_tables(spark, data_dir, "stores", "retail_customers")
    return stores.select("state").intersect(customers.select("state").distinct())


STATES_WITH_STORES_AND_CUSTOMERS_SQL = (
    "SELECT state FROM stores INTERSECT SELECT state FROM retail_customers"
)


def customer_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union orders, loyalty requests and bank transactions into one log, keeping duplicates."""
    orders, loyalty_requests, transactions = read_tables(
        spark, data_dir, "retail_orders", "loyalty_requests", "bank_transactions"
    )
    return (
        orders.select(lit("order"), "order_id", "customer_id", "order_date")
        .union(
            loyalty_requests.select(
                lit("loyalty"), "card_number", "customer_id", "join_date"
            )
        )
        .union(
            transactions.select(lit("bank"), "txn_id", "user_id", "transaction_date")
        )
        .toDF("activity", "reference_id", "customer_id", "activity_date")
    )


CUSTOMER_ACTIVITY_LOG_SQL = """
    SELECT 'order' AS activity, order_id AS reference_id, customer_id, order_date AS activity_date
    FROM retail_orders
    UNION ALL SELECT 'loyalty', card_number, customer_id, join_date FROM loyalty_requests
    UNION ALL SELECT 'bank', txn_id, user_id, transaction_date FROM bank_transactions
"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who have never placed an order."""
    customers, orders = read_tables(
        spark, data_dir, "retail_customers", "retail_orders"
    )
    return anti_join(customers, orders, "customer_id").select(
        "customer_id", "first_name", "last_name"
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
    SELECT customer_id, first_name, last_name FROM retail_customers ANTI JOIN retail_orders USING (customer_id)
"""


def lapsed_bike_buyers(
    spark: SparkSession,
    data_dir: str,
    year: int = 2017,
    categories: Sequence[str] = (MOUNTAIN_BIKES, ROAD_BIKES),
) -> DataFrame:
    """Return the customers who bought from ``categories`` in ``year`` and placed no orders the following year."""
    customers, orders, lines, products = read_tables(
        spark, data_dir, "retail_customers", "retail_orders", "order_items", "products"
    )
    bikes = products.where(col("category_name").isin(*categories))
    orders_in_year = orders.where(in_year("order_date", year))
    purchases = join_order_lines(
        orders_in_year,
        filter_lines_by_order_range(orders_in_year, lines).join(
            bikes, "product_id", "semi"
        ),
    )
    buyers = semi_join(customers, purchases, "customer_id")
    lapsed_buyers = anti_join(
        buyers, orders.where(in_year("order_date", year + 1)), "customer_id"
    )
    return lapsed_buyers.select("customer_id", "first_name", "last_name", "email")


LAPSED_BIKE_BUYERS_SQL = """
    SELECT customer_id, first_name, last_name, email FROM retail_customers c
    WHERE EXISTS (
        FROM retail_orders o JOIN order_items USING (order_id) JOIN products USING (product_id)
        WHERE o.customer_id = c.customer_id AND year(order_date) = 2017
            AND category_name IN ('Mountain Bikes', 'Road Bikes')
    ) AND NOT EXISTS (FROM retail_orders o WHERE o.customer_id = c.customer_id AND year(order_date) = 2018)
"""


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer records that duplicate an earlier one by name and phone, with the first record's ID."""
    dedupe_keys = ["first_name", "last_name", "phone"]
    customers = read_table(spark, data_dir, "retail_customers").select(
        "customer_id", *dedupe_keys, "city"
    )
    return find_duplicates(
        customers, dedupe_keys, "customer_id", original="original_id"
    )


DUPLICATE_CUSTOMERS_SQL = """
    SELECT customer_id, first_name, last_name, phone, city,
        min(customer_id) OVER (PARTITION BY first_name, last_name, phone) AS original_id
    FROM retail_customers QUALIFY customer_id > original_id
"""
