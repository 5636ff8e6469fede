"""Source tables and their declared schemas. Each is stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import configure_session

CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "phone", "email", "city", "state")
_CUSTOMER_SCHEMA = "customer_id bigint, " + ", ".join(
    f"{name} string" for name in CUSTOMER_ATTRIBUTES
)

SCHEMAS = {
    "stores": "store_id bigint, store_name string, state string",
    "retail_customers": _CUSTOMER_SCHEMA,
    "staffs": (
        "staff_id bigint, first_name string, last_name string, email string, manager_id bigint, "
        "department string, salary decimal(10,2)"
    ),
    "products": (
        "product_id bigint, product_name string, brand_id bigint, brand_name string, "
        "category_id bigint, category_name string, model_year int, list_price decimal(10,2)"
    ),
    "retail_orders": (
        "order_id bigint, customer_id bigint, order_status int, order_date date, shipped_date date, "
        "store_id bigint, staff_id bigint"
    ),
    "order_items": (
        "order_id bigint, item_id bigint, product_id bigint, quantity int, list_price decimal(10,2), "
        "discount decimal(4,2)"
    ),
    "stocks": "store_id bigint, product_id bigint, quantity int",
    "loyalty_requests": (
        "request_id bigint, batch_id bigint, card_number bigint, customer_id bigint, points int, "
        "tier string, join_date date"
    ),
    "customer_changes": (
        f"change_seq bigint, op string, {_CUSTOMER_SCHEMA}, changed_at timestamp, arrived_at timestamp"
    ),
    "bank_transactions": (
        "txn_id bigint, account_id bigint, user_id bigint, txn_type string, amount decimal(10,2), "
        "transaction_date date, memo string, loaded_at timestamp"
    ),
    "topic_records": (
        "topic string, topic_partition int, record_offset bigint, record_key string, "
        "record_value string, arrived_at timestamp"
    ),
    "landed_files": "file_path string, feed string, landed_at timestamp, body string",
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read source tables with their declared schemas, which avoids schema inference from Parquet footers."""
    configure_session(spark)
    return [
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
        for name in names
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]
