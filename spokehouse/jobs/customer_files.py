"""Cleaning of inbound customer extracts, and lossless exports."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    substring,
    substring_index,
    upper,
    when,
)

from spokehouse.functions.text import (
    extract_digits,
    empty_to_null,
    sanitize_partition_value,
    normalize_whitespace,
    normalize_email,
)
from spokehouse.plans.materialize import create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.formats import FORMATS
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import (
    CUSTOMER_ATTRIBUTES,
    SCHEMAS,
    read_table,
    table_path,
)

_PHONE_DIGITS, _AREA_CODE_DIGITS = 10, 3


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Normalize manually entered customer fields and derive the email domain and phone area code."""
    normalized = customers.withColumns(
        {name: normalize_whitespace(col(name)) for name in CUSTOMER_ATTRIBUTES}
    )
    parsed = normalized.withColumns(
        {
            "email": normalize_email(col("email")),
            "phone_digits": extract_digits(col("phone")),
        }
    )
    area_code = substring("phone_digits", 1, _AREA_CODE_DIGITS)
    return parsed.select(
        "customer_id",
        empty_to_null(concat_ws(" ", "first_name", "last_name")).alias("full_name"),
        "email",
        substring_index("email", "@", -1).alias("email_domain"),
        "phone_digits",
        when(length("phone_digits") == _PHONE_DIGITS, area_code).alias("area_code"),
        upper("city").alias("city"),
        upper("state").alias("state"),
    )


def clean_customer_extract(
    spark: SparkSession, extract: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite ``table`` with the standardized rows of a CSV, JSON or Parquet extract, and return it."""
    customers = (
        FORMATS[file_format].reader(spark, SCHEMAS["retail_customers"]).load(extract)
    )
    target_table = StoredTable(spark, table)
    target_table.replace(standardize_customers(customers))
    return target_table.read()


def customer_cleaning_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the customer table, then write and return the result."""
    return clean_customer_extract(
        spark,
        table_path(data_dir, "retail_customers"),
        create_work_folder(spark, "customers"),
    )


CUSTOMER_CLEANING_ETL_SQL = r"""
    WITH tidied AS (
        SELECT customer_id,
            nullif(trim(regexp_replace(COLUMNS(* EXCLUDE customer_id), '[ \t\r\n]+', ' ', 'g'), ' '), '')
        FROM retail_customers
    ), checked AS (
        SELECT * REPLACE (CASE WHEN regexp_full_match(email, '[^@]+@[^@]+') THEN lower(email) END AS email)
        FROM tidied
    )
    SELECT customer_id, coalesce(first_name || ' ' || last_name, first_name, last_name) AS full_name, email,
        string_split(email, '@')[2] AS email_domain,
        nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
        CASE WHEN len(phone_digits) = 10 THEN phone_digits[:3] END AS area_code,
        upper(city) AS city, upper(state) AS state
    FROM checked
"""


def export_table(
    rows: DataFrame,
    output: str,
    folders_by: str,
    file_formats: Sequence[str] = tuple(FORMATS),
) -> DataFrame:
    """Export the rows in each format, partitioned by ``folders_by``, then read back and union the exports."""
    partition_col = f"{folders_by}_folder"

    def export_and_read(format_name: str) -> DataFrame:
        target_table = StoredTable(
            rows.sparkSession,
            f"{output}/{format_name}",
            partition_col,
            file_format=FORMATS[format_name],
        )
        target_table.replace(
            rows.withColumn(partition_col, sanitize_partition_value(col(folders_by)))
        )
        return target_table.read().select(
            lit(format_name).alias("file_format"), *rows.columns
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            rows.sparkSession,
            *(partial(export_and_read, name) for name in file_formats),
        ),
    )


def customer_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customers as CSV, JSON and Parquet, partitioned by state, and read each export back."""
    return export_table(
        read_table(spark, data_dir, "retail_customers"),
        create_work_folder(spark, "export"),
        "state",
    )


CUSTOMER_EXPORT_ROUND_TRIP_SQL = (
    "SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM retail_customers"
)
