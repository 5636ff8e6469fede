"""Deduplicate customers by merging repeat sign-ups into the original record."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, min_by

from spokehouse.operators.constraints import ConstraintViolation, RowCountMismatch
from spokehouse.operators.dedupe import find_duplicates
from spokehouse.plans.materialize import create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import read_table

KEY = "customer_id"
MATCH_COLUMNS = ["first_name", "last_name", "phone"]
CUSTOMERS = "retail_customers"
# Tables that reference customers, keyed by the name of their count column in the result.
REFERENCING_TABLES = {"orders": "retail_orders", "requests": "loyalty_requests"}


def merge_customer_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deduplicate stored customers by name and phone, keeping the lowest ID and remapping references to it.

    The ID mapping is written first and the customers last, so the next run resumes an interrupted merge and
    no row ever references a deleted customer. Returns the customers with their counts of merged records,
    orders and loyalty requests.
    """
    customers, id_map = (
        StoredTable(spark, f"{warehouse}/{name}") for name in (CUSTOMERS, "merged_ids")
    )
    child_tables = {
        label: StoredTable(spark, f"{warehouse}/{name}")
        for label, name in REFERENCING_TABLES.items()
    }

    if not id_map.exists() or id_map.batches[-1] in customers.batches:
        duplicates = find_duplicates(
            customers.read().dropna(subset=MATCH_COLUMNS),
            MATCH_COLUMNS,
            KEY,
            "surviving_id",
        )
        if not (id_map.exists() and duplicates.isEmpty()):
            id_map.append(
                duplicates.select(KEY, "surviving_id"),
                f"merge-{len(id_map.batches) + 1}",
            )
    if (batch := id_map.batches[-1]) not in customers.batches:
        mappings = id_map.read_batch(batch)
        run_concurrently(
            spark,
            *(
                partial(_remap_customer_ids, table, mappings, batch)
                for table in child_tables.values()
            ),
        )
        customers.replace(_build_surviving_records(customers.read(), mappings), batch)

    related_rows = {"merged": id_map.read().select(col("surviving_id").alias(KEY))}
    related_rows |= {label: table.read() for label, table in child_tables.items()}
    result = customers.read().select(KEY, "email")
    for label, df in related_rows.items():
        result = result.join(df.groupBy(KEY).agg(count("*").alias(label)), KEY, "left")
    return result.fillna(0, list(related_rows))


def _remap_customer_ids(table: StoredTable, moves: DataFrame, merge: str) -> None:
    df = table.read()
    count_before = df.count()
    remapped = df.join(moves, KEY, "left").withColumn(
        KEY, coalesce("surviving_id", KEY)
    )
    table.replace(remapped.select(df.columns), merge)
    count_after, stale_count = (
        table.read()
        .join(moves, KEY, "left")
        .agg(count("*"), count("surviving_id"))
        .first()
    )
    if count_after != count_before:
        raise RowCountMismatch(
            f"{table.path} had {count_before} rows and now has {count_after}"
        )
    if stale_count:
        raise ConstraintViolation(
            f"{stale_count} rows of {table.path} name a customer who is to be deleted"
        )


def _build_surviving_records(customers: DataFrame, moves: DataFrame) -> DataFrame:
    """Drop duplicates, filling a surviving record's null email from its lowest-ID duplicate that has one."""
    candidates = customers.where(col("email").isNotNull()).join(moves, KEY)
    emails = (
        candidates.groupBy("surviving_id")
        .agg(min_by("email", KEY))
        .toDF(KEY, "other_email")
    )
    survivors = customers.join(moves, KEY, "anti").join(emails, KEY, "left")
    return survivors.withColumn("email", coalesce("email", "other_email")).select(
        customers.columns
    )


def customer_record_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge on copies of the tables and return customers with merged record, order and request counts."""
    warehouse = create_work_folder(spark, "merge")

    def copy_table(name: str) -> None:
        StoredTable(spark, f"{warehouse}/{name}").replace(
            read_table(spark, data_dir, name)
        )

    run_concurrently(
        spark,
        *(
            partial(copy_table, name)
            for name in (CUSTOMERS, *REFERENCING_TABLES.values())
        ),
    )
    return merge_customer_records(spark, warehouse)


CUSTOMER_RECORD_MERGE_SQL = """
    WITH records AS (
        SELECT customer_id AS own_id, email,
            if(first_name IS NULL OR last_name IS NULL OR phone IS NULL, customer_id,
                min(customer_id) OVER (PARTITION BY first_name, last_name, phone)) AS survivor,
            (SELECT count(*) FROM retail_orders o WHERE o.customer_id = c.customer_id) AS own_orders,
            (SELECT count(*) FROM loyalty_requests r WHERE r.customer_id = c.customer_id) AS own_requests
        FROM retail_customers c
    )
    SELECT survivor AS customer_id, first(email ORDER BY own_id) FILTER (email IS NOT NULL) AS email,
        count(*) - 1 AS merged, sum(own_orders)::BIGINT AS orders, sum(own_requests)::BIGINT AS requests
    FROM records GROUP BY survivor
"""
