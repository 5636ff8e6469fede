"""Customer dimensions and point-in-time views built from the customer change log."""

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.operators.batches import split_by_time
from spokehouse.operators.changes import apply_changes, diff_tables
from spokehouse.plans.materialize import create_work_folder
from spokehouse.sources.dimensions import (
    Scd1Dimension,
    Scd2Dimension,
    SnapshotDimension,
)
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import CUSTOMER_ATTRIBUTES, read_tables

KEY = "customer_id"
ADDRESS = ("city", "state")
EXTRACT_DATES = tuple(date(2020, month, 1) for month in (1, 2, 3, 4))

ATTRIBUTES_SQL = ", ".join(CUSTOMER_ATTRIBUTES)

# The initial customers as inserts with no sequence number, combined with the change log.
FULL_LOG_SQL = """
    SELECT DISTINCT * REPLACE (timezone('UTC', changed_at) AS changed_at) FROM customer_changes
    UNION ALL BY NAME SELECT *, 'I' AS op FROM retail_customers
"""
IS_LAST_CHANGE_SQL = "row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC NULLS LAST) = 1"

# Query template for the SCD Type 2 versions of the ``tracked`` columns.
VERSIONS_SQL = f"""
    SELECT *, changed_at AS valid_from, lead(changed_at) OVER along AS valid_to,
        count(*) FILTER (op <> 'D') OVER along AS version_no
    FROM (
        SELECT *, CASE WHEN op <> 'D' THEN [{{tracked}}] END AS seen FROM ({FULL_LOG_SQL})
        QUALIFY seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY customer_id ORDER BY change_seq NULLS FIRST)
    ) WINDOW along AS (PARTITION BY customer_id ORDER BY change_seq NULLS FIRST) QUALIFY op <> 'D'
"""


def read_customers_and_changes(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return read_tables(spark, source_dir, "retail_customers", "customer_changes")


def update_current_customers(
    customers: DataFrame, changes: DataFrame, table: str
) -> DataFrame:
    """Merge a batch of changes into the SCD Type 1 dimension, initialized from ``customers``, and return it."""
    dimension = Scd1Dimension(customers.sparkSession, table, KEY, CUSTOMER_ATTRIBUTES)
    dimension.start(customers)
    dimension.apply(changes)
    return dimension.read()


def customer_scd1(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Apply the change log in batches and return the SCD Type 1 dimension, including tombstones."""
    customers, changes = read_customers_and_changes(spark, data_dir)
    table = create_work_folder(spark, "customers")
    for batch in split_by_time(changes, "arrived_at", batches):
        dimension = update_current_customers(customers, batch, table)
    return dimension


CUSTOMER_SCD1_SQL = f"""
    SELECT customer_id, {", ".join(f"CASE WHEN op <> 'D' THEN {a} END AS {a}" for a in CUSTOMER_ATTRIBUTES)},
        op = 'D' AS is_deleted, change_seq AS last_seq
    FROM ({FULL_LOG_SQL}) QUALIFY {IS_LAST_CHANGE_SQL}
"""


def update_customer_history(
    customers: DataFrame, changes: DataFrame, table: str, batch: str, check: bool = True
) -> DataFrame:
    """Apply a named batch of changes to the SCD Type 2 history, initialized from ``customers``, and return it."""
    history = Scd2Dimension(customers.sparkSession, table, KEY, CUSTOMER_ATTRIBUTES)
    history.start(customers)
    history.apply(changes, batch)
    if check:
        history.check(batch)
    return history.read()


def customer_scd2(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Apply the change log in batches and return the SCD Type 2 history, validated after the last batch."""
    customers, changes = read_customers_and_changes(spark, data_dir)
    table = create_work_folder(spark, "history")
    for batch_no, batch in enumerate(split_by_time(changes, "arrived_at", batches), 1):
        history = update_customer_history(
            customers, batch, table, f"batch-{batch_no}", check=batch_no >= batches
        )
    return history


CUSTOMER_SCD2_SQL = f"""
    SELECT customer_id, version_no, {ATTRIBUTES_SQL}, valid_from, valid_to, valid_to IS NULL AS is_current
    FROM ({VERSIONS_SQL.format(tracked=ATTRIBUTES_SQL)})
"""


def snapshot_addresses(extract: DataFrame, table: str, taken_on: date) -> DataFrame:
    """Update the address history from a full customer extract and return it."""
    history = SnapshotDimension(extract.sparkSession, table, KEY, ADDRESS)
    history.apply(extract, taken_on)
    return history.read()


def customer_monthly_snapshots(
    spark: SparkSession, data_dir: str, extract_dates: Sequence[date] = EXTRACT_DATES
) -> DataFrame:
    """Build the address history from snapshots taken at the start of each extract date (UTC)."""
    customers, changes = read_customers_and_changes(spark, data_dir)
    table = create_work_folder(spark, "snapshots")
    for day in sorted(extract_dates):
        prior_changes = changes.where(
            col("changed_at") < datetime.combine(day, time(), timezone.utc)
        )
        history = snapshot_addresses(
            apply_changes(customers.select(KEY, *ADDRESS), prior_changes, KEY),
            table,
            day,
        )
    return history


CUSTOMER_MONTHLY_SNAPSHOTS_SQL = f"""
    WITH extracts AS (
        SELECT *, CASE WHEN op <> 'D' THEN [city, state] END AS seen
        FROM (SELECT *, make_date(2020, unnest([1, 2, 3, 4]), 1) AS taken_on FROM ({FULL_LOG_SQL}))
        WHERE changed_at IS NULL OR changed_at < taken_on
        QUALIFY row_number() OVER (PARTITION BY customer_id, taken_on ORDER BY change_seq DESC NULLS LAST) = 1
    ), turns AS (
        FROM extracts QUALIFY seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY customer_id ORDER BY taken_on)
    )
    SELECT customer_id, taken_on AS valid_from,
        lead(taken_on) OVER (PARTITION BY customer_id ORDER BY taken_on) AS valid_to, city, state
    FROM turns QUALIFY op <> 'D'
"""


def restore_customers(
    customers: DataFrame, changes: DataFrame, instant: datetime, output: str
) -> DataFrame:
    """Write and return the customer table as of ``instant`` (inclusive)."""
    restored = StoredTable(customers.sparkSession, output)
    restored.replace(
        apply_changes(customers, changes.where(col("changed_at") <= instant), KEY)
    )
    return restored.read()


def customers_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2020, 2, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the customer table restored to a point in time."""
    return restore_customers(
        *read_customers_and_changes(spark, data_dir),
        instant,
        create_work_folder(spark, "restored"),
    )


CUSTOMERS_AS_OF_SQL = f"""
    SELECT customer_id, {ATTRIBUTES_SQL} FROM ({FULL_LOG_SQL})
    WHERE changed_at IS NULL OR changed_at <= TIMESTAMP '2020-02-15' QUALIFY {IS_LAST_CHANGE_SQL} AND op <> 'D'
"""


def customer_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes from applying the change log to the customer table."""
    customers, changes = read_customers_and_changes(spark, data_dir)
    return diff_tables(customers, apply_changes(customers, changes, KEY), [KEY])


CUSTOMER_TABLE_DIFF_SQL = f"""
    WITH new AS (
        SELECT customer_id, {ATTRIBUTES_SQL} FROM ({FULL_LOG_SQL}) QUALIFY {IS_LAST_CHANGE_SQL} AND op <> 'D'
    )
    SELECT customer_id,
        CASE WHEN old.customer_id IS NULL THEN 'insert' WHEN new.customer_id IS NULL THEN 'delete'
            ELSE 'update' END AS action,
        {", ".join(f"{side}.{a} AS {side}_{a}" for side in ("old", "new") for a in CUSTOMER_ATTRIBUTES)}
    FROM retail_customers old FULL JOIN new USING (customer_id)
    WHERE action <> 'update' OR {" OR ".join(f"old.{a} IS DISTINCT FROM new.{a}" for a in CUSTOMER_ATTRIBUTES)}
"""
