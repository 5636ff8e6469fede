"""Change data capture (CDC) for the customer table: a live replica, and SCD Type 1 and Type 2 dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.jobs.customer_history import (
    ADDRESS,
    CUSTOMER_SCD1_SQL,
    KEY,
    VERSIONS_SQL,
    read_customers_and_changes,
)
from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.dimensions import Scd1Dimension, Scd2Dimension
from spokehouse.sources.tables import CUSTOMER_ATTRIBUTES, SCHEMAS
from spokehouse.streaming.runner import (
    WAVES,
    read_parquet_stream,
    replay_records,
    run_micro_batches,
)


def replicate_customers(
    snapshot: DataFrame, source: str, warehouse: str, every: str | None = None
) -> DataFrame:
    """Apply new CDC files to a replica initialized from ``snapshot`` and return its non-deleted rows."""
    spark = snapshot.sparkSession
    replica = Scd1Dimension(spark, f"{warehouse}/replica", KEY, CUSTOMER_ATTRIBUTES)
    replica.start(snapshot)

    def apply_changes(changes: DataFrame, batch_id: str) -> None:
        with cached(changes):
            replica.apply(changes, batch_id)

    run_micro_batches(
        read_parquet_stream(spark, source, SCHEMAS["customer_changes"]),
        apply_changes,
        f"{warehouse}/checkpoint",
        every,
    )
    return replica.live_rows()


def stream_cdc_replica(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Replay the change log incrementally and return the resulting replica."""
    customers, changes = read_customers_and_changes(spark, data_dir)
    warehouse = create_work_folder(spark, "replica")
    return replay_records(
        changes,
        lambda input_dir: replicate_customers(customers, input_dir, warehouse),
        waves,
    )


STREAM_CDC_REPLICA_SQL = (
    f"SELECT * EXCLUDE (is_deleted) FROM ({CUSTOMER_SCD1_SQL}) WHERE NOT is_deleted"
)


class CustomerDimensions:
    """An SCD Type 1 dimension of all attributes and an SCD Type 2 address history, built from one change table."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.current = Scd1Dimension(
            spark, f"{warehouse}/current", KEY, CUSTOMER_ATTRIBUTES
        )
        self.addresses = Scd2Dimension(spark, warehouse, KEY, ADDRESS)

    def start(self, customers: DataFrame) -> None:
        run_concurrently(
            self.spark,
            lambda: self.current.start(customers),
            lambda: self.addresses.start(customers),
        )

    def apply(self, changes: DataFrame, batch_id: str) -> None:
        """Update both dimensions. Each table tracks its committed batches, so a failure between writes is safe."""
        logged_changes = self.addresses.record(changes, batch_id)
        run_concurrently(
            self.spark,
            lambda: self.current.apply(logged_changes, batch_id),
            lambda: self.addresses.repair(batch_id),
        )

    def result(self) -> DataFrame:
        """Return every address version with the customer's current email."""
        emails = self.current.live_rows().select(
            KEY, col("email").alias("current_email")
        )
        return self.addresses.read().drop("is_current").join(emails, KEY, "left")


def capture_customer_changes(
    customers: DataFrame, source: str, warehouse: str, every: str | None = None
) -> DataFrame:
    """Apply new CDC files to both dimensions, initialized from ``customers``, and return the address history."""
    spark = customers.sparkSession
    dimensions = CustomerDimensions(spark, warehouse)
    dimensions.start(customers)
    changes = read_parquet_stream(spark, source, SCHEMAS["customer_changes"])
    run_micro_batches(changes, dimensions.apply, f"{warehouse}/checkpoint", every)
    return dimensions.result()


def stream_customer_dimensions(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Replay the change log incrementally and return the address history with current emails."""
    customers, changes = read_customers_and_changes(spark, data_dir)
    warehouse = create_work_folder(spark, "dimensions")
    return replay_records(
        changes,
        lambda input_dir: capture_customer_changes(customers, input_dir, warehouse),
        waves,
    )


STREAM_CUSTOMER_DIMENSIONS_SQL = f"""
    SELECT customer_id, version_no, versions.city, versions.state, valid_from, valid_to,
        latest.email AS current_email
    FROM ({VERSIONS_SQL.format(tracked="city, state")}) versions JOIN ({CUSTOMER_SCD1_SQL}) latest USING (customer_id)
"""
