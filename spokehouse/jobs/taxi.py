"""Process taxi trip files through bronze, silver and gold layers into daily metrics per pickup zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, unix_seconds, zeroifnull

from spokehouse.functions.money import MONEY_TYPE, mean_from_total
from spokehouse.operators.constraints import RowCountMismatch
from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.feeds import CSV_LAYOUTS, csv_field_names
from spokehouse.sources.landing import LandingZone, archived_files, restore_zone
from spokehouse.sources.ledger import FileLedger
from spokehouse.sources.raw_text_sql import csv_feed
from spokehouse.sources.records import (
    parse_csv,
    unusable,
    filter_valid_records,
    with_validation_errors,
)
from spokehouse.sources.stored import WriteDistribution, StoredTable

FEED = "taxi_trips"
TRIP_FIELDS = csv_field_names(FEED)


class TripLayers:
    """The trip medallion tables. Each layer is built from the previous one, only for the dates affected by a run."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.ledger = FileLedger(spark, f"{warehouse}/trip_files")
        self.bronze = StoredTable(spark, f"{warehouse}/bronze")
        self.quarantine = StoredTable(spark, f"{warehouse}/quarantine")
        self.silver = StoredTable(
            spark, f"{warehouse}/silver", partition_by="trip_date"
        )
        self.gold = StoredTable(
            spark,
            f"{warehouse}/gold",
            partition_by="trip_date",
            spread=WriteDistribution.BY_PARTITION,
        )

    def build_bronze(self, records: DataFrame, run_id: str) -> None:
        """Append every record to bronze as raw text, with its file path, line number and landing time."""
        self.bronze.append(records.drop("feed"), run_id)

    def build_silver(self, run_id: str) -> None:
        """Upsert valid trips into silver, typed and deduplicated. ``copies`` counts how often each was received."""
        records = with_validation_errors(
            parse_csv(self.bronze.read_batch(run_id), CSV_LAYOUTS[FEED]),
            missing_time=col("pickup_at").isNull() | col("dropoff_at").isNull(),
            missing_total=col("total_amount").isNull(),
            ends_before_start=col("dropoff_at") < col("pickup_at"),
            negative_total=col("total_amount") < 0,
        )
        with cached(records):
            self.quarantine.append(unusable(records, "file_path", "line_no"), run_id)
            trips = filter_valid_records(records).select(
                *TRIP_FIELDS,
                to_date("pickup_at").alias("trip_date"),
                lit(1).cast("bigint").alias("copies"),
            )
            self.silver.upsert(trips, _deduplicate_trips, run_id)

    def build_gold(self, run_id: str) -> None:
        """Recompute metrics and source ``records`` counts per pickup zone for the silver partitions the run rewrote."""
        duration_seconds = unix_seconds("dropoff_at") - unix_seconds("pickup_at")
        dates = self.silver.partitions_of(run_id)
        metrics_df = (
            self.silver.read_partitions(dates)
            .groupBy("trip_date", "pickup_zone")
            .agg(
                count("*").alias("trips"),
                F.sum("trip_distance").cast(MONEY_TYPE).alias("total_distance"),
                F.sum("total_amount").cast(MONEY_TYPE).alias("total_amount"),
                mean_from_total(F.sum(duration_seconds), count("*") * 60).alias(
                    "mean_minutes"
                ),
                F.sum("copies").alias("records"),
            )
        )
        self.gold.replace_partitions(dates, metrics_df, run_id)

    def reconcile(self, run_id: str | None = None) -> dict[str, int]:
        """Verify that the bronze row count equals the sum of silver rows, duplicates and quarantined rows.

        For a ``run_id`` that has not reached gold, only its own batches and date partitions are read: its silver
        delta is the current totals of those partitions minus the totals in gold. Without one, all data is audited.
        """
        if run_id is None:
            bronze_df, quarantine_df, totals_df = (
                self.bronze.read(),
                self.quarantine.read(),
                _totals(self.silver.read()),
            )
        else:
            dates = self.silver.partitions_of(run_id)
            bronze_df = self.bronze.read_batch(run_id)
            quarantine_df = self.quarantine.read_batch(run_id)
            totals_df = _totals(self.silver.read_partitions(dates))
            if self.gold.exists():
                totals_df = totals_df.union(
                    self.gold.read_partitions(dates).select(
                        -col("trips"), -col("records")
                    )
                )
        sums_df = totals_df.agg(
            *(zeroifnull(F.sum(name)) for name in totals_df.columns)
        )
        bronze_count, quarantine_count, (trip_count, valid_count) = run_concurrently(
            self.spark, bronze_df.count, quarantine_df.count, sums_df.first
        )
        counts = {
            "bronze": bronze_count,
            "silver": trip_count,
            "repeats": valid_count - trip_count,
            "quarantine": quarantine_count,
        }
        if bronze_count != valid_count + quarantine_count:
            raise RowCountMismatch(f"The trip layers do not add up: {counts}")
        return counts


def _totals(silver_df: DataFrame) -> DataFrame:
    return silver_df.select(lit(1).cast("bigint").alias("trips"), "copies")


def _deduplicate_trips(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*TRIP_FIELDS, "trip_date").agg(F.sum("copies").alias("copies"))


def refine_trips(zone: LandingZone, warehouse: str) -> DataFrame:
    """Resume any interrupted run, process new trip files through all layers, and return the gold table."""
    layers = TripLayers(zone.spark, warehouse)
    for run_id, landed_files in layers.ledger.open_runs(
        zone.arrivals(FEED), last_table=layers.gold
    ):
        layers.build_bronze(zone.raw_csv_records(landed_files), run_id)
        layers.build_silver(run_id)
        layers.reconcile(run_id)
        layers.build_gold(run_id)
    return layers.gold.read().drop("records")


def taxi_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all archived trip files and return the gold table."""
    return refine_trips(
        restore_zone(archived_files(spark, data_dir, FEED)),
        create_work_folder(spark, "trips"),
    )


TAXI_MEDALLION_SQL = f"""
    SELECT pickup_at::DATE AS trip_date, pickup_zone, count(*) AS trips, sum(trip_distance) AS total_distance,
        sum(total_amount) AS total_amount, avg(epoch(dropoff_at) - epoch(pickup_at)) / 60 AS mean_minutes
    FROM (SELECT DISTINCT * EXCLUDE (file_path, landed_at) FROM ({csv_feed(FEED)}))
    WHERE well_formed AND dropoff_at >= pickup_at AND total_amount >= 0 GROUP BY ALL
"""
