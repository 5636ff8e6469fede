"""Streaming jobs that load stock price files into a table or publish them to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, pmod, struct, to_json

from spokehouse.operators.dedupe import get_latest_per_key
from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.feeds import CSV_LAYOUTS, FILE_ORDER, csv_field_names
from spokehouse.sources.landing import LandingZone, archived_files
from spokehouse.sources.raw_text_sql import csv_feed
from spokehouse.sources.records import (
    unusable,
    filter_valid_records,
    with_validation_errors,
)
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.topics import write_kafka
from spokehouse.streaming.runner import (
    KAFKA_SCHEME,
    WAVES,
    replay_files,
    run_micro_batches,
)

FEED = "stock_prices"
PRICE_FIELDS = csv_field_names(FEED)
PRICE_TOPIC = "daily_prices"


class PriceFileConsumer:
    """Maintain one row per symbol and trade date, taken from the latest file that contains it."""

    def __init__(self, zone: LandingZone, warehouse: str):
        self.zone = zone
        self.prices = StoredTable(
            zone.spark, f"{warehouse}/daily_prices", partition_by="trade_date"
        )
        self.quarantine = StoredTable(zone.spark, f"{warehouse}/quarantine")
        self.run_log = StoredTable(zone.spark, f"{warehouse}/run_log")

    def apply(self, arrivals: DataFrame, batch_id: str) -> None:
        """Upsert the valid records from a batch of files, quarantine the rest and log record counts per file."""
        records = with_validation_errors(
            self.zone.records(FEED, arrivals),
            missing_symbol=col("symbol").isNull(),
            missing_date=col("trade_date").isNull(),
        )
        with cached(records):
            run_concurrently(
                self.zone.spark,
                lambda: self.prices.upsert(
                    filter_valid_records(records).select(*PRICE_FIELDS, *FILE_ORDER),
                    _get_latest_prices,
                    batch_id,
                ),
                lambda: self.quarantine.append(
                    unusable(records, "file_path", "line_no"), batch_id
                ),
                lambda: self.run_log.append(
                    _count_records_per_file(arrivals, records).withColumn(
                        "batch", lit(batch_id)
                    ),
                    batch_id,
                ),
            )

    def result(self) -> DataFrame:
        return self.prices.read().select(*PRICE_FIELDS, "file_path")


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    return get_latest_per_key(prices, ["symbol", "trade_date"], FILE_ORDER)


def _count_records_per_file(arrivals: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.groupBy("file_path").agg(
        count("*").alias("records"), count("problem").alias("unusable")
    )
    return arrivals.select("file_path").join(counts, "file_path", "left").fillna(0)


def ingest_price_files(
    zone: LandingZone, warehouse: str, every: str | None = None
) -> DataFrame:
    """Incrementally load new price files and return the daily prices table."""
    job = PriceFileConsumer(zone, warehouse)
    run_micro_batches(
        zone.stream_arrivals(FEED), job.apply, f"{warehouse}/checkpoint", every
    )
    return job.result()


def stream_price_file_ingest(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Replay the archived price files incrementally and return the daily prices."""
    warehouse = create_work_folder(spark, "prices")
    return replay_files(
        archived_files(spark, data_dir, FEED),
        lambda zone: ingest_price_files(zone, warehouse),
        waves,
    )


STREAM_PRICE_FILE_INGEST_SQL = f"""
    SELECT {", ".join(PRICE_FIELDS)}, file_path FROM ({csv_feed(FEED)})
    WHERE well_formed AND symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, file_path DESC,
        open_price DESC, high_price DESC, low_price DESC, close_price DESC, volume DESC) = 1
"""


def build_price_messages(records: DataFrame, partitions: int) -> DataFrame:
    """Build one JSON message per valid price record with a non-null symbol, keyed and partitioned by symbol."""
    prices = filter_valid_records(records).where(col("symbol").isNotNull())
    return prices.select(
        lit(PRICE_TOPIC).alias("topic"),
        pmod(F.hash("symbol"), lit(partitions)).alias("topic_partition"),
        col("symbol").alias("record_key"),
        to_json(struct(*PRICE_FIELDS), {"ignoreNullFields": "false"}).alias(
            "record_value"
        ),
    )


def publish_prices(
    zone: LandingZone,
    target: str,
    checkpoint: str,
    partitions: int = 12,
    every: str | None = None,
) -> None:
    """Publish records from new price files: exactly once to a stored table, at least once to ``kafka://<servers>``."""

    def publish_batch(arrivals: DataFrame, batch_id: str) -> None:
        messages = build_price_messages(zone.records(FEED, arrivals), partitions)
        if target.startswith(KAFKA_SCHEME):
            write_kafka(messages, target.removeprefix(KAFKA_SCHEME))
        else:
            StoredTable(zone.spark, target).append(messages, batch_id)

    run_micro_batches(zone.stream_arrivals(FEED), publish_batch, checkpoint, every)


def stream_price_producer(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Publish the archived price files, then read back and decode the messages."""
    topic_dir = create_work_folder(spark, "topic")
    checkpoint = create_work_folder(spark, "checkpoint")
    replay_files(
        archived_files(spark, data_dir, FEED),
        lambda zone: publish_prices(zone, topic_dir, checkpoint),
        waves,
    )
    messages = StoredTable(spark, topic_dir).read()
    decoded = messages.withColumn("price", from_json("record_value", CSV_LAYOUTS[FEED]))
    return decoded.select(
        *messages.columns, "price.trade_date", "price.close_price", "price.volume"
    )


# The published messages, excluding the implementation-specific topic_partition and record_value columns.
PUBLISHED_PRICES_SQL = f"""
    SELECT 'daily_prices' AS topic, symbol AS record_key, trade_date, close_price, volume
    FROM ({csv_feed(FEED)}) WHERE well_formed AND symbol IS NOT NULL
"""
