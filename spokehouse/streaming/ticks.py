"""Consumers of the stock market topic: a tick table and OHLC price bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, window, zeroifnull

from spokehouse.functions.dates import hour_partition_value
from spokehouse.plans.materialize import create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.raw_text_sql import EVENTS_SQL
from spokehouse.sources.records import unusable, filter_valid_records
from spokehouse.sources.stored import WriteDistribution, StoredTable
from spokehouse.sources.topics import POSITION_COLUMNS, TICKS
from spokehouse.streaming.consumer import TopicConsumer
from spokehouse.streaming.runner import WAVES, replay_records

TICK_COLUMNS = (
    "topic_partition",
    "record_offset",
    "symbol",
    "ts",
    "price",
    "volume",
    "arrived_at",
)


class TickConsumer(TopicConsumer):
    """Append valid ticks to a table partitioned by event date, and invalid records to a dead-letter table."""

    topic = TICKS

    def __init__(self, spark: SparkSession, warehouse: str):
        super().__init__(spark, warehouse)
        self.ticks = StoredTable(
            spark,
            f"{warehouse}/ticks",
            partition_by="event_date",
            spread=WriteDistribution.AS_IS,
        )
        self.dead_letters = StoredTable(spark, f"{warehouse}/dead_letters")

    def process(self, records: DataFrame, batch_id: str) -> None:
        ticks = filter_valid_records(records).select(
            *TICK_COLUMNS, to_date("ts").alias("event_date")
        )
        run_concurrently(
            self.spark,
            lambda: self.ticks.append(ticks, batch_id),
            lambda: self.dead_letters.append(
                unusable(records, *POSITION_COLUMNS, "record_key", "arrived_at"),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.ticks.read().drop("event_date")


def consume_ticks(
    spark: SparkSession, source: str, warehouse: str, every: str | None = None
) -> DataFrame:
    """Append new ticks from a topic to the tick table and return the table."""
    return TickConsumer(spark, warehouse).consume(source, every)


def stream_tick_consumer(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Replay the recorded topic and return the tick table."""
    return replay_records(
        TICKS.recorded(spark, data_dir),
        TickConsumer(spark, create_work_folder(spark, "ticks")).consume,
        waves,
    )


STREAM_TICK_CONSUMER_SQL = f"""
    SELECT {", ".join(TICK_COLUMNS)} FROM ({EVENTS_SQL})
    WHERE topic = 'stock_ticks' AND symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
"""


class PriceBarConsumer(TopicConsumer):
    """Maintain open, high, low and close (OHLC) bars per symbol, updating them for arbitrarily late ticks.

    Each bar stores its first and last tick, so a new tick can be merged in as a single-tick bar.
    The table therefore holds all streaming state; a batch rewrites only the affected hourly partitions.
    """

    topic = TICKS

    def __init__(self, spark: SparkSession, warehouse: str, width: str = "5 minutes"):
        super().__init__(spark, warehouse)
        self.width = width
        self.bars = StoredTable(spark, f"{warehouse}/bars", partition_by="hour")

    def process(self, records: DataFrame, batch_id: str) -> None:
        tick = struct("ts", "topic_partition", "record_offset", "price")
        single_tick_bars = filter_valid_records(records).select(
            "symbol",
            window("ts", self.width)["start"].alias("window_start"),
            tick.alias("first_tick"),
            tick.alias("last_tick"),
            col("price").alias("high_price"),
            col("price").alias("low_price"),
            lit(1).cast("bigint").alias("ticks"),
            zeroifnull("volume").alias("volume"),
        )
        self.bars.upsert(
            single_tick_bars.withColumn("hour", hour_partition_value("window_start")),
            _merge_bars,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.bars.read().select(
            "symbol",
            "window_start",
            col("first_tick.price").alias("open_price"),
            "high_price",
            "low_price",
            col("last_tick.price").alias("close_price"),
            "ticks",
            "volume",
        )


def _merge_bars(bars: DataFrame) -> DataFrame:
    aggregations = {
        "first_tick": F.min,
        "last_tick": F.max,
        "high_price": F.max,
        "low_price": F.min,
        "ticks": F.sum,
        "volume": F.sum,
    }
    return bars.groupBy("symbol", "window_start", "hour").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def keep_price_bars(
    spark: SparkSession,
    source: str,
    warehouse: str,
    width: str = "5 minutes",
    every: str | None = None,
) -> DataFrame:
    """Merge new ticks from a topic into the price bar table and return the table."""
    return PriceBarConsumer(spark, warehouse, width).consume(source, every)


def stream_price_bars(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Replay the recorded topic and return the five-minute price bars."""
    return replay_records(
        TICKS.recorded(spark, data_dir),
        PriceBarConsumer(spark, create_work_folder(spark, "bars")).consume,
        waves,
    )


STREAM_PRICE_BARS_SQL = f"""
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
        first(price ORDER BY ts, topic_partition, record_offset) AS open_price, max(price) AS high_price,
        min(price) AS low_price, last(price ORDER BY ts, topic_partition, record_offset) AS close_price,
        count(*) AS ticks, coalesce(sum(volume), 0)::BIGINT AS volume
    FROM ({STREAM_TICK_CONSUMER_SQL}) GROUP BY ALL
"""
