"""Consumers of the city sensor topic: sliding-window statistics, and hourly counts with late data handling."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_trunc,
    greatest,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    window,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from spokehouse.functions.money import mean_from_total
from spokehouse.functions.text import sanitize_partition_value
from spokehouse.operators.joins import join_null_safe
from spokehouse.plans.materialize import create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.raw_text_sql import EVENTS_SQL
from spokehouse.sources.records import unusable, filter_valid_records
from spokehouse.sources.stored import SERIES_SEPARATOR, WriteDistribution, StoredTable
from spokehouse.sources.topics import (
    ALLOWED_LATENESS_MINUTES,
    POSITION_COLUMNS,
    READINGS,
    SENSORS,
    is_late,
)
from spokehouse.streaming.consumer import TopicConsumer
from spokehouse.streaming.runner import (
    FILES_PER_BATCH,
    WAVES,
    read_topic,
    replay_records,
    run_micro_batches,
)

_MESSAGES_SQL = f"FROM ({EVENTS_SQL}) WHERE topic = 'city_sensors' AND sensor_id IS NOT NULL AND ts IS NOT NULL"
_READING_TOTAL_TYPE = DecimalType(38, 1)


class SensorStatisticsConsumer(TopicConsumer):
    """Store readings and maintain their count, mean and maximum per district, kind and sliding window.

    The statistics are stored as partial aggregates, so arbitrarily late readings can be merged in.
    """

    topic = READINGS

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        width: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, warehouse)
        self.width, self.slide = width, slide
        self.readings = StoredTable(
            spark, f"{warehouse}/readings", partition_by="day", then_by="kind_folder"
        )
        self.unusable = StoredTable(spark, f"{warehouse}/unusable_messages")
        self.statistics = StoredTable(
            spark,
            f"{warehouse}/statistics",
            partition_by="day",
            spread=WriteDistribution.AS_IS,
        )

    def process(self, records: DataFrame, batch_id: str) -> None:
        readings = filter_valid_records(records).drop("topic", "record_key")
        with_partition_columns = readings.withColumns(
            {"day": to_date("ts"), "kind_folder": sanitize_partition_value(col("kind"))}
        )
        windowed = readings.select(
            "district",
            "kind",
            window("ts", self.width, self.slide)["start"].alias("window_start"),
            lit(1).cast("bigint").alias("readings"),
            col("reading").cast(_READING_TOTAL_TYPE).alias("total"),
            col("reading").alias("max_reading"),
        ).withColumn("day", to_date("window_start"))
        run_concurrently(
            self.spark,
            lambda: self.readings.append(with_partition_columns, batch_id),
            lambda: self.unusable.append(
                unusable(records, *POSITION_COLUMNS, "arrived_at"), batch_id
            ),
            lambda: self.statistics.upsert(windowed, _merge_statistics, batch_id),
        )

    def result(self) -> DataFrame:
        mean = mean_from_total(col("total"), col("readings")).alias("mean_reading")
        return self.statistics.read().select(
            "district", "kind", "window_start", "readings", mean, "max_reading"
        )


def _merge_statistics(statistics: DataFrame) -> DataFrame:
    return statistics.groupBy("district", "kind", "window_start", "day").agg(
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.max("max_reading").alias("max_reading"),
    )


def keep_sensor_statistics(
    spark: SparkSession, source: str, warehouse: str, every: str | None = None
) -> DataFrame:
    """Merge new readings from a topic into the sliding-window statistics and return the result."""
    return SensorStatisticsConsumer(spark, warehouse).consume(source, every)


def stream_city_sensor_stats(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Replay the recorded topic and return the one-hour sliding-window statistics."""
    consumer = SensorStatisticsConsumer(spark, create_work_folder(spark, "sensors"))
    return replay_records(SENSORS.recorded(spark, data_dir), consumer.consume, waves)


STREAM_CITY_SENSOR_STATS_SQL = f"""
    SELECT district, kind, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start,
        count(*) AS readings, avg(reading) AS mean_reading, max(reading) AS max_reading
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back {_MESSAGES_SQL} AND reading IS NOT NULL) GROUP BY ALL
"""


class HourlyCountConsumer(TopicConsumer):
    """Count messages per ``key`` and hourly window, and route late messages to a separate table.

    Lateness is based on each message's own arrival time, so it is independent of batch boundaries. A window is
    closed and its count finalized once the latest arrival time reaches the window end plus the allowed lateness.
    This is checked only after all available data is processed, since the batches of one run are not time-ordered.
    If a lagging source later delivers an on-time message for a closed window, it is counted in ``stragglers``.
    """

    topic = SENSORS

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        key: str = "sensor_id",
        allowed_lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    ):
        super().__init__(spark, warehouse)
        self.hour = [key, "window_start"]
        self.allowed_minutes = allowed_lateness_minutes
        self.open_hours = StoredTable(spark, f"{warehouse}/open_hours")
        self.closed_hours = StoredTable(spark, f"{warehouse}/closed_hours")
        self.stragglers = StoredTable(spark, f"{warehouse}/stragglers")
        self.too_late = StoredTable(spark, f"{warehouse}/too_late")

    def process(self, records: DataFrame, batch_id: str) -> None:
        messages = filter_valid_records(records).withColumn(
            "window_start", date_trunc("hour", "ts")
        )
        is_too_late = is_late(self.allowed_minutes)
        run_concurrently(
            self.spark,
            lambda: self.too_late.append(messages.where(is_too_late), batch_id),
            lambda: self._count(
                messages.where(~is_too_late), self._latest_arrival(records), batch_id
            ),
        )

    def consume(
        self,
        source: str,
        every: str | None = None,
        max_files: int | None = FILES_PER_BATCH,
    ) -> DataFrame:
        """Consume the topic and close expired windows.

        With a trigger interval (``every``), each batch reads all available data and then closes expired windows.
        """

        def process_batch(records: DataFrame, batch_id: str) -> None:
            self.apply(records, batch_id)
            if every:
                self.close_hours()

        stream = read_topic(
            self.spark, source, self.topic.name, None if every else max_files
        )
        run_micro_batches(stream, process_batch, f"{self.warehouse}/checkpoint", every)
        self.close_hours()
        return self.result()

    def close_hours(self, ended: bool = False) -> None:
        """Finalize the windows past their allowed lateness, or all open windows if the stream has ``ended``."""
        self._complete_closing()
        latest_arrival = self.open_hours.properties["latest_arrival"]
        cutoff_micros = (
            None
            if ended or latest_arrival is None
            else latest_arrival - (60 + self.allowed_minutes) * 60_000_000
        )
        self.open_hours.set_properties(
            closing=[f"closing{SERIES_SEPARATOR}{uuid.uuid4().hex}", cutoff_micros]
        )
        self._complete_closing()

    def result(self) -> DataFrame:
        """Return the on-time counts of closed windows alongside the late message counts."""
        late_messages = self.too_late.read().select(
            *self.hour, lit(1).alias("too_late")
        )
        return (
            self.closed_hours.read()
            .unionByName(self.stragglers.read())
            .unionByName(late_messages, allowMissingColumns=True)
            .groupBy(*self.hour)
            .agg(
                zeroifnull(F.sum("on_time")).alias("on_time"),
                count("too_late").alias("too_late"),
            )
        )

    def _latest_arrival(self, records: DataFrame) -> int | None:
        previous_max = lit(self.open_hours.properties.get("latest_arrival")).cast(
            "bigint"
        )
        return records.agg(
            greatest(F.max(unix_micros("arrived_at")), previous_max)
        ).first()[0]

    def _count(
        self, on_time_messages: DataFrame, latest_arrival: int | None, batch_id: str
    ) -> None:
        self._complete_closing()
        counts = on_time_messages.select(
            *self.hour, lit(1).cast("bigint").alias("on_time")
        )
        if self.open_hours.exists():
            counts = counts.unionByName(self.open_hours.read())
        counts = counts.groupBy(*self.hour).agg(F.sum("on_time").alias("on_time"))
        self.open_hours.replace(counts, batch_id, {"latest_arrival": latest_arrival})

    def _complete_closing(self) -> None:
        """Finish any pending close recorded on ``open_hours``. That table is updated last, so retries are safe."""
        if not (pending_close := self.open_hours.properties.get("closing")):
            return
        (batch_id, cutoff_micros), counts, window_start = (
            pending_close,
            self.open_hours.read(),
            col("window_start"),
        )
        is_expired = (
            lit(True)
            if cutoff_micros is None
            else window_start <= timestamp_micros(lit(cutoff_micros))
        )
        expired_windows = counts.where(is_expired)
        closed_windows = (
            self.closed_hours.read() if self.closed_hours.exists() else counts.limit(0)
        )
        closed_windows = closed_windows.where(
            window_start >= expired_windows.agg(F.min(window_start)).scalar()
        )
        self.stragglers.append(
            join_null_safe(expired_windows, closed_windows, self.hour, "semi"), batch_id
        )
        self.closed_hours.append(
            join_null_safe(expired_windows, closed_windows, self.hour, "anti"), batch_id
        )
        self.open_hours.replace(counts.where(~is_expired), properties={"closing": None})


def count_sensor_messages(
    spark: SparkSession,
    source: str,
    warehouse: str,
    key: str = "sensor_id",
    ended: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Count new messages per hour and ``key`` (sensor_id, district or kind). If ``ended``, close all windows."""
    consumer = HourlyCountConsumer(spark, warehouse, key)
    consumer.consume(source, every)
    if ended:
        consumer.close_hours(ended=True)
    return consumer.result()


def _replay_hourly_counts(
    spark: SparkSession, data_dir: str, key: str, waves: int
) -> DataFrame:
    consumer = HourlyCountConsumer(spark, create_work_folder(spark, "hourly"), key)
    replay_records(SENSORS.recorded(spark, data_dir), consumer.consume, waves)
    consumer.close_hours(ended=True)
    return consumer.result()


def stream_late_readings(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Replay the recorded topic and return the final on-time and late counts per sensor and hour."""
    return _replay_hourly_counts(spark, data_dir, "sensor_id", waves)


def stream_district_counts(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Replay the recorded topic and return the final on-time and late counts per district and hour."""
    return _replay_hourly_counts(spark, data_dir, "district", waves)


_HOURLY_SQL = f"""
    date_trunc('hour', ts) AS window_start,
    count(*) FILTER (arrived_at <= ts + INTERVAL 1 HOUR) AS on_time,
    count(*) FILTER (arrived_at > ts + INTERVAL 1 HOUR) AS too_late
    {_MESSAGES_SQL} GROUP BY ALL
"""
STREAM_LATE_READINGS_SQL = f"SELECT sensor_id, {_HOURLY_SQL}"
STREAM_DISTRICT_COUNTS_SQL = f"SELECT district, {_HOURLY_SQL}"
