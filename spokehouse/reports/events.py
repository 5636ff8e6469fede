"""Reports on the recorded message topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit

from spokehouse.operators.missing import fill_gaps
from spokehouse.operators.running import KeyedWindow, running_max
from spokehouse.plans.materialize import materialize
from spokehouse.sources.raw_text_sql import EVENTS_SQL
from spokehouse.sources.records import filter_valid_records
from spokehouse.sources.tables import read_table
from spokehouse.sources.topics import (
    ALLOWED_LATENESS_MINUTES,
    POSITION_COLUMNS,
    SENSORS,
    decode_values,
    delay_micros,
    is_late,
)


def late_out_of_order_events(
    spark: SparkSession,
    data_dir: str,
    allowed_lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
) -> DataFrame:
    """Return late events, flagged as out of order if a newer event with the same topic and key arrived first."""
    records = read_table(spark, data_dir, "topic_records")
    events = materialize(
        filter_valid_records(
            decode_values(records, "ts timestamp", required=("ts",))
        ).distinct()
    )
    # Break arrival-time ties by event time so simultaneous arrivals do not mark each other as out of order.
    arrival_order = ["arrived_at", "ts", "topic_partition", "record_offset"]
    windowed = KeyedWindow.of(
        events, ["topic", "record_key"], arrival_order
    ).with_columns(newest=running_max("ts"))
    is_out_of_order = col("record_key").isNotNull() & (col("newest") > col("ts"))
    return windowed.rows.where(is_late(allowed_lateness_minutes)).select(
        *POSITION_COLUMNS,
        "record_key",
        "ts",
        "arrived_at",
        call_function("div", delay_micros(), lit(1000)).alias("delay_ms"),
        is_out_of_order.alias("out_of_order"),
    )


LATE_OUT_OF_ORDER_EVENTS_SQL = f"""
    WITH events AS MATERIALIZED ({EVENTS_SQL})
    SELECT topic, topic_partition, record_offset, record_key, ts, arrived_at,
        (epoch_us(arrived_at) - epoch_us(ts)) // 1000 AS delay_ms,
        EXISTS (
            FROM events other WHERE other.topic = late.topic AND other.record_key = late.record_key
                AND other.ts > late.ts AND other.arrived_at < late.arrived_at
        ) AS out_of_order
    FROM events late WHERE arrived_at > ts + INTERVAL 1 HOUR
"""


def sensor_gap_fill(
    spark: SparkSession, data_dir: str, drop_missing: bool = False
) -> DataFrame:
    """Impute missing sensor readings three ways: zero fill, per-sensor mean and forward fill.

    With ``drop_missing``, only the messages that have a reading are returned.
    """
    messages = filter_valid_records(
        SENSORS.decode(read_table(spark, data_dir, "topic_records"))
    )
    readings = messages.select(
        "topic_partition", "record_offset", "sensor_id", "ts", "reading"
    ).distinct()
    if drop_missing:
        readings = readings.dropna(subset=["reading"])
    filled = fill_gaps(
        materialize(readings),
        ["sensor_id"],
        ["ts", "topic_partition", "record_offset"],
        "reading",
    )
    return filled.withColumnRenamed("constant_filled", "zero_filled")


SENSOR_GAP_FILL_SQL = f"""
    SELECT topic_partition, record_offset, sensor_id, ts, reading,
        coalesce(reading, 0)::DECIMAL(10, 1) AS zero_filled,
        coalesce(reading::DOUBLE, avg(reading) OVER (PARTITION BY sensor_id)) AS mean_filled,
        last_value(reading IGNORE NULLS)
            OVER (PARTITION BY sensor_id ORDER BY ts, topic_partition, record_offset) AS last_filled
    FROM ({EVENTS_SQL}) WHERE topic = 'city_sensors' AND sensor_id IS NOT NULL AND ts IS NOT NULL
"""
