"""Message topic definitions, event decoding and Kafka I/O."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, when

from spokehouse.session import configure_session
from spokehouse.sources.records import parse_json
from spokehouse.sources.tables import read_table

# Deduplication key: records that match on these columns are redeliveries of the same record.
POSITION_COLUMNS = ("topic", "topic_partition", "record_offset")

ALLOWED_LATENESS_MINUTES = 60


@dataclass(frozen=True)
class Topic:
    """A topic's JSON payload schema and the fields required for a valid event."""

    name: str
    layout: str
    required: tuple[str, ...]

    def recorded(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this topic's records from the ``topic_records`` table."""
        return read_table(spark, data_dir, "topic_records").where(
            col("topic") == self.name
        )

    def decode(self, records_df: DataFrame) -> DataFrame:
        """Filter records to this topic and decode them; see ``decode_values``."""
        return decode_values(
            records_df.where(col("topic") == self.name), self.layout, self.required
        )


TICKS = Topic(
    "stock_ticks",
    "symbol string, ts timestamp, price decimal(10,2), volume bigint",
    required=("symbol", "ts", "price"),
)
SENSORS = Topic(
    "city_sensors",
    "sensor_id string, district string, kind string, ts timestamp, reading decimal(10,1)",
    required=("sensor_id", "ts"),
)
READINGS = replace(SENSORS, required=(*SENSORS.required, "reading"))


def decode_values(
    records_df: DataFrame, schema_ddl: str, required: tuple[str, ...]
) -> DataFrame:
    """Replace ``record_value`` with its typed fields and ``problem``, keeping invalid payloads in ``raw_text``."""
    error_reason = when(~col("is_json"), "malformed_json")
    for name in required:
        error_reason = error_reason.when(
            col("document")[name].isNull(), f"missing_{name}"
        )
    raw_text = when(error_reason.isNotNull(), col("record_value"))
    metadata_columns = (name for name in records_df.columns if name != "record_value")
    return parse_json(records_df, "record_value", schema_ddl).select(
        *metadata_columns,
        "document.*",
        error_reason.alias("problem"),
        raw_text.alias("raw_text"),
    )


def delay_micros() -> Column:
    """Return the delay from event time to arrival time, in microseconds."""
    return unix_micros("arrived_at") - unix_micros("ts")


def is_late(allowed_minutes: int = ALLOWED_LATENESS_MINUTES) -> Column:
    """Return whether an event's delay exceeds the allowed lateness. A delay exactly at the limit is on time."""
    return delay_micros() > allowed_minutes * 60_000_000


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_records: int | None
) -> DataFrame:
    """Read a Kafka topic as a stream of records. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if max_records:
        options["maxOffsetsPerTrigger"] = str(max_records)
    return from_kafka_rows(
        configure_session(spark).readStream.format("kafka").options(**options).load()
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        "topic",
        col("partition").alias("topic_partition"),
        col("offset").alias("record_offset"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
        col("timestamp").alias("arrived_at"),
    )


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. Kafka itself routes equal keys to the same partition."""
    return messages_df.select(
        "topic", col("record_key").alias("key"), col("record_value").alias("value")
    )


def write_kafka(messages_df: DataFrame, bootstrap_servers: str) -> None:
    """Write messages to Kafka with at-least-once delivery."""
    to_kafka_rows(messages_df).write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()
