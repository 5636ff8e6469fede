"""Helpers for running streaming queries and replaying recorded feeds through them."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.batches import split_by_time
from spokehouse.plans.materialize import scratch, create_work_folder
from spokehouse.sources.files import create_file_stream_reader
from spokehouse.sources.folders import Folder
from spokehouse.sources.landing import LandingZone
from spokehouse.sources.literals import create_empty_df
from spokehouse.sources.stored import SERIES_SEPARATOR
from spokehouse.sources.tables import SCHEMAS
from spokehouse.sources.topics import read_kafka

Result = TypeVar("Result")

KAFKA_SCHEME = "kafka://"

# Default number of time-ordered chunks (waves) that a recorded feed is split into for replay.
WAVES = 3

FILES_PER_BATCH = 10_000
RECORDS_PER_BATCH = 50_000_000


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    max_files: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they appear in a directory, oldest first."""
    return create_file_stream_reader(spark, schema, max_files).parquet(input_dir)


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    max_files: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream topic records from ``kafka://<servers>`` or from a directory of Parquet files.

    If ``max_files`` is None, each micro-batch reads all available data, regardless of the source type.
    """
    if source.startswith(KAFKA_SCHEME):
        return read_kafka(
            spark,
            source.removeprefix(KAFKA_SCHEME),
            topic,
            max_files and RECORDS_PER_BATCH,
        )
    return read_parquet_stream(spark, source, SCHEMAS["topic_records"], max_files)


def run_micro_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> None:
    """Pass each micro-batch to ``handler`` with a batch ID that is stable across replays.

    Processes all available data or, given a ``trigger_interval`` such as '1 minute', runs until stopped.
    The batch ID includes the query ID, so batches under a new checkpoint are not mistaken for replays.
    If no data has ever arrived, ``handler`` receives one empty batch so that it creates its tables.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with scratch(spark):
            handler(
                batch_df,
                f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}{SERIES_SEPARATOR}{batch_number}",
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    writer.start().awaitTermination()
    if not Folder(spark, checkpoint).names("commits"):
        handler(create_empty_df(spark, stream.schema), "no-input")


def replay_records(
    records: DataFrame, consume: Callable[[str], Result], waves: int = WAVES
) -> Result:
    """Write records to a new directory in chunks ordered by ``arrived_at``, calling ``consume`` after each."""
    input_dir = create_work_folder(records.sparkSession, "inbox")
    for chunk in split_by_time(records, "arrived_at", waves):
        chunk.write.mode("append").parquet(input_dir)
        result = consume(input_dir)
    return result


def replay_files(
    files: DataFrame, consume: Callable[[LandingZone], Result], waves: int = WAVES
) -> Result:
    """Land archived files in a new zone in chunks ordered by ``landed_at``, calling ``consume`` after each."""
    zone = LandingZone(
        files.sparkSession, create_work_folder(files.sparkSession, "landing")
    )
    for chunk in split_by_time(files, "landed_at", waves):
        zone.land(chunk)
        result = consume(zone)
    return result
