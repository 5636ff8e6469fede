"""Base class for topic consumers that decode and process each record exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
)

from spokehouse.sources.stored import WriteDistribution, StoredTable
from spokehouse.sources.topics import POSITION_COLUMNS, Topic
from spokehouse.streaming.runner import FILES_PER_BATCH, read_topic, run_micro_batches


class TopicConsumer(ABC):
    """Deduplicate and decode each micro-batch, write it to a journal table and process it from there.

    A duplicate has the same topic position and arrival time as the original, so the journal lookup
    is limited to the batch's arrival time range. Unlike a state store, this lookup neither grows
    with the stream nor needs a watermark, which would drop late records. When the journal's earlier
    batches are compacted, only their positions and arrival times are retained.
    """

    topic: Topic

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.warehouse = warehouse
        self.journal = StoredTable(
            spark,
            f"{warehouse}/journal",
            partition_by="arrival_date",
            spread=WriteDistribution.AS_IS,
            when_merged=_null_content_columns,
        )

    @abstractmethod
    def process(self, records: DataFrame, batch_id: str) -> None:
        """Write the outputs for a batch of decoded, deduplicated records."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current state of the consumer's main output."""

    def consume(
        self,
        source: str,
        every: str | None = None,
        max_files: int | None = FILES_PER_BATCH,
    ) -> DataFrame:
        """Resume from the checkpoint and return the result; see ``read_topic`` and ``run_micro_batches``."""
        stream = read_topic(self.spark, source, self.topic.name, max_files)
        run_micro_batches(stream, self.apply, f"{self.warehouse}/checkpoint", every)
        return self.result()

    def apply(self, records: DataFrame, batch_id: str) -> None:
        """Write one micro-batch to the journal and process it. Replaying a batch completes any missing writes."""
        decoded = self.topic.decode(
            self._unseen(records).dropDuplicates(list(POSITION_COLUMNS))
        )
        self.journal.append(
            decoded.withColumn("arrival_date", to_date("arrived_at")), batch_id
        )
        self.process(self.journal.read_batch(batch_id).drop("arrival_date"), batch_id)

    def _unseen(self, records: DataFrame) -> DataFrame:
        if not self.journal.exists():
            return records
        arrival_micros = unix_micros("arrived_at")
        dates, *bounds = records.agg(
            collect_set(to_date("arrived_at")),
            F.min(arrival_micros),
            F.max(arrival_micros),
        ).first()
        if not dates:
            return records
        in_range = col("arrived_at").between(
            *(timestamp_micros(lit(bound)) for bound in bounds)
        )
        return records.join(
            self.journal.read_partitions(dates).where(in_range),
            list(POSITION_COLUMNS),
            "anti",
        )


def _null_content_columns(journal: DataFrame) -> DataFrame:
    content_fields = (
        field
        for field in journal.schema
        if field.name not in (*POSITION_COLUMNS, "arrived_at", "arrival_date")
    )
    return journal.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in content_fields}
    )
