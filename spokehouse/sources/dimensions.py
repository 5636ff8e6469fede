"""Slowly changing dimension (SCD) tables. See ``operators.changes`` for the change record schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.operators.changes import (
    changes_to_scd1_rows,
    apply_snapshot,
    build_initial_scd1_rows,
    build_initial_scd2_versions,
    build_snapshot_versions,
    get_states_to_replay,
    build_scd2_versions,
)
from spokehouse.operators.constraints import Unique, enforce_constraints
from spokehouse.operators.dedupe import get_latest_per_key
from spokehouse.plans.materialize import cached
from spokehouse.sources.keyed import KeyedTable
from spokehouse.sources.stored import WriteDistribution, StoredTable


class Scd1Dimension:
    """SCD Type 1 table with the latest state of each key. Batches are idempotent and may arrive out of order."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, attributes: Sequence[str]
    ):
        self.key, self.attributes = key, attributes
        self.table = KeyedTable(spark, path, [key])

    def start(self, df: DataFrame) -> None:
        self.table.start(build_initial_scd1_rows(df, self.key, self.attributes))

    def apply(self, changes: DataFrame, batch: str | None = None) -> None:
        changed_keys = changes.select(self.key).distinct()
        candidates = self.table.lookup(changed_keys).unionByName(
            changes_to_scd1_rows(changes, self.key, self.attributes)
        )
        self.table.put(
            get_latest_per_key(candidates, [self.key], ["last_seq"]),
            batch,
            changed_keys,
        )

    def read(self) -> DataFrame:
        """Return all rows, including tombstones."""
        return self.table.read()

    def live_rows(self) -> DataFrame:
        return self.read().where(~col("is_deleted")).drop("is_deleted")


class Scd2Dimension:
    """SCD Type 2 table with the full version history of each key and the change log it is derived from.

    Batches may arrive out of order. Each rewrites only the versions from its own changes onward.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, tracked: Sequence[str]
    ):
        self.key, self.tracked = key, tracked
        self.log = StoredTable(spark, f"{path}/changes")
        self.table = KeyedTable(spark, f"{path}/history", [key, "version_no"])

    def start(self, df: DataFrame) -> None:
        self.table.start(build_initial_scd2_versions(df, self.key, self.tracked))

    def record(self, changes: DataFrame, batch: str) -> DataFrame:
        """Drop exact duplicates from a batch, append it to the change log and return the logged rows."""
        self.log.append(changes.distinct(), batch)
        return self.log.read_batch(batch)

    def repair(self, batch: str) -> None:
        """Rebuild and upsert the versions affected by a logged batch.

        An additional change never reduces a key's version count, so no stored version has to be deleted.
        """
        batch_changes = self.log.read_batch(batch)
        replay_states = get_states_to_replay(
            self._versions_touched_by(batch),
            self.log.read(),
            batch_changes,
            self.key,
            self.tracked,
        )
        with cached(replay_states) as states, cached(
            build_scd2_versions(states, self.key)
        ) as versions:
            self.table.put(versions, batch)

    def apply(self, changes: DataFrame, batch: str) -> None:
        self.record(changes, batch)
        self.repair(batch)

    def check(self, batch: str) -> None:
        """Raise if any key in the batch has more than one open version."""
        enforce_constraints(
            self._versions_touched_by(batch).where("valid_to IS NULL"),
            [Unique("one_open_version", [self.key])],
        )

    def _versions_touched_by(self, batch: str) -> DataFrame:
        return self.table.lookup(self.log.read_batch(batch).select(self.key).distinct())

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .drop("opened_seq", "closed_seq")
            .withColumn("is_current", col("valid_to").isNull())
        )


class SnapshotDimension:
    """SCD Type 2 table for a source that only provides full snapshots.

    Versions are partitioned by ``valid_to``, so applying a snapshot reads and rewrites only the open versions.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, tracked: Sequence[str]
    ):
        self.key, self.tracked = key, tracked
        self.table = StoredTable(
            spark, path, partition_by="valid_to", spread=WriteDistribution.AS_IS
        )

    def apply(self, snapshot: DataFrame, snapshot_date: date) -> None:
        """Apply a snapshot. An already applied date is a no-op; any other out-of-order date raises ``ValueError``."""
        batch = snapshot_date.isoformat()
        applied_batches = self.table.batches
        if not applied_batches:
            self.table.replace(
                build_snapshot_versions(
                    snapshot, self.key, self.tracked, snapshot_date
                ),
                batch,
            )
        elif batch > applied_batches[-1]:
            versions = apply_snapshot(
                self.table.read_partitions([None]),
                snapshot,
                self.key,
                self.tracked,
                snapshot_date,
            )
            self.table.replace_partitions([None, snapshot_date], versions, batch)
        elif batch not in applied_batches:
            raise ValueError(
                f"The extract of {batch} is older than that of {applied_batches[-1]}"
            )

    def read(self) -> DataFrame:
        return self.table.read()
