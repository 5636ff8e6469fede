"""Output tables with atomic, idempotent writes.

Spark cannot update plain files in place, and overwriting a directory deletes it before the new rows
are committed. Each write therefore goes to a new directory and is committed by a small version file,
a manifest of the directories that make up the table::

    <path>/data/write=<id>/[<partition column>=<value>/]part-*.parquet
    <path>/versions/0000000003.json

A table supports one writer at a time. Files are never deleted; see ``unused_paths``.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from enum import Enum, auto
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from spokehouse.sources.folders import Folder
from spokehouse.sources.formats import FORMATS, PARQUET, FileFormat
from spokehouse.sources.literals import create_empty_df

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# For batch IDs of the form <series>#<number>, only the latest per series is tracked, as streams replay only that batch.
SERIES_SEPARATOR = "#"

# The number of small streaming writes to one partition that triggers compaction.
COMPACTION_THRESHOLD = 8


def distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column. The result is small: one value per partition."""
    return [row[0] for row in rows.select(column).distinct().collect()]


class WriteDistribution(Enum):
    """How the rows of a partitioned write are distributed across tasks."""

    # Rebalance: one file for a small partition, and many tasks for a large one.
    BY_SIZE = auto()
    # Hash whole partitions across all cores: for tables with many small partitions.
    BY_PARTITION = auto()
    # No shuffle: for tables where each write touches only a few partitions.
    AS_IS = auto()


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    layout: dict[str, str | None] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    batches: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


def _format_version_filename(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _record_batch(
    batches: dict[str, str], batch: str, write_dir: str
) -> dict[str, str]:
    series, separator, _ = batch.rpartition(SERIES_SEPARATOR)
    retained_batches = {
        name: folder
        for name, folder in batches.items()
        if not (separator and name.startswith(series + separator))
    }
    return retained_batches | {batch: write_dir}


class StoredTable:
    """A versioned, file-based table, optionally partitioned by one column and subpartitioned by another.

    A write may be given a ``batch`` ID. The table records it and skips any later write with the
    same ID, which makes retries, resumed runs and replayed micro-batches idempotent.
    ``properties`` are JSON values committed atomically with the rows. An existing table
    keeps the partitioning and file format of its first write.

    Earlier streaming appends are compacted automatically, with ``when_merged`` applied to the compacted rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        then_by: str | None = None,
        file_format: FileFormat = PARQUET,
        spread: WriteDistribution = WriteDistribution.BY_SIZE,
        when_merged: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path
        self.spread = spread
        self.when_merged = when_merged
        self._data = Folder(spark, Folder(spark, f"{path}/data").qualified_path)
        self._versions = Folder(spark, f"{path}/versions")
        self._seen = _Version()
        requested_layout = {
            "partition_by": partition_by,
            "then_by": then_by,
            "format": file_format.name,
        }
        self._layout = self._current().layout or requested_layout
        self.partition_by, self.then_by = (
            self._layout["partition_by"],
            self._layout["then_by"],
        )
        self.file_format = FORMATS[self._layout["format"]]

    def _current(self) -> _Version:
        may_be_stale = self._seen.number == 0 or self._versions.exists(
            _format_version_filename(self._seen.number + 1)
        )
        if may_be_stale and (latest_file := self._versions.last_name("*.json")):
            self._seen = _Version(**json.loads(self._versions.read_text(latest_file)))
        return self._seen

    def exists(self) -> bool:
        return self._current().number > 0

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return StructType.fromJson(self._current().schema)

    @property
    def batches(self) -> list[str]:
        """The IDs of the committed batches, oldest first."""
        return list(self._current().batches)

    @property
    def properties(self) -> dict[str, Any]:
        return dict(self._current().properties)

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return [f"{self._data.path}/{folder}" for folder in self._current().folders]

    def unused_paths(self) -> list[str]:
        """List superseded or failed writes and old version files, which are safe to delete when no job is running."""
        active_dirs = {folder.partition("/")[0] for folder in self._current().folders}
        unused_dirs = [
            f"{self._data.path}/{write_dir}"
            for write_dir in self._data.names()
            if write_dir not in active_dirs
        ]
        return unused_dirs + [
            f"{self._versions.path}/{name}" for name in self._versions.names()[:-1]
        ]

    def read(self) -> DataFrame:
        return self._scan(self._current().folders)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions, pruning the others before any file listing."""
        partitions = self._partition_names(values)
        return self._scan(
            [
                folder
                for folder in self._current().folders
                if _parse_partition(folder) in partitions
            ]
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by ``batch`` that have not since been overwritten."""
        version = self._current()
        return self._scan(
            [
                folder
                for folder in version.folders
                if folder.startswith(version.batches[batch])
            ]
        )

    def partitions_of(self, batch: str) -> list[str]:
        """Return the values of the partitions that contain rows written by ``batch``."""
        version = self._current()
        return [
            folder.rpartition("=")[2]
            for folder in version.folders
            if folder.startswith(version.batches[batch])
        ]

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows, which must match the table schema. The first write creates the table."""
        if batch not in self.batches:
            if batch and SERIES_SEPARATOR in batch:
                self._merge_small_writes()
            write_dir, folders = self._write(self._conforming(rows))
            self._publish(rows, self._current().folders + folders, write_dir, batch)

    def replace(
        self,
        rows: DataFrame,
        batch: str | None = None,
        properties: Mapping | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if batch not in self.batches:
            write_dir, folders = self._write(rows)
            self._publish(rows, folders, write_dir, batch, properties)

    def replace_partitions(
        self,
        values: Iterable,
        rows: DataFrame,
        batch: str | None = None,
        properties: Mapping | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``, dropping any that receive no rows."""
        if batch in self.batches:
            return
        target_partitions = self._partition_names(values)
        write_dir, folders = self._write(self._conforming(rows))
        unexpected_partitions = sorted(
            {_parse_partition(folder) for folder in folders} - target_partitions
        )
        if unexpected_partitions:
            raise ValueError(
                f"Rows for {self.path} fall outside the partitions being replaced: {unexpected_partitions}"
            )
        retained_folders = [
            folder
            for folder in self._current().folders
            if _parse_partition(folder) not in target_partitions
        ]
        self._publish(rows, retained_folders + folders, write_dir, batch, properties)

    def upsert(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
    ) -> list:
        """Merge ``rows`` into their partitions and return the affected partition values.

        ``merge_fn`` receives the union of existing and new rows and must reduce it to one row per key.
        """
        affected_partitions = distinct_values(rows, self.partition_by)
        if self.exists():
            rows = self.read_partitions(affected_partitions).unionByName(rows)
        self.replace_partitions(affected_partitions, merge_fn(rows), batch)
        return affected_partitions

    def compact(self) -> None:
        """Compact the small files left by appends. Call only between completed runs of the table's job."""
        rows = self.read()
        self.replace(rows if self.partition_by else rows.hint("rebalance"))

    def truncate(self) -> None:
        """Remove all rows and keep the schema and properties."""
        self._add_version(folders=[])

    def set_properties(self, **properties: Any) -> None:
        self._add_version(properties=self.properties | properties)

    def _merge_small_writes(self) -> None:
        """Compact small writes to limit the number of directories per partition.

        A directory larger than all smaller ones combined is skipped to reduce write amplification.
        """
        folders = self._current().folders
        small_folders = []
        for _, group in groupby(
            sorted(folders, key=_parse_partition), _parse_partition
        ):
            if len(partition_folders := list(group)) >= COMPACTION_THRESHOLD:
                candidates = sorted(
                    (self._data.size(folder), folder) for folder in partition_folders
                )
                while candidates and 2 * candidates[-1][0] > sum(
                    size for size, _ in candidates
                ):
                    candidates.pop()
                small_folders += (
                    [folder for _, folder in candidates]
                    if len(candidates) >= COMPACTION_THRESHOLD
                    else []
                )
        if small_folders:
            _, compacted_folders = self._write(
                self.when_merged(self._scan(small_folders)).hint("rebalance")
            )
            self._add_version(
                folders=sorted(set(folders) - set(small_folders)) + compacted_folders
            )

    def _partition_names(self, values: Iterable) -> set[str]:
        """Return partition directory names. Supports dates, numbers and simple strings, which Spark writes unescaped."""
        return {
            f"{self.partition_by}={NULL_PARTITION if value is None else value}"
            for value in values
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = self.schema
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.file_format.reader(self.spark, schema).option(
            "basePath", self._data.path
        )
        return reader.load(
            [f"{self._data.path}/{folder}" for folder in folders]
        ).select(*schema.names)

    def _conforming(self, rows: DataFrame) -> DataFrame:
        if not self.exists():
            return rows
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return rows.select(*expected_dtypes)

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        output_path = f"{self._data.path}/{write_dir}"
        if self.partition_by is None:
            self.file_format.writer(rows).save(output_path)
            return write_dir, [write_dir]
        partition_columns = [
            column for column in (self.partition_by, self.then_by) if column
        ]
        if self.spread is WriteDistribution.BY_PARTITION:
            # Repartition by a hash; otherwise Spark would reuse, and then coalesce, an earlier shuffle on these columns.
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, xxhash64(*partition_columns)
            )
        elif self.spread is WriteDistribution.BY_SIZE:
            rows = rows.hint("rebalance", *partition_columns)
        self.file_format.writer(rows).partitionBy(*partition_columns).save(output_path)
        return write_dir, [
            f"{write_dir}/{partition}" for partition in self._data.names(write_dir)
        ]

    def _publish(
        self,
        rows: DataFrame,
        folders: list[str],
        write_dir: str,
        batch: str | None,
        properties: Mapping | None = None,
    ) -> None:
        current = self._current()
        self._add_version(
            schema=rows.schema.toNullable().jsonValue(),
            layout=self._layout,
            folders=folders,
            batches=(
                current.batches
                if batch is None
                else _record_batch(current.batches, batch, write_dir)
            ),
            properties=current.properties | dict(properties or {}),
        )

    def _add_version(self, **changes: Any) -> None:
        current = self._current()
        version = replace(current, number=current.number + 1, **changes)
        self._versions.add_text(
            _format_version_filename(version.number), json.dumps(asdict(version))
        )
        self._seen = version
