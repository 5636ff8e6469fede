"""An LSM-style index of all line hashes seen so far, stored as levelled sorted runs.

A run holds the lines first seen in a range of consecutive batches, each with the first document containing it.
It is a Parquet table, bucketed and sorted by hash, so a sort-merge join reads it without a shuffle or sort.
Level 0 has one run per recent batch. Every ``fanout`` batches these are compacted into the single level 1
run, every ``fanout ** 2`` batches that run is compacted into level 2, and so on. The number of runs read per
batch is therefore logarithmic in the batch count, which also determines the set of active runs. Layout::

    <path>/data/<id>/part-*.parquet
    <path>/runs/<first batch>-<end batch>.json    manifest pointing to the data, written once it is complete

The index supports one writer at a time. Files are never deleted automatically; see ``unused_paths``.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.session import configure_session, get_shuffle_partitions
from spokehouse.sources.folders import Folder

_RUN_SCHEMA = "line_hash binary, doc_id bigint"
_BUCKET_ORDERING_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"
_SETTINGS_FILE = "index.json"


class LineIndex:
    """A line hash index on shared storage. An existing index keeps its original ``buckets`` and ``fanout``.

    ``buckets`` is the number of tasks that read a run, and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError(f"Compacting takes two runs or more, not {fanout}")
        self.spark = configure_session(spark)
        self._folder = Folder(spark, path)
        self._runs = Folder(spark, f"{path}/runs")
        if not self._folder.exists(_SETTINGS_FILE):
            initial_settings = {
                "buckets": buckets or get_shuffle_partitions(spark),
                "fanout": fanout,
            }
            self._folder.add_text(_SETTINGS_FILE, json.dumps(initial_settings))
        settings = json.loads(self._folder.read_text(_SETTINGS_FILE))
        self.buckets = settings["buckets"]
        self.fanout = settings["fanout"]

    def batches(self) -> int:
        """Return the number of batches added so far, which is also the next batch id."""
        return max(
            (
                int(name.removesuffix(".json").split("-")[1])
                for name in self._runs.names()
            ),
            default=0,
        )

    def runs_before(self, batch_id: int) -> list[range]:
        """Return the runs to check a batch against, as ranges of batch ids, deepest level first."""
        end = batch_id - batch_id % self.fanout
        runs = [range(recent_id, recent_id + 1) for recent_id in range(end, batch_id)]
        capacity = self.fanout
        while end:
            capacity *= self.fanout
            if run_size := end % capacity:
                runs.insert(0, range(end - run_size, end))
                end -= run_size
        return runs

    def add(self, batch_id: int, lines_df: DataFrame) -> DataFrame:
        """Index a batch of ``line_hash`` and ``doc_id`` rows, and return each new hash with its smallest ``doc_id``.

        Batch ids start at 0. The call is idempotent: adding a batch again changes nothing and returns the same rows.
        """
        if not 0 <= batch_id <= self.batches():
            raise ValueError(
                f"The next batch of {self._folder.path} is {self.batches()}, not {batch_id}"
            )
        batch_run = range(batch_id, batch_id + 1)
        if not self._has(batch_run):
            self._compact(batch_id)
            with self.unseen(batch_id, lines_df) as unseen_df:
                self._write(batch_run, unseen_df)
        return self._read(batch_run)

    @contextmanager
    def unseen(self, batch_id: int, lines_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the lines not seen in any earlier batch, using a sort-merge anti-join against each run.

        The DataFrame is only valid inside the ``with`` block.
        """
        # Map-side partial aggregation keeps a line that appears in most documents from becoming a hot key.
        first_seen_df = lines_df.groupBy("line_hash").agg(
            F.min("doc_id").cast("bigint").alias("doc_id")
        )
        unseen_df = first_seen_df.repartition(self.buckets, "line_hash")
        with ExitStack() as cleanup:
            cleanup.callback(
                self.spark.conf.set,
                _BUCKET_ORDERING_SETTING,
                self.spark.conf.get(_BUCKET_ORDERING_SETTING),
            )
            self.spark.conf.set(_BUCKET_ORDERING_SETTING, "true")
            for run in self.runs_before(batch_id):
                table_name = cleanup.enter_context(self._as_table(self._location(run)))
                unseen_df = unseen_df.join(
                    self.spark.table(table_name).hint("merge"), "line_hash", "anti"
                )
            yield unseen_df

    def unused_paths(self) -> list[str]:
        """List the data paths left over from compacted runs and failed writes.

        They are safe to delete once no job is running and no old batch will be rerun.
        """
        n_batches = self.batches()
        required_runs = [
            *self.runs_before(n_batches),
            *self.runs_before(max(n_batches - 1, 0)),
            range(n_batches - 1, n_batches),
        ]
        stored_paths = {
            f"{self._folder.qualified_path}/data/{name}"
            for name in self._folder.names("data")
        }
        return sorted(
            stored_paths
            - {self._location(run) for run in required_runs if self._has(run)}
        )

    def _compact(self, batch_id: int) -> None:
        for run in self.runs_before(batch_id):
            if not self._has(run):
                source_runs = [
                    prior_run
                    for prior_run in (
                        *self.runs_before(batch_id - 1),
                        range(batch_id - 1, batch_id),
                    )
                    if prior_run.start in run
                ]
                merged_df = reduce(DataFrame.union, map(self._read, source_runs))
                self._write(run, merged_df.repartition(self.buckets, "line_hash"))

    def _write(self, run: range, df: DataFrame) -> None:
        """Write a run. ``df`` must be partitioned to match the bucketing, so each bucket gets one sorted file."""
        data_dir = f"data/{uuid.uuid4().hex}"
        Folder(self.spark, f"{self._folder.path}/{data_dir}").create()
        with self._as_table(f"{self._folder.qualified_path}/{data_dir}") as table_name:
            df.write.insertInto(table_name)
        self._runs.add_text(_run_file(run), json.dumps({"data": data_dir}))

    def _has(self, run: range) -> bool:
        return self._runs.exists(_run_file(run))

    def _location(self, run: range) -> str:
        return f"{self._folder.qualified_path}/{json.loads(self._runs.read_text(_run_file(run)))['data']}"

    def _read(self, run: range) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(self._location(run))

    @contextmanager
    def _as_table(self, location: str) -> Iterator[str]:
        """Temporarily register ``location`` as a bucketed table and yield the table name.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION :location",
            {"location": location},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _run_file(run: range) -> str:
    return f"{run.start}-{run.stop}.json"
