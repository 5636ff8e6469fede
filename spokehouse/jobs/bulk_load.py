"""Bulk loading of staged files into one typed table per feed, with quarantine and load history tables."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.feeds import CSV_LAYOUTS
from spokehouse.sources.landing import LandingZone, archived_files, restore_zone
from spokehouse.sources.ledger import FileLedger
from spokehouse.sources.raw_text_sql import csv_feed
from spokehouse.sources.records import (
    unusable,
    filter_valid_records,
    with_validation_errors,
)
from spokehouse.sources.stored import StoredTable, distinct_values

CSV_FEEDS = tuple(CSV_LAYOUTS)


class BadRecord(Exception):
    """Raised when a load encounters an invalid record and ``abort_on_error`` is set."""


class BulkLoader:
    """Loads files into a typed table per feed, quarantines invalid records and writes a history row per file."""

    def __init__(
        self,
        zone: LandingZone,
        warehouse: str,
        feeds: Sequence[str],
        partition_by: Mapping[str, str] | None = None,
    ):
        self.zone = zone
        partition_cols = partition_by or {}
        self.tables = {
            feed: StoredTable(
                zone.spark, f"{warehouse}/{feed}", partition_cols.get(feed)
            )
            for feed in feeds
        }
        self.quarantine = StoredTable(zone.spark, f"{warehouse}/quarantine")
        self.history = StoredTable(zone.spark, f"{warehouse}/load_history")

    def load(self, files: DataFrame, batch: str, abort_on_error: bool = False) -> None:
        """Load files for the configured feeds as one named batch. History is written last to mark it complete."""
        spark, files = self.zone.spark, files.where(col("feed").isin(*self.tables))
        parsed_dfs = run_concurrently(
            spark, *(partial(self.zone.records, feed, files) for feed in self.tables)
        )
        with ExitStack() as stack:
            validated_dfs = [
                stack.enter_context(cached(with_validation_errors(df)))
                for df in parsed_dfs
            ]
            lineage_cols = ("file_path", "feed", "line_no")
            validation_results = reduce(
                DataFrame.union,
                (
                    df.select(*lineage_cols, "raw_text", "problem")
                    for df in validated_dfs
                ),
            )
            rejected = unusable(validation_results, *lineage_cols)
            if abort_on_error and (bad_record := rejected.first()):
                raise BadRecord(
                    f"{bad_record.file_path}, line {bad_record.line_no}: {bad_record.problem}"
                )
            append_tasks = (
                partial(
                    table.append,
                    filter_valid_records(df).drop("feed").hint("rebalance"),
                    batch,
                )
                for table, df in zip(self.tables.values(), validated_dfs)
            )
            run_concurrently(
                spark,
                *append_tasks,
                partial(self.quarantine.append, rejected.hint("rebalance"), batch),
            )
            self.history.append(_summarize_file_loads(files, validation_results), batch)


def _summarize_file_loads(files: DataFrame, validation_results: DataFrame) -> DataFrame:
    counts = validation_results.groupBy("file_path").agg(
        count_if(col("problem").isNull()).alias("loaded"),
        count("problem").alias("rejected"),
    )
    status = (
        when(col("rejected") == 0, "loaded")
        .when(col("loaded") == 0, "failed")
        .otherwise("partial")
    )
    file_stats = files.drop("stored_path").join(counts, "file_path", "left")
    return file_stats.fillna(0, ["loaded", "rejected"]).withColumn("status", status)


def stage_files(archived: DataFrame, zone: LandingZone) -> None:
    """Write the files from a table like ``landed_files`` to a landing zone for the file ingestion jobs."""
    zone.land(archived)


def load_staged_files(
    zone: LandingZone,
    warehouse: str,
    feeds: Sequence[str] = CSV_FEEDS,
    abort_on_error: bool = False,
) -> DataFrame:
    """Incrementally load new files, identified by path, and return the full load history.

    Any interrupted or aborted run is completed first, including all the feeds it originally covered.
    """
    history = BulkLoader(zone, warehouse, feeds).history
    ledger = FileLedger(zone.spark, f"{warehouse}/staged_files")
    for run, files in ledger.open_runs(zone.arrivals(*feeds), last_table=history):
        run_feeds = sorted({*feeds, *distinct_values(files, "feed")})
        BulkLoader(zone, warehouse, run_feeds).load(files, run, abort_on_error)
    return history.read().select("file_path", "feed", "loaded", "rejected", "status")


def staged_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived CSV files and return the load history."""
    zone = restore_zone(archived_files(spark, data_dir, *CSV_FEEDS))
    return load_staged_files(zone, create_work_folder(spark, "bulk-load"))


CSV_VERDICTS_SQL = " UNION ALL ".join(
    f"SELECT file_path, well_formed FROM ({csv_feed(f)})" for f in CSV_FEEDS
)
STAGED_BULK_LOAD_SQL = f"""
    SELECT file_path, feed, count(*) FILTER (well_formed) AS loaded, count(*) FILTER (NOT well_formed) AS rejected,
        CASE WHEN rejected = 0 THEN 'loaded' WHEN loaded = 0 THEN 'failed' ELSE 'partial' END AS status
    FROM landed_files LEFT JOIN ({CSV_VERDICTS_SQL}) USING (file_path)
    WHERE feed IN {CSV_FEEDS} GROUP BY file_path, feed
"""
