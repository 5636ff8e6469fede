"""Track which landed files a batch job has claimed, so that each is loaded exactly once."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.stored import StoredTable


class FileLedger:
    """An ingestion log that assigns files to a run before they are processed.

    An interrupted run therefore resumes with the same files, regardless of what has landed
    since, and its committed writes are identified by the run ID.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._assigned = StoredTable(spark, path)

    def open_runs(
        self, files_df: DataFrame, last_table: StoredTable
    ) -> Iterator[tuple[str, DataFrame]]:
        """Assign new files to a run, then yield the ID and files of each run not yet committed to ``last_table``."""
        run_id = f"run-{len(self._assigned.batches) + 1}"
        if not self._assigned.exists():
            self._assigned.append(files_df, run_id)
        elif not (
            new_files_df := files_df.join(self._assigned.read(), "file_path", "anti")
        ).isEmpty():
            self._assigned.append(new_files_df, run_id)
        completed_runs = set(last_table.batches)
        for run_id in self._assigned.batches:
            if run_id not in completed_runs:
                yield run_id, self._assigned.read_batch(run_id)
