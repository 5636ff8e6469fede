from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.stored import StoredTable


def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as sorted tuples for order-insensitive comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopped_at(table_name: str, only_if_filled: bool = False) -> Iterator[None]:
    """Inject a failure between writing a table's files and committing them, and expect the block to raise."""
    original_commit = StoredTable._add_version

    def commit_or_fail(table: StoredTable, **changes) -> None:
        if table.path.endswith(f"/{table_name}") and (
            table.exists() or not only_if_filled
        ):
            raise InterruptedError("stopped by the test")
        original_commit(table, **changes)

    with mock.patch.object(StoredTable, "_add_version", commit_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def unreadable(*tables: StoredTable, partition: str = "") -> Iterator[None]:
    """Temporarily corrupt the current data files of the tables, or of one partition, so that reading them fails."""
    folders = (
        Path(urlparse(path).path)
        for table in tables
        for path in table.folders()
        if path.endswith(partition)
    )
    contents = {
        file: file.read_bytes()
        for folder in folders
        for file in folder.glob("*.parquet")
    }
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)
