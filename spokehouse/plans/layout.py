"""Table copies laid out for data skipping, serving the same purpose as a database index.

A copy is split into a few coarse partitions, and a lookup lists only the ones it needs. Rows are
sorted within each partition, and Parquet stores min/max statistics for every row group and page, so
a filter on the leading sort key reads only the data that can match.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from spokehouse.sources.stored import WriteDistribution, StoredTable


class SortedCopy:
    """A sorted copy of a table, stored in partitions by ``partition_col``."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self._folder_column = partition_col
        self._table = StoredTable(
            spark, path, partition_by=partition_col, spread=WriteDistribution.AS_IS
        )

    def write(
        self, df: DataFrame, partition_expr: Column, sort_keys: Sequence[str]
    ) -> None:
        """Overwrite the copy with ``df``, partitioned by ``partition_expr`` and sorted by ``sort_keys``.

        End the sort keys with a unique column. Range partitioning can then split a hot value of the
        leading key, which bucketing by value would send to a single task.
        """
        sort_cols = [self._folder_column, *sort_keys]
        output_df = df.withColumn(self._folder_column, partition_expr)
        self._table.replace(
            output_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        )

    def find(self, partition_values: Iterable, condition: Column) -> DataFrame:
        """Return the rows in the given partitions that match the condition."""
        return (
            self._table.read_partitions(partition_values)
            .where(condition)
            .drop(self._folder_column)
        )
