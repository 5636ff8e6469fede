"""Parallel JDBC reads and writes for relational databases."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.constraints import RowCountMismatch
from spokehouse.plans.materialize import cached

URL_SETTING = "spark.spokehouse.jdbc.url"
CREDENTIAL_SETTINGS = {
    "user": "spark.spokehouse.jdbc.user",
    "password": "spark.spokehouse.jdbc.password",
}

_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database reachable from all executors. ``options``, including credentials, are passed to Spark's JDBC source.

    Table names are interpolated into SQL unescaped, so they must come from configuration, not from data.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    fetch_size: int = 10_000

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> Self:
        """Create a ``Database`` for a JDBC URL, using any credentials in the session config."""
        credentials = {
            option: spark.conf.get(setting, None)
            for option, setting in CREDENTIAL_SETTINGS.items()
        }
        return cls(
            spark,
            url,
            {option: value for option, value in credentials.items() if value},
        )

    def replace_table(self, df: DataFrame, table: str, chunk_size: int = 10_000) -> int:
        """Create or replace a table with the schema of ``df``, insert its rows in batches and return the row count.

        Each task commits independently, so a task that fails just after committing is retried and
        inserts duplicates. The row count is therefore verified, and the load is retried on a mismatch.
        """
        with cached(df):
            expected_count = df.count()
            options = {
                **self.options,
                "batchsize": chunk_size,
                "numPartitions": self.connections,
            }
            for _ in range(_LOAD_ATTEMPTS):
                df.write.options(**options).jdbc(self.url, table, mode="overwrite")
                actual_count = self.count(table)
                if actual_count == expected_count:
                    return actual_count
        raise RowCountMismatch(
            f"{table} has {actual_count} rows after a load of {expected_count}"
        )

    def count(self, table: str) -> int:
        return int(self._ask(f"SELECT COUNT(*) AS n FROM {table}")[0][0])

    def bounds(self, table: str, column: str, condition: str = "1 = 1") -> tuple:
        """Return the minimum and maximum of a column, or ``(None, None)`` if it has no non-null values."""
        quoted = self._quote(column)
        return tuple(
            self._ask(
                f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table} WHERE {condition}"
            )[0]
        )

    def read_slices(
        self,
        table: str,
        partition_column: str,
        num_partitions: int | None = None,
        bounds: tuple[int, int] | None = None,
        secondary_column: str | None = None,
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer column; see ``slice_conditions``."""
        predicates = self.slice_conditions(
            table,
            partition_column,
            num_partitions or self.connections,
            bounds,
            secondary_column,
        )
        properties = {**self.options, "fetchsize": str(self.fetch_size)}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def slice_conditions(
        self,
        table: str,
        partition_column: str,
        num_partitions: int,
        bounds: tuple[int, int] | None = None,
        secondary_column: str | None = None,
    ) -> list[str]:
        """Build partition predicates that match each row exactly once, including null and out-of-bounds values.

        With ``secondary_column``, another integer column, any hot key with more than half a partition's
        worth of rows is excluded from the main ranges and range-partitioned on that column instead.
        """
        column = self._quote(partition_column)
        range_predicates = _build_partition_predicates(
            column, *(bounds or self.bounds(table, partition_column)), num_partitions
        )
        if secondary_column is None:
            return range_predicates
        rows_per_partition = self.count(table) // num_partitions + 1
        hot_keys = self._ask(
            f"SELECT {column} AS v, COUNT(*) AS n FROM {table} GROUP BY {column} HAVING COUNT(*) > {rows_per_partition // 2}"
        )
        hot_key_predicates, exclusions = [], ""
        for value, row_count in hot_keys:
            key_filter = (
                f"{column} IS NULL"
                if value is None
                else f"{column} IS NOT NULL AND {column} = {int(value)}"
            )
            lower, upper = self.bounds(table, secondary_column, key_filter)
            subranges = _build_partition_predicates(
                self._quote(secondary_column),
                lower,
                upper,
                -(-int(row_count) // rows_per_partition),
            )
            hot_key_predicates += [
                f"{key_filter} AND {subrange}" for subrange in subranges
            ]
            exclusions += f" AND NOT ({key_filter})"
        return hot_key_predicates + [
            predicate + exclusions for predicate in range_predicates
        ]

    def _ask(self, query: str) -> list:
        """Push an aggregate query down to the database and collect the result."""
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, url=self.url, query=query)
            .load()
            .collect()
        )

    def _quote(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)


def _build_partition_predicates(
    column: str, lower: int | None, upper: int | None, num_partitions: int
) -> list[str]:
    """Split ``lower`` to ``upper`` into equal-width ranges. The outer two are unbounded; the first includes nulls."""
    if lower is None or num_partitions < 2:
        return ["(1 = 1)"]
    boundaries = sorted(
        {
            int(lower) + (int(upper) - int(lower) + 1) * i // num_partitions
            for i in range(1, num_partitions)
        }
    )
    inner_ranges = (
        f"({column} >= {start} AND {column} < {end})"
        for start, end in pairwise(boundaries)
    )
    return [
        f"({column} < {boundaries[0]} OR {column} IS NULL)",
        *inner_ranges,
        f"({column} >= {boundaries[-1]})",
    ]


@contextmanager
def work_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database at ``spark.spokehouse.jdbc.url`` or, if unset, a temporary one that is dropped on exit.

    The fallback uses Spark's bundled Derby, running in memory in the driver JVM.
    Executors in other processes cannot access it, so the setting is required on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database.at(spark, url)
        return
    if not spark._jsc.sc().isLocal():
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    java = spark._jvm.java
    # Derby would otherwise leave a log file in the current directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    derby_url = f"jdbc:derby:memory:work_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{derby_url};create=true").close()
    try:
        yield Database(spark, derby_url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{derby_url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as a lost connection.
            if error.java_exception.getSQLState() != "08006":
                raise
