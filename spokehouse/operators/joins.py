"""Joins that let adaptive query execution (AQE) split skewed partitions or broadcast a small side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from spokehouse.session import get_shuffle_partitions

TASK_ROWS_SETTING = "spark.spokehouse.join.taskRows"
DEFAULT_TASK_ROWS = 2_500_000


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, treating null keys as equal.

    The null-safe comparison also forces a separate shuffle of ``lookup_df``. Spark cannot split a
    skewed join that reuses the shuffle of the aggregate that produced ``lookup_df``.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``other_df``, like SQL ``IN`` or ``EXISTS``."""
    return join_null_safe(df, _get_distinct_keys(other_df, key), [key], "semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``other_df``. Unlike ``NOT IN``, ignores nulls in ``other_df``."""
    return join_null_safe(df, _get_distinct_keys(other_df, key), [key], "anti")


def has_match(other_df: DataFrame, key: str) -> Column:
    """Return a correlated ``EXISTS`` predicate equivalent to ``semi_join``, for use where a condition is required."""
    # The alias hides the columns of ``other_df``. Without it, Spark would resolve the outer key against them.
    keys_df = _get_distinct_keys(other_df, key).toDF("_matching_key").alias("_matches")
    return keys_df.where(col("_matching_key") == col(key).outer()).exists()


def _get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(col(key).isNotNull()).distinct()


def left_join_skewed(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Compute ``parents LEFT JOIN children`` when ``children`` may be heavily skewed on the join key.

    A left join can neither split its right side nor broadcast its left. An inner join can do both,
    so this unions an inner join with the unmatched parents.
    """
    unmatched_parents = anti_join(parents, children, key)
    return parents.join(children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def repartition_by_row_count(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Repartition both join inputs on an evenly distributed ``key``, sizing partitions by row count.

    Spark sizes partitions by compressed bytes, but narrow rows take over ten times as much space when sorted in
    memory. Inputs small enough for the available cores are returned unchanged, so one can still be broadcast.
    """
    spark = left.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_partitions = -(-left.select().union(right.select()).count() // rows_per_task)
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return left, right
    return left.repartition(num_partitions, key), right.repartition(num_partitions, key)


def full_outer_join_as_structs(
    keys: Sequence[str], /, **named_dfs: DataFrame
) -> DataFrame:
    """Full outer join two DataFrames on ``keys``, returning each side as a struct that is null if it has no row."""
    left, right = (
        df.select(*keys, struct(*df.columns).alias(name))
        for name, df in named_dfs.items()
    )
    return left.join(right, list(keys), "full")
