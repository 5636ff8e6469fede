"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from spokehouse.operators.joins import join_null_safe


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``, with nulls sorting lowest.

    The remaining columns break ties from left to right, so task retries are deterministic. Uses an
    aggregate instead of a window, so each task shuffles only one row per key regardless of skew.
    """
    return _deduplicate_by_key(df, keys, order, F.max)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key according to ``order``; see ``get_latest_per_key``."""
    return _deduplicate_by_key(df, keys, order, F.min)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def find_duplicates(
    df: DataFrame, keys: Sequence[str], id_col: str, original: str
) -> DataFrame:
    """Return all rows except the one with the lowest ID per key, adding that ID in the column named by ``original``."""
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(id_col).alias(original), count("*").alias("_copies"))
        .where(col("_copies") > 1)
        .drop("_copies")
    )
    return join_null_safe(df, duplicate_keys, keys).where(col(id_col) != col(original))
