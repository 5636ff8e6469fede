"""Top-N rows per group, including ties.

Each task shuffles only ``n`` values per group, and only those are ranked. The rows are then joined
back to the ranked values, so neither a large group nor a large tie ends up in one task, as it would
with a ``rank`` window. Rows with a null value are not ranked.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from spokehouse.operators.joins import join_null_safe


def top_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return rows with a rank of at most ``n``, where rank is 1 plus the number of greater rows in the group."""
    non_null_df = df.where(col(value_col).isNotNull())
    ranks = (
        _get_top_ranked_values(non_null_df, keys, value_col, n, rank_col)
        .groupBy(*keys, value_col)
        .agg(F.min(rank_col).alias(rank_col))
    )
    return join_null_safe(non_null_df, ranks, [*keys, value_col])


def nth_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the rows with the ``n``-th highest distinct value in each group."""
    non_null_df = df.where(col(value_col).isNotNull())
    ranks = _get_top_ranked_values(
        non_null_df.select(*keys, value_col).distinct(), keys, value_col, n, rank_col
    )
    return join_null_safe(
        non_null_df, ranks.where(col(rank_col) == n), [*keys, value_col]
    )


def nth_highest(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return one row with the ``n``-th highest distinct value, or null if there are fewer than ``n``."""
    top_values = (
        df.select(value_col).dropna().distinct().orderBy(desc(value_col)).limit(n)
    )
    return top_values.agg(when(count("*") == n, F.min(value_col)).alias(value_col))


def _get_top_ranked_values(
    df: DataFrame, keys: Sequence[str], value_col: str, n: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(desc(value_col)))
    return df.select(*keys, value_col, row_number.alias(rank_col)).where(
        col(rank_col) <= n
    )
