"""Quantified comparisons, ``op ANY (subquery)`` and ``op ALL (subquery)``, which Spark SQL does not support."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from spokehouse.operators.joins import join_null_safe

_COMPARISON_OPERATORS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


def compare_any_all(
    df: DataFrame,
    subquery_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    comparison: str,
) -> DataFrame:
    """Add ``any`` and ``all``: whether the comparison on ``value_col`` holds for any or all matching subquery rows.

    Rows match on equal, non-null ``keys``; without keys, every subquery row matches. Results follow SQL
    three-valued logic: null if they depend on a null value, and false and true respectively if no rows match.
    So ``any`` with '=' is ``IN``, and ``all`` with '<>' is ``NOT IN``. The subquery is first reduced to its
    min and max or its distinct values, which avoids a many-to-many join.
    """
    if keys:
        subquery_df = subquery_df.dropna(subset=list(keys))
    joined_df = _with_comparison_stats(df, subquery_df, keys, value_col)
    value, stats = col(value_col), col("_rivals")

    if comparison in _COMPARISON_OPERATORS:
        holds_for_min, holds_for_max = (
            _COMPARISON_OPERATORS[comparison](value, stats[bound])
            for bound in ("low", "high")
        )
        holds_for_any = holds_for_min | holds_for_max
        holds_for_all = holds_for_min & holds_for_max
    elif comparison in ("=", "<>"):
        distinct_values = subquery_df.select(
            *keys, value_col, lit(True).alias("_is_shared")
        ).distinct()
        joined_df = join_null_safe(
            joined_df, distinct_values, [*keys, value_col], "left"
        )
        holds_for_any = when(value.isNotNull(), col("_is_shared").isNotNull())
        holds_for_all = (value == stats["low"]) & (value == stats["high"])
        if comparison == "<>":
            holds_for_any, holds_for_all = ~holds_for_all, ~holds_for_any
    else:
        raise ValueError(f"Unknown comparison {comparison!r}")

    has_matches = zeroifnull(stats["rows"]) > 0
    has_no_nulls = stats["rows"] == stats["values"]
    return joined_df.select(
        *df.columns,
        (has_matches & (holds_for_any | when(has_no_nulls, False))).alias("any"),
        (~has_matches | (holds_for_all & when(has_no_nulls, True))).alias("all"),
    )


def _with_comparison_stats(
    df: DataFrame, subquery_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    stats = struct(
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        count("*").alias("rows"),
        count(value_col).alias("values"),
    ).alias("_rivals")
    if keys:
        return join_null_safe(df, subquery_df.groupBy(*keys).agg(stats), keys, "left")
    return df.withColumn("_rivals", subquery_df.agg(stats).scalar())
