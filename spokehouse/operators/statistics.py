"""Distributions: exact summary statistics, approximate quantiles, histograms and rescaling."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from spokehouse.functions.money import mean, mean_from_total
from spokehouse.operators.joins import join_null_safe
from spokehouse.operators.running import KeyedWindow, key_total, running_sum
from spokehouse.plans.materialize import materialize

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}

# Decimals with up to this many digits round-trip through a double without losing precision.
_DOUBLE_DIGITS = 15


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency: str | None = None,
    quantiles: Mapping[str, Fraction] = QUARTILES,
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``stddev``, ``min``, exact quantiles and ``max`` per group.

    Spark's exact percentile holds a group's values in one buffer. This instead counts each value
    and locates the quantiles with a cumulative count, which is sliced for large groups.
    ``frequency`` names a column holding the number of observations each input row represents.
    """
    value = col(value_col)
    value_count = col("_copies")
    group_count = col("_count")
    count_expr = F.sum(frequency) if frequency else count("*")
    counts_df = materialize(
        df.where(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(count_expr.alias("_copies"))
    )
    cumulative_df = (
        KeyedWindow.of(
            counts_df.withColumn("_subtotal", value * value_count), keys, [value_col]
        )
        .with_columns(
            _through=running_sum("_copies"),
            _count=key_total("_copies"),
            _sum=key_total("_subtotal"),
        )
        .rows
    )
    deviation = value.cast("double") - mean_from_total(col("_sum"), group_count)
    return cumulative_df.groupBy(*keys).agg(
        F.sum(value_count).alias("count"),
        mean_from_total(F.sum("_subtotal"), F.sum(value_count)).alias("mean"),
        sqrt(
            try_divide(
                F.sum(deviation * deviation * value_count), F.sum(value_count) - 1
            )
        ).alias("stddev"),
        F.min(value).alias("min"),
        *(
            _interpolate_quantile(value, probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.max(value).alias("max"),
    )


def _interpolate_quantile(value: Column, probability: Fraction) -> Column:
    """Linearly interpolate the value at zero-based position ``probability * (count - 1)``."""
    scaled_position = (col("_count") - 1) * probability.numerator
    position = call_function("div", scaled_position, lit(probability.denominator))
    lower = F.min(when(col("_through") > position, value))
    upper = coalesce(F.min(when(col("_through") > position + 1, value)), lower)
    weight = F.max(scaled_position % probability.denominator) / probability.denominator
    return lower.cast("double") + (upper - lower).cast("double") * weight


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute ``count`` and approximate quantiles of a decimal column per group, within ``rank_error``.

    Each estimate is an actual value from the group. The sketch uses doubles, so the rare value that
    exceeds double precision is recovered by joining back to the input.
    """
    value_type = df.schema[value_col].dataType
    double_value = col(value_col).cast("double")
    probabilities = [float(probability) for probability in quantiles.values()]
    estimates = (
        df.groupBy(*keys)
        .agg(
            count(value_col).alias("count"),
            percentile_approx(double_value, probabilities, round(1 / rank_error)).alias(
                "_at"
            ),
        )
        .select(*keys, "count", posexplode_outer("_at").alias("_slot", "_rough"))
    )
    high_precision_values = (
        df.where(F.abs(value_col) >= 10 ** (_DOUBLE_DIGITS - value_type.scale))
        .groupBy(*keys, double_value.alias("_rough"))
        .agg(F.min(value_col).alias("_exact"))
    )
    exact_value = coalesce("_exact", col("_rough").cast(value_type))
    return (
        join_null_safe(estimates, high_precision_values, [*keys, "_rough"], "left")
        .groupBy(*keys, "count")
        .agg(
            *(
                F.max(when(col("_slot") == index, exact_value)).alias(name)
                for index, name in enumerate(quantiles)
            )
        )
    )


def histogram(
    df: DataFrame, value_col: str, low: int, width: int, bins: int
) -> DataFrame:
    """Count values in ``bins`` equal-width bins starting at ``low``, returning ``bin``, its bounds and ``count``.

    The last regular bin includes its upper bound. Bin 0 is the underflow bin and bin ``bins + 1``
    is the overflow bin. Empty bins are included.
    """
    value, high = col(value_col), low + width * bins
    in_range_bin = least(
        call_function("div", floor(value) - low, lit(width)) + 1, lit(bins)
    )
    bin_expr = when(value < low, 0).when(value > high, bins + 1).otherwise(in_range_bin)
    binned_df = df.where(value.isNotNull()).select(
        bin_expr.alias("bin"), lit(1).alias("count")
    )
    all_bins = df.sparkSession.range(0, bins + 2, 1, 1).select(
        col("id").alias("bin"), lit(0)
    )
    counts_df = (
        binned_df.union(all_bins)
        .groupBy(col("bin").cast("int").alias("bin"))
        .agg(F.sum("count").alias("count"))
    )
    bin_index = col("bin")
    return counts_df.select(
        bin_index,
        when(bin_index > 0, low + (bin_index - 1) * width).alias("lower_bound"),
        when(bin_index <= bins, low + bin_index * width).alias("upper_bound"),
        "count",
    )


def rescale(df: DataFrame, /, **columns: str) -> DataFrame:
    """For each ``prefix=column``, add ``<prefix>_minmax`` (0 to 1) and ``<prefix>_zscore``.

    A column with fewer than two distinct values yields nulls. All statistics are computed in one pass.
    """
    stats_exprs = (
        struct(
            F.min(column).alias("low"),
            (F.max(column) - F.min(column)).cast("double").alias("span"),
            mean(column).alias("mean"),
            stddev_samp(column).alias("stddev"),
        ).alias(prefix)
        for prefix, column in columns.items()
    )
    scaled_exprs = {}
    for prefix, column in columns.items():
        value = col(column)
        stats = col("_figures")[prefix]
        has_variance = stats["span"] > 0
        scaled_exprs[f"{prefix}_minmax"] = when(
            has_variance, (value - stats["low"]) / stats["span"]
        )
        scaled_exprs[f"{prefix}_zscore"] = when(
            has_variance, (value - stats["mean"]) / stats["stddev"]
        )
    global_stats = df.agg(struct(*stats_exprs)).scalar()
    return (
        df.withColumn("_figures", global_stats)
        .withColumns(scaled_exprs)
        .drop("_figures")
    )
