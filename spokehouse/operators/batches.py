"""Split a historical feed into batches to simulate incremental arrival."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of a non-null timestamp column, with roughly equal row counts."""
    if num_batches < 2:
        return [df]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds_micros = df.agg(
        percentile_approx(unix_micros(time_col), quantiles, 100)
    ).first()[0] or [0] * len(quantiles)
    timestamp = col(time_col)
    bounds = [timestamp_micros(lit(micros)) for micros in bounds_micros]
    middle_ranges = (
        (timestamp > start) & (timestamp <= end) for start, end in pairwise(bounds)
    )
    return [
        df.where(in_range)
        for in_range in (timestamp <= bounds[0], *middle_ranges, timestamp > bounds[-1])
    ]
