"""Global row numbering, pagination and top-percent selection without a single-partition sort."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from spokehouse.plans.materialize import checkpoint

# Maximum number of rows to select with a top-k, which holds them all in each task's memory.
TOP_K_ROWS = 1_000

_QUANTILE_ACCURACY = 1_000


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and add a 1-based global row number. ``order`` must have no ties.

    Rows are numbered within each range partition, then offset by the row count of the preceding partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = get(lit(offsets), col("_range"))
    return sorted_df.withColumn(output_col, col("_serial") + offset).drop(
        "_range", "_serial"
    )


def paginate(
    df: DataFrame,
    order: Sequence[Column | str],
    first_page: int,
    num_pages: int,
    page_size: int,
) -> DataFrame:
    """Return consecutive pages of the sorted rows, with 1-based ``page_no`` and ``sort_position``."""
    if min(first_page, num_pages, page_size) < 1:
        raise ValueError(
            "Page numbers, the number of pages and the page size start at 1"
        )
    offset = (first_page - 1) * page_size
    last_position = offset + num_pages * page_size
    if last_position <= TOP_K_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered_df = (
            df.orderBy(*order)
            .limit(last_position)
            .withColumn("sort_position", row_number)
        )
    else:
        numbered_df = with_global_row_number(df, order, "sort_position")
    position = col("sort_position")
    page_no = (call_function("div", position - 1, lit(page_size)) + 1).cast("int")
    return numbered_df.where(position.between(offset + 1, last_position)).select(
        page_no.alias("page_no"), position, *df.columns
    )


def top_percent(
    df: DataFrame,
    value_col: str,
    percent: float,
    ties: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Return exactly the first ``percent`` of rows by a numeric column, rounding up. Nulls sort lowest.

    An approximate quantile, padded by twice its error bound, gives a threshold guaranteed to be at
    or beyond the exact cutoff. Only the rows up to that threshold are sorted and numbered.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    approx_sort_key = coalesce(col(value_col).cast("double"), lit(-math.inf)) * (
        -1 if descending else 1
    )
    quantile = min(1.0, percent / 100 + 2 / _QUANTILE_ACCURACY)
    row_count, threshold = df.agg(
        count("*"), percentile_approx(approx_sort_key, quantile, _QUANTILE_ACCURACY)
    ).first()
    row_limit = math.ceil(row_count * Fraction(str(percent)) / 100)
    order = [desc(value_col) if descending else asc(value_col), *ties]
    numbered_df = with_global_row_number(
        df.where(approx_sort_key <= lit(threshold)), order, "_position"
    )
    return numbered_df.where(col("_position") <= row_limit).drop("_position")
