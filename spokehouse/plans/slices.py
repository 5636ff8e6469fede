"""Skew handling: split hot keys into consecutive slices so that no task has to sort an entire hot key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.operators.joins import join_null_safe
from spokehouse.session import get_shuffle_partitions

HOT_KEY_COLUMN = "_hot"
SLICE_COLUMN = "_slice"

MIN_ROWS_SETTING = "spark.spokehouse.slice.minRows"
DEFAULT_MIN_ROWS = 20_000
BUCKETS_PER_SLICE = 8
SAMPLES_PER_SLICE = 32


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add ``HOT_KEY_COLUMN`` and ``SLICE_COLUMN``, or return None if there are no hot keys.

    A key is hot if it fills more than half of an average shuffle partition. The slice index increases
    with ``order`` within a hot key and is 0 for other keys. Slice boundaries come from a sample, which
    affects only how balanced the slices are. There are about two per shuffle partition, regardless
    of row count.
    """
    spark = df.sparkSession
    num_slices = 2 * get_shuffle_partitions(spark)
    # A hash bucket's size is an upper bound on its keys' row counts, and counting buckets shuffles very little.
    bucket_counts = df.groupBy(
        pmod(xxhash64(*keys), lit(BUCKETS_PER_SLICE * num_slices))
    ).count()
    row_count, max_bucket_size = bucket_counts.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).first()
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    rows_per_slice = max(min_rows, row_count // num_slices)
    if max_bucket_size <= rows_per_slice:
        return None

    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    sort_key = struct(*order)
    boundaries = (
        df.select(*keys, sort_key.alias("_cut"))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "_nth", row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .where(col("_nth") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        .toArrow()
    )
    if boundaries.num_rows == 0:
        return None

    # A row's slice index is the number of its key's boundaries that precede it, found by binary search.
    sliced_df = join_null_safe(
        df, broadcast(spark.createDataFrame(boundaries)), keys, "left"
    )
    sliced_df = sliced_df.withColumns(
        {HOT_KEY_COLUMN: col("_cuts").isNotNull(), SLICE_COLUMN: lit(0)}
    )
    max_boundaries = max(len(key_boundaries) for key_boundaries in boundaries["_cuts"])
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col(SLICE_COLUMN) + 2**power
        is_past_boundary = try_element_at("_cuts", candidate_slice) < sort_key
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN,
            when(is_past_boundary, candidate_slice).otherwise(col(SLICE_COLUMN)),
        )
    return sliced_df.drop("_cuts")
