"""Aggregations over array columns with nullable elements."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_size,
    lit,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import DataType


def count_non_null(values: Column) -> Column:
    return array_size(array_compact(values))


def array_sum(values: Column, result_type: DataType) -> Column:
    """Sum the non-null elements using an accumulator of ``result_type``."""
    zero = lit(0).cast(result_type)
    return aggregate(
        array_compact(values), zero, lambda acc, value: (acc + value).cast(result_type)
    )


def max_adjacent_diff(values: Column) -> Column:
    """Return the maximum absolute difference between adjacent elements, ignoring pairs that contain a null."""
    shifted = F.slice(values, 2, array_size(values))
    return array_max(
        zip_with(values, shifted, lambda value, next_value: F.abs(next_value - value))
    )


def count_matching_pairs(
    left: Column, right: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Count the element-wise pairs that satisfy ``predicate``. Return 0 if either array is null."""
    return zeroifnull(
        array_size(
            F.filter(zip_with(left, right, predicate), lambda is_match: is_match)
        )
    )
