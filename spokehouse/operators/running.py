"""Skew-tolerant window functions over the ordered rows of each key.

A standard window sorts and buffers all rows of a key in one task. Here a hot key is split into
consecutive slices. The window runs within each slice, each slice is aggregated to one summary row,
and the summaries determine what each slice inherits from the others. If there are no hot keys,
only the standard window runs.

    history = KeyedWindow.of(orders, ["customer_id"], ["order_date", "order_id"])
    history.with_columns(spent=running_sum("order_value")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    flatten,
    get,
    greatest,
    lag,
    last,
    lead,
    max_by,
    min_by,
    reverse,
    row_number,
    struct,
    when,
    zeroifnull,
)

from spokehouse.functions.money import mean_from_total
from spokehouse.operators.joins import join_null_safe
from spokehouse.plans.slices import HOT_KEY_COLUMN, SLICE_COLUMN, slice_hot_keys


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into steps so that partial results can be merged across slices."""

    # Computes a row's partial result from the ordered window over its own slice.
    own: Callable[[WindowSpec], Column]
    # Aggregates a slice, given its rows' partial results and sort keys.
    summary: Callable[[Column, Column], Column]
    # Computes the value a slice inherits, given the summaries and the ordered window over the key's slices.
    inherited: Callable[[Column, WindowSpec], Column]
    # Merges a row's partial result with the inherited value, which may be null.
    merged: Callable[[Column, Column], Column] = coalesce
    # Converts the merged value to the final result.
    result: Callable[[Column], Column] = lambda value: value


@dataclass(frozen=True)
class KeyedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first. Ties are not allowed."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> KeyedWindow:
        """Create a window, slicing any hot keys.

        Detecting hot keys scans the key and order columns, so materialize an expensive input first.
        """
        sliced_df = slice_hot_keys(df, keys, order)
        return cls(df if sliced_df is None else sliced_df, keys, order)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(HOT_KEY_COLUMN, SLICE_COLUMN)

    def where(self, condition: Column) -> KeyedWindow:
        """Filter rows while preserving the slices, so later functions need no additional shuffle."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **functions: SlicedWindowFunction) -> KeyedWindow:
        """Add a column for each function. Functions passed together are computed in one pass."""
        is_sliced = SLICE_COLUMN in self._rows.columns
        window = Window.partitionBy(
            *self.keys, *([SLICE_COLUMN, HOT_KEY_COLUMN] if is_sliced else [])
        ).orderBy(*self.order)
        df = self._rows.withColumns(
            {name: func.own(window) for name, func in functions.items()}
        )
        if is_sliced:
            df = self._merge_slices(df, functions)
        results = {name: func.result(col(name)) for name, func in functions.items()}
        return replace(self, _rows=df.withColumns(results))

    def _merge_slices(
        self, df: DataFrame, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = (
            df.groupBy(*self.keys, SLICE_COLUMN, HOT_KEY_COLUMN)
            .agg(
                *(
                    func.summary(col(name), sort_key).alias(name)
                    for name, func in functions.items()
                )
            )
            .where(col(HOT_KEY_COLUMN))
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        inherited_exprs = (
            func.inherited(col(name), summary_window).alias(name)
            for name, func in functions.items()
        )
        inherited_df = summaries.select(
            *self.keys, SLICE_COLUMN, struct(*inherited_exprs).alias("_inherited")
        )
        # Safe to broadcast: hot keys total only a few slices per shuffle partition, regardless of row count.
        joined_df = join_null_safe(
            df, broadcast(inherited_df), [*self.keys, SLICE_COLUMN], "left"
        )
        merged_exprs = {
            name: func.merged(col(name), col("_inherited")[name])
            for name, func in functions.items()
        }
        return joined_df.withColumns(merged_exprs).drop("_inherited")


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _wrap_in_struct(column: str) -> Column:
    """Wrap the value in a struct to distinguish a null value from a missing row."""
    return struct(col(column).alias("value"))


def _unwrap_struct(box: Column) -> Column:
    return box["value"]


def running_sum(column: str) -> SlicedWindowFunction:
    """Compute the cumulative sum up to and including the current row."""
    return SlicedWindowFunction(
        own=lambda window: F.sum(column).over(_cumulative_frame(window)),
        summary=lambda partial, sort_key: F.sum(column),
        inherited=lambda sums, summary_window: F.sum(sums).over(
            _preceding_frame(summary_window)
        ),
        merged=lambda partial, inherited: coalesce(
            partial + inherited, partial, inherited
        ),
    )


def running_max(column: str) -> SlicedWindowFunction:
    """Compute the cumulative maximum up to and including the current row."""
    return SlicedWindowFunction(
        own=lambda window: F.max(column).over(_cumulative_frame(window)),
        summary=lambda partial, sort_key: F.max(column),
        inherited=lambda maxima, summary_window: F.max(maxima).over(
            _preceding_frame(summary_window)
        ),
        merged=greatest,
    )


def key_total(column: str) -> SlicedWindowFunction:
    """Compute the sum over all rows of the key."""
    return SlicedWindowFunction(
        own=lambda window: F.sum(column).over(_unbounded_frame(window)),
        summary=lambda partial, sort_key: F.sum(column),
        inherited=lambda sums, summary_window: F.sum(sums).over(
            _unbounded_frame(summary_window)
        ),
        merged=lambda partial, inherited: coalesce(inherited, partial),
    )


def first_value(column: str) -> SlicedWindowFunction:
    """Get the value from the key's first row."""
    return SlicedWindowFunction(
        own=lambda window: first(column).over(_cumulative_frame(window)),
        summary=lambda partial, sort_key: min_by(_wrap_in_struct(column), sort_key),
        inherited=lambda first_values, summary_window: first(first_values).over(
            _cumulative_frame(summary_window)
        ),
        merged=lambda partial, inherited: when(inherited.isNull(), partial).otherwise(
            _unwrap_struct(inherited)
        ),
    )


def last_non_null(column: str) -> SlicedWindowFunction:
    """Forward-fill with the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        own=lambda window: last(column, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda partial, sort_key: max_by(
            column, when(col(column).isNotNull(), sort_key)
        ),
        inherited=lambda last_values, summary_window: last(
            last_values, ignorenulls=True
        ).over(_preceding_frame(summary_window)),
    )


def previous_value(column: str) -> SlicedWindowFunction:
    """Get the previous row's value (lag), or null for the key's first row."""
    return SlicedWindowFunction(
        own=lambda window: lag(_wrap_in_struct(column)).over(window),
        summary=lambda partial, sort_key: max_by(_wrap_in_struct(column), sort_key),
        inherited=lambda last_values, summary_window: lag(last_values).over(
            summary_window
        ),
        result=_unwrap_struct,
    )


def next_value(column: str) -> SlicedWindowFunction:
    """Get the next row's value (lead), or null for the key's last row."""
    return SlicedWindowFunction(
        own=lambda window: lead(_wrap_in_struct(column)).over(window),
        summary=lambda partial, sort_key: min_by(_wrap_in_struct(column), sort_key),
        inherited=lambda first_values, summary_window: lead(first_values).over(
            summary_window
        ),
        result=_unwrap_struct,
    )


def moving_mean(column: str, window_size: int) -> SlicedWindowFunction:
    """Compute the moving average over the last ``window_size`` rows, or fewer at the start of a key.

    The column must not contain nulls.
    """

    def collect_trailing_values(window: WindowSpec) -> Column:
        lagged = array(
            column,
            *(lag(column, offset).over(window) for offset in range(1, window_size)),
        )
        return F.slice(lagged, 1, row_number().over(window))

    def truncate_to_window(values: Column) -> Column:
        return F.slice(values, 1, window_size)

    def compute_mean(values: Column) -> Column:
        elements = [get(values, index) for index in range(window_size)]
        total = sum(zeroifnull(element) for element in elements)
        return mean_from_total(
            total, sum(element.isNotNull().cast("int") for element in elements)
        )

    # The intermediate state is an array of values, most recent first.
    return SlicedWindowFunction(
        own=collect_trailing_values,
        summary=lambda partial, sort_key: max_by(partial, sort_key),
        inherited=lambda trailing_values, summary_window: truncate_to_window(
            flatten(
                reverse(
                    collect_list(trailing_values).over(
                        summary_window.rowsBetween(-window_size, -1)
                    )
                )
            )
        ),
        merged=lambda partial, inherited: coalesce(
            truncate_to_window(concat(partial, inherited)), partial
        ),
        result=compute_mean,
    )
