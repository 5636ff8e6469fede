"""UPDATE, DELETE and MERGE as DataFrame transformations.

Pass the result to ``StoredTable.replace`` to commit the change atomically.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from spokehouse.operators.constraints import Unique, enforce_constraints
from spokehouse.operators.joins import full_outer_join_as_structs


def update_rows(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows where ``condition`` is true. All assignments are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where ``condition`` is true. Rows where it is null are kept."""
    return df.where(~condition.eqNullSafe(True))


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
    delete_when: Column | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` and add ``action``: 'kept', 'updated' or 'inserted'.

    Expressions reference columns as ``target.<name>`` and ``source.<name>``. A matched row is deleted if
    ``delete_when`` is true and otherwise updated using ``update``; an unmatched source row uses ``insert``.
    Duplicate source keys raise ``ConstraintViolation``, since the match would be ambiguous.
    """
    enforce_constraints(
        source, [Unique("one_source_row_per_key", keys, nulls_equal=False)]
    )
    joined_df = full_outer_join_as_structs(keys, target=target, source=source)
    is_source_only = col("target").isNull()
    is_target_only = col("source").isNull()
    if delete_when is not None:
        joined_df = delete_rows(
            joined_df, ~is_source_only & ~is_target_only & delete_when
        )

    def merge_column(name: str) -> Column:
        old_value = col("target")[name]
        value = (
            when(is_target_only, old_value)
            .when(is_source_only, insert.get(name))
            .otherwise(update.get(name, old_value))
        )
        return value.cast(target.schema[name].dataType).alias(name)

    action = (
        when(is_target_only, "kept")
        .when(is_source_only, "inserted")
        .otherwise("updated")
    )
    columns = (name if name in keys else merge_column(name) for name in target.columns)
    return joined_df.select(*columns, action.alias("action"))
