"""As-of (point-in-time) join: look up the value in effect at each row's time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import join_null_safe
from spokehouse.operators.running import KeyedWindow, last_non_null
from spokehouse.plans.materialize import materialize


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add the latest non-null ``value_col`` from ``versions`` for each row's ``keys`` at or before its ``time_col``.

    The value is null if there is no match. ``versions`` must have one row per key and time, and times must be
    non-null. Values are forward-filled over the distinct times of both inputs, which avoids a range join and uses
    all tasks even with few keys. ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    time_points = df.select(*keys, time_col).unionByName(
        versions.select(*keys, time_col, value_col), allowMissingColumns=True
    )
    timeline = materialize(
        time_points.groupBy(*keys, time_col).agg(F.max(value_col).alias("_stated"))
    )
    filled_df = (
        KeyedWindow.of(timeline, keys, [time_col])
        .with_columns(**{value_col: last_non_null("_stated")})
        .rows
    )
    return join_null_safe(df, filled_df.drop("_stated"), [*keys, time_col], "left")
