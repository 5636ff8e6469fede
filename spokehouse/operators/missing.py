"""Missing value imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from spokehouse.functions.money import mean_from_total
from spokehouse.operators.running import KeyedWindow, key_total, last_non_null


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    fill_value: float = 0,
) -> DataFrame:
    """Add three copies of a numeric column, each with nulls imputed by a different strategy.

    ``constant_filled`` uses ``fill_value``, ``mean_filled`` uses the per-key mean and
    ``last_filled`` forward-fills within each key. Columns the caller drops are not computed.
    """
    value = col(value_col)
    window = KeyedWindow.of(
        df.withColumn("_present", value.isNotNull().cast("int")), keys, order
    )
    filled_window = window.with_columns(
        _sum=key_total(value_col),
        _count=key_total("_present"),
        last_filled=last_non_null(value_col),
    )
    return filled_window.rows.select(
        *df.columns,
        coalesce(value, lit(fill_value).cast(df.schema[value_col].dataType)).alias(
            "constant_filled"
        ),
        coalesce(
            value.cast("double"), mean_from_total(col("_sum"), col("_count"))
        ).alias("mean_filled"),
        "last_filled",
    )
