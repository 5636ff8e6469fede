"""Column helpers that avoid name collisions with the caller's columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def fingerprint(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to avoid collisions among trillions of texts, even adversarial ones."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def row_key() -> Column:
    """Return a null-safe struct join key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so that predicate pushdown cannot evaluate it twice."""
    return df.select("*", explode(array(expr)).alias(name))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting existing columns with the same names."""
    name = unused_column_name(df, "result")
    df = with_column_evaluated_once(df, name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
