"""Parse raw text against a declared schema, retaining invalid records with an error reason."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, when
from pyspark.sql.types import DataType, StructType

from spokehouse.functions.csv_text import split_fields, parse_field
from spokehouse.functions.json_text import (
    DOCUMENT_PATH,
    MILLISECOND_TIMESTAMP_PATTERN,
    parse_wrapped_json,
    is_single_json_value,
    extract_typed_value,
)
from spokehouse.plans.materialize import with_columns_evaluated_once


def parse_csv(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse ``raw_text`` into typed columns and add ``problem``, which is null for valid records."""
    schema = StructType.fromDDL(schema_ddl)
    raw_fields = col("_texts")
    fields = {
        field.name: (get(raw_fields, index), field.dataType)
        for index, field in enumerate(schema)
    }
    parsed_df = with_columns_evaluated_once(df, _texts=split_fields(col("raw_text")))
    parsed_df = with_columns_evaluated_once(
        parsed_df, **{name: parse_field(*field) for name, field in fields.items()}
    )
    has_type_mismatch = reduce(
        or_, (col(name).isNull() & (text != "") for name, (text, _) in fields.items())
    )
    error_reason = (
        when(raw_fields.isNull(), "unclosed_quote")
        .when(array_size(raw_fields) != len(schema), "wrong_field_count")
        .when(has_type_mismatch, "wrong_type")
    )
    return parsed_df.withColumn("problem", error_reason).drop("_texts")


def parse_json(
    df: DataFrame,
    json_column: str,
    schema_ddl: str,
    timestamp_pattern: str = MILLISECOND_TIMESTAMP_PATTERN,
) -> DataFrame:
    """Parse ``json_column`` into a typed ``document`` column and add ``is_json``, which flags well-formed JSON."""
    wrapped_json = col("_sealed")
    parsed_df = with_columns_evaluated_once(
        df, _sealed=parse_wrapped_json(col(json_column))
    )
    parsed_df = parsed_df.withColumn(
        "_sealed",
        when(is_single_json_value(wrapped_json, col(json_column)), wrapped_json),
    )
    document = extract_typed_value(
        wrapped_json, DOCUMENT_PATH, DataType.fromDDL(schema_ddl), timestamp_pattern
    )
    return with_columns_evaluated_once(
        parsed_df, is_json=wrapped_json.isNotNull(), document=document
    ).drop("_sealed")


def with_validation_errors(df: DataFrame, /, **conditions: Column) -> DataFrame:
    """Fill a null ``problem`` with the name of the first true condition, and null out ``raw_text`` for valid records."""
    error_reason = coalesce(
        "problem", *(when(condition, name) for name, condition in conditions.items())
    )
    return df.withColumns(
        {
            "problem": error_reason,
            "raw_text": when(error_reason.isNotNull(), col("raw_text")),
        }
    )


def filter_valid_records(df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return df.where(col("problem").isNull()).drop("problem", "raw_text")


def unusable(df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Return invalid records for quarantine, with their lineage columns, raw text and error reason."""
    return df.where(col("problem").isNotNull()).select(
        *lineage_columns, "raw_text", "problem"
    )
