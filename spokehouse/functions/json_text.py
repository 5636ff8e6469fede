"""Strict JSON parsing.

``from_json`` coerces ``"12"`` to a number and ``12`` to a string, and one invalid element invalidates the
whole array. Parsing as VARIANT preserves each value's JSON type, so only the mistyped value becomes null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from spokehouse.functions.csv_text import (
    DATE_PATTERN,
    HOUR_MINUTE_PATTERN,
    TIME_PATTERN,
    is_full_match,
)

# Timestamp formats used by the feeds: 2020-01-06T14:30:01.250Z and 2020-01-06T14:30.
MILLISECOND_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}T{TIME_PATTERN}\.[0-9]{{3}}Z"
MINUTE_TIMESTAMP_PATTERN = f"{DATE_PATTERN}T{HOUR_MINUTE_PATTERN}"

DOCUMENT_PATH = "$[0]"


def parse_wrapped_json(text: Column) -> Column:
    """Parse JSON into a VARIANT with the value at ``DOCUMENT_PATH``. Return null if parsing fails.

    Spark stops parsing after the first value. To detect trailing content, the input is wrapped in
    an array whose second element is the input's own hash, a sentinel that the input cannot forge.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def is_single_json_value(wrapped_json: Column, text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value."""
    return try_variant_get(wrapped_json, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def extract_typed_value(
    document: Column, path: str, data_type: DataType, timestamp_pattern: str
) -> Column:
    """Extract the value at ``path`` as ``data_type``. Missing or mistyped values become null at any depth."""

    def get_as(type_name: str) -> Column:
        return try_variant_get(document, path, type_name)

    def extract_nested(value: Column, value_type: DataType) -> Column:
        return extract_typed_value(value, "$", value_type, timestamp_pattern)

    variant_type = schema_of_variant(get_as("variant"))
    match data_type:
        case StructType(fields=fields):
            return struct(
                *(
                    extract_typed_value(
                        document, f"{path}['{f.name}']", f.dataType, timestamp_pattern
                    ).alias(f.name)
                    for f in fields
                )
            )
        case ArrayType(elementType=element_type):
            return transform(
                get_as("array<variant>"),
                lambda element: extract_nested(element, element_type),
            )
        case MapType(valueType=value_type):
            return transform_values(
                get_as("map<string,variant>"),
                lambda _, value: extract_nested(value, value_type),
            )
        case StringType():
            return when(variant_type == "STRING", get_as("string"))
        case IntegralType():
            return when(variant_type == "BIGINT", get_as(data_type.simpleString()))
        case FractionalType():
            return when(
                ~variant_type.isin("STRING", "BOOLEAN"),
                get_as(data_type.simpleString()),
            )
        case TimestampType():
            return when(
                is_full_match(get_as("string"), timestamp_pattern),
                get_as("string").try_cast(data_type),
            )
    raise TypeError(f"A JSON value cannot be read as {data_type.simpleString()}")
