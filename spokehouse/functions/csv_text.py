"""Strict CSV field parsing.

Spark's CSV reader is permissive: it parses ``1e3`` and ``"1,000"`` as numbers and accepts unterminated
quotes. Loads that must quarantine such records use these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
TIME_PATTERN = rf"{HOUR_MINUTE_PATTERN}:[0-5][0-9]"

_TYPE_PATTERNS = {
    IntegralType: INTEGER_PATTERN,
    FractionalType: NUMBER_PATTERN,
    DateType: DATE_PATTERN,
    TimestampType: f"{DATE_PATTERN} {TIME_PATTERN}",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def pattern_for_type(data_type: DataType) -> str:
    """Return the regex that a field of this type must match."""
    for base_type, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, base_type):
            return pattern
    raise TypeError(f"A CSV field cannot hold {data_type.simpleString()}")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if a quoted field is not properly closed."""
    tokens = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        transform(tokens, _unquote),
    )


def _unquote(token: Column) -> Column:
    unquoted = replace(substring(token, 2, length(token) - 2), lit('""'), lit('"'))
    return when(token.startswith('"'), unquoted).otherwise(token)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Return null if it is empty, malformed, out of range or an invalid date."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    return when(
        is_full_match(text, pattern_for_type(data_type)), text.try_cast(data_type)
    )
