"""String expressions for names, manually entered contact details and wildcard matching."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    like,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    trim,
    upper,
    url_encode,
    when,
)

_MAX_PARTITION_VALUE_LENGTH = 60


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return concat(first_name_col, lit(" "), last_name_col)


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into one space and trim. Empty strings become null."""
    return empty_to_null(trim(regexp_replace(text, r"[ \t\r\n]+", " ")))


def normalize_email(text: Column) -> Column:
    """Lowercase an email address. Return null unless it has exactly one '@' with text on both sides."""
    return when(text.rlike(r"\A[^@]++@[^@]++\z"), lower(text))


def extract_digits(text: Column) -> Column:
    """Return only the digits 0-9, or null if there are none."""
    return empty_to_null(regexp_replace(text, "[^0-9]+", ""))


def normalize_ticker(text: Column) -> Column:
    """Trim and uppercase a ticker symbol. Return null if the result is empty."""
    return empty_to_null(upper(trim(text)))


def sanitize_partition_value(value: Column) -> Column:
    """Convert a value to a short, path-safe partition value.

    Directory names cannot distinguish null from an empty string or contain arbitrary characters.
    Partition by the sanitized value and keep the original column in the data files.
    """
    # Strip leading underscores to avoid colliding with Spark's null partition, __HIVE_DEFAULT_PARTITION__.
    encoded = regexp_replace(url_encode(value.cast("string")), "^_+", "")
    return substring(encoded, 1, _MAX_PARTITION_VALUE_LENGTH)


def matches_wildcards(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a pattern whose only wildcards are ``*`` and ``?``.

    The pattern is translated to a LIKE pattern, with literal percent signs and underscores escaped.
    """
    escaped = re.sub(r"([%_!])", r"!\1", pattern)
    return like(text, lit(escaped.replace("*", "%").replace("?", "_")), lit("!"))
