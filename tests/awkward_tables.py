"""Small edge-case source tables with ties, nulls, duplicates, extreme values and malformed text.

All names, addresses and corrupted documents here are synthetic test data.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from spokehouse.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}

NAMES = [
    None,
    "",
    " ",
    "Ann",
    "Ann",
    "ann",
    " Ann\t",
    "Zoë",
    'O"Neil, Jr.',
    "a\\b",
    "two\r\nlines",
    "😀",
    "￮",
]
PHONES = [None, None, "", "n/a", "(555) 010-0000", "555.010.00001", "٥٥٥"]
EMAILS = [
    None,
    "",
    "A@Example.com",
    " a@example.com\n",
    "a@@example.com",
    "@example.com",
    "a@",
    "a b@c",
]
CITIES = [None, "", "Houston", "Houston", "houston", "Houston ", "São  Paulo"]
STATES = [
    None,
    "",
    "CA",
    "CA",
    "ca",
    "CA ",
    "a/b=c%20",
    "..",
    "_x",
    "é" * 200,
    "__HIVE_DEFAULT_PARTITION__",
]
PRICES = [
    Decimal(text)
    for text in (
        "0",
        "-0.05",
        "0.01",
        "500",
        "1000",
        "1000.05",
        "1500",
        "20000",
        "99999999.99",
    )
]
DISCOUNTS = [
    Decimal(text)
    for text in ("0", "0", "0", "0.05", "0.10", "0.20", "1", "1.50", "-99.99")
]
ORDER_DATES = [
    *(
        date(2016, 12, 31),
        date(2017, 1, 1),
        date(2017, 2, 28),
        date(2017, 12, 31),
        date(2018, 1, 1),
    ),
    *(
        date(2018, 6, 30),
        date(2018, 7, 1),
        date(2019, 10, 2),
        date(2019, 10, 3),
        date(2019, 11, 30),
    ),
    *(
        date(2019, 12, 1),
        date(2019, 12, 14),
        date(2019, 12, 15),
        date(2019, 12, 31),
        date(2020, 1, 1),
    ),
]

JSON_NUMBERS = (
    '1 2.5 2.5 -0.25 0 7.005 1e2 1.5E-1 123456789012 "3" true null [1]'.split()
)
JSON_INTEGERS = ["1", "20", "-3", "2.5", '"4"', "null", "99999999999999999999"]
JSON_STRINGS = [
    '"A"',
    '"A"',
    '"A"',
    '"a"',
    '" b "',
    '""',
    r'"é\"x"',
    "7",
    "null",
    '{"a":1}',
]
CSV_VALUES = {
    "string": ["A", "A", "a", " A ", "B", '"x,""y"""', "", '""', " ", "é\\"],
    "int": ["1", "2", "-7", '"3"', "", "007"],
    "bigint": ["1", "2000", "-7", ""],
    "decimal(10,2)": ["1", "2.5", "2.505", "-0.005", '"4.10"', "", "99999999.99"],
    "date": ["2020-01-06", "2020-01-07", '"2020-02-29"', ""],
    "timestamp": [
        "2020-01-06 23:59:59",
        "2020-01-07 00:00:00",
        "2020-03-08 02:30:00",
        "",
    ],
}
CSV_MALFORMED_NUMBERS = [" 1", "+1", "1e3", "1.", ".5", '"1,000"', "9" * 20]
CSV_MALFORMED_NUMBERS += ["2019-02-29", "2020-1-6", "2020-01-06 24:00:00", '"x']


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all source tables as Parquet; any missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)
