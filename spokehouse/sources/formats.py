"""File formats with reader and writer options that round-trip any string losslessly."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its options."""

    name: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataFrameReader:
        return spark.read.format(self.name).schema(schema).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)


_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# An explicit line separator stops the parser from normalizing carriage returns inside quoted fields.
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

# A sentinel that never occurs in the data, for reader options that cannot be disabled.
NULL_SENTINEL = uuid.uuid4().hex

PARQUET = FileFormat("parquet")
JSON = FileFormat(
    "json", read_options={"mode": "FAILFAST"}, write_options=_TIMESTAMP_OPTIONS
)
# A null is written as an empty field and an empty string as "". The reader distinguishes them only if
# nullValue is set to something else.
CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "nullValue": NULL_SENTINEL,
        "mode": "FAILFAST",
    },
    write_options={
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
)

FORMATS = {file_format.name: file_format for file_format in (CSV, JSON, PARQUET)}
