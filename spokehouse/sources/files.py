"""Readers for raw files. Rows identify their source file by its absolute ``path``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    timestamp_seconds,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from spokehouse.plans.materialize import materialize
from spokehouse.session import configure_session
from spokehouse.sources.literals import create_empty_df

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LINE_SCHEMA = "address string, size bigint, split bigint, place bigint, line string"
_BYTE_ORDER_MARK_BYTES = 3


def create_file_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    """Create a stream reader for files of any age, oldest first and at most ``max_files`` per trigger.

    By default, Spark silently skips files more than a week older than the newest one it has seen.
    """
    reader = (
        configure_session(spark)
        .readStream.schema(schema)
        .option("maxFileAge", "36500000d")
    )
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def read_whole_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively read non-empty files with ``modified_at``, ``size`` and ``body``. Only ``body`` opens the file."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return _decode_file_content(
        reader.load(list(folders))
        if folders
        else create_empty_df(spark, _BINARY_FILE_SCHEMA)
    )


def stream_whole_files(
    spark: SparkSession, folder: str, max_files: int = 100_000
) -> DataFrame:
    """Stream files as they arrive, with the same schema as ``read_whole_files``."""
    return _decode_file_content(
        create_file_stream_reader(spark, _BINARY_FILE_SCHEMA, max_files).load(
            folder, "binaryFile", recursiveFileLookup=True
        )
    )


def read_lines(
    spark: SparkSession, folders: Sequence[str], modified_since: int | None = None
) -> DataFrame:
    """Recursively read the lines of the files under ``folders`` as input for ``extract_csv_records``.

    ``modified_since`` optionally filters files by modification time, in epoch seconds. Files are read in
    splits, so they can be any size. ``place`` increases by one for each line within a split.
    """
    if not folders:
        return create_empty_df(spark, _LINE_SCHEMA)
    lines = spark.read.text(list(folders), lineSep="\n", recursiveFileLookup=True)
    if modified_since is not None:
        lines = lines.where(
            col("_metadata.file_modification_time")
            >= timestamp_seconds(lit(modified_since))
        )
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "block_start")
    )
    return lines.select(*metadata_columns, monotonically_increasing_id(), "value").toDF(
        *create_empty_df(spark, _LINE_SCHEMA).columns
    )


def extract_csv_records(
    lines: DataFrame, files: DataFrame | None = None, with_header: bool = False
) -> DataFrame:
    """Return each file's non-empty data lines as ``path``, ``line_no`` and ``raw_text``, without line endings.

    If ``files`` is given, it is inner-joined on ``path`` and its other columns are included. ``with_header``
    adds a ``header`` column and keeps line 1, so that header-only files also appear in the output.

    The lines are materialized because Spark might split the files differently on a second read.
    """
    lines = materialize(lines)
    splits = _describe_splits(lines, with_header)
    if files is not None:
        splits = splits.join(files, "path")
    internal_columns = ("address", "split", "shift", "open_place")
    records = lines.join(splits, ["address", "split"]).select(
        *(name for name in splits.columns if name not in internal_columns),
        (col("place") + col("shift")).alias("line_no"),
        _strip_line_ending(col("line"), col("place"), col("open_place")).alias(
            "raw_text"
        ),
    )
    return records.where(
        (col("line_no") > (0 if with_header else 1)) & (col("raw_text") != "")
    )


def _describe_splits(lines: DataFrame, with_header: bool) -> DataFrame:
    """Compute each split's line number offset (``shift``) and unterminated line position (``open_place``), if any."""
    splits = lines.groupBy("address", "size", "split").agg(
        F.max("place").alias("last_place"),
        count("*").alias("lines"),
        F.sum(octet_length("line") + 1).alias("bytes"),
        min_by("line", "place").alias("first_line"),
    )
    file_window = Window.partitionBy("address").orderBy("split")
    # Counting one line feed per line overcounts by a byte if the last line has none. The reader also skips any BOM.
    lacks_line_feed = (F.sum("bytes").over(file_window) - col("size")).isin(
        1, 1 - _BYTE_ORDER_MARK_BYTES
    )
    unterminated_position = when(
        lead("split").over(file_window).isNull() & lacks_line_feed, col("last_place")
    )
    first_line = _strip_line_ending(
        col("first_line"), col("last_place") - col("lines") + 1, col("open_place")
    )
    return splits.withColumn("open_place", unterminated_position).select(
        "address",
        "split",
        url_decode(replace("address", lit("+"), lit("%2B"))).alias("path"),
        (F.sum("lines").over(file_window) - col("last_place")).alias("shift"),
        "open_place",
        *([first(first_line).over(file_window).alias("header")] if with_header else []),
    )


def _strip_line_ending(
    line: Column, position: Column, unterminated_position: Column
) -> Column:
    """Strip a trailing carriage return only if it was part of a CRLF line ending."""
    return when(
        line.endswith("\r") & ~position.eqNullSafe(unterminated_position),
        left(line, length(line) - 1),
    ).otherwise(line)


def _decode_file_content(files: DataFrame) -> DataFrame:
    return files.withColumn("content", col("content").cast("string")).toDF(
        "path", "modified_at", "size", "body"
    )
