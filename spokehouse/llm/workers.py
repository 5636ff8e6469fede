"""Run this package's NumPy code on executors in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spokehouse.plans.materialize import get_shared_folder
from spokehouse.session import configure_session
from spokehouse.sources.folders import Folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Intermediate arrays take on the order of 100 bytes per input byte, and some are as large for a short text as for a page.
_CHUNK_BYTES = 1 << 18
_MIN_ROW_BYTES = 1 << 12

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def initialize_executors(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext and limit the Arrow batch size for long texts."""
    configure_session(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    # If the package was imported from an archive, spark-submit has already distributed it.
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source_path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source_path.relative_to(package_dir.parent).as_posix(),
                    source_path.read_bytes(),
                )
        folder = Folder(
            spark, Folder(spark, get_shared_folder(spark)).new_scratch("library")
        )
        folder.add_bytes(f"{package_dir.name}.zip", archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.qualified_path}/{package_dir.name}.zip")
    _initialized_contexts.add(spark.sparkContext)


def make_batched_text_udf(
    spark: SparkSession, func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a list of texts to one ``return_type`` value per text.

    Additional columns are passed as additional lists. Texts are never split: an oversized text gets its own chunk.
    """
    initialize_executors(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk].to_pylist() for column in columns))
            for chunk in _iter_batch_slices(columns[0])
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return arrow_udf(process_batch, spark_type)


def _iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    start = chunk_bytes = 0
    for end, text_bytes in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if chunk_bytes and chunk_bytes + text_bytes > _CHUNK_BYTES:
            yield slice(start, end)
            start, chunk_bytes = end, 0
        chunk_bytes += max(text_bytes, _MIN_ROW_BYTES)
    if chunk_bytes:
        yield slice(start, len(texts))
