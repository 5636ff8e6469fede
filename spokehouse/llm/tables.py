"""Read corpus tables and locate tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import configure_session
from spokehouse.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return configure_session(spark).read.parquet(table_path(data_dir, name))


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable).

    Only the driver reads the file; executors receive the vocabulary by broadcast.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {file_name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, file_name)
