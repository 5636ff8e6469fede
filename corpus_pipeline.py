"""Pipeline that turns raw documents into a tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
contains the ``documents``, ``labels`` and ``benchmark`` tables. All but the last stage return exactly the
``documents`` columns. Empty input produces empty output. See each operator for null handling and tie-breaking.
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spokehouse.cli import main
from spokehouse.llm.decontamination import decontaminate
from spokehouse.llm.line_dedup import remove_repeated_lines
from spokehouse.llm.minhash_dedup import drop_near_duplicates
from spokehouse.llm.quality import drop_low_quality
from spokehouse.llm.queries import default_piece_model, default_quality_model
from spokehouse.llm.sentence_pieces import encode_pieces
from spokehouse.llm.tables import read_corpus_table
from spokehouse.plans.materialize import create_work_folder
from spokehouse.sources.stored import StoredTable

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), default_quality_model(spark, sf_dir)
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also appear in a document with a lower ID. Rows are kept even if their text becomes empty."""
    return _recompute_n_chars(remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID in each cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove the overlapping passages from the rest."""
    return _recompute_n_chars(
        decontaminate(
            docs.select(*DOCUMENT_COLUMNS),
            read_corpus_table(spark, sf_dir, "benchmark"),
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its SentencePiece token IDs and a round-trip decoding check."""
    return encode_pieces(docs.select(*DOCUMENT_COLUMNS), default_piece_model()).drop(
        "text"
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read.

    Outputs are written under ``warehouse``, so an interrupted run resumes after its last completed stage.
    The default is a new directory on shared storage that exists for the lifetime of the application.
    """
    warehouse = warehouse or create_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{warehouse}/{name}")
        if not stage_table.exists():
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs


if __name__ == "__main__":
    sys.exit(main(functions=[run]))
