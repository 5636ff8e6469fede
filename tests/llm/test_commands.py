"""CLI tests for the corpus operators."""

from spokehouse.cli import main
from spokehouse.llm.commands import COMMANDS
from spokehouse.llm.queries import PIECE_MODEL_FILE
from spokehouse.llm.tables import vocabulary_path
from spokehouse.sources.tables import table_path
from tests.helpers import sort_rows
from tests.llm.corpus import read_document_texts


def test_shard_encode_decode_round_trip(spark, odd_corpus, folder):
    shards_path, ids_path, texts_path = (
        f"{folder}/{name}" for name in ("shards", "ids", "texts")
    )
    model_args = ["--model-file", vocabulary_path(PIECE_MODEL_FILE)]
    assert (
        main(
            [
                "write-shards",
                "--docs",
                table_path(odd_corpus, "documents"),
                "--path",
                shards_path,
            ],
            COMMANDS,
        )
        == 0
    )
    assert (
        main(
            ["--save", ids_path, "encode", "--docs", shards_path, *model_args], COMMANDS
        )
        == 0
    )
    assert (
        main(
            ["--save", texts_path, "decode", "--rows", ids_path, *model_args], COMMANDS
        )
        == 0
    )
    assert sort_rows(
        spark.read.parquet(texts_path).select("doc_id", "text")
    ) == sort_rows(read_document_texts(odd_corpus))
