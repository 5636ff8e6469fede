"""CLI commands for the corpus operators: ``python -m spokehouse.llm <command> --option value ...``."""

from pyspark.sql import DataFrame

from spokehouse.llm import queries
from spokehouse.llm.decontamination import decontaminate, find_contamination
from spokehouse.llm.embedding_dedup import link_similar_vectors
from spokehouse.llm.line_dedup import remove_repeated_lines, remove_seen_lines
from spokehouse.llm.line_index import LineIndex
from spokehouse.llm.minhash_dedup import drop_near_duplicates, near_duplicate_classes
from spokehouse.llm.piece_model import read_piece_model
from spokehouse.llm.secret_scan import find_secrets
from spokehouse.llm.sentence_pieces import decode_pieces, encode_pieces
from spokehouse.llm.sharding import write_shards
from spokehouse.llm.warc import read_warc, write_warc


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each document with a SentencePiece model and add the token IDs."""
    return encode_pieces(docs, read_piece_model(model_file))


def decode(rows: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's SentencePiece token IDs and add the resulting text."""
    return decode_pieces(rows, read_piece_model(model_file))


def add_line_batch(docs: DataFrame, index: str, batch: int) -> DataFrame:
    """Remove already indexed lines from a batch of documents, and add the batch's new lines to the index."""
    return remove_seen_lines(docs, LineIndex(docs.sparkSession, index), batch)


COMMANDS = (
    link_similar_vectors,
    near_duplicate_classes,
    drop_near_duplicates,
    remove_repeated_lines,
    add_line_batch,
    find_contamination,
    decontaminate,
    queries.quality_scores,
    find_secrets,
    encode,
    decode,
    queries.sentence_token_counts,
    write_shards,
    write_warc,
    read_warc,
)
