"""Queries that run each corpus operator on its full table with default parameters.

Queries that can be expressed in SQL are followed by a DuckDB reference query, which the tests compare against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, sha2, size

from spokehouse.llm.columns import text_or_empty
from spokehouse.llm.decontamination import find_contamination
from spokehouse.llm.embedding_dedup import link_similar_vectors
from spokehouse.llm.line_dedup import remove_repeated_lines
from spokehouse.llm.minhash_dedup import near_duplicate_classes
from spokehouse.llm.piece_model import PieceModel, read_piece_model
from spokehouse.llm.quality import (
    QualityModel,
    is_held_out,
    score_quality,
    train_quality_model,
)
from spokehouse.llm.sentence_pieces import encode_pieces
from spokehouse.llm.sharding import document_bytes, write_shards
from spokehouse.llm.tables import read_corpus_table, vocabulary_path
from spokehouse.llm.token_counts import ByteTokenizer, count_section_tokens
from spokehouse.llm.warc import describe_pages, read_warc, write_warc
from spokehouse.plans.materialize import create_work_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return read_piece_model(vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir))


def default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label, and its connected component."""
    return link_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        default_piece_model(tokenizer_dir),
    )
    return encoded.select("doc_id", "n_pieces", "round_trips", "piece_ids")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts
), windows AS MATERIALIZED (
    SELECT DISTINCT id::VARCHAR AS item, least(13, len(words)) AS size,
        array_to_string(words[place:place + 12], ' ') AS passage
    FROM places WHERE is_item AND (place = 1 OR place + 12 <= len(words))
), hits AS (
    SELECT row, item, unnest(range(place, place + size)) AS word
    FROM (
        SELECT row, place, size, array_to_string(words[place:place + size - 1], ' ') AS passage
        FROM places, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
    ) JOIN windows USING (size, passage)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row) WHERE NOT is_item GROUP BY row, id, len(words)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the labels of the 20% holdout set."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        default_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-limited shards and return each document's shard assignment."""
    path = f"{create_work_folder(spark, 'shards')}/documents"
    sharded = write_shards(read_corpus_table(spark, data_dir, "documents"), path)
    return sharded.select(
        "doc_id", "shard", "shard_depth", document_bytes().alias("n_bytes")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and return per-document line counts and a hash of the remaining text."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


REPEATED_LINES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row, doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM texts)
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id
"""


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and per sentence."""
    tokenizer = ByteTokenizer(vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_section_tokens(docs, tokenizer).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return metadata for each record."""
    path = create_work_folder(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    return describe_pages(read_warc(spark, path))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), ranked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to
FROM ranked
"""
