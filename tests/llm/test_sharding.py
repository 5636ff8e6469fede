"""Tests for sharding by extendible hashing, checked against a reference that splits one bucket at a time."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, xxhash64, zeroifnull

from spokehouse.llm import queries
from spokehouse.llm.sharding import assign_shards, write_shards
from spokehouse.llm.tables import read_corpus_table
from tests.helpers import sort_rows, get_final_plan
from tests.llm.corpus import read_document_texts


def reference_split_shards(
    rows: list[tuple[str, int]], limit: int, prefix: str = ""
) -> dict[str, str]:
    if sum(size for _, size in rows) <= limit or len(rows) == 1:
        return {bits: f"h{prefix}" for bits, _ in rows}
    children = (
        (child_prefix, [row for row in rows if row[0].startswith(child_prefix)])
        for child_prefix in (prefix + "0", prefix + "1")
    )
    return {
        bits: shard
        for child_prefix, child_rows in children
        for bits, shard in reference_split_shards(
            child_rows, limit, child_prefix
        ).items()
    }


@pytest.mark.parametrize("limit", [60, 5000, 10**9])
def test_only_oversized_buckets_split(spark, limit):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 1000 = 0, 9000, nullif(id % 40, 0)) AS n"
    )
    sharded_df = assign_shards(docs_df, limit, size=col("n"))
    hash_bits = lpad(F.bin(xxhash64("doc_id")), 64, "0")
    rows = sharded_df.select(
        hash_bits, zeroifnull("n"), "shard", "shard_depth"
    ).collect()
    assert {row[0]: row.shard for row in rows} == reference_split_shards(
        [row[:2] for row in rows], limit
    )
    assert len(rows) == 6000 and all(
        len(row.shard) == row.shard_depth + 1 for row in rows
    )
    assert not [
        operator
        for operator in ("Python", "Arrow", "Exchange hash")
        if operator in get_final_plan(sharded_df)
    ]


def test_corpus_growth_only_moves_rows_to_child_shards(spark):
    docs_df = spark.range(1100).toDF("doc_id")
    initial_df, expanded_df = (
        assign_shards(df, 35, size=lit(1))
        for df in (docs_df.where("doc_id < 1000"), docs_df)
    )
    before, after = (
        dict(df.select("doc_id", "shard").collect()) for df in (initial_df, expanded_df)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 500 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 1000


def test_shard_size_limit_is_inclusive(docs):
    docs_df = docs((1, "é" * 6), (2, "x" * 12))
    assert [
        len({row.shard for row in assign_shards(docs_df, limit).collect()})
        for limit in (40, 39)
    ] == [1, 2]


def test_hot_key_overflows_into_shards_within_size_limit(spark):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id"
    skewed_df = spark.range(0, 3000, 1, 4).selectExpr(doc_id_expr, "id % 130 AS n")
    sizes_by_shard = defaultdict(list)
    for row in assign_shards(skewed_df, 101, size=col("n")).collect():
        sizes_by_shard[row.shard].append(row.n)
    assert sum(map(len, sizes_by_shard.values())) == 3000
    assert all(
        sum(sizes) <= 101 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, corpus_dir, folder):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    stored_df = write_shards(docs_df, f"{folder}/shards", max_bytes=100_000)
    assert sort_rows(stored_df.select(docs_df.columns)) == sort_rows(docs_df)
    file_partitions = sorted(
        file.parent.name for file in Path(folder).glob("shards/*/*.parquet")
    )
    assert file_partitions == sorted(
        f"shard={row.shard}" for row in stored_df.select("shard").distinct().collect()
    )


def test_document_shards_lists_every_document_with_byte_size(spark, odd_corpus):
    expected = (
        (doc_id, 8 + len((text or "").encode()))
        for doc_id, text in read_document_texts(odd_corpus)
    )
    assert sort_rows(
        queries.document_shards(spark, odd_corpus).select("doc_id", "n_bytes")
    ) == sort_rows(expected)
