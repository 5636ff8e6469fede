"""Tests that compare corpus queries with their reference SQL, plus helpers for running the operators."""

import pytest

from spokehouse.llm import queries
from spokehouse.llm.quality import train_quality_model
from spokehouse.llm.tables import vocabulary_path
from spokehouse.llm.token_counts import ByteTokenizer
from spokehouse.llm.warc import describe_pages, read_warc, write_warc
from spokehouse.plans.materialize import create_work_folder
from tests.helpers import sort_rows
from tests.llm.corpus import run_corpus_sql


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "repeated_lines", "archived_pages"]
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    actual = getattr(queries, name)(spark, corpus_dir).toArrow()
    expected = run_corpus_sql(getattr(queries, f"{name.upper()}_SQL"), corpus_dir)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sort_rows(row.values() for row in actual.to_pylist()) == sort_rows(
        row.values() for row in expected.to_pylist()
    )


def round_trip_warc(pages_df):
    path = create_work_folder(pages_df.sparkSession, "archives")
    write_warc(pages_df, path)
    return describe_pages(read_warc(pages_df.sparkSession, path))


def load_byte_tokenizer():
    return ByteTokenizer(vocabulary_path(queries.BYTE_RANKS_FILE))


def train_model(read_table):
    return train_quality_model(read_table("documents"), read_table("labels"))
