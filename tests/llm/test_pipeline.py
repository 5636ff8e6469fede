"""Tests for the corpus pipeline: per-stage filtering, edge-case rows and resuming after a failure."""

import pytest

import corpus_pipeline
from spokehouse.llm.queries import default_piece_model
from spokehouse.llm.sentence_pieces import decode_pieces
from spokehouse.llm.tables import read_corpus_table
from spokehouse.sources.stored import StoredTable
from tests.helpers import sort_rows, stopped_at
from tests.llm.corpus import generate_text, with_conflicting_columns, write_corpus

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_stages_filter_expected_documents_and_resume_after_failure(spark, tmp_path):
    benchmark_text = generate_text(13, 500)
    footer = "A footer that is made up"
    clean_docs = {doc_id: generate_text(300, doc_id) for doc_id in range(30)}
    low_quality_docs = {
        doc_id: generate_text(80, doc_id).upper().replace(" ", "!! ")
        for doc_id in range(30, 45)
    }
    injected_docs = {
        100: f"{generate_text(300, 100)}\n{footer}",
        101: f"{generate_text(300, 101)}\n{footer}",
        102: f"{clean_docs[0]} more",
        103: f"{generate_text(100, 103)} {benchmark_text}",
        104: f"{generate_text(300, 104)} {benchmark_text}",
    }
    tables = {
        "documents": [
            (doc_id, text, "xx", "made-up", len(text))
            for doc_id, text in (clean_docs | low_quality_docs | injected_docs).items()
        ],
        "labels": [(doc_id, int(doc_id in clean_docs), 0) for doc_id in range(40)],
        "benchmark": [(1, benchmark_text)],
    }
    data_dir = write_corpus(tmp_path, tables)
    warehouse = str(tmp_path / "stages")
    stages = [StoredTable(spark, f"{warehouse}/{name}") for name in STAGE_NAMES]
    with stopped_at(STAGE_NAMES[1]):
        corpus_pipeline.run(spark, data_dir, warehouse)
    committed_paths = stages[0].folders()
    result_df = corpus_pipeline.run(spark, data_dir, warehouse)
    assert stages[0].folders() == committed_paths

    retained_ids = [
        {row.doc_id for row in stage.read().collect()} - set(clean_docs)
        for stage in stages
    ]
    assert retained_ids == [
        set(injected_docs),
        set(injected_docs),
        {100, 101, 103, 104},
        {100, 101, 104},
        {100, 101, 104},
    ]
    expected = clean_docs | {
        100: injected_docs[100],
        101: generate_text(300, 101),
        104: f"{generate_text(300, 104)}  ",
    }
    decoded_df = decode_pieces(result_df, default_piece_model()).select(
        "doc_id", "text", "n_chars"
    )
    assert sort_rows(decoded_df) == sort_rows(
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    request, spark, tables, name
):
    data_dir = request.getfixturevalue(tables)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs_df), data_dir
    )
    assert name == STAGE_NAMES[-1] or result_df.dtypes == docs_df.dtypes
    output_ids, input_ids = (
        {row.doc_id for row in df.collect()} for df in (result_df, docs_df)
    )
    assert output_ids <= input_ids and bool(output_ids) == bool(input_ids)
