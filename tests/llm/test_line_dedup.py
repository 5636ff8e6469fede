"""Tests for line deduplication and the incremental line index: compaction, sort-merge joins and failure recovery."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from spokehouse.llm.line_dedup import remove_repeated_lines, remove_seen_lines
from spokehouse.llm.line_index import LineIndex
from spokehouse.sources.folders import Folder
from tests.helpers import sort_rows, get_final_plan


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_long_duplicate_lines_only_in_lowest_doc_id(docs, batches):
    canonical_text = "ten chars!\nten chars!\nnine char\nÉcole normale"
    docs_df = docs(
        (
            9,
            "\x0b TEN CHARS!\r\nnine char\nécole normale\n\nonly in nine\nonly in nine",
        ),
        (3, canonical_text),
        (3, canonical_text),
        (5, "ten chars!\nten chars!"),
        (None, "only in nine\n\xa0ten chars!"),
        (7, None),
    )
    result_df = remove_repeated_lines(docs_df, batches)
    assert sort_rows(result_df) == sort_rows(
        [
            (9, "nine char\nécole normale\n\nonly in nine\nonly in nine", 6, 1),
            (3, canonical_text, 4, 0),
            (3, canonical_text, 4, 0),
        ]
        + [(5, "", 2, 2), (None, "\xa0ten chars!", 2, 1), (7, None, 1, 0)]
    )
    assert "Python" not in get_final_plan(result_df)


def test_removes_all_duplicate_lines_from_large_document(docs):
    text = "\n".join(f"line number {i}" for i in range(100_000))
    assert sort_rows(
        remove_repeated_lines(docs((1, text), (2, f"{text}\nend")), 2).where(
            "doc_id = 2"
        )
    ) == [(2, "end", 100_001, 100_000)]


def make_line_hashes(table, doc_id: int, *hash_values: int):
    return table(
        "line_hash binary, doc_id bigint",
        *((bytes([value]), doc_id) for value in hash_values),
    )


def test_compacts_runs_into_levels_without_data_loss(spark, table, folder):
    index, seen = LineIndex(spark, folder, buckets=2, fanout=2), set()
    for batch in range(7):
        hash_values = {(batch * 7 + step * 5) % 40 for step in range(6)} | {99}
        new_hashes = LineIndex(spark, folder).add(
            batch, make_line_hashes(table, batch, *hash_values)
        )
        assert sort_rows(new_hashes) == sort_rows(
            (bytes([value]), batch) for value in hash_values - seen
        )
        seen |= hash_values
    assert index.runs_before(7) == [range(0, 4), range(4, 6), range(6, 7)]
    assert len(index.runs_before(1023)) == 10

    unused = {Path(urlparse(path).path) for path in index.unused_paths()}
    files = [
        file
        for run in set(Path(folder, "data").iterdir()) - unused
        for file in run.glob("*.parquet")
    ]
    hashes_per_file = [pq.read_table(file)["line_hash"].to_pylist() for file in files]
    assert len(files) <= 3 * 2 and all(
        hashes == sorted(hashes) for hashes in hashes_per_file
    )
    assert sorted(sum(hashes_per_file, [])) == [
        bytes([value]) for value in sorted(seen)
    ]


def test_sort_merge_join_does_not_shuffle_or_sort_stored_runs(spark, table, folder):
    index = LineIndex(spark, folder, buckets=4)
    index.add(0, make_line_hashes(table, 0, *range(30)))
    index.add(1, make_line_hashes(table, 1, *range(20, 50)))
    with index.unseen(2, make_line_hashes(table, 2, 5, 45, 60)) as unseen_df:
        plan = unseen_df._jdf.queryExecution().executedPlan().toString()
        assert sort_rows(unseen_df) == [(bytes([60]), 2)]
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert plan.count("Sort [") == 1 and plan.count("Exchange") <= 2
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("line_run")
    ]


def test_batch_retries_are_idempotent_and_gaps_are_rejected(spark, docs, tmp_path):
    index = LineIndex(spark, str(tmp_path / "an index"), buckets=2)
    remove_seen_lines(docs((9, "a line from before")), index, 0)
    batch_df = docs(
        (1, "a line from before\na line that is new"), (2, "a line that is new")
    )
    with mock.patch.object(
        Folder, "add_text", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        remove_seen_lines(batch_df, index, 1)
    for _ in range(2):
        assert sort_rows(remove_seen_lines(batch_df, index, 1)) == [
            (1, "a line that is new", 2, 1),
            (2, "", 1, 1),
        ]
    with pytest.raises(ValueError, match="next batch"):
        remove_seen_lines(batch_df, index, 3)
