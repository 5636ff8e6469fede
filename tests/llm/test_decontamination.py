"""Tests for decontamination: the suffix automaton against brute-force n-gram matching, span removal and filtering."""

import pickle
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.decontamination import (
    SuffixAutomaton,
    decontaminate,
    find_contamination,
)
from spokehouse.llm.tables import read_corpus_table
from tests.helpers import sort_rows
from tests.llm.corpus import generate_text

WORDS = st.sampled_from([b"a", b"b", b"c"])
ITEMS = st.lists(st.lists(WORDS, max_size=10), max_size=5)


def runs(words: list, size: int) -> list[tuple]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


@settings(max_examples=1000, deadline=None)
@given(ITEMS, st.lists(WORDS | st.just(b"z"), max_size=25), st.integers(1, 5))
def test_automaton_matches_brute_force_ngram_search(items, words, window):
    result = SuffixAutomaton(
        ((str(i), item) for i, item in enumerate(items)), window
    ).match(words)
    matched_positions = set()
    item_ids = set()
    longest = 0
    for i, item in enumerate(items):
        size = min(window, len(item))
        for start, ngram in enumerate(runs(words, size)):
            if ngram and ngram in runs(item, size):
                matched_positions.update(range(start, start + size))
                item_ids.add(str(i))
        longest = max(
            [
                longest,
                *(
                    n
                    for n in range(len(item) + 1)
                    if set(runs(item, n)) & set(runs(words, n))
                ),
            ]
        )
    assert [position for span in result.spans for position in range(*span)] == sorted(
        matched_positions
    )
    assert (result.item_ids, result.longest) == (item_ids, longest)


def test_deserialized_automaton_memory_is_under_60x_text_size():
    rng = random.Random(1)
    vocabulary = [b"w%04d" % i for i in range(2000)]
    items = [(str(i), rng.choices(vocabulary, k=50)) for i in range(400)]
    serialized = pickle.dumps(SuffixAutomaton(items, 13))
    tracemalloc.start()
    try:
        automaton = pickle.loads(serialized)
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert allocated_bytes < 60 * sum(len(b" ".join(words)) for _, words in items)
    assert automaton.match(items[7][1]).item_ids == {"7"}


def test_drops_documents_at_five_percent_overlap_and_removes_smaller_overlaps(
    docs, table
):
    item = " ".join(f"w{i}" for i in range(13))
    clean_text = generate_text(247, 1)
    near_miss = item.removesuffix(" w12")
    docs_df = docs(
        (1, f"{clean_text} {item}"),
        (2, f"{clean_text}: {item.upper().replace(' ', ', ')}. End"),
        (3, near_miss),
        (4, None),
    )
    benchmark_df = table("item_id int, text string", (7, item))
    result_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "n_words", "n_hit", "longest_match", "contaminated"
    )
    assert sort_rows(result_df) == [
        (1, 260, 13, 13, True),
        (2, 261, 13, 13, False),
        (3, 12, 0, 12, False),
        (4, 0, 0, 0, False),
    ]
    assert sort_rows(decontaminate(docs_df, benchmark_df)) == [
        (2, f"{clean_text}:  . End"),
        (3, near_miss),
        (4, None),
    ]


@pytest.mark.parametrize(
    ("tables", "automaton_bytes"), [("sample_dir", 4000), ("odd_corpus", 200)]
)
def test_splitting_benchmark_across_automata_preserves_results(
    request, spark, tables, automaton_bytes
):
    data_dir = request.getfixturevalue(tables)
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    expected = find_contamination(docs_df, benchmark_df).collect()
    assert any(row.contaminated for row in expected)
    assert sort_rows(
        find_contamination(docs_df, benchmark_df, automaton_bytes=automaton_bytes)
    ) == sort_rows(expected)
