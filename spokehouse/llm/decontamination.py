"""Benchmark decontamination using a generalised suffix automaton built from the benchmark items.

A *window* is a word n-gram of an item, or the whole item if it has fewer than n words. Text is tokenized
on ASCII punctuation and whitespace, and only ASCII letters are case-folded. Each document is scanned once
per automaton, and a word counts as a *hit* if it falls inside any matching window.
"""

import math
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from spokehouse.llm.columns import (
    fingerprint,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
    with_column_evaluated_once,
)
from spokehouse.llm.hashing import WORD, tokenize_words
from spokehouse.llm.workers import make_batched_text_udf
from spokehouse.plans.materialize import materialize

_MATCH_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, "
    "spans array<struct<start: bigint, end: bigint>>, cut_text string"
)

# An automaton uses about 45 bytes of memory per byte of item text, and twice that during construction.
AUTOMATON_BYTES = 4 << 20
_ITEM_OVERHEAD = 16

# Pairs of (window size in words, ids of the items that contain the window).
_Windows = tuple[tuple[int, frozenset[str]], ...]


@dataclass
class Matches:
    """Match results for one document: longest match in words, matched item ids and matched word spans."""

    longest: int = 0
    item_ids: set[str] = field(default_factory=set)
    spans: list[tuple[int, int]] = field(default_factory=list)

    def cover(self, start: int, end: int) -> None:
        """Add a span, merging overlapping or adjacent ones. Spans must be added in non-decreasing ``end`` order."""
        while self.spans and self.spans[-1][1] >= start:
            start = min(start, self.spans.pop()[0])
        self.spans.append((start, end))

    def joined(self, other: "Matches") -> "Matches":
        merged = Matches(
            max(self.longest, other.longest), self.item_ids | other.item_ids
        )
        for start, end in sorted(self.spans + other.spans, key=lambda span: span[1]):
            merged.cover(start, end)
        return merged


class SuffixAutomaton:
    """Recognises every contiguous word sequence in any item, using space linear in the total item length.

    Each state represents the sequences with the same end positions. Its *suffix link* points to the state
    of their next shorter suffix.
    """

    def __init__(
        self, items: Iterable[tuple[str | None, Sequence[bytes]]], window: int
    ):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = array("i", [-1])
        self._longest = array("i", [0])
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._windows = self._mark_windows(items, window)
        self._moves_by_word = self._regroup_moves()

    def _new_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._new_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._link[target] = self._new_state(
            dict(self._moves[target]), self._link[target], length
        )
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(self, items: list, window: int) -> list[_Windows]:
        """Return the windows that can end at each state. States with identical windows share one tuple."""
        marks_by_state: dict[int, list] = defaultdict(list)
        for item_id, words in items:
            size, state = min(window, len(words)), 0
            mark = size, item_id
            for prefix_length, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._longest[self._link[state]] >= size:
                    state = self._link[state]
                if prefix_length >= size:
                    marks_by_state[state].append(mark)
        windows = [()] * len(self._moves)
        add_windows_cached = cache(_add_windows)
        for state in sorted(range(1, len(windows)), key=self._longest.__getitem__):
            windows[state] = add_windows_cached(
                windows[self._link[state]], frozenset(marks_by_state.pop(state, ()))
            )
        return windows

    def _regroup_moves(self) -> dict[bytes, dict[int, int]]:
        """Re-index the transitions by word to save memory. Only construction needs the per-state tables."""
        transitions_by_word: dict[bytes, dict[int, int]] = {}
        for state in reversed(range(len(self._moves))):
            for word, target in self._moves.pop().items():
                transitions_by_word.setdefault(word, {})[state] = target
        return transitions_by_word

    def match(self, words: Sequence[bytes]) -> Matches:
        """Scan ``words`` for matching windows, tracking the longest match that ends at each position."""
        suffix_links = self._link
        max_lengths = self._longest
        windows = self._windows
        matches, item_id_sets = Matches(), set()
        state = length = longest_match = 0
        for end, transitions in enumerate(map(self._moves_by_word.get, words), 1):
            if transitions is None:
                state = length = 0
                continue
            # The initial state has a transition for every word in the items, so this loop always terminates.
            while state not in transitions:
                state = suffix_links[state]
                length = max_lengths[state]
            state, length = transitions[state], length + 1
            if length > longest_match:
                longest_match = length
            for size, item_ids in windows[state]:
                if size <= length:
                    matches.cover(end - size, end)
                    item_id_sets.add(item_ids)
        return Matches(longest_match, set().union(*item_id_sets), matches.spans)


def _add_windows(
    inherited: _Windows, marks: frozenset[tuple[int, str | None]]
) -> _Windows:
    """Group the ``(size, item_id)`` pairs in ``marks`` by size and append them to the inherited windows."""
    ids_by_size = defaultdict(set)
    for size, item_id in marks:
        ids_by_size[size].add(item_id)
    return inherited + tuple(
        (size, frozenset(ids - {None})) for size, ids in ids_by_size.items()
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: float = 5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and a benchmark of ``item_id`` and ``text`` rows.

    Adds ``n_words``, ``n_hit``, ``longest_match`` (in words, even if shorter than a window), ``item_ids``
    (sorted as strings), ``spans`` (matched word ranges, end exclusive), ``clean_text`` (each span replaced
    by a space) and ``contaminated`` (at least one hit, and hits make up ``max_percent`` or more of the words).

    Null or empty text has no words and is left unchanged. Items without words never match, items with a null
    id produce hits but are omitted from ``item_ids``, and duplicate item ids are listed once. Each row is
    evaluated independently.

    A benchmark of up to ``automaton_bytes`` is matched in one pass without a shuffle. A larger one is split
    into shards of about that size, with one automaton and one pass per shard; the result is the same.
    """
    annotated_df, matches_col = _with_matches(docs, benchmark, window, automaton_bytes)
    matches = col(matches_col)
    result = matches.withField("clean_text", _clean_text(matches)).withField(
        "contaminated", _is_contaminated(matches, max_percent)
    )
    return with_struct_fields(annotated_df, result.dropFields("cut_text")).drop(
        matches_col
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: float = 5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and remove matched spans from the rest.

    Only the ``text`` column is modified.
    """
    annotated_df, matches_col = _with_matches(docs, benchmark, window, automaton_bytes)
    return (
        annotated_df.where(~_is_contaminated(col(matches_col), max_percent))
        .withColumn("text", _clean_text(col(matches_col)))
        .drop(matches_col)
    )


def _is_contaminated(matches: Column, max_percent: float) -> Column:
    return (matches["n_hit"] > 0) & (
        100 * matches["n_hit"] >= max_percent * matches["n_words"]
    )


def _clean_text(matches: Column) -> Column:
    return coalesce(matches["cut_text"], col("text"))


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, automaton_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of match results, and return the DataFrame and that column's name."""
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    matches_col = unused_column_name(docs, "findings")
    join_key = unused_column_name(docs, "content")
    *prior_shards, last_shard = _split_benchmark(benchmark, automaton_bytes)
    if not prior_shards:
        return (
            with_column_evaluated_once(
                docs, matches_col, _find_matches(last_shard, window)
            ),
            matches_col,
        )
    shard_matches_df = None
    for shard in prior_shards:
        df = with_column_evaluated_once(
            docs.select("text"), "found", _find_matches(shard, window)
        ).where("found.longest_match > 0")
        df = materialize(
            df.select(
                fingerprint(col("text")), col("found").dropFields("cut_text")
            ).toDF(join_key, "found")
        )
        shard_matches_df = (
            df if shard_matches_df is None else shard_matches_df.union(df)
        )
    prior_col = unused_column_name(docs, "before")
    prior_matches_df = materialize(
        shard_matches_df.distinct()
        .groupBy(join_key)
        .agg(collect_list("found").alias(prior_col))
    )
    df = docs.withColumn(join_key, fingerprint(text_or_empty())).join(
        prior_matches_df, join_key, "left"
    )
    return (
        with_column_evaluated_once(
            df, matches_col, _find_matches(last_shard, window, col(prior_col))
        ).drop(join_key, prior_col),
        matches_col,
    )


def _split_benchmark(benchmark: DataFrame, automaton_bytes: int) -> Iterator[DataFrame]:
    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where(col("text") != "")
        .distinct()
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 1
    )
    n_shards = math.ceil(total_bytes / automaton_bytes)
    return (
        items_df.where(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    )


def _find_matches(
    items_df: DataFrame, window: int, prior_matches: Column | None = None
) -> Column:
    """Match ``text`` against an automaton built from ``items_df``, merging in the results of earlier passes."""
    spark = items_df.sparkSession
    tokenized_items = (
        (item_id, tokenize_words(text)) for item_id, text in items_df.collect()
    )
    automaton = spark.sparkContext.broadcast(SuffixAutomaton(tokenized_items, window))

    def scan_batch(
        texts: list[str | None], prior_results: list[list[dict] | None]
    ) -> list[dict]:
        return [
            _scan_text(automaton.value, text, prior or [])
            for text, prior in zip(texts, prior_results)
        ]

    null_array = lit(None).cast("array<int>")
    return make_batched_text_udf(spark, scan_batch, _MATCH_SCHEMA)(
        "text", null_array if prior_matches is None else prior_matches
    )


def _scan_text(
    automaton: SuffixAutomaton, text: str | None, prior_matches: list[dict]
) -> dict:
    words = tokenize_words(text)
    matches = automaton.match(words)
    for prior in prior_matches:
        spans = [(span["start"], span["end"]) for span in prior["spans"]]
        matches = matches.joined(
            Matches(prior["longest_match"], set(prior["item_ids"]), spans)
        )
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in matches.spans),
        "longest_match": matches.longest,
        "item_ids": sorted(matches.item_ids),
        "spans": matches.spans,
        "cut_text": _cut(text, matches.spans) if matches.spans else None,
    }


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    word_offsets = [word.span() for word in WORD.finditer(text)]
    boundaries = [
        0,
        *(
            offset
            for start, end in spans
            for offset in (word_offsets[start][0], word_offsets[end - 1][1])
        ),
        len(text),
    ]
    return " ".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
