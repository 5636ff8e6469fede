"""Count tokens per field or section from a single tokenization of the whole document.

Tokenizing each part separately would give wrong counts, because a model sees the concatenated text and tokens
can cross part boundaries. Instead, each token's character span is joined to the part spans it overlaps, and
an ``AttributionRule`` determines how tokens that overlap multiple parts are counted.
"""

import base64
from collections.abc import Sequence
from enum import Enum
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    length,
    lit,
    split,
    transform,
)

from spokehouse.llm.columns import text_or_empty, with_struct_fields
from spokehouse.llm.hashing import expand_counts
from spokehouse.llm.workers import make_batched_text_udf

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Section boundaries. The patterns are zero-width, so the sections concatenate to the original text.
LINE_BOUNDARY = r"(?<=\n)(?!\z)"
SENTENCE_BOUNDARY = r"(?<=[.!?] |\n)(?!\z)"

_COUNTS_SCHEMA = (
    "n_tokens bigint, n_crossing bigint, n_between bigint, "
    "part_starts array<bigint>, part_ends array<bigint>, part_tokens array<double>"
)


class AttributionRule(Enum):
    """How to attribute a token that overlaps multiple parts."""

    # Attribute it to the first overlapping part.
    FIRST = "first"
    # Attribute it to the part with the largest overlap. Ties go to the last, since a space belongs to the next word.
    LARGEST = "largest"
    # Split it across the parts in proportion to their character overlap.
    PROPORTIONAL = "proportional"


class ByteTokenizer:
    """Byte-level BPE tokenizer loaded from a file of base64 tokens and their ranks. Has no special tokens."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pattern

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(self._pattern)

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    @cached_property
    def _sizes(self) -> np.ndarray:
        sizes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        sizes[list(self._ranks.values())] = list(map(len, self._ranks))
        return sizes

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._splitting.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on about a million consecutive spaces.
            words = regex.finditer(self._pattern, text)
            return np.array(
                [
                    token
                    for word in words
                    for token in self._merging.encode_ordinary(word[0])
                ]
            )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A token covering part of a character spans all of it."""
        sizes = self._sizes[self.encode(text)]
        byte_ends = np.cumsum(sizes)
        if text.isascii():
            return byte_ends - sizes, byte_ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return cumulative_chars[byte_ends - sizes] - 1, cumulative_chars[byte_ends - 1]


def attribute_tokens(
    token_spans: tuple[np.ndarray, np.ndarray],
    part_spans: tuple[np.ndarray, np.ndarray],
    rule: AttributionRule,
) -> dict:
    """Count tokens per part with an interval join. ``part_spans`` must be sorted and non-overlapping."""
    (starts, ends), (part_starts, part_ends) = token_spans, part_spans
    first_token_idx = np.searchsorted(ends, part_starts, "right")
    part_idx, offset = expand_counts(
        np.where(
            part_starts < part_ends,
            np.searchsorted(starts, part_ends) - first_token_idx,
            0,
        )
    )
    token_idx = first_token_idx[part_idx] + offset
    n_parts = np.bincount(token_idx, minlength=len(starts))
    shares = np.ones(len(token_idx))
    if len(crossing_idx := np.flatnonzero(n_parts[token_idx] > 1)):
        crossing_tokens = token_idx[crossing_idx]
        crossed_parts = part_idx[crossing_idx]
        overlaps = np.minimum(
            ends[crossing_tokens], part_ends[crossed_parts]
        ) - np.maximum(starts[crossing_tokens], part_starts[crossed_parts])
        shares[crossing_idx] = _compute_overlap_shares(crossing_tokens, overlaps, rule)
    return {
        "n_tokens": len(starts),
        "n_crossing": np.count_nonzero(n_parts > 1),
        "n_between": np.count_nonzero(n_parts == 0),
        "part_starts": part_starts,
        "part_ends": part_ends,
        "part_tokens": np.bincount(part_idx, shares, len(part_starts)).astype(
            np.float64
        ),
    }


def _compute_overlap_shares(
    token_idx: np.ndarray, overlaps: np.ndarray, rule: AttributionRule
) -> np.ndarray:
    """Return each overlap's share of its token. A token's overlaps must be contiguous and in part order."""
    is_first = np.diff(token_idx, prepend=-1) > 0
    if rule is AttributionRule.FIRST:
        return is_first
    group_starts = np.flatnonzero(is_first)
    group_idx = np.cumsum(is_first) - 1
    if rule is AttributionRule.PROPORTIONAL:
        return overlaps / np.add.reduceat(overlaps, group_starts)[group_idx]
    priority = overlaps * len(token_idx) + np.arange(len(token_idx))
    return priority == np.maximum.reduceat(priority, group_starts)[group_idx]


def count_section_tokens(
    docs: DataFrame,
    tokenizer: ByteTokenizer,
    boundary: str = SENTENCE_BOUNDARY,
    rule: AttributionRule = AttributionRule.LARGEST,
) -> DataFrame:
    """Add total and per-section token counts for ``text``, splitting sections on ``boundary``.

    Adds ``n_tokens``, ``n_crossing`` (tokens overlapping multiple parts), ``n_between`` (tokens overlapping
    none), ``part_starts`` and ``part_ends`` (offsets in code points), and ``part_tokens`` (counts per part).
    ``part_tokens`` and ``n_between`` sum to ``n_tokens``.

    ``boundary`` must be a zero-width Java regex. Null or empty text is treated as one section with no
    tokens. Rows are counted independently.
    """
    return _count(
        docs, tokenizer, text_or_empty(), split(text_or_empty(), boundary), 0, rule
    )


def count_field_tokens(
    df: DataFrame,
    tokenizer: ByteTokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = AttributionRule.LARGEST,
) -> DataFrame:
    """Add the same counts as ``count_section_tokens`` for ``fields`` concatenated with ``separator``.

    Null fields are treated as empty. Tokens entirely within separators are counted in ``n_between``.
    """
    parts = array(*(coalesce(col(name).cast("string"), lit("")) for name in fields))
    return _count(
        df, tokenizer, array_join(parts, separator), parts, len(separator), rule
    )


def _count(
    df: DataFrame,
    tokenizer: ByteTokenizer,
    text: Column,
    parts: Column,
    separator_length: int,
    rule: AttributionRule,
) -> DataFrame:
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    def count_tokens(full_text: str, lengths: list[int]) -> dict:
        ends = np.cumsum(np.add(lengths, separator_length)) - separator_length
        if ends[-1] != len(full_text):
            raise ValueError(
                "The sections do not add up to their text: the boundary must match no characters"
            )
        return attribute_tokens(
            broadcast_tokenizer.value.spans(full_text), (ends - lengths, ends), rule
        )

    count_udf = make_batched_text_udf(
        df.sparkSession,
        lambda texts, lengths: list(map(count_tokens, texts, lengths)),
        _COUNTS_SCHEMA,
    )
    return with_struct_fields(
        df, count_udf(text, transform(parts, lambda part: length(part)))
    )
