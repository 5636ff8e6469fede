"""Test token attribution against another tokenizer library's offsets and hand-computed counts for each rule."""

from bisect import bisect_right

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from spokehouse.llm import queries
from spokehouse.llm.tables import vocabulary_path
from spokehouse.llm.token_counts import (
    LINE_BOUNDARY,
    ByteTokenizer,
    AttributionRule,
    count_field_tokens,
    count_section_tokens,
)
from tests.helpers import sort_rows
from tests.llm.corpus import read_document_texts


@pytest.fixture
def tokenizer():
    return ByteTokenizer(vocabulary_path(queries.BYTE_RANKS_FILE))


def test_sentence_counts_match_reference_tokenizer_offsets(spark, corpus_dir):
    reference = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    reference.post_processor = None

    def compute_expected(text: str) -> tuple:
        starts = [
            0,
            *(
                pos
                for pos in range(1, len(text))
                if text.endswith((". ", "! ", "? ", "\n"), 0, pos)
            ),
        ]
        counts = [0.0] * len(starts)
        n_crossing = 0
        offsets = reference.encode(text, add_special_tokens=False).offsets
        for span in offsets:
            sections = [bisect_right(starts, pos) - 1 for pos in range(*span)]
            counts[max(reversed(sections), key=sections.count)] += 1
            n_crossing += sections[0] != sections[-1]
        return len(offsets), n_crossing, 0, starts, [*starts[1:], len(text)], counts

    expected = (
        (doc_id, *compute_expected(text or ""))
        for doc_id, text in read_document_texts(corpus_dir)
    )
    assert sort_rows(queries.sentence_token_counts(spark, corpus_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("rule", "counts"),
    [
        (AttributionRule.FIRST, [1, 0, 1, 0]),
        (AttributionRule.LARGEST, [0, 0, 1, 1]),
        (AttributionRule.PROPORTIONAL, [0.2, 0, 1.3, 0.5]),
    ],
)
def test_each_rule_attributes_tokens_spanning_fields(table, tokenizer, rule, counts):
    df = table("a string, b string, c string, d string", ("H", None, "ello wo", "rld"))
    row = count_field_tokens(df, tokenizer, df.columns, "", rule).first()
    assert (row.n_tokens, row.n_crossing, row.n_between) == (
        2,
        2,
        0,
    ) and row.part_tokens == pytest.approx(counts)


def test_separator_tokens_are_not_attributed_to_fields(table, tokenizer):
    df = table("title string, year int", ("Hello world", 2020))
    row = count_field_tokens(df, tokenizer, df.columns).first()
    assert row[2:] == (4, 0, 1, [0, 12], [11, 16], [2, 1])


def test_long_whitespace_and_special_token_literals_are_tokenized_as_plain_text(
    docs, tokenizer
):
    df = docs((1, " " * 1_200_000 + "a\nb"), (2, "<|endoftext|>"))
    counts_df = count_section_tokens(df, tokenizer, LINE_BOUNDARY)
    assert sort_rows(counts_df.select("doc_id", "part_tokens")) == [
        (1, [1_200_001, 1]),
        (2, [7]),
    ]


def test_rejects_boundary_pattern_that_consumes_characters(docs, tokenizer):
    with pytest.raises(PythonException, match="do not add up"):
        count_section_tokens(docs((1, "a\nb")), tokenizer, "\n").collect()
