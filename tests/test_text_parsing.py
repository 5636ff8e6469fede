"""Tests for strict CSV, JSON and HTML parsing. All malformed input is synthetic."""

import csv
import io
import re
from datetime import date
from decimal import Decimal
from html.parser import HTMLParser

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string

from spokehouse.functions.csv_text import split_fields
from spokehouse.reports.documents import page_links, scrape_links
from spokehouse.sources.literals import create_values_df
from spokehouse.sources.files import extract_csv_records, read_lines
from spokehouse.sources.records import parse_csv, parse_json
from spokehouse.sources.tables import read_table
from tests.helpers import sort_rows
from tests.helpers import settings as spark_settings


@pytest.mark.parametrize("split_bytes", [2, 5, 1000])
def test_extract_csv_records_skips_only_header_and_empty_lines(
    spark, tmp_path, split_bytes
):
    cases = {
        "h\r\na\r\n\r\n \nb\rc\nh": [(2, "a"), (4, " "), (5, "b\rc"), (6, "h")],
        "": [],
        "only a header\n": [],
        "\nafter an empty one": [(2, "after an empty one")],
        "\r\n\t\n\né\r\n": [(2, "\t"), (4, "é")],
        "h\r\ncut off\r": [(2, "cut off\r")],
        "\ufeffh\nx\r\n": [(2, "x")],
    }
    for file_index, content in enumerate(cases):
        (tmp_path / str(file_index)).write_bytes(content.encode())
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records_df = extract_csv_records(read_lines(spark, [str(tmp_path)]))
    expected = [
        (f"file:{tmp_path}/{file_index}", *line)
        for file_index, lines in enumerate(cases.values())
        for line in lines
    ]
    assert sort_rows(records_df) == sort_rows(expected)


def test_parse_csv_enforces_strict_types(table):
    cases = {
        '"a,""b""",-007,2.505,2020-02-29': (
            'a,"b"',
            -7,
            Decimal("2.51"),
            date(2020, 2, 29),
        ),
        ' a ,"1",-0.005,': (" a ", 1, Decimal("-0.01"), None),
        '"",,,': (None, None, None, None),
        '26" wheel,1,1,': ('26" wheel', 1, Decimal(1), None),
        "a,1,1": "wrong_field_count",
        "a,1,1,,": "wrong_field_count",
        '"a,1,1,': "unclosed_quote",
        '"a"b,1,1,': "unclosed_quote",
        "a, 1,1,": "wrong_type",
        "a,+1,1,": "wrong_type",
        "a,1.0,1,": "wrong_type",
        "a,2147483648,1,": "wrong_type",
        "a,1,1e3,": "wrong_type",
        "a,1,99999999.995,": "wrong_type",
        "a,1,1,2019-02-29": "wrong_type",
        "a,1,1,2020-1-6": "wrong_type",
    }
    parsed_df = parse_csv(
        table("raw_text string", *zip(cases)),
        "s string, n int, d decimal(10,2), day date",
    )
    assert {
        row.raw_text: row.problem or (row.s, row.n, row.d, row.day)
        for row in parsed_df.collect()
    } == cases


_FIELDS = st.lists(st.text('ab ,"\\é'), min_size=2, max_size=5)


@given(records=st.lists(_FIELDS, min_size=10, max_size=30))
@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_values_df(
        spark, list(zip(buffer.getvalue().splitlines())), "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_fields(col("line"))).collect()
    ] == records


def test_split_fields_does_not_truncate_long_quoted_field(table):
    line_df = table("line string", ('"' + 'x""' * 200_000 + '",1',))
    assert line_df.select(split_fields(col("line"))).first()[0] == ['x"' * 200_000, "1"]


def test_parse_json_requires_single_standard_json_value(table):
    valid = ['{"n": 1}', " [1]\n", "null", '"text"', '{"n": 1, "n": 2}']
    invalid = [
        None,
        "",
        " ",
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}{"n": 1}',
        "1,2",
        "1]",
        "{'n': 1}",
        '{"n": NaN}',
        "[1,]",
    ]
    parsed_rows = parse_json(
        table("text string", *zip(valid + invalid)), "text", "n bigint"
    ).collect()
    assert {row.text for row in parsed_rows if row.is_json} == set(valid)
    assert all(row.document.n is None for row in parsed_rows if not row.is_json)


def test_parse_json_nulls_only_values_with_type_mismatch(table):
    text = '{"s": 1, "n": "2", "N": 3, "list": [1.25, "2", null, true, 1e1, 1e9], "map": {"a": 4, "b": 4.5}}'
    schema = "s string, n bigint, list array<decimal(5,1)>, map map<string,bigint>"
    document = (
        parse_json(table("text string", (text,)), "text", schema).first().document
    )
    assert tuple(document) == (
        None,
        None,
        [Decimal("1.3"), None, None, None, Decimal(10), None],
        {"a": 4, "b": None},
    )


def test_parse_json_parses_once_when_filtering_on_multiple_fields(spark):
    json_df = spark.range(3).select(
        format_string('{"a": %d, "b": 1}', "id").alias("text")
    )
    filtered_df = parse_json(json_df, "text", "a bigint, b bigint").where(
        "document.a > 0 AND document.b = 1"
    )
    assert filtered_df.count() == 2
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
        == 1
    )


def test_scrape_links_extracts_titles_and_links_from_edge_case_html(table):
    cases = {
        None: (None, []),
        "<TITLE lang=en>\n A &amp;lt; B&nbsp; </Title ><title>second</title>": (
            "A &lt; B&nbsp;",
            [],
        ),
        "<title></title>": ("", []),
        "<title>cut &amp;&amp</title>": ("cut &&amp", []),
        "<title>never closed": (None, []),
        "<!-- <title>no</title> --><titles>no</titles><title>a<!-- c -->b</title>": (
            "ab",
            [],
        ),
        "<A HREF=x><a href = ' y '><a\nhref=\"\"><a href=x>": (
            None,
            ["x", " y ", "", "x"],
        ),
        '<a title="href=no >" data-href=no href="a&amp;b&#39;&copy;" href=no>': (
            None,
            ["a&b'&copy;"],
        ),
        "<a name=top><abbr href=no><link href=no></a href=no><a href=/p/?q=1/>": (
            None,
            ["/p/?q=1/"],
        ),
        '<img alt="<a href=no> <!--"><a href="it\'s">-->': (None, ["it's"]),
        "<script>'<!--<a href=no>'</SCRIPT><a href=1><style><a href=no></style><a href=2>": (
            None,
            ["1", "2"],
        ),
        "<!--<script>--><a href=1><script><a href=no>": (None, ["1"]),
        "1 < 2 <a href=1><a href='cut off": (None, ["1"]),
        "<p x=y " * 50_000
        + "><b>" * 50_000
        + "<title>far</title><a href=end>": ("far", ["end"]),
    }
    expected = [
        (page_id, link_number, title, href)
        for page_id, (title, links) in enumerate(cases.values())
        for link_number, href in (enumerate(links, 1) if links else [(0, None)])
    ]
    assert sort_rows(
        scrape_links(table("page_id bigint, html string", *enumerate(cases)))
    ) == sort_rows(expected)


class _Scraper(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title, self.links, self._text = None, [], ""

    def handle_starttag(self, tag, attrs):
        self._text = ""
        if tag == "a" and dict(attrs).get("href") is not None:
            self.links.append(dict(attrs)["href"])

    def handle_data(self, data):
        self._text += data

    def handle_endtag(self, tag):
        if tag == "title" and self.title is None:
            self.title = self._text.strip()
