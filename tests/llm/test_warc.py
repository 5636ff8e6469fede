"""Test WARC reading and writing with small splits, archives nested in payloads, and corrupt files."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from spokehouse.llm.tables import read_corpus_table
from spokehouse.llm.warc import describe_pages, read_warc, write_warc
from spokehouse.llm.warc_records import format_record
from tests.helpers import sort_rows


def resource(block: bytes, gzip_level: int | None = None) -> bytes:
    return format_record({"WARC-Type": "resource"}, block, gzip_level)


@pytest.mark.parametrize(
    ("gzip_level", "split_bytes"), [(None, 7), (None, 500), (0, 100), (6, 1 << 20)]
)
def test_nested_records_are_not_parsed_as_top_level_records(
    spark, tmp_path, gzip_level, split_bytes
):
    inner = resource(b"inner")
    unterminated = b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n"
    # The second payload's nested record ends where the outer one does, so its offset chain merges with the real one.
    blocks = [inner * 20, inner[:-4], b"", resource(b"zipped", 6) * 3, unterminated] * 2
    records = [resource(block, gzip_level) for block in blocks]
    (tmp_path / ("a b%.warc" if gzip_level is None else "a.warc.gz")).write_bytes(
        b"".join(records)
    )
    (tmp_path / "empty.warc").touch()
    expected = [
        (len(b"".join(records[:index])), block) for index, block in enumerate(blocks)
    ]
    assert sort_rows(
        read_warc(spark, str(tmp_path), split_bytes).select("offset", "payload")
    ) == sort_rows(expected)


def test_corrupt_records_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    plain = resource(b"whole")
    gzipped = resource(b"whole", 6)
    (tmp_path / "cut.warc").write_bytes(plain + plain[:-1])
    (tmp_path / "cut.warc.gz").write_bytes(gzipped + gzipped[:-1])
    (tmp_path / "junk.warc").write_bytes(b"junk" + plain)
    records_df = read_warc(spark, str(tmp_path), 80, strict=False).select(
        "offset", "payload"
    )
    assert sort_rows(records_df) == sort_rows(
        [
            (0, b"whole"),
            (len(plain), None),
            (0, b"whole"),
            (len(gzipped), None),
            (0, None),
        ]
    )
    with pytest.raises(PythonException, match="no whole record at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_reads_records_from_third_party_writers(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:revisit\r\nWARC-Refers-To: <urn:gone>\r\nNote: folded\r\n\tline\r\nCONTENT-LENGTH: 0"
    (tmp_path / "old.warc").write_bytes(header + b"\r\n" * 4)
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.first().headers["note"] == "folded line"
    assert sort_rows(describe_pages(records_df)) == [
        (None, None, None, "revisit", None)
    ]


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_pages_round_trip_and_revisit_records_have_no_payload(
    spark, odd_corpus, tmp_path, gzip_level
):
    pages_df = read_corpus_table(spark, odd_corpus, "pages")
    path = str(tmp_path / "an archive")
    assert (
        write_warc(pages_df.repartition(3), path, gzip_level=gzip_level)
        == pages_df.count()
    )
    records = read_warc(spark, path, 30_000).collect()
    payloads = {record.headers["warc-record-id"]: record.payload for record in records}

    def restore_page(headers: dict) -> tuple:
        original_id = headers.get("warc-refers-to", headers["warc-record-id"])
        return headers.get("page-id", "None"), payloads[original_id].decode()

    expected = sort_rows(
        (str(page.page_id), page.html or "") for page in pages_df.collect()
    )
    assert sort_rows(restore_page(record.headers) for record in records) == expected
    assert [
        record.payload for record in records if record.headers["warc-type"] == "revisit"
    ] == [b""] * 3
    assert {"about:blank", "a%0D%0Ab:%20c"} < {
        record.headers["warc-target-uri"] for record in records
    }
    for file in Path(path).glob("pages-*"):
        assert (
            gzip.decompress(file.read_bytes()) if gzip_level else file.read_bytes()
        ).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages_df, path)
