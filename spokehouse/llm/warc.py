"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot tell whether a marker begins a record or is part of a payload, which may
itself contain a whole archive. Each task therefore only lists candidate record offsets, along with the
offset at which each candidate's successor would start. Pointer jumping then finds the candidates reachable
from the start of the file, and only those are read.

Tasks open files through PyArrow, so the path may be on a shared filesystem, HDFS or an object store.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    isnull,
    least,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokehouse.llm.columns import text_or_empty
from spokehouse.llm.warc_records import (
    scan_candidate_offsets,
    format_record,
    read_record_at,
)
from spokehouse.llm.workers import initialize_executors
from spokehouse.operators.joins import join_null_safe
from spokehouse.plans.materialize import materialize
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.folders import Folder

SPLIT_BYTES = 4 << 20
MIN_REVISIT_BYTES = 100

# The WARC standard's profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_SPLIT_FIELDS = [
    ("file", pa.string()),
    ("size", pa.int64()),
    ("start", pa.int64()),
    ("end", pa.int64()),
]
_CANDIDATE_SCHEMA = pa.schema(
    [
        *_SPLIT_FIELDS,
        *((name, pa.list_(pa.int64())) for name in ("offsets", "successors", "exits")),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)
_BATCH_BYTES = 4 << 20


class CorruptArchiveError(Exception):
    """Raised when the record chain breaks before the end of a file."""


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    gzip_level: int | None = 3,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the record count.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ID is written as a response and the rest as revisits of it. Rows tied
    for that ID are all responses, and null IDs sort last. Duplicate rows share a record ID. A null URL is written
    as ``about:blank``, and other columns are ignored.

    Each record is a separate gzip member unless ``gzip_level`` is None. Each task writes one temporary file and
    renames it on completion, so task retries do not duplicate records.
    """
    spark = pages.sparkSession
    initialize_executors(spark)
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    df = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    df = df.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    df = df.join(
        _find_revisits(df.where(length("payload") >= min_revisit_bytes)),
        "record_id",
        "left",
    )

    captured_utc = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    output_uri = quote(folder.qualified_path, safe="/:@")
    write_partition = partial(
        _write_file,
        address=output_uri,
        date=f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}",
        gzip_level=gzip_level,
    )
    n_written = (
        df.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
    )
    if not folder.exists("_SUCCESS"):
        folder.add_text("_SUCCESS", "")
    return n_written or 0


def _find_revisits(df: DataFrame) -> DataFrame:
    """Return each revisit's ``record_id`` and ``refers_to``, without shuffling payloads on the skewed digest key."""
    records = materialize(
        df.select("page_id", "record_id", unhex("digest").alias("digest"))
    )
    first_record = F.min(
        struct(isnull("page_id").alias("is_last"), "page_id", "record_id")
    )
    originals = records.groupBy("digest").agg(
        first_record.alias("original"), F.count("*").alias("copies")
    )
    duplicates = join_null_safe(records, originals.where("copies > 1"), ["digest"])
    revisits = duplicates.where(~col("page_id").eqNullSafe(col("original.page_id")))
    return materialize(
        revisits.select(
            "record_id", col("original.record_id").alias("refers_to")
        ).distinct()
    )


def _record_id() -> Column:
    """Build a name-based UUID, so a revisit can reference its original before that record is written."""
    hex_digest = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], address: str, date: str, gzip_level: int | None
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    fs, folder = FileSystem.from_uri(address)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for count, page in enumerate(chain([first_page], pages), 1):
            file.write(_format_page_record(page, date, gzip_level))
    suffix = "" if gzip_level is None else ".gz"
    fs.move(
        temp_path, f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc{suffix}"
    )
    yield pa.record_batch({"records": [count]})


def _format_page_record(page: dict, date: str, gzip_level: int | None) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"])
    return format_record(headers, block, gzip_level)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the .warc and .warc.gz files under ``path`` as rows of ``file``, ``offset``, ``headers`` and ``payload``.

    Header names are lowercased. Compressed files must follow the convention of one gzip member per record.
    A broken record chain raises ``CorruptArchiveError``. With ``strict=False``, the file instead yields the records
    before the break, plus one row with that offset and null headers. Empty files and folders yield no records.
    """
    initialize_executors(spark)
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(path, "binaryFile", **options).where("length > 0")
    files = files.select(
        col("_metadata.file_path").alias("file"), col("length").alias("size")
    )
    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    splits = splits.withColumn("end", least(col("start") + split_bytes, "size"))

    def repartition_splits(df: DataFrame) -> DataFrame:
        """Use an explicit partition count to prevent AQE coalescing: each small row represents megabytes of work."""
        return df.repartition(get_shuffle_partitions(spark), xxhash64("file", "start"))

    candidates = materialize(
        repartition_splits(splits).mapInArrow(
            _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )
    entries = _find_split_entry_offsets(candidates, split_bytes).withColumn(
        "start", col("entry") - col("entry") % split_bytes
    )
    reachable_splits = repartition_splits(
        candidates.drop("exits").join(entries, ["file", "start"])
    )
    return reachable_splits.mapInArrow(
        partial(_read_records, strict=strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def _open(address: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(address)
    return io.BufferedReader(fs.open_input_file(path), 1 << 20)


def _resolve_record_chains(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve the record chains within one split by pointer jumping.

    Return the offset at which each candidate's chain exits the split or breaks, and a mask of the
    candidates reachable from ``entry_offset``.
    """
    indices = np.arange(len(offsets))
    successor_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(offsets[successor_idx] == successors, successor_idx, indices)
    is_reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return successors[pointers], is_reachable


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open(split["file"]) as file:
            links = list(
                scan_candidate_offsets(
                    file, split["start"], split["end"], split["size"]
                )
            )
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        candidates = {
            "offsets": offsets,
            "successors": successors,
            "exits": _resolve_record_chains(offsets, successors)[0],
        }
        yield pa.RecordBatch.from_pylist([split | candidates], _CANDIDATE_SCHEMA)


def _find_split_entry_offsets(candidates: DataFrame, split_bytes: int) -> DataFrame:
    """Return the ``file`` and ``entry`` offset of each split that the record chain reaches from the start of the file.

    Each link crosses a whole split and each iteration doubles the distance a link covers, so a file with
    n splits takes log n iterations over roughly one row per split.
    """
    links = candidates.select(
        "file",
        "size",
        "end",
        inline(arrays_zip("offsets", "exits")).alias("entry", "ahead"),
    )
    links = links.where("ahead >= end AND ahead < size").select(
        "file", "entry", "ahead"
    )
    reachable = candidates.where("start = 0").select(
        "file", col("start").alias("entry")
    )
    max_file_size = candidates.agg(F.max("size")).first()[0] or 1

    def select_targets(df: DataFrame) -> DataFrame:
        return df.select("file", col("ahead").alias("entry"))

    for step in range(((max_file_size - 1) // split_bytes).bit_length()):
        if step == 0:
            links = materialize(
                links.join(
                    reachable.union(select_targets(links)).distinct(), ["file", "entry"]
                )
            )
        else:
            next_links = links.toDF("file", "ahead", "further")
            links = materialize(
                links.join(next_links, ["file", "ahead"]).select(
                    "file", "entry", col("further").alias("ahead")
                )
            )
        reachable = materialize(
            reachable.union(select_targets(links.join(reachable, ["file", "entry"])))
        )
    return reachable


def _read_records(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        offsets, successors = (
            np.array(split[name], np.int64) for name in ("offsets", "successors")
        )
        rows = []
        buffered_bytes = 0
        position = split["entry"]
        with _open(split["file"]) as file:
            for offset in offsets[
                _resolve_record_chains(offsets, successors, position)[1]
            ].tolist():
                if (record := read_record_at(file, offset, split["size"])) is None:
                    raise CorruptArchiveError(
                        f"{split['file']} changed while it was read"
                    )
                rows.append(
                    dict(
                        zip(
                            _RECORD_SCHEMA.names,
                            (split["file"], offset, record.headers, record.payload),
                        )
                    )
                )
                buffered_bytes, position = (
                    buffered_bytes + len(record.block),
                    record.successor,
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if position < split["end"]:
            if strict:
                raise CorruptArchiveError(
                    f"{split['file']} has no whole record at byte {position}"
                )
            rows.append({"file": split["file"], "offset": position})
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per response or revisit.

    Size and SHA-256 are computed from the bytes actually read. A revisit takes both from its original response,
    whose page ID is ``refers_to``. All three are null if that response is missing from ``records``.
    """
    headers = col("headers")
    page_summary = struct(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("bytes"),
        sha2("payload", 256).alias("digest"),
    )
    pages = records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original_id"),
        page_summary.alias("own"),
    )
    pages = materialize(pages)
    is_response = col("record_type") == "response"
    originals = pages.where(is_response).select(
        col("record_id").alias("original_id"), col("own").alias("original")
    )
    revisits = pages.where(~is_response).join(
        originals.distinct(), "original_id", "left"
    )
    resolved_summary = when(is_response, col("own")).otherwise(col("original"))
    return revisits.unionByName(
        pages.where(is_response), allowMissingColumns=True
    ).select(
        "own.page_id",
        resolved_summary["bytes"].alias("payload_bytes"),
        resolved_summary["digest"].alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )
