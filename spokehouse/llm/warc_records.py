"""Serialize and parse WARC records, uncompressed or as gzip members, and scan byte ranges for them."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSIONS = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_MAGIC = re.compile(b"|".join(map(re.escape, (*_VERSIONS, _GZIP_MAGIC))))
_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(rb"([!#-'*+.0-9A-Z^-z|~-]+):(.*)\r\n")
_GZIP_WINDOW = 31
_READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A parsed WARC record: headers with lowercase names, the content block, and the next record's offset."""

    headers: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block without any HTTP headers. Transfer and content encodings are not decoded."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def format_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int | None = None
) -> bytes:
    """Serialize a WARC record, omitting headers set to None. Header values must not contain line breaks."""
    fields = {name: value for name, value in headers.items() if value is not None} | {
        "Content-Length": len(block)
    }
    header_bytes = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items()
    ).encode()
    record = b"".join((_VERSIONS[0], header_bytes, _BLANK_LINE, block, _BLANK_LINE))
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_WINDOW)
    )


def read_record_at(
    file: BinaryIO, offset: int, file_size: int, with_block: bool = True
) -> Record | None:
    """Read the record at byte ``offset``, or return None if no complete record starts there."""
    file.seek(offset)
    is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    if not is_compressed:
        return _read_uncompressed_record(file, file_size, with_block)
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    member = io.BytesIO()
    try:
        while not decompressor.eof and (chunk := file.read(_READ_BYTES)):
            member.write(decompressor.decompress(chunk))
    except zlib.error:
        return None
    member_size = member.tell()
    member.seek(0)
    record = (
        _read_uncompressed_record(member, member_size, with_block)
        if decompressor.eof
        else None
    )
    if record is None or record.successor != member_size:
        return None
    return record._replace(successor=file.tell() - len(decompressor.unused_data))


def _read_uncompressed_record(
    file: BinaryIO, file_size: int, with_block: bool
) -> Record | None:
    if file.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    headers, name = {}, None
    while (line := file.readline()) != b"\r\n":
        if field := _FIELD.fullmatch(line):
            name = field[1].decode().lower()
            headers[name] = field[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            headers[name] += f" {line.strip().decode(errors='replace')}"
        else:
            return None
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return None
    content_length = int(headers["content-length"])
    block_end = file.tell() + content_length
    if block_end + len(_BLANK_LINE) > file_size:
        return None
    block = file.read(content_length) if with_block else b""
    file.seek(block_end)
    return (
        Record(headers, block, file.tell())
        if file.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def scan_candidate_offsets(
    file: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (offset, next offset) for each candidate record starting in [start, end), even inside a payload."""
    file.seek(start)
    for magic_match in _MAGIC.finditer(file.read(end - start + len(_VERSIONS[0]))):
        offset = start + magic_match.start()
        if offset < end and (
            record := read_record_at(file, offset, file_size, with_block=False)
        ):
            yield offset, record.successor
