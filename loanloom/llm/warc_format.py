"""Serialize and parse WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

BLANK_LINE = b"\r\n\r\n"

_GZIP_LEVEL = 3
_GZIP_FORMAT = 31
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_RECORD_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?=\r\n)", re.IGNORECASE
)
# A line that is neither a header field nor a continuation, such as the blank line after a header.
_INVALID_FIELD_LINE = re.compile(rb"\r\n(?![ \t])[^:\r]*+\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_STEP_BYTES = 8192


class Record(NamedTuple):
    """A parsed record: WARC headers keyed by lowercase name, optional HTTP headers, and payload."""

    headers: dict[str, str]
    http_head: str | None
    payload: bytes


class _HeaderFields(NamedTuple):
    """The byte range of consecutive header fields.

    ``lengths`` holds the (offset, value) of each Content-Length field, and is empty unless the
    range is terminated by a blank line.
    """

    start: int
    stop: int
    lengths: list[tuple[int, int]]


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    record = b"".join(
        ("\r\n".join(("WARC/1.1", *lines)).encode(), BLANK_LINE, block, BLANK_LINE)
    )
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_FORMAT) if compress else record


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


class ArchiveRange:
    """Reader for records that start in a byte range of an open archive. They may end past it."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self._file, self._size = file, file.size()
        self._start, self._stop = start, stop
        self._held = file.read_at(min(stop + _STEP_BYTES, self._size) - start, start)
        self._compressed = bool(_GZIP_MAGIC.match(file.read_at(min(3, self._size), 0)))
        self._fields = _HeaderFields(0, 0, [])

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each apparent record, even one inside a payload."""
        magic = _GZIP_MAGIC if self._compressed else _RECORD_MAGIC
        find_end = self._end_of_member if self._compressed else self._end_of_plain
        for match in magic.finditer(self._held):
            offset = self._start + match.start()
            if offset < self._stop and (next_offset := find_end(offset)):
                yield offset, next_offset

    def records(self) -> Iterator[tuple[int, Record]]:
        """Yield each record's offset and content. The range must start at a record boundary."""
        offset = self._start
        while offset < self._stop:
            if self._compressed:
                chunks, end_offsets = zip(*self._inflate(offset))
                content = b"".join(chunks)
                next_offset = end_offsets[-1]
            else:
                next_offset = self._end_of_plain(offset)
                content = self._read(offset, next_offset - offset)
            yield offset, _parse_record(content)
            offset = next_offset

    def _read(self, offset: int, n_bytes: int) -> bytes:
        n_bytes = max(0, min(n_bytes, self._size - offset))
        buffer_offset = offset - self._start
        if n_bytes and buffer_offset + n_bytes > len(self._held):
            return self._file.read_at(n_bytes, offset)
        return self._held[buffer_offset : buffer_offset + n_bytes]

    def _end_of_plain(self, offset: int) -> int | None:
        length = _record_length(
            self._read(offset, _STEP_BYTES)
        ) or self._long_record_length(offset)
        if (
            length
            and self._read(offset + length - len(BLANK_LINE), len(BLANK_LINE))
            == BLANK_LINE
        ):
            return offset + length
        return None

    def _long_record_length(self, offset: int) -> int | None:
        """Return the length of a record whose header may be arbitrarily large.

        The scan is cached and reused for all magic byte matches within the same header fields.
        """
        if not self._fields.start <= offset < self._fields.stop:
            self._fields = self._scan_fields(offset)
        _, stop, lengths = self._fields
        if (index := bisect_left(lengths, (offset, 0))) == len(lengths):
            return None
        return stop - offset + lengths[index][1] + 2 * len(BLANK_LINE)

    def _scan_fields(self, offset: int) -> _HeaderFields:
        header = self._read(offset, _STEP_BYTES)
        while not (terminator := _INVALID_FIELD_LINE.search(header)):
            if offset + len(header) >= self._size:
                return _HeaderFields(offset, self._size, [])
            header = self._read(offset, 2 * len(header))
        matches = (
            _CONTENT_LENGTH.finditer(header, 0, terminator.end())
            if terminator[0] == BLANK_LINE
            else ()
        )
        lengths = [(offset + match.start(), int(match[1])) for match in matches]
        return _HeaderFields(offset, offset + terminator.start(), lengths)

    def _end_of_member(self, offset: int) -> int | None:
        header = b""
        decompressed_size = 0
        end_offset = None
        try:
            for chunk, end_offset in self._inflate(offset):
                if not header or _is_partial_header(header):
                    header += chunk
                decompressed_size += len(chunk)
        except zlib.error:
            return None
        return end_offset if decompressed_size == _record_length(header) else None

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Decompress the gzip member at ``offset``, yielding each chunk and its end file offset."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        while not decompressor.eof:
            compressed = self._read(offset, _STEP_BYTES)
            if not compressed:
                raise zlib.error("the file ends inside a gzip member")
            chunk = decompressor.decompress(compressed)
            offset += len(compressed) - len(decompressor.unused_data)
            yield chunk, offset


def _is_partial_header(data: bytes) -> bool:
    """Return whether ``data`` is an unterminated header whose field lines are valid so far."""
    return BLANK_LINE not in data and all(
        b":" in line or line.startswith((b" ", b"\t"))
        for line in data.split(b"\r\n")[1:-1]
    )


def _record_length(data: bytes) -> int | None:
    """Return the total record length implied by the header at the start of ``data``, if any."""
    fields_end = data.find(BLANK_LINE)
    length_match = _RECORD_MAGIC.match(data) and _CONTENT_LENGTH.search(
        data, 0, fields_end + 2
    )
    return (
        fields_end + int(length_match[1]) + 2 * len(BLANK_LINE)
        if length_match
        else None
    )


def _parse_record(content: bytes) -> Record:
    raw_header, _, block = content[: -len(BLANK_LINE)].partition(BLANK_LINE)
    lines = _FOLDED_LINE.sub(" ", raw_header.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return Record(headers, None, block)
    http_head, _, payload = block.partition(BLANK_LINE)
    return Record(headers, http_head.decode("latin-1"), payload)
