"""Encode WARC records (ISO 28500) as gzip members and read them from any byte range of a file."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
# Deflate may store up to this many bytes uncompressed, including gzip members nested in a payload.
_LONGEST_STORED_BLOCK = 65_535
_READ_AHEAD = 4 << 20
_CHUNK_BYTES = 16 << 10


class Record(NamedTuple):
    """A record's gzip member byte range, headers (keyed by lowercase name) and content block.

    A corrupt byte range is represented as a record with no headers.
    """

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode one record as a standalone gzip member."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, mtime=0
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers and body, skipping the start line."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


class Archive:
    """Random-access reader for one ``.warc.gz`` file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._held, self._held_from = b"", 0

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the records that start within a byte range, reading each one in full.

        Ranges that partition a file yield every record exactly once, because adjacent ranges
        compute the same boundary. Records just before a corrupt section cannot be verified and are
        assigned to the earlier range.
        """
        offset = self._border(start, stop)
        stop = self._border(stop, self.size) if offset < stop else stop
        while offset < stop:
            record = self._record_at(offset)
            if record is None:
                next_record = next(self._candidates(offset + 1, stop), None)
                record = Record(
                    offset, next_record.offset if next_record else stop, {}, b""
                )
            yield record
            offset = record.end

    def _border(self, start: int, stop: int) -> int:
        """Return the offset of the first verified record in a range, or ``stop`` if none exists."""
        if start == 0:
            return 0
        top_level_records = filter(self._is_top_level, self._candidates(start, stop))
        return next((record.offset for record in top_level_records), stop)

    def _candidates(self, start: int, stop: int) -> Iterator[Record]:
        """Scan a range for the gzip magic bytes and yield each match that is a valid record."""
        for chunk_start in range(start, stop, _CHUNK_BYTES):
            data = self._read(
                chunk_start,
                min(_CHUNK_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            pos = -1
            while (pos := data.find(_GZIP_MAGIC, pos + 1)) >= 0:
                if record := self._record_at(chunk_start + pos):
                    yield record

    def _is_top_level(self, candidate: Record) -> bool:
        """Check that a record is not nested inside another record's payload.

        A nested archive also has valid gzip members, but they are only contiguous up to the end of
        the enclosing stored block.
        """
        record = candidate
        lookahead_end = min(candidate.offset + _LONGEST_STORED_BLOCK + 1, self.size)
        while record and record.end < lookahead_end:
            record = self._record_at(record.end)
        return record is not None

    def _record_at(self, offset: int) -> Record | None:
        """Parse the record at ``offset``.

        Return None if the gzip header, checksum, WARC header or content length is invalid.
        """
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            data = self._read(end, _CHUNK_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _WARC_MAGIC.startswith(content[: len(_WARC_MAGIC)]):
                return None
            end += len(data) - len(decompressor.unused_data)
        headers, body = split_message(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        if (
            headers.get("content-length") != str(len(block))
            or "warc-type" not in headers
        ):
            return None
        return Record(offset, end, headers, block)

    def _read(self, offset: int, length: int) -> bytes:
        stop = min(offset + length, self.size)
        if offset < self._held_from or stop > self._held_from + len(self._held):
            self._held = self._file.read_at(
                min(_READ_AHEAD, self.size - offset), offset
            )
            self._held_from = offset
        return self._held[offset - self._held_from : stop - self._held_from]
