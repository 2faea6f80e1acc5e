"""Encode WARC records (ISO 28500) as gzip members and scan for them from any file offset."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_GZIP_WRAPPER = 16 + zlib.MAX_WBITS
_FEED_BYTES = 16 << 10
_READ_BYTES = 1 << 20
# Deflate stores incompressible data verbatim in blocks of at most this size. An archive nested in
# a payload can therefore expose valid members, but never a contiguous run longer than this.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when there is no valid record at an expected record offset."""


class Record(NamedTuple):
    """A WARC record and its byte range in the file. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, 4, _GZIP_WRAPPER
    )


class MemberScanner:
    """Reads the records that start in a byte range of a seekable `.warc.gz` file."""

    def __init__(self, file: BinaryIO, size: int, name: str):
        self._file = file
        self._size = size
        self._name = name
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records whose gzip member starts in the byte range [`start`, `end`).

        Reads past `end` as far as the next split needs to validate its first record, so corruption
        that would make that split skip a record raises an error here.
        """
        first_offset = 0 if start == 0 else self._first_member(start, end)
        lookahead_start = None
        for record in self._run_from(first_offset):
            if record.start < end:
                yield record
                continue
            lookahead_start = lookahead_start or record.start
            if record.end - lookahead_start > _MAX_STORED_BLOCK_BYTES:
                return

    def _read(self, offset: int, length: int) -> bytes:
        read_end = min(offset + length, self._size)
        if offset < self._buffer_start or read_end > self._buffer_start + len(
            self._buffer
        ):
            self._file.seek(offset)
            self._buffer, self._buffer_start = self._file.read(_READ_BYTES), offset
        return self._buffer[offset - self._buffer_start : read_end - self._buffer_start]

    def _first_member(self, start: int, end: int) -> int:
        """Return the offset of the range's first top-level member, or the file size if none."""
        while start < min(end, self._size):
            magic_index = self._read(start, _FEED_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if (
                magic_index >= 0
                and start + magic_index < end
                and self._starts_a_true_run(start + magic_index)
            ):
                return start + magic_index
            start += magic_index + 1 if magic_index >= 0 else _FEED_BYTES
        return self._size

    def _starts_a_true_run(self, offset: int) -> bool:
        try:
            for record in self._run_from(offset):
                if record.end - offset > _MAX_STORED_BLOCK_BYTES:
                    break
        except CorruptArchiveError:
            return False
        return True

    def _run_from(self, offset: int) -> Iterator[Record]:
        while offset < self._size:
            record = self._record_at(offset)
            yield record
            offset = record.end

    def _record_at(self, start: int) -> Record:
        """Decode a member, validating its gzip checksum, WARC version and Content-Length."""
        corruption_error = CorruptArchiveError(
            f"no intact WARC record at byte {start} of {self._name}"
        )
        decompressor = zlib.decompressobj(_GZIP_WRAPPER)
        content = bytearray()
        end = start
        while not decompressor.eof:
            chunk = self._read(end, _FEED_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise corruption_error from error
            if not chunk or not _VERSION.startswith(content[: len(_VERSION)]):
                raise corruption_error
            end += len(chunk) - len(decompressor.unused_data)
        header_bytes, _, body = bytes(content).partition(BLANK_LINE)
        unfolded = (
            header_bytes.replace(b"\r\n ", b" ")
            .replace(b"\r\n\t", b" ")
            .decode(errors="replace")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != BLANK_LINE:
            raise corruption_error
        return Record(start, end, headers, body[: int(length)])
