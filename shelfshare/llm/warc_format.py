"""Serialize WARC records (ISO 28500) and recover valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# Start markers for gzip-compressed and uncompressed records, and the required header fields.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
BLANK_LINE = b"\r\n\r\n"

_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_PATTERN.pattern
)
# A header ends at a blank line. A second version line or a control character means it is corrupt.
_HEADER_END_PATTERN = re.compile(BLANK_LINE + rb"|\r\nWARC/|[\x00-\x08]")
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)")
_MAX_MATCH_BYTES = len(b"WARC/1.1\r\n")
_WINDOW_BYTES, _INFLATE_BYTES = 2**22, 2**14
# Stay below Spark's 2 GB row limit, and keep a corrupt length or a decompression bomb from exhausting memory.
MAX_RECORD_BYTES = 2**30


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class ArchiveSegment(NamedTuple):
    """Valid records in the byte range ``[start, end)``, followed by any corrupt bytes up to ``resumes``."""

    start: int
    end: int
    records: list[Record]
    resumes: int
    # The validation check that failed at ``end``.
    reason: str | None


class CorruptRecordError(ValueError):
    """Raised when no valid record starts at an offset. The message names the failed check."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest commonly used in web archives, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


class ArchiveReader:
    """Read uncompressed WARC records or gzip members from a file through a fixed-size buffer."""

    def __init__(
        self, file: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
    ) -> None:
        self._file = file
        self._size = file.size()
        self._max_record_bytes = max_record_bytes
        self._window, self._window_start = b"", 0

    def salvage(self, start: int, end: int) -> Iterator[ArchiveSegment]:
        """Yield the segments that start in ``[start, end)``, reading each in full even if it extends past ``end``.

        After a validation failure, reading resumes at the next gzip member or version line that passes all checks.
        Corruption at the start of the file yields a segment with no records.
        """
        offset, records, records_end, reason = self._next_sound(
            start, end if start else self._size
        )
        if not start and offset:
            yield ArchiveSegment(0, 0, [], offset, reason)
        while offset < min(end, self._size):
            next_offset, next_records, next_end, reason = self._next_sound(
                records_end, self._size
            )
            yield ArchiveSegment(offset, records_end, records, next_offset, reason)
            offset = next_offset
            records = next_records
            records_end = next_end

    def _next_sound(
        self, offset: int, limit: int
    ) -> tuple[int, list[Record], int, str | None]:
        """Find the first valid record or gzip member that starts in ``[offset, limit)``.

        Returns its start, records and end, plus the reason validation failed at ``offset``, if it did.
        """
        reason = None
        while offset < limit:
            try:
                is_gzip = self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
                return (
                    offset,
                    *(self._member(offset) if is_gzip else self._plain(offset)),
                    reason,
                )
            except CorruptRecordError as error:
                reason = reason or str(error)
                offset = self._search(_RECORD_START_PATTERN, offset + 1, limit)
        return limit, [], limit, reason

    def _member(self, offset: int) -> tuple[list[Record], int]:
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        while not decompressor.eof:
            if not (chunk := self._read(offset, _INFLATE_BYTES)):
                raise CorruptRecordError("cut_short")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptRecordError("bad_member") from error
            if len(content) > self._max_record_bytes:
                raise CorruptRecordError("too_large")
            offset += len(chunk) - len(decompressor.unused_data)
        member_reader = ArchiveReader(pa.BufferReader(content), self._max_record_bytes)
        records = []
        member_offset = 0
        while member_offset < len(content):
            parsed_records, member_offset = member_reader._plain(member_offset)
            records += parsed_records
        return records, offset

    def _plain(self, offset: int) -> tuple[list[Record], int]:
        fields, start = self._header(offset)
        length = int(fields["content-length"])
        if start + length + len(BLANK_LINE) > self._size:
            raise CorruptRecordError("cut_short")
        if length > self._max_record_bytes:
            raise CorruptRecordError("too_large")
        if self._read(start + length, len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptRecordError("bad_length")
        record = Record(fields, self._read(start, length))
        if "warc-block-digest" in fields:
            _check_digest(fields["warc-block-digest"], record.block)
        elif (
            fields["warc-type"] in ("response", "resource")
            and "warc-truncated" not in fields
        ):
            _check_digest(fields.get("warc-payload-digest", ""), record.payload)
        return [record], start + length + len(BLANK_LINE)

    def _header(self, offset: int) -> tuple[dict[str, str], int]:
        """Parse the header at ``offset`` and return its fields and the offset of the content block."""
        if not _VERSION_PATTERN.match(self._read(offset, _MAX_MATCH_BYTES)):
            raise CorruptRecordError("no_record")
        end = self._search(
            _HEADER_END_PATTERN,
            offset,
            min(offset + self._max_record_bytes, self._size),
        )
        if self._read(end, len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptRecordError("cut_short" if end == self._size else "bad_header")
        unfolded = re.sub(
            r"\r\n[ \t]+",
            " ",
            self._read(offset, end - offset).decode(errors="replace"),
        )
        matches = [
            _FIELD_PATTERN.fullmatch(line) for line in unfolded.split("\r\n")[1:]
        ]
        if not all(matches):
            raise CorruptRecordError("bad_header")
        names = [match[1].lower() for match in matches]
        fields = {name: match[2].strip(" \t") for name, match in zip(names, matches)}
        # A truncated header that runs into the next one contains a duplicate mandatory field.
        if any(names.count(name) != 1 for name in _MANDATORY_FIELDS):
            raise CorruptRecordError("bad_header")
        if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
            raise CorruptRecordError("bad_length")
        return fields, end + len(BLANK_LINE)

    def _search(self, pattern: re.Pattern[bytes], offset: int, limit: int) -> int:
        """Return the offset of the next match, or ``limit`` if none starts before it."""
        while offset < limit:
            self._read(offset, _MAX_MATCH_BYTES)
            if match := pattern.search(self._window, offset - self._window_start):
                return min(self._window_start + match.start(), limit)
            offset = max(
                offset + 1,
                self._window_start + len(self._window) - _MAX_MATCH_BYTES + 1,
            )
        return limit

    def _read(self, offset: int, length: int) -> bytes:
        if offset >= self._size:
            return b""
        if offset < self._window_start or min(
            offset + length, self._size
        ) > self._window_start + len(self._window):
            read_size = min(max(length, _WINDOW_BYTES), self._size - offset)
            self._window, self._window_start = (
                self._file.read_at(read_size, offset),
                offset,
            )
        return self._window[
            offset - self._window_start : offset - self._window_start + length
        ]


def _check_digest(digest_header: str, data: bytes) -> None:
    """Verify ``data`` against a Base32 or hex digest. Unknown algorithms cannot be verified and are skipped."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError("bad_digest")
