"""WARC (ISO 28500) record serialization and a reader that recovers from corrupt data."""

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_MAX_START_MARKER_BYTES = 11
_BLANK_LINE = b"\r\n"
_RECORD_END = b"\r\n\r\n"

_READ_BYTES = 2**13
_MAX_HEADER_BYTES = 2**24

# Larger blocks are read only after verifying that the record ends at its declared length.
_MAX_UNCHECKED_BYTES = 2**20

# Approximate upper bound on the bytes decompressed again by a backward seek in a gzip member.
_CHECKPOINT_INTERVAL_BYTES = 2**20


class CorruptRecordError(ValueError):
    """Raised when the input bytes are not a valid record."""


@dataclass(frozen=True)
class Record:
    """A validated record with lowercase header names. ``offset`` is its gzip member's, if any."""

    offset: int
    headers: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class Gap:
    """A quarantined byte range and the first validation error found in it.

    For a gap within a multi-record gzip member, ``offset`` is the member's offset, while
    ``inflated_offset`` and ``length`` give the gap's start and size in the decompressed content.
    """

    offset: int
    length: int
    damage: str
    inflated_offset: int | None = None


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block digest and length and omitting ``None`` headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", lines.encode(), _BLANK_LINE, block, _RECORD_END])


class _GzipMemberReader(io.RawIOBase):
    """Seekable reader for the decompressed gzip member at a file's current position.

    At EOF, the underlying file is positioned just past the member. Backward seeks resume from a
    decompressor checkpoint, so they do not require buffering the content.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)
        self._position = 0
        self._restarts = [(0, file.tell(), self._inflater.copy())]

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        """Seek to an absolute position, clamped to the end of the member."""
        if position < self._position:
            while self._restarts[-1][0] > position:
                self._restarts.pop()
            self._position, file_offset, inflater = self._restarts[-1]
            self._file.seek(file_offset)
            self._inflater = inflater.copy()
        while self._position < position and self.read(
            min(position - self._position, _READ_BYTES)
        ):
            pass
        return self._position

    def forget_before(self, position: int) -> None:
        """Discard checkpoints that are only needed to seek before ``position``."""
        while len(self._restarts) > 1 and self._restarts[1][0] <= position:
            del self._restarts[0]

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._restarts[-1][0] + _CHECKPOINT_INTERVAL_BYTES:
            self._restarts.append(
                (self._position, self._file.tell(), self._inflater.copy())
            )
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            if not compressed:
                raise CorruptRecordError("truncated gzip member")
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptRecordError("corrupt gzip member") from error
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(stream.readline(_MAX_START_MARKER_BYTES)):
        raise CorruptRecordError("no version line")
    headers: dict[str, str] = {}
    name, remaining_bytes = None, _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != _BLANK_LINE:
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A duplicate id or type means the headers were truncated and ran into the next record.
        is_duplicate = name in ("warc-record-id", "warc-type") and name in headers
        if not colon or is_duplicate or not line.endswith(_BLANK_LINE):
            raise CorruptRecordError("malformed header")
        headers[name] = value.strip(" \t\r\n")
    if not {"warc-type", "warc-record-id"} <= headers.keys():
        raise CorruptRecordError("missing header")
    return headers


def _read_block(stream: BinaryIO, content_length: str, stream_size: float) -> bytes:
    """Read a content block, validating a large declared length before allocating memory for it."""
    if not re.fullmatch("[0-9]{1,12}", content_length):
        raise CorruptRecordError("wrong content length")
    length = int(content_length)
    if length > _MAX_UNCHECKED_BYTES:
        start = stream.tell()
        stream.seek(min(start + length, stream_size))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise CorruptRecordError("wrong content length")
        stream.seek(start)
    block = stream.read(length)
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise CorruptRecordError("wrong content length")
    return block


def _digest_matches(label: str | None, data: bytes) -> bool:
    """Check a base32 or hex digest. Missing digests and unknown algorithms count as a match."""
    algorithm, _, expected = (label or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32_digest.rstrip("="), digest.hex())


def _read_record(
    stream: BinaryIO, offset: int, stream_size: float = math.inf
) -> Record:
    headers = _read_headers(stream)
    block = _read_block(stream, headers.get("content-length", ""), stream_size)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_RECORD_END)[2] if is_http else block
    if "warc-block-digest" in headers or headers["warc-type"] == "revisit":
        is_valid = _digest_matches(headers.get("warc-block-digest"), block)
    else:
        is_valid = _digest_matches(headers.get("warc-payload-digest"), payload)
    if not is_valid:
        raise CorruptRecordError("wrong digest")
    return Record(offset, headers, payload)


def _find_next_start(stream: BinaryIO, offset: int, pattern: re.Pattern) -> int:
    """Return the position of the first match at or after ``offset``, or of EOF if there is none."""
    offset, window = stream.seek(offset), b""
    while chunk := stream.read1(_READ_BYTES):
        offset += max(len(window) - _MAX_START_MARKER_BYTES, 0)
        window = window[-_MAX_START_MARKER_BYTES:] + chunk
        if match := pattern.search(window):
            return offset + match.start()
    return offset + len(window)


def _recover_member_records(file: BinaryIO, offset: int) -> Iterator[Record | Gap]:
    """Yield the records and gaps in a gzip member, raising if its entire content is corrupt."""
    member = _GzipMemberReader(file)
    stream = io.BufferedReader(member)
    gap_start, gap_reason = 0, None
    while stream.peek(1):
        start = stream.tell()
        member.forget_before(start)
        try:
            record = _read_record(stream, offset)
        except CorruptRecordError as error:
            if not gap_reason:
                gap_start, gap_reason = start, str(error)
            stream.seek(_find_next_start(stream, start + 1, _VERSION_LINE))
            continue
        # Peek ahead to verify the member's checksum before yielding its last record.
        stream.peek(1)
        if gap_reason:
            yield Gap(offset, start - gap_start, gap_reason, gap_start)
            gap_reason = None
        yield record
    if gap_reason and not gap_start:
        raise CorruptRecordError(gap_reason)
    if gap_reason:
        yield Gap(offset, stream.tell() - gap_start, gap_reason, gap_start)


def _read_records_at(
    file: BinaryIO, offset: int, file_size: int
) -> Iterator[Record | Gap]:
    """Yield the uncompressed record, or the gzip member's records and gaps, at ``offset``."""
    file.seek(offset)
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    if is_gzip:
        yield from _recover_member_records(file, offset)
    else:
        yield _read_record(file, offset, file_size)


def recover_records(file: BinaryIO) -> Iterator[Record | Gap]:
    """Yield all valid records and gaps from a buffered, seekable archive, compressed or not.

    After a validation error, the reader resynchronizes by trying each subsequent gzip header and
    version line until it finds a valid record. The same recovery applies within multi-record gzip
    members. Only one record is held in memory at a time.

    A member cannot be decompressed past corrupt compressed bytes. Records before the corruption
    are still yielded, and the reported gap covers the whole member.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset, gap_start, gap_reason = 0, 0, None
    while offset < file_size:
        try:
            for entry in _read_records_at(file, offset, file_size):
                if gap_reason:
                    yield Gap(gap_start, offset - gap_start, gap_reason)
                    gap_reason = None
                yield entry
            offset = file.tell()
        except CorruptRecordError as error:
            if not gap_reason:
                gap_start, gap_reason = offset, str(error)
            offset = _find_next_start(file, offset + 1, _RECORD_START_PATTERN)
    if gap_reason:
        yield Gap(gap_start, file_size - gap_start, gap_reason)
