"""Low-level WARC (ISO 28500) support: serialize records and recover them from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

from corkboard.llm.gzip_members import GzipMember

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([\w.-]+):(.*)", re.ASCII)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_LABELS = ("md5:", "sha1:", "sha256:", "sha512:")

_READ_BYTES = 8 * 2**10
_MAX_HEADER_BYTES = 16 * 2**20

# Data beyond these limits is quarantined, so a decompression bomb cannot stall a task and every record fits in a row.
MAX_MEMBER_BYTES = 2**36
MAX_RECORD_BYTES = 2**30


class Record(NamedTuple):
    """A validated record read from the byte range ``start`` to ``end``. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block with any HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range with no valid record. ``fault`` names the first validation check that failed."""

    start: int
    end: int
    fault: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The argument names the failed check."""


def compute_labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def _matches_digest(data: bytes, labelled_digest: str) -> bool:
    """Check ``data`` against a base32 or hex digest. A missing digest or unknown algorithm passes."""
    if not labelled_digest.lower().startswith(_DIGEST_LABELS):
        return True
    algorithm, _, expected = labelled_digest.lower().partition(":")
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = None
    limit = stream.tell() + _MAX_HEADER_BYTES
    while (line := stream.readline(limit - stream.tell())) != b"\r\n":
        text = line.decode(errors="replace")
        field = _FIELD.match(text)
        if not line.endswith(b"\r\n") or not (field or name and text[0] in " \t"):
            raise _CorruptRecordError("bad_header")
        if not field:
            fields[name] += " " + text.strip()
        elif (name := field[1].lower()) in fields and name in _REQUIRED_FIELDS:
            # A duplicate required field means a truncated header ran into the next record's header.
            raise _CorruptRecordError("bad_header")
        else:
            fields[name] = field[2].strip()
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return fields


def _read_uncompressed_record(stream: BinaryIO, size: int) -> Record:
    """Read the record at the current offset. The terminator is checked first, so a wrong length never loads the block."""
    start = stream.tell()
    if not _VERSION_LINE.fullmatch(stream.readline(_READ_BYTES)):
        raise _CorruptRecordError("no_version_line")
    fields = _read_header_fields(stream)
    block_start = stream.tell()
    length = int(fields["content-length"])
    end = block_start + length + len(BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("truncated")
    if length > MAX_RECORD_BYTES:
        raise _CorruptRecordError("too_large")
    stream.seek(block_start + length)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    stream.seek(block_start)
    record = Record(start, end, fields, stream.read(length))
    if not _matches_digest(record.block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("bad_digest")
    stream.seek(end)
    return record


def _valid_prefix_size(content: BinaryIO, size: int, need_digests: bool) -> int:
    """Return the byte length of a corrupt member's leading valid records. Each must be followed by a version line."""
    valid_size = 0
    with suppress(_CorruptRecordError):
        while True:
            record = _read_uncompressed_record(content, size)
            has_digest = (
                record.fields.get("warc-block-digest", "")
                .lower()
                .startswith(_DIGEST_LABELS)
            )
            if (
                need_digests
                and not has_digest
                or not _VERSION_LINE.fullmatch(content.readline(_READ_BYTES))
            ):
                break
            valid_size = content.seek(record.end)
    return valid_size


def _read_gzip_member(
    stream: BinaryIO, max_bytes: int
) -> tuple[Iterable[Record | Gap], str | None]:
    """Return the contents of the gzip member at the current offset (usually one record) and the fault for any remainder.

    All returned items share one byte range: that of the whole member, or of its valid prefix.
    """
    start = stream.tell()
    member = GzipMember(stream, max_bytes)
    content, size, end = io.BufferedReader(member), member.size, member.end
    if member.fault:
        if not (
            size := _valid_prefix_size(
                content, size, need_digests=member.fault == "bad_gzip"
            )
        ):
            raise _CorruptRecordError(member.fault)
        end = member.place_in_file(size)
    items = recover_records(content, size, max_member_bytes=0)
    # At most one gap precedes the first record, so peeking at two items is enough.
    first_items = list(islice(items, 2))
    if not any(isinstance(item, Record) for item in first_items):
        raise _CorruptRecordError(
            first_items[0].fault if first_items else "no_version_line"
        )
    return (
        item._replace(start=start, end=end) for item in chain(first_items, items)
    ), member.fault


def _find_next_record_start(stream: BinaryIO, position: int, size: int) -> int:
    """Return the offset of the first gzip member or version line at or after ``position``, or ``size`` if none."""
    overlap = len(_VERSION_LINE.pattern)
    for offset in range(position, size, _READ_BYTES):
        stream.seek(offset)
        if match := _RECORD_START.search(stream.read(_READ_BYTES + overlap)):
            return offset + match.start()
    return size


def recover_records(
    stream: BinaryIO, size: int, max_member_bytes: int = MAX_MEMBER_BYTES
) -> Iterator[Record | Gap]:
    """Yield the records in a seekable file and the gaps between them, together covering all ``size`` bytes.

    After a validation failure, scanning resumes from the next byte to find a gzip member or version line
    that passes all checks. A member may hold many records, as with whole-file compression; if it is corrupt,
    the records before the corruption are recovered. Only one segment of a member is in memory at a time.
    """
    position, gap = 0, None
    while position < size:
        stream.seek(position)
        is_gzip = max_member_bytes > 0 and stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        stream.seek(position)
        try:
            items, fault = (
                _read_gzip_member(stream, max_member_bytes)
                if is_gzip
                else ([_read_uncompressed_record(stream, size)], None)
            )
        except _CorruptRecordError as error:
            gap = gap or Gap(position, size, str(error))
            position = _find_next_record_start(stream, position + 1, size)
            continue
        if gap:
            yield gap._replace(end=position)
        for item in items:
            yield item
        position = item.end
        gap = Gap(item.end, size, fault) if fault else None
    if gap:
        yield gap
