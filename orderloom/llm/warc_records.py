"""Encode and parse WARC records (ISO 28500) as gzip members, and locate them from any offset."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_READ_BYTES = 8192
# Maximum size of a stored (uncompressed) DEFLATE block.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when an archive contains invalid data where a record is expected."""


class Record(NamedTuple):
    """A WARC record and its byte range in the archive. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


def format_message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into fields and body. Repeated fields keep their last value."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member."""
    record = format_message("WARC/1.1", {**fields, "Content-Length": len(block)}, block)
    return gzip.compress(record + _BLANK_LINE, compresslevel=4, mtime=0)


def iter_records_in_range(
    archive: BinaryIO, start: int, end: int, size: int
) -> Iterator[Record]:
    """Yield the records that start within ``[start, end)`` in an archive of ``size`` bytes."""
    offset = _find_first_record_offset(archive, start, end, size) if start else 0
    if offset >= end:
        return
    while offset < end:
        record = _read_record_at(archive, offset)
        if record is None:
            raise CorruptArchiveError(f"no record at byte {offset}")
        yield record
        offset = record.end
    # The next range would silently skip this offset if corrupt data followed shortly after it.
    if not _is_record_boundary(archive, offset, size):
        raise CorruptArchiveError(f"no unbroken run of records from byte {offset}")


def _find_first_record_offset(
    archive: BinaryIO, start: int, end: int, size: int
) -> int:
    for chunk_start in range(start, end, _READ_BYTES):
        archive.seek(chunk_start)
        chunk = archive.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        for match in re.finditer(_GZIP_MAGIC, chunk):
            if _is_record_boundary(archive, chunk_start + match.start(), size):
                return chunk_start + match.start()
    return end


def _is_record_boundary(archive: BinaryIO, offset: int, size: int) -> bool:
    """Return whether ``offset`` is a top-level record boundary, not one inside a nested archive.

    An archive nested in a payload can appear verbatim in the compressed stream, but never for
    longer than one stored block and never up to the end of the file.
    """
    lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, size)
    while offset < lookahead_end:
        record = _read_record_at(archive, offset)
        if record is None:
            return False
        offset = record.end
    return True


def _read_record_at(archive: BinaryIO, offset: int) -> Record | None:
    """Return the record at ``offset``, or None if its gzip data, headers or length are invalid."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        compressed = archive.read(_READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not b"WARC/".startswith(content[:5]):
            return None

    fields, body = parse_message(bytes(content))
    block = body.removesuffix(_BLANK_LINE)
    if not _REQUIRED_FIELDS <= fields.keys() or fields["content-length"] != str(
        len(block)
    ):
        return None
    return Record(offset, archive.tell() - len(decompressor.unused_data), fields, block)
