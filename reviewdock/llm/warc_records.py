"""Encode individual WARC records (ISO 28500) and read them from an archive by offset."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_READ_BYTES = 4096
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """Headers keyed by lowercase name, the content block if requested, and the next offset."""

    headers: dict[str, str]
    block: bytes | None
    successor: int


def encode_record(headers: Mapping[str, object], block: bytes, gzip: bool) -> bytes:
    """Serialise a record, as a gzip member if `gzip` is set. Null headers are omitted."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])
    return zlib.compress(record, level=3, wbits=31) if gzip else record


def read_record(
    archive: BinaryIO, offset: int, file_size: int, with_block: bool
) -> Record | None:
    """Read the record at `offset`, or return None if it is missing, truncated or malformed.

    If `with_block` is false, memory usage is bounded regardless of the record's length.
    """
    archive.seek(offset)
    buffer = archive.read(_READ_BYTES)
    if buffer.startswith(GZIP_MAGIC):
        return _read_gzip_member(archive, buffer, with_block)

    while _BLANK_LINE not in buffer and len(buffer) < min(
        file_size - offset, _MAX_HEADER_BYTES
    ):
        buffer += archive.read(len(buffer))
    if (header := _parse_header(buffer)) is None:
        return None
    headers, block_start, block_end = header
    next_offset = offset + block_end + len(_BLANK_LINE)
    if next_offset > file_size:
        return None
    archive.seek(offset + (block_start if with_block else block_end))
    block = archive.read(block_end - block_start) if with_block else None
    has_terminator = archive.read(len(_BLANK_LINE)) == _BLANK_LINE
    return Record(headers, block, next_offset) if has_terminator else None


def extract_payload(record: Record) -> bytes:
    """Return the block, stripping the header from HTTP messages. The body is not decoded."""
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    return record.block.partition(_BLANK_LINE)[2] if is_http else record.block


def _read_gzip_member(
    archive: BinaryIO, compressed: bytes, with_block: bool
) -> Record | None:
    """Decompress a gzip member, which must contain exactly one record.

    `compressed` holds the bytes already read from the start of the member.
    """
    decompressor = zlib.decompressobj(wbits=31)
    buffer = io.BytesIO()
    length = 0
    while compressed:
        try:
            decompressed = decompressor.decompress(compressed)
        except zlib.error:
            return None
        if with_block or length < _MAX_HEADER_BYTES:
            buffer.write(decompressed)
        length += len(decompressed)
        compressed = b"" if decompressor.eof else archive.read(_READ_BYTES)

    record = buffer.getvalue()
    if not decompressor.eof or (header := _parse_header(record)) is None:
        return None
    headers, block_start, block_end = header
    if length != block_end + len(_BLANK_LINE):
        return None
    block = record[block_start:block_end] if with_block else None
    return Record(headers, block, archive.tell() - len(decompressor.unused_data))


def _parse_header(buffer: bytes) -> tuple[dict[str, str], int, int] | None:
    """Return a record's headers and its block's start and end offsets, or None if invalid."""
    end = buffer.find(_BLANK_LINE)
    if end < 0 or not buffer.startswith(PLAIN_MAGIC):
        return None
    lines = _FOLDED_LINE.sub(" ", buffer[:end].decode(errors="replace")).split("\r\n")
    fields = (line.partition(":") for line in lines[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not re.fullmatch("[0-9]{1,18}", length := headers.get("content-length", "")):
        return None
    block_start = end + len(_BLANK_LINE)
    return headers, block_start, block_start + int(length)
