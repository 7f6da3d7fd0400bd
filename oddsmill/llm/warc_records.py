"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated or does not match its declared length or digest."""


class WarcRecord(NamedTuple):
    fields: Mapping[str, str]
    """Header fields, keyed by lowercase name."""
    block: bytes
    offset: int
    length: int
    """Byte offset and length of the compressed record within its file."""

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_DOUBLE_CRLF)[2] if is_http else self.block


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting null fields. Values must not contain line breaks."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _DOUBLE_CRLF + block + _DOUBLE_CRLF, wbits=_GZIP_WBITS
    )


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Stream records from the file's current position, holding one in memory at a time."""
    offset, buffer = file.tell(), b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise CorruptArchiveError(f"the record at {offset} is cut off")
            try:
                parts.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the record at {offset} cannot be unpacked"
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield _parse_record(b"".join(parts), offset, length)
        offset += length


def _parse_record(content: bytes, offset: int, length: int) -> WarcRecord:
    header, _, rest = content.partition(_DOUBLE_CRLF)
    version, *lines = header.decode(errors="replace").split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
    block = rest.removesuffix(_DOUBLE_CRLF)
    if not version.startswith("WARC/") or fields.get("content-length") != str(
        len(block)
    ):
        raise CorruptArchiveError(f"the record at {offset} is malformed")
    expected_digest = fields.get("warc-block-digest", "")
    if expected_digest.startswith("sha1:") and expected_digest != digest(block):
        raise CorruptArchiveError(f"the record at {offset} does not match its digest")
    return WarcRecord(fields, block, offset, length)
