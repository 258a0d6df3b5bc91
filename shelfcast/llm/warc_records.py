"""Encode WARC 1.1 records as gzip members, and read the records that start in a byte range."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# The two gzip magic bytes followed by the compression method byte, which is always deflate.
GZIP_MAGIC = b"\x1f\x8b\x08"

# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."


class WarcRecord(NamedTuple):
    """A decoded record and the byte range of its gzip member. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


class CorruptRecord(NamedTuple):
    """An offset where a record was expected but could not be decoded."""

    offset: int


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def escape_uri(uri: str) -> str:
    """Percent-encode the whitespace and control characters that would break a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", uri)


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode one record as a standalone gzip member."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    header_bytes = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, compression_level, _GZIP_WBITS
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or an HTTP message into its header fields and body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


class WarcReader:
    """Random-access reader for the records of one ``.warc.gz`` file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._start, self._buffer = 0, b""

    def _read(self, offset: int, size: int) -> bytes:
        if offset < self._start or min(offset + size, self._size) > self._start + len(
            self._buffer
        ):
            self._start = offset
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
        return self._buffer[offset - self._start : offset - self._start + size]

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Decode the record at ``offset``, returning None early if it is truncated or invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        pos = offset
        while not decompressor.eof:
            compressed = self._read(pos, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION_PREFIX.startswith(
                content[: len(_VERSION_PREFIX)]
            ):
                return None
            pos += len(compressed)
        headers, body = split_message(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        if "warc-type" not in headers or headers.get("content-length") != str(
            len(block)
        ):
            return None
        return WarcRecord(offset, pos - len(decompressor.unused_data), headers, block)

    def _starts_chain(self, offset: int) -> bool:
        """Check that consecutive valid records from ``offset`` exceed a stored block or reach EOF.

        A payload may itself be an archive, stored without compression. Its nested records decode
        like top-level ones, but their chain breaks within one stored deflate block.
        """
        pos = offset
        while pos < self._size and pos - offset <= _STORED_BLOCK_BYTES:
            record = self._record_at(pos)
            if record is None:
                return False
            pos = record.end
        return True

    def _next_chain(self, start: int, stop: int) -> int | None:
        """Scan for the gzip magic bytes and return the first offset that starts a record chain."""
        for chunk_start in range(start, stop, _INFLATE_BYTES):
            chunk = self._read(
                chunk_start,
                min(_INFLATE_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1,
            )
            for match in re.finditer(re.escape(GZIP_MAGIC), chunk):
                if self._starts_chain(chunk_start + match.start()):
                    return chunk_start + match.start()
        return None

    def records(self, start: int, stop: int) -> Iterator[WarcRecord | CorruptRecord]:
        """Yield the records that start in ``[start, stop)``, exactly once across adjacent ranges.

        Records just before a corrupt region do not start a valid chain, so the next range cannot
        detect them. The range that reaches them therefore reads past ``stop`` up to the corruption.
        """
        pos = self._next_chain(start, stop) if start else 0
        while (
            pos is not None
            and pos < self._size
            and (pos < stop or not self._starts_chain(pos))
        ):
            record = self._record_at(pos)
            yield record or CorruptRecord(pos)
            pos = record.end if record else self._next_chain(pos + 1, stop)
