"""Serialization and streaming parsing of WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24


@dataclass
class WarcRecord:
    """A record parsed at byte `offset`. Header names are lowercased, and `problem` is None for a valid record."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_header_block(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize `start_line`, `headers` and the terminating blank line, omitting headers set to None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, adding length and digest headers for `block`."""
    header_block = build_header_block(
        "WARC/1.1",
        {**headers, "WARC-Block-Digest": digest(block), "Content-Length": len(block)},
    )
    return zlib.compress(header_block + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file, holding only one in memory at a time.

    A corrupt gzip member yields a record with `problem` set, and reading resumes at the next member.
    """
    reader = _GzipMemberReader(file)
    while reader.begin():
        record = WarcRecord(reader.offset)
        try:
            _parse_record(reader, record)
        except (ValueError, zlib.error) as error:
            record.problem = str(error)
            reader.skip_damage()
        yield record


class _GzipMemberReader:
    """Reads gzip members sequentially, decompressing on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._compressed = b""
        self._inflated = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.offset = 0

    def begin(self) -> bool:
        """Advance to the next member, returning False at end of file."""
        self._compressed = self._compressed or self._file.read(_READ_BYTES)
        self.offset = self._file.tell() - len(self._compressed)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated.clear()
        return bool(self._compressed)

    def read(self, size: int) -> bytes:
        """Read `size` decompressed bytes, or fewer if the member ends first."""
        while len(self._inflated) < size and self._inflate():
            continue
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def read_headers(self) -> bytes:
        """Read up to and including the first blank line."""
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if len(self._inflated) > _MAX_HEADER_BYTES or not self._inflate():
                raise ValueError("the headers do not end")
        return self.read(end + len(_BLANK_LINE))

    def skip_damage(self) -> None:
        """Scan for the next gzip magic bytes if the end of the current member is unknown."""
        if self._inflater.eof:
            return
        self._file.seek(self.offset + 1)
        window = b""
        while (start := window.find(_GZIP_MAGIC)) < 0 and (
            chunk := self._file.read(_READ_BYTES)
        ):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
        self._compressed = window[start:] if start >= 0 else b""

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._compressed or self._file.read(_READ_BYTES)
        if not compressed:
            raise ValueError("the file ends inside a record")
        self._inflated += self._inflater.decompress(compressed, 4 * _READ_BYTES)
        self._compressed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return True


def _parse_record(reader: _GzipMemberReader, record: WarcRecord) -> None:
    header_block = reader.read_headers()
    if not header_block.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    record.headers = headers = _parse_header_fields(header_block)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no valid Content-Length")
    block = reader.read(int(headers["content-length"]))
    # Reading one byte past the expected end also forces zlib to verify the member's checksum.
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise ValueError("the member does not end where Content-Length says")

    record.payload = block
    if headers.get("content-type", "").startswith("application/http"):
        http_header_block, _, record.payload = block.partition(_BLANK_LINE)
        record.http_headers = _parse_header_fields(http_header_block)
    _verify_digest("block", headers, block)
    if headers.get("warc-type") == "revisit":
        record.payload = None
    elif "warc-truncated" not in headers:
        _verify_digest("payload", headers, record.payload)


def _parse_header_fields(header_block: bytes) -> dict[str, str]:
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip()
        for name, separator, value in fields
        if separator
    }


def _verify_digest(digest_type: str, headers: Mapping[str, str], data: bytes) -> None:
    algorithm, separator, expected = headers.get(
        f"warc-{digest_type}-digest", ""
    ).partition(":")
    if separator:
        actual = hashlib.new(algorithm.lower().replace("-", ""), data).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(actual).decode().rstrip("="),
            actual.hex().upper(),
        ):
            raise ValueError(f"the {digest_type} digest does not match")
