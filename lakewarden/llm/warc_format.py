"""Read and write WARC 1.1 (ISO 28500) records one payload chunk at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

# Maps chunk table columns to WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "page_id": "Page-ID",
    "content_type": "Content-Type",
}
MAX_HEADER_BYTES = 2**24

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_CONTAINER, _FASTEST = 31, 1
_PRINTABLE = "".join(map(chr, range(32, 127)))


class RecordWriter:
    """Appends chunk rows to a stream, with one gzip member per record."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._member = None
        self._expected = None

    def write(self, chunk: Mapping) -> None:
        """Write the next chunk. A record's chunks must be contiguous and in order."""
        position = (chunk["record_id"], chunk["chunk_number"])
        if position != (self._expected or (chunk["record_id"], 0)):
            raise ValueError(f"chunk {position} is out of order")
        if self._expected is None:
            self._member = zlib.compressobj(_FASTEST, wbits=_GZIP_CONTAINER)
            self._stream.write(self._member.compress(_build_header(chunk)))
        self._stream.write(self._member.compress(chunk["payload"]))
        self._expected = None if chunk["is_last"] else (position[0], position[1] + 1)
        if chunk["is_last"]:
            self._stream.write(
                self._member.compress(_END_OF_RECORD) + self._member.flush()
            )

    def finish(self) -> None:
        """Raise ``ValueError`` if the last record is incomplete."""
        if self._expected:
            raise ValueError(f"chunk {self._expected} is missing")


def _build_header(chunk: Mapping) -> bytes:
    http_header = chunk["http_header"] or b""
    all_fields = {name: chunk[column] for column, name in HEADER_FIELDS.items()}
    fields = {name: value for name, value in all_fields.items() if value is not None}
    fields["Content-Length"] = len(http_header) + chunk["payload_bytes"]
    lines = [
        f"{name}: {quote(str(value), _PRINTABLE)}\r\n" for name, value in fields.items()
    ]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + http_header


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from a decompressed stream. Raise ``ValueError`` if corrupt or truncated."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(stream, chunk_bytes)
        elif line.strip():
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = _parse_fields(_read_header(stream, MAX_HEADER_BYTES))
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a WARC record has no valid Content-Length")
    record = {
        column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()
    }
    remaining = int(fields["content-length"])
    http_header = None
    if (record["content_type"] or "").startswith("application/http"):
        http_header = _read_header(stream, min(remaining, MAX_HEADER_BYTES))
        remaining -= len(http_header)
    record["payload_bytes"], digest = remaining, hashlib.sha1(usedforsecurity=False)
    for chunk_number in count():
        payload = stream.read(min(chunk_bytes, remaining))
        if len(payload) < min(chunk_bytes, remaining):
            raise ValueError(f"record {record['record_id']} is cut off")
        remaining -= len(payload)
        digest.update(payload)
        yield record | {
            "chunk_number": chunk_number,
            "is_last": remaining == 0,
            "http_header": None if chunk_number else http_header,
            "payload": payload,
            "running_digest": base64.b32encode(digest.digest()).decode(),
        }
        if remaining == 0:
            return


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including an empty line, but no more than ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\n"))
    return {name.lower(): value.strip() for name, _, value in pairs}
