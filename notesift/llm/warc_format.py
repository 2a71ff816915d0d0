"""Serialize and parse WARC 1.1 records (ISO 28500), streaming one chunk or segment at a time.

A record consists of a version line, named fields, a blank line, a block of `Content-Length` bytes
and two CRLFs. The block of an HTTP record holds the HTTP headers followed by the *payload*. An
oversized record may be split into *segments*; all but the first are `continuation` records.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

# These fields describe a stored segment, not the record, so they are stripped from chunk headers.
_FRAMING_FIELD_PATTERN = re.compile(
    r"^(Content-Length|WARC-(Record-ID|Block-Digest|Segment-[\w-]+)):.*\n", re.I | re.M
)
_FIELD_PATTERN = re.compile(r"^([\w-]+):(.*)", re.M)
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r?\n")


class PayloadPiece(NamedTuple):
    """A slice of a record's payload, with the record's WARC fields and HTTP headers, if any."""

    record_id: str | None
    header: str
    http_head: bytes
    data: bytes
    is_last: bool
    is_cut_off: bool = False


def with_running_digests(pieces: Iterable[PayloadPiece]) -> Iterator[dict]:
    """Add a per-record chunk index and the running payload size and SHA-1 to each piece."""
    index, size, hasher = 0, 0, hashlib.sha1()
    for piece in pieces:
        size += len(piece.data)
        hasher.update(piece.data)
        digest = base64.b32encode(hasher.digest()).decode()
        yield piece._asdict() | {
            "chunk": index,
            "bytes_so_far": size,
            "digest_so_far": digest,
        }
        index += 1
        if piece.is_last:
            index, size, hasher = 0, 0, hashlib.sha1()


def serialize_records(chunks: Iterable[dict], segment_bytes: int) -> Iterator[bytes]:
    """Serialize chunks as records, starting a new segment if more remain after `segment_bytes`."""
    expected_key = None
    block = bytearray()
    segment_number = 1
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk"]) != (
            expected_key or (chunk["record_id"], 0)
        ):
            raise ValueError(
                f"the chunks of {chunk['record_id']} are not together and in order"
            )
        if not expected_key:
            block = bytearray(chunk["http_head"])
            segment_number = 1
        block += chunk["data"]
        expected_key = (
            None if chunk["is_last"] else (chunk["record_id"], chunk["chunk"] + 1)
        )
        if not expected_key or len(block) >= segment_bytes:
            fields = f"{_format_segment_fields(chunk, segment_number)}Content-Length: {len(block)}\r\n"
            yield b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (fields.encode(), block)
            block = bytearray()
            segment_number = segment_number + 1
    if expected_key:
        raise ValueError(
            f"the chunks of {expected_key[0]} are not together and in order"
        )


def read_pieces(archive: BinaryIO, chunk_bytes: int) -> Iterator[PayloadPiece]:
    """Yield at least one piece per record in an archive, skipping any data between records."""
    parsed_header = _read_next_header(archive)
    while parsed_header:
        record_id = parsed_header.fields.get("warc-record-id")
        header = _FRAMING_FIELD_PATTERN.sub("", parsed_header.text)
        is_http = (
            parsed_header.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        )
        http_head = (
            _read_header_block(archive, parsed_header.length) if is_http else b""
        )
        remaining = parsed_header.length - len(http_head)
        pending = b""
        while True:
            while remaining and (data := archive.read(min(remaining, chunk_bytes))):
                if pending:
                    yield PayloadPiece(record_id, header, http_head, pending, False)
                remaining, pending = remaining - len(data), data
            expects_more = parsed_header.is_open
            parsed_header = _read_next_header(archive)
            if not (
                expects_more
                and parsed_header
                and parsed_header.fields.get("warc-segment-origin-id") == record_id
            ):
                break
            remaining = parsed_header.length
        yield PayloadPiece(
            record_id, header, http_head, pending, True, expects_more or remaining > 0
        )


class _RecordHeader:
    """The header fields of one stored record, keyed by lowercase name."""

    def __init__(self, text: str):
        self.text = text
        self.fields = {
            name.lower(): value.strip() for name, value in _FIELD_PATTERN.findall(text)
        }

    @property
    def length(self) -> int:
        return int(self.fields["content-length"])

    @property
    def is_open(self) -> bool:
        """Whether a continuation segment must follow."""
        names = self.fields.keys()
        return (
            "warc-segment-number" in names and "warc-segment-total-length" not in names
        )


def _read_next_header(archive: BinaryIO) -> _RecordHeader | None:
    while line := archive.readline():
        if _VERSION_PATTERN.fullmatch(line):
            header = _RecordHeader(
                _read_header_block(archive).decode(errors="replace").rstrip() + "\r\n"
            )
            if re.fullmatch("[0-9]{1,18}", header.fields.get("content-length", "")):
                return header
    return None


def _read_header_block(archive: BinaryIO, max_bytes: int = 1 << 62) -> bytes:
    buffer = bytearray()
    while line := archive.readline(max_bytes - len(buffer)):
        buffer += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(buffer)


def _format_segment_fields(chunk: dict, segment_number: int) -> str:
    record_id = chunk["record_id"]
    header = chunk["header"]
    if segment_number == 1:
        segment_field = "" if chunk["is_last"] else "WARC-Segment-Number: 1\r\n"
        return f"WARC-Record-ID: {record_id}\r\n{header}{segment_field}"
    origin_fields = _RecordHeader(header).fields
    total_length = len(chunk["http_head"]) + chunk["bytes_so_far"]
    fields = {
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}{segment_number}').urn}>",
        "WARC-Type": "continuation",
        "WARC-Date": origin_fields.get("warc-date"),
        "WARC-Target-URI": origin_fields.get("warc-target-uri"),
        "WARC-Segment-Origin-ID": record_id,
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length if chunk["is_last"] else None,
    }
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
