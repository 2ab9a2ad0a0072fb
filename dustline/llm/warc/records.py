"""Serialization, parsing and validation of individual WARC records."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

from dustline.llm.warc.storage import Bytes, match, search

VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
BLANK_LINE = b"\r\n\r\n"

# Extension fields, which let a record be traced to its page without reading any other record.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_HEADER_BYTES = 1 << 20
_HEADER_END = re.compile(BLANK_LINE)
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_INTEGER = re.compile(r"-?[0-9]{1,19}")


class CorruptRecordError(ValueError):
    """Raised when archive data fails validation. The message identifies the failed check."""


class Record(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, and the block without its HTTP header."""

    fields: dict[str, str]
    payload: bytes

    def integer(self, name: str) -> int | None:
        return _parse_int64(self.fields.get(name.lower(), ""))


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding the block digest and content length."""
    computed = {
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **computed}.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def parse_record(data: Bytes, start: int) -> tuple[Record, int]:
    """Return the record at ``start`` and its end offset, validating its header, length, terminator and digest."""
    fields_start = match(data, VERSION_LINE, start)
    if fields_start is None:
        raise CorruptRecordError("no version line")
    header_end = search(data, _HEADER_END, start, start + _MAX_HEADER_BYTES)
    if header_end == start + _MAX_HEADER_BYTES:
        raise CorruptRecordError("unterminated header")
    fields = _parse_fields(data[fields_start:header_end])
    length = _parse_int64(fields["content-length"])
    if length is None or length < 0:
        raise CorruptRecordError("bad content length")
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + length
    if data[block_end : block_end + len(BLANK_LINE)] != BLANK_LINE:
        raise CorruptRecordError("block does not end at its length")
    block = data[block_start:block_end]
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("wrong block digest")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return Record(
        fields, block.partition(BLANK_LINE)[2] if is_http else block
    ), block_end + len(BLANK_LINE)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in _HEADER_FOLD.sub(" ", header.decode(errors="replace")).split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        # A required field appears twice when a truncated header runs into the next record's header.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise CorruptRecordError("malformed header")
        fields[name] = value.strip(" \t")
    if any(name not in fields for name in _REQUIRED_FIELDS):
        raise CorruptRecordError("missing mandatory field")
    return fields


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if _INTEGER.fullmatch(text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _digest_matches(labelled_digest: str, block: bytes) -> bool:
    """Verify the block digest. Returns True if the digest is missing or its algorithm is unsupported."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (base32(digest).lower().rstrip("="), digest.hex())
