"""Fault-tolerant WARC reader that recovers records from corrupt archives.

After a validation failure, the reader resynchronizes at the next gzip member or version line that
passes all checks. The skipped bytes are reported as a quarantined range, so records and quarantined
ranges together account for every byte of a file.
"""

import hashlib
import logging
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dustline.llm.support.batches import Columns, map_batches
from dustline.llm.warc import records
from dustline.llm.warc.records import CorruptRecordError, Record
from dustline.llm.warc.storage import Bytes, FileBytes, resolve_filesystem, search

MAX_MEMBER_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_MEMBER_OR_RECORD = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + records.VERSION_LINE.pattern
)
_INFLATE_CHUNK_BYTES = 1 << 14
_ROWS_PER_BATCH, _BYTES_PER_BATCH = 256, 8 << 20
_LOCATION_FIELDS = {
    "path": "string",
    "start": "long",
    "end": "long",
    "problem": "string",
}
_CONTENT_FIELDS = {
    "record_id": "string",
    "record_type": "string",
    "url": "string",
    "date": "string",
    "page_id": "long",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}

log = logging.getLogger(__name__)


class ScanResult(NamedTuple):
    """A byte range with either its parsed record or its first validation error."""

    start: int
    end: int
    record: Record | None = None
    problem: str | None = None


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records and quarantined ranges of all ``.warc`` and ``.warc.gz`` files in ``folder``.

    Spark lists the files and distributes them across tasks. Each task streams its files one gzip member at a time.

    Every row has ``path`` and the byte range ``start`` to ``end``; rows from a gzip member use the
    member's range. A quarantined range has a ``problem`` and null content columns. A revisit has no
    ``payload``, but carries the ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) that it declares
    for the original. Empty files and folders produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in (_LOCATION_FIELDS | _CONTENT_FIELDS).items()
    )
    return map_batches(files.select("path"), _scan_files, schema)


def get_valid_records(scan: DataFrame) -> DataFrame:
    return scan.filter(col("problem").isNull()).drop("problem")


def get_quarantined_ranges(scan: DataFrame) -> DataFrame:
    return scan.filter(col("problem").isNotNull()).select(*_LOCATION_FIELDS)


def recover_records(archive: Bytes) -> Iterator[ScanResult]:
    """Yield an archive's records and quarantined ranges in order. Compressed and plain records may be mixed."""
    return _read_with_resync(archive, _read_member_or_record, _MEMBER_OR_RECORD)


def _read_with_resync(
    data: Bytes,
    read: Callable[[Bytes, int], tuple[list[ScanResult], int]],
    sync_pattern: re.Pattern,
) -> Iterator[ScanResult]:
    offset, corrupt_range = 0, None
    while offset < len(data):
        try:
            results, end = read(data, offset)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or ScanResult(
                offset, len(data), problem=str(error)
            )
            offset = search(data, sync_pattern, offset + 1, len(data))
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=offset)
        yield from results
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range


def _read_record(data: Bytes, start: int) -> tuple[list[ScanResult], int]:
    record, end = records.parse_record(data, start)
    return [ScanResult(start, end, record)], end


def _read_member_or_record(data: Bytes, start: int) -> tuple[list[ScanResult], int]:
    if data[start : start + len(_GZIP_MAGIC)] != _GZIP_MAGIC:
        return _read_record(data, start)
    content, end = _decompress_gzip_member(data, start)
    member_results = _read_with_resync(content, _read_record, records.VERSION_LINE)
    return [result._replace(start=start, end=end) for result in member_results], end


def _decompress_gzip_member(data: Bytes, offset: int) -> tuple[bytes, int]:
    """Decompress a gzip member, verifying its checksum and length, and return its content and end offset."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = data[offset : offset + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise CorruptRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if len(content) > MAX_MEMBER_BYTES:
            raise CorruptRecordError("oversized gzip member")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, fs_path = resolve_filesystem(path)
        with filesystem.open_input_file(fs_path) as file:
            for rows in _batch_rows(
                _build_scan_row(path, result)
                for result in recover_records(FileBytes(file))
            ):
                yield {
                    name: [row.get(name) for row in rows]
                    for name in _LOCATION_FIELDS | _CONTENT_FIELDS
                }


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", b""))
        if len(batch) == _ROWS_PER_BATCH or batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _build_scan_row(path: str, result: ScanResult) -> dict:
    start, end, record, problem = result
    row = {"path": path, "start": start, "end": end, "problem": problem}
    if record is None:
        log.warning("Quarantined bytes %d to %d of %s: %s", start, end, path, problem)
        return row
    fields, payload = record
    row |= {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "page_id": record.integer(records.PAGE_ID),
        "refers_to": record.integer(records.REFERS_TO_PAGE_ID),
    }
    if row["record_type"] == "revisit":
        algorithm, _, digest = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        declared_digest = digest if algorithm == "SHA1" else None
        return row | {
            "payload_bytes": record.integer(records.PAYLOAD_LENGTH),
            "payload_digest": declared_digest,
        }
    digest = records.base32(hashlib.sha1(payload).digest())
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
