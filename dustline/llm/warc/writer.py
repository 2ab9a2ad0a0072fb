"""Write pages to compressed WARC archives with payload deduplication."""

import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    pmod,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)

from dustline.llm.support.batches import Columns, map_batches
from dustline.llm.warc import records
from dustline.llm.warc.storage import resolve_filesystem
from dustline.runtime import files
from dustline.runtime.scratch import broadcast_if_small, materialize_as_parquet

ARCHIVE_BYTES = 16 << 20

# The WARC 1.1 profile URI for a revisit with the same payload digest as an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 600
_COMPRESSION_LEVEL = 3
_ROWS_PER_BATCH = 256
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id``
    becomes the response record and the others become revisits. Ties are broken by the largest ``url``,
    and identical rows yield only one response. A null ``html`` is an empty payload, a null ``url`` is
    written as ``about:blank``, a null id sorts lowest, and other columns are ignored.

    Each record is a gzip member, and each file holds about ``archive_bytes`` before compression. Returns
    the ``path`` and ``n_records`` of each file. Empty input writes no files.
    """
    spark = pages.sparkSession
    if files.list_child_names(spark, folder):
        raise FileExistsError(
            f"Refusing to write archives into {folder}, which is not empty."
        )
    files.make_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _Writer(files.qualify_path(spark, folder), date)

    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": unhex(sha1("payload")), "size": length("payload")}
    )
    page_key = struct("page_id", "url")
    payloads = pages.groupBy("digest", "size").agg(
        F.max(page_key).alias("original"), F.count("*").alias("copies")
    )
    payloads = materialize_as_parquet(payloads, "payloads")
    total_bytes = (
        payloads.agg(F.sum(col("size") + _HEADER_BYTES * col("copies"))).first()[0] or 1
    )
    duplicates = payloads.filter(
        (col("copies") > 1) & (col("size") >= min_revisit_bytes)
    ).drop("copies")

    is_original = col("original").isNull() | page_key.eqNullSafe(col("original"))
    archive_id = pmod(
        xxhash64("page_id", "url", "digest"),
        lit(math.ceil(total_bytes / archive_bytes)),
    )
    partitioned = (
        pages.join(broadcast_if_small(duplicates), ["digest", "size"], "left")
        .withColumns(
            {"payload": when(is_original, col("payload")), "archive": archive_id}
        )
        .repartition("archive")
        .sortWithinPartitions("archive", "page_id", "url", "digest")
    )
    return materialize_as_parquet(
        map_batches(partitioned, writer.write, "path string, n_records long"),
        "archives",
    )


@dataclass(frozen=True)
class _Writer:
    folder: str
    date: str

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pages = (
            page
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        for archive_id, archive_pages in groupby(pages, itemgetter("archive")):
            name = f"pages-{archive_id:08d}.warc.gz"
            yield {
                "path": [f"{self.folder}/{name}"],
                "n_records": [self._write_file(name, archive_pages)],
            }

    def _write_file(self, name: str, pages: Iterable[dict]) -> int:
        """Write to a temporary file and rename it once complete. Task retries write identical bytes."""
        filesystem, folder = resolve_filesystem(self.folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        count = 0
        previous_id = None
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for count, page in enumerate(pages, 1):
                record_id = _record_id(page, page["digest"])
                if record_id == previous_id:
                    duplicate = (
                        page if page["original"] is None else page | {"payload": None}
                    )
                    record = self._format(
                        duplicate, _record_id(page, page["digest"], count)
                    )
                else:
                    record = self._format(page, record_id)
                stream.write(
                    zlib.compress(record, _COMPRESSION_LEVEL, 16 + zlib.MAX_WBITS)
                )
                previous_id = record_id
        filesystem.move(temp_path, f"{folder}/{name}")
        return count

    def _format(self, page: dict, record_id: str) -> bytes:
        fields = {
            "WARC-Type": "revisit" if page["payload"] is None else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            "WARC-Target-URI": _target_uri(page),
            "WARC-Payload-Digest": f"sha1:{records.base32(page['digest'])}",
            "Content-Type": "application/http; msgtype=response",
            records.PAGE_ID: page["page_id"],
        }
        if page["payload"] is None:
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(page["original"], page["digest"]),
                "WARC-Refers-To-Target-URI": _target_uri(page["original"]),
                "WARC-Refers-To-Date": self.date,
                records.REFERS_TO_PAGE_ID: page["original"]["page_id"],
                records.PAYLOAD_LENGTH: page["size"],
            }
        return records.format_record(
            fields, _HTTP_HEADER % page["size"] + (page["payload"] or b"")
        )


def _record_id(page: dict, digest: bytes, salt: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], digest, salt))).urn}>"


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_URL.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
