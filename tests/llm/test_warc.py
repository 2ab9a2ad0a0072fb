"""Tests for WARC writing and recovery, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dustline.llm import queries
from dustline.llm.warc import records
from dustline.llm.warc.salvage import (
    get_quarantined_ranges,
    recover_records,
    scan_archives,
    get_valid_records,
)
from dustline.llm.warc.storage import FileBytes
from dustline.llm.warc.writer import write_archives
from dustline.sources.tables import read_table
from tests.llm.corpus import make_documents, sort_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(page_id: int) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{page_id}>",
        "WARC-Date": "2020-01-01",
    }
    return records.format_record(
        fields | {records.PAGE_ID: page_id}, b"payload %d " % page_id * 20
    )


def recover_page_ids(archive: bytes) -> list[int]:
    results = list(recover_records(archive))
    ranges = sorted({(result.start, result.end) for result in results})
    assert [0, *(end for _, end in ranges)] == [
        *(start for start, _ in ranges),
        len(archive),
    ]
    return [
        int(result.record.payload.split()[1]) for result in results if result.record
    ]


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0, 1),
    st.integers(0, 400),
    st.binary(max_size=30),
)
def test_corrupt_record_does_not_affect_other_records(
    compressed, corrupt_index, relative_offset, n_deleted, noise
):
    parts = [gzip.compress(record(n)) if compressed else record(n) for n in range(5)]
    offset = int(relative_offset * (len(parts[corrupt_index]) - 12))
    parts[corrupt_index] = (
        parts[corrupt_index][:offset]
        + noise
        + b"\x1f\x8b\x08WARC/1.0\r\n"
        + parts[corrupt_index][offset + n_deleted :]
    )
    assert [n for n in recover_page_ids(b"".join(parts)) if n != corrupt_index] == [
        n for n in range(5) if n != corrupt_index
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (record(1).replace(b"payload 1", b"PAYLOAD 1", 1), "wrong block digest"),
        (
            record(1).replace(b"Length: 200", b"Length: 900"),
            "block does not end at its length",
        ),
        (record(1).replace(b"Length: 200", b"Length: -20"), "bad content length"),
        (record(1).replace(b"WARC-Date", b"Other-Date"), "missing mandatory field"),
        (record(1)[:40], "malformed header"),
        (gzip.compress(record(1))[:-8] + bytes(8), "corrupt gzip member"),
        (bytes(100), "no version line"),
    ],
)
def test_corrupt_range_reports_exact_offsets_and_reason(damaged, problem):
    parts = [gzip.compress(record(0)), damaged, record(2)]
    ranges = pairwise(accumulate(map(len, parts), initial=0))
    actual = [
        (result.start, result.end, result.problem)
        for result in recover_records(b"".join(parts))
    ]
    assert actual == [
        (*byte_range, reason)
        for byte_range, reason in zip(ranges, [None, problem, None])
    ]


def test_handles_multi_record_and_truncated_gzip_members():
    archive = (
        gzip.compress(record(0) + b"junk" + record(1)) + gzip.compress(record(2))[:-20]
    )
    assert recover_page_ids(archive) == [0, 1]
    assert [result.problem for result in recover_records(archive)][1::2] == [
        "no version line",
        "truncated gzip member",
    ]


@given(st.integers(1, 600), st.integers(4080, 4110))
def test_buffered_recovery_matches_in_memory_recovery(window_bytes, padding_bytes):
    bad_length_record = record(3).replace(b"Length: 200", b"Length: 99999")
    archive = b"".join(
        [
            record(0),
            bytes(padding_bytes),
            record(1),
            bytes(padding_bytes),
            gzip.compress(record(2)),
            bad_length_record,
        ]
    )
    assert recover_page_ids(archive) == [0, 1, 2]
    assert list(
        recover_records(FileBytes(pa.BufferReader(archive), window_bytes))
    ) == list(recover_records(archive))


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    nested_record = record(3).decode() + "\r\n\r\né"
    long_html = "ü" * 400_000
    rows = [
        (1, "u", "same"),
        (5, "a\r\nWARC-Type: x", "same"),
        (None, None, "same"),
        (2, "u", None),
        (3, "", ""),
    ]
    rows += [
        (4, "u", nested_record),
        (6, "u", long_html),
        (7, "u", "twice"),
        (7, "u", "twice"),
        (8, "a", "tie"),
        (8, "b", "tie"),
    ]
    pages = make_documents(spark, rows, PAGES_SCHEMA).withColumns(
        {"digest": lit(1), "archive": lit(2)}
    )
    output_dir = str(tmp_path / "with space")
    written_files = write_archives(pages, output_dir, archive_bytes=200_000).collect()
    assert len(written_files) > 1 and sum(
        file.n_records for file in written_files
    ) == len(rows)

    scanned = scan_archives(spark, output_dir).collect()
    responses = [
        (5, "same"),
        (3, ""),
        (4, nested_record),
        (6, long_html),
        (7, "twice"),
        (8, "tie"),
    ]
    revisits = [
        (1, "same", 5),
        (None, "same", 5),
        (2, "", 3),
        (7, "twice", 7),
        (8, "tie", 8),
    ]
    actual = [
        (
            r.page_id,
            r.record_type,
            r.refers_to,
            r.payload_bytes,
            r.payload_digest,
            r.payload,
        )
        for r in scanned
    ]
    assert sort_rows(actual) == sort_rows(
        [
            (n, "response", None, *payload_length_and_digest(html), html.encode())
            for n, html in responses
        ]
        + [
            (n, "revisit", original_id, *payload_length_and_digest(html), None)
            for n, html, original_id in revisits
        ]
    )
    assert len({row.record_id for row in scanned}) == len(rows)
    assert {"a%0D%0AWARC-Type:%20x", "about:blank"} < {row.url for row in scanned}


def test_recovers_valid_records_and_quarantines_corrupt_range(spark, tmp_path):
    pages = make_documents(
        spark, [(n, f"u{n}", "tiny") for n in range(9)], PAGES_SCHEMA
    )
    write_archives(
        pages, str(tmp_path), datetime(2020, 1, 1, tzinfo=UTC), min_revisit_bytes=5
    )
    (file,) = tmp_path.glob("*.warc.gz")
    content = file.read_bytes()
    target = list(recover_records(content))[4]
    file.write_bytes(
        content[: target.start + 30] + bytes(20) + content[target.start + 50 :]
    )

    scan_df = scan_archives(spark, str(tmp_path))
    valid_rows = (
        get_valid_records(scan_df).select("page_id", "record_type", "date").collect()
    )
    assert sort_rows(valid_rows) == [
        (n, "response", "2020-01-01T00:00:00Z") for n in range(9) if n != 4
    ]
    assert [row[1:3] for row in get_quarantined_ranges(scan_df).collect()] == [
        target[:2]
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_empty_table(spark, tmp_path):
    assert (
        write_archives(make_documents(spark, [], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert scan_archives(spark, str(tmp_path)).collect() == []


def test_query_returns_every_page(spark, small_dir):
    pages = read_table(spark, small_dir, "pages").orderBy("page_id").collect()
    max_id_by_html = {page.html: page.page_id for page in pages}
    types_and_refs = [
        (
            ("response", None)
            if max_id_by_html[p.html] == p.page_id
            else ("revisit", max_id_by_html[p.html])
        )
        for p in pages
    ]
    expected = [
        (page.page_id, *payload_length_and_digest(page.html), *type_and_ref)
        for page, type_and_ref in zip(pages, types_and_refs)
    ]
    assert sort_rows(
        queries.archive_round_trip(spark, small_dir).collect()
    ) == sort_rows(expected)
