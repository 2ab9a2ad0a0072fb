"""Compare each streaming query with its batch equivalent across several micro-batches and a simulated crash."""

from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dustline.jobs.dimensions import dimensions_from_sheets
from dustline.jobs.merge import LOAD_COLUMNS, read_merged
from dustline.operators import audit, harmonize, profile
from dustline.operators.filters import filter_coded_readings
from dustline.sources import feed_files, tables
from dustline.streaming import ingest, monitors, sources
from dustline.streaming.store import start_stream
from tests.comparison import assert_same_rows

DELIVERIES = 3


class IncrementalInputDir:
    """An input directory populated incrementally, with table rows randomly assigned to deliveries."""

    def __init__(self, source_dir: str, input_dir: Path):
        self.source = source_dir
        self.path = str(input_dir)
        self.store = str(input_dir / "store")

    def land(self, delivery_index: int) -> None:
        for name in (*tables.FEED_TABLES.values(), tables.ARCHIVE_TABLE):
            table = pq.read_table(tables.table_path(self.source, name))
            table = table.filter(
                pc.year(pc.field("fact_date")).isin([2020, 2021, None])
            )
            delivery_mask = (
                np.random.default_rng(3).integers(DELIVERIES, size=len(table))
                == delivery_index
            )
            table_dir = Path(tables.table_path(self.path, name))
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                table.filter(delivery_mask), table_dir / f"{delivery_index}.parquet"
            )

        lines_pdf = pq.read_table(
            tables.table_path(self.source, "feed_lines")
        ).to_pandas()
        Path(self.path, "downloads").mkdir(exist_ok=True)
        for name, file_lines in list(
            lines_pdf.sort_values("line_id").groupby("file_name")
        )[delivery_index::DELIVERIES]:
            Path(self.path, "downloads", name).write_bytes(
                "\n".join(file_lines.line_text).encode()
            )

    def feeds(self, spark):
        feed_dirs = {
            network: tables.table_path(self.path, name)
            for network, name in tables.FEED_TABLES.items()
        }
        return sources.watch_feeds(spark, feed_dirs, files_per_batch=1)


@pytest.fixture
def inbox(damaged_dir, tmp_path) -> IncrementalInputDir:
    return IncrementalInputDir(damaged_dir, tmp_path)


@pytest.fixture(scope="module")
def lookups(spark, damaged_dir):
    return dimensions_from_sheets(spark, damaged_dir).lookups()


def start_crashing(stream, store, on_batch, **options):
    """Start a stream that fails after writing a micro-batch but before committing it to the checkpoint."""

    def process_then_fail(batch_df, batch_id):
        on_batch(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    return start_stream(stream, store, process_then_fail, **options)


def assert_stream_matches_expected(
    inbox, module, start_query, get_actual, get_expected
):
    inbox.land(0)
    start_query().awaitTermination()
    assert_same_rows(get_actual(), get_expected())

    for delivery_index in range(1, DELIVERIES):
        inbox.land(delivery_index)
    with mock.patch.object(module, "start_stream", start_crashing):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            start_query().awaitTermination()
    start_query().awaitTermination()
    assert_same_rows(get_actual(), get_expected())


def test_feed_files(spark, inbox):
    downloads_dir = f"{inbox.path}/downloads"
    assert_stream_matches_expected(
        inbox,
        ingest,
        lambda: ingest.stream_feed_files(
            feed_files.stream_lines(spark, downloads_dir, 4), inbox.store
        ),
        lambda: ingest.read_accepted(spark, inbox.store),
        lambda: feed_files.read_feed(spark, downloads_dir).accepted,
    )
    assert_same_rows(
        ingest.read_quarantine(spark, inbox.store),
        feed_files.read_feed(spark, downloads_dir).rejected,
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_multipart_download_is_ingested_across_restarts(spark, tmp_path, order):
    valid_line = "7|1|2021-03-04|88115|u|0.5|1"
    header = "SiteCode|POC|FactDate|AQSParamCode|Units|FactValue|MDL"
    # The "cut" line is intentionally malformed.
    parts = [
        [header, valid_line, valid_line],
        [valid_line, "cut", valid_line],
        [valid_line, header],
    ]
    parts_dir = tmp_path / "downloads" / "file_name=in parts%2F"
    store = str(tmp_path / "store")
    parts_dir.mkdir(parents=True)
    for part_index in order:
        (parts_dir / f"part-{part_index}").write_text("\n".join(parts[part_index]))
        ingest.stream_feed_files(
            feed_files.stream_lines(spark, str(parts_dir.parent), 1), store
        ).awaitTermination()

    batch_feed = feed_files.read_feed(spark, str(parts_dir.parent))
    assert (batch_feed.accepted.count(), batch_feed.rejected.count()) == (5, 2)
    assert_same_rows(ingest.read_accepted(spark, store), batch_feed.accepted)
    assert_same_rows(ingest.read_quarantine(spark, store), batch_feed.rejected)


def test_harmonize(spark, inbox, lookups):
    assert_stream_matches_expected(
        inbox,
        ingest,
        lambda: ingest.stream_harmonize(inbox.feeds(spark), lookups, inbox.store),
        lambda: ingest.read_harmonized(spark, inbox.store),
        lambda: harmonize.harmonize(tables.read_feeds(spark, inbox.path), lookups),
    )


def test_measurements(spark, inbox, lookups):
    assert_stream_matches_expected(
        inbox,
        ingest,
        lambda: ingest.stream_measurements(inbox.feeds(spark), lookups, inbox.store),
        lambda: read_merged(spark, inbox.store).drop(*LOAD_COLUMNS),
        lambda: harmonize.clean_measurements(
            tables.read_feeds(spark, inbox.path), lookups
        ),
    )


def test_monthly_means(spark, inbox):
    archive_dir = tables.table_path(inbox.path, tables.ARCHIVE_TABLE)
    assert monitors.read_monthly_means(spark, inbox.store).isEmpty()
    assert_stream_matches_expected(
        inbox,
        monitors,
        lambda: monitors.stream_monthly_means(
            sources.watch_readings(spark, archive_dir, 1), inbox.store
        ),
        lambda: monitors.read_monthly_means(spark, inbox.store),
        lambda: profile.monthly_profile(
            filter_coded_readings(tables.read_archive(spark, inbox.path))
        ),
    )


def test_feed_quality(spark, inbox):
    assert_stream_matches_expected(
        inbox,
        monitors,
        lambda: monitors.stream_feed_quality(inbox.feeds(spark), inbox.store),
        lambda: monitors.read_feed_quality(spark, inbox.store),
        lambda: monitors.compute_feed_quality(
            tables.read_feeds(spark, inbox.path, keep=["delivered_at"])
        ),
    )


def test_duplicate_summary(spark, inbox):
    assert_stream_matches_expected(
        inbox,
        monitors,
        lambda: monitors.stream_duplicate_summary(inbox.feeds(spark), inbox.store),
        lambda: monitors.read_duplicate_summary(spark, inbox.store),
        lambda: audit.summarize_duplicates(
            harmonize.normalize_feed(tables.read_feeds(spark, inbox.path)),
            by=["network", "feed_code"],
        ),
    )
