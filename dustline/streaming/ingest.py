"""Streaming jobs that ingest feed deliveries and persist their readings."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from dustline.jobs.merge import merge_load
from dustline.operators.filters import nullify_sentinels
from dustline.operators.harmonize import (
    FEED_COLUMNS,
    harmonize_scrubbed,
    filter_known_params,
    normalize_feed,
)
from dustline.operators.lookups import Lookups
from dustline.operators.relational import union_by_name
from dustline.runtime.scratch import broadcast_if_small
from dustline.schema import READINGS
from dustline.sources.feed_files import (
    parse_feed,
    resolve_part_headers,
    get_first_lines,
    scan_lines,
)
from dustline.streaming.sightings import is_new_key, with_batch_timestamp
from dustline.streaming.store import (
    LARGE_STATE_CONFIG,
    read_batches,
    start_stream,
    write_batch,
)

_ACCEPTED_SCHEMA = (
    "file_name string, network string, site_code string, poc string, fact_date date, "
    "feed_code string, units string, fact_value double, mdl double"
)
_QUARANTINE_SCHEMA = "file_name string, reason string, line string"
_FILE_PARTS_SCHEMA = "path string, file_name string, opening string, header string, has_header boolean, is_new boolean"


def stream_feed_files(
    lines_df: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each download exactly once and quarantine its invalid lines.

    ``lines_df`` comes from :func:`dustline.sources.feed_files.stream_lines`. A download's part files
    may arrive out of order and in different micro-batches. The first line of each part is persisted so
    later parts can resolve their header; if the header arrives late, earlier parts are reprocessed.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        existing_parts_df = _read_current(
            spark, store, "parts", _FILE_PARTS_SCHEMA, before=batch_id
        )
        parts_df = write_batch(
            _parts_to_read(get_first_lines(batch_df), existing_parts_df),
            f"{store}/parts",
            batch_id,
        )
        reprocess_paths = [
            unquote(part.path)
            for part in parts_df.filter("not is_new").select("path").toLocalIterator()
        ]
        parsed = parse_feed(
            (
                batch_df.union(scan_lines(spark, reprocess_paths))
                if reprocess_paths
                else batch_df
            ),
            parts_df,
        )
        write_batch(parsed.rejected, f"{store}/quarantine", batch_id)
        write_batch(parsed.accepted, f"{store}/accepted", batch_id)

    return start_stream(lines_df, store, ingest_batch, every=every)


def read_accepted(spark: SparkSession, store: str) -> DataFrame:
    return _read_current(spark, store, "accepted", _ACCEPTED_SCHEMA)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return _read_current(spark, store, "quarantine", _QUARANTINE_SCHEMA)


def _parts_to_read(new_parts_df: DataFrame, existing_parts_df: DataFrame) -> DataFrame:
    """Return the new part files, plus all existing parts of any download whose header just arrived."""
    parts_df = union_by_name(
        new_parts_df.withColumn("is_new", lit(True)),
        existing_parts_df.withColumn("is_new", lit(False)),
    )
    has_new_header = bool_or(col("is_new") & col("has_header")).over(
        Window.partitionBy("file_name")
    )
    return (
        resolve_part_headers(parts_df)
        .withColumn("due", col("is_new") | has_new_header)
        .filter("due")
        .drop("due")
    )


def _read_current(
    spark: SparkSession, store: str, table: str, schema: str, before: float = math.inf
) -> DataFrame:
    """Read a table, excluding rows superseded by a later batch that reprocessed their download."""
    table_df, parts_df = (
        read_batches(spark, f"{store}/{table_name}", table_schema).filter(
            col("batch") < before
        )
        for table_name, table_schema in ((table, schema), ("parts", _FILE_PARTS_SCHEMA))
    )
    reprocessed_df = (
        parts_df.filter("not is_new")
        .groupBy("file_name")
        .agg(F.max("batch"))
        .toDF("download", "reread_in")
    )
    is_superseded = (col("file_name") == col("download")) & (
        col("batch") < col("reread_in")
    )
    return table_df.join(
        broadcast_if_small(reprocessed_df), is_superseded, "left_anti"
    ).drop("batch")


def stream_harmonize(
    feed_df: DataFrame, lookups: Lookups, store: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate readings across micro-batches and append them in the common schema."""
    new_readings_df = (
        with_batch_timestamp(normalize_feed(filter_known_params(feed_df, lookups)))
        .groupBy(*FEED_COLUMNS)
        .agg(is_new_key().alias("is_new"))
        .filter("is_new")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            harmonize_scrubbed(nullify_sentinels(batch_df), lookups),
            f"{store}/readings",
            batch_id,
        )

    return start_stream(
        new_readings_df,
        store,
        append_batch,
        mode="update",
        every=every,
        settings=LARGE_STATE_CONFIG,
    )


def read_harmonized(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, f"{store}/readings", READINGS.toDDL()).drop("batch")


def stream_measurements(
    feed_df: DataFrame, lookups: Lookups, store: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the clean table; read it with :func:`dustline.jobs.merge.read_merged`."""
    return start_stream(
        feed_df,
        store,
        lambda batch_df, batch_id: merge_load(batch_df, lookups, store, batch_id),
        every=every,
    )
