"""Streaming aggregations that maintain small summary tables. Each micro-batch writes a full snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, grouping, when
from pyspark.sql.streaming import StreamingQuery

from dustline.functions import finite, is_sentinel, utc_date, without_sentinel
from dustline.operators.filters import filter_coded_readings
from dustline.operators.harmonize import normalize_feed
from dustline.operators.profile import monthly_profile
from dustline.operators.relational import union_by_name
from dustline.runtime.session import session_settings
from dustline.streaming.sightings import (
    is_new_key,
    is_newly_duplicated,
    with_batch_timestamp,
)
from dustline.streaming.store import (
    LARGE_STATE_CONFIG,
    read_snapshot,
    start_stream,
    write_batch,
)

# Summaries have only a few thousand rows regardless of input size, and each state partition adds files.
STATE_PARTITIONS = 2

_MONTHLY_MEANS_SCHEMA = "param_name string, year_month date, n_obs bigint, mean_value double, prop_below_mdl double"
_FEED_QUALITY_SCHEMA = (
    "network string, delivery_date date, n_rows bigint, n_sentinel bigint, n_null bigint, "
    "n_below_mdl bigint, max_delay_days int"
)
_DUPLICATE_SUMMARY_SCHEMA = (
    "network string, feed_code string, n_rows bigint, distinct_keys bigint, dup_keys bigint, "
    "extra_rows bigint"
)


def _snapshots_path(store: str) -> str:
    return f"{store}/snapshots"


def _start_snapshot_stream(
    summary_df: DataFrame, store: str, every: str | None, state_partitions: int
) -> StreamingQuery:
    def write_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        write_batch(snapshot_df, _snapshots_path(store), batch_id)

    shuffle_config = {"spark.sql.shuffle.partitions": str(state_partitions)}
    with session_settings(summary_df.sparkSession, shuffle_config, force=True):
        return start_stream(
            summary_df, store, write_snapshot, mode="complete", every=every
        )


def stream_monthly_means(
    readings_df: DataFrame,
    store: str,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Incrementally update each parameter's monthly mean and proportion of censored readings."""
    return _start_snapshot_stream(
        monthly_profile(filter_coded_readings(readings_df)),
        store,
        every,
        state_partitions,
    )


def read_monthly_means(spark: SparkSession, store: str) -> DataFrame:
    return read_snapshot(spark, _snapshots_path(store), _MONTHLY_MEANS_SCHEMA)


def compute_feed_quality(feed_df: DataFrame) -> DataFrame:
    """Compute row, sentinel, null and censored counts and the maximum delay per network and delivery date."""
    delivery_date = utc_date("delivered_at")
    value, detection_limit = (
        without_sentinel(finite(name)) for name in ("fact_value", "mdl")
    )
    return feed_df.groupBy("network", delivery_date.alias("delivery_date")).agg(
        count("*").alias("n_rows"),
        count_if(is_sentinel("fact_value")).alias("n_sentinel"),
        count_if(finite("fact_value").isNull()).alias("n_null"),
        count_if(value < detection_limit).alias("n_below_mdl"),
        F.max(datediff(delivery_date, "fact_date")).alias("max_delay_days"),
    )


def stream_feed_quality(
    feed_df: DataFrame,
    store: str,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Incrementally update the data quality metrics from :func:`compute_feed_quality`."""
    return _start_snapshot_stream(
        compute_feed_quality(feed_df), store, every, state_partitions
    )


def read_feed_quality(spark: SparkSession, store: str) -> DataFrame:
    return read_snapshot(spark, _snapshots_path(store), _FEED_QUALITY_SCHEMA)


def stream_duplicate_summary(
    feed_df: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update duplicate counts for the raw feeds, per network and parameter code.

    The state store counts rows per key and per code. Each micro-batch adds its new and newly duplicated
    keys to the previous snapshot, so its cost scales with the batch size rather than the full history.
    """
    summary_cols = ["network", "feed_code"]
    key_cols = [*summary_cols, "site_code", "fact_date", "poc"]
    is_key_level = grouping("poc") == 0
    updates_df = (
        with_batch_timestamp(normalize_feed(feed_df))
        .groupingSets([key_cols, summary_cols], *key_cols)
        .agg(
            when(~is_key_level, count("*")).alias("n_rows"),
            (is_key_level & is_new_key()).cast("long").alias("distinct_keys"),
            (is_key_level & is_newly_duplicated()).cast("long").alias("dup_keys"),
        )
    )

    def update_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = read_snapshot(
            batch_df.sparkSession,
            _snapshots_path(store),
            _DUPLICATE_SUMMARY_SCHEMA,
            batch_id,
        )
        totals_df = (
            union_by_name(previous_df, batch_df)
            .groupBy(*summary_cols)
            .agg(
                F.max("n_rows").alias("n_rows"),
                F.sum("distinct_keys").alias("distinct_keys"),
                F.sum("dup_keys").alias("dup_keys"),
            )
        )
        summary_df = totals_df.withColumn(
            "extra_rows", col("n_rows") - col("distinct_keys")
        )
        write_batch(summary_df, _snapshots_path(store), batch_id)

    return start_stream(
        updates_df,
        store,
        update_snapshot,
        mode="update",
        every=every,
        settings=LARGE_STATE_CONFIG,
    )


def read_duplicate_summary(spark: SparkSession, store: str) -> DataFrame:
    return read_snapshot(spark, _snapshots_path(store), _DUPLICATE_SUMMARY_SCHEMA)
