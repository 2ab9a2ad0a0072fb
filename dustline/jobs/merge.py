"""Incrementally upsert new, late-arriving, redelivered and revised readings into the clean table.

A clean row is a mean over distinct readings, so it cannot be updated without its source readings. The
store therefore keeps a ledger of all distinct readings alongside the clean table. Each load appends its
new readings to the ledger, recomputes only the keys it contains, and copies the other rows of the affected
parameter-year partitions unchanged. Most keys in a load are new, so stored rows are joined only against
the few that already exist.

Updated partitions are fully staged before they overwrite the old ones, and duplicate readings are ignored.
Loads are therefore idempotent: rerunning one, even after a failure at any point, neither loses nor
duplicates data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from dustline.functions import first_present, year_of
from dustline.operators.harmonize import (
    FEED_COLUMNS,
    clean_measurements,
    filter_known_params,
    normalize_feed,
)
from dustline.operators.lookups import Lookups, join_params, prune_lookups
from dustline.operators.relational import join_null_safe, union_by_name
from dustline.operators.skew import repartition_unless_skewed, reduce_per_key
from dustline.runtime import files
from dustline.runtime.scratch import broadcast_if_small, materialize
from dustline.schema import MEASUREMENT_KEY, MEASUREMENTS, PARTITION_KEY, SITE_DAY
from dustline.sources.outputs import save_table
from dustline.sources.release import read_release, write_measurements

# Earliest and latest load numbers that delivered a reading for a clean row's key.
LOAD_COLUMNS = {"first_load": F.min, "last_load": F.max}
_STORE_SCHEMA = StructType(
    [*MEASUREMENTS, *(StructField(name, LongType()) for name in LOAD_COLUMNS)]
)

_ARRIVED = "arrived"
_STAGED = "staged"
_STATE = "_state"
_PUBLISHING = b"publishing"
_PUBLISHED = b"published"


def merge_load(feed: DataFrame, lookups: Lookups, store: str, load: int) -> None:
    """Merge raw feed rows into ``store`` as load number ``load``, rewriting only the affected partitions.

    Later loads must have higher numbers, and all loads into a store must use the same lookups.
    """
    spark = feed.sparkSession
    ledger_path = f"{store}/ledger"
    for directory in (ledger_path, f"{store}/measurements"):
        files.make_folder(spark, directory)
    _publish_staged(spark, store)

    incoming = save_table(
        filter_known_params(normalize_feed(feed.select(*FEED_COLUMNS)), lookups),
        store,
        _ARRIVED,
    )
    entries = _build_ledger_entries(incoming, lookups, load)
    affected_partitions = broadcast_if_small(entries.select(*PARTITION_KEY).distinct())
    years = [
        row.fact_year
        for row in affected_partitions.select("fact_year").distinct().collect()
    ]
    year_filter = col("fact_year").isin(years) | (
        col("fact_year").isNull() & lit(None in years)
    )

    def filter_affected_partitions(df: DataFrame) -> DataFrame:
        return join_null_safe(
            df.filter(year_filter), affected_partitions, PARTITION_KEY, "left_semi"
        )

    ledger = filter_affected_partitions(
        spark.read.schema(entries.schema).parquet(ledger_path)
    )
    matched_keys = broadcast_if_small(_find_common_keys(ledger, entries))
    history = materialize(ledger.join(matched_keys, "key", "left_semi"))
    new_entries = _build_ledger_entries(
        _find_new_readings(incoming, history), lookups, load
    )
    # Partition by year and sort by parameter code so that later loads can skip unaffected data.
    new_entries = new_entries.sortWithinPartitions("fact_year", "aqs_param_code")
    new_entries.write.parquet(ledger_path, mode="append", partitionBy="fact_year")

    existing = filter_affected_partitions(read_merged(spark, store)).withColumn(
        "key", _merge_key_hash()
    )
    unchanged = existing.join(matched_keys, "key", "left_anti").drop("key")
    replaced = existing.join(matched_keys, "key", "left_semi")
    upserts = _rebuild_clean_rows(
        incoming.withColumn("load", lit(load).cast("long")), history, replaced, lookups
    )
    save_table(unchanged.unionByName(upserts), store, _STAGED)
    files.write_bytes(spark, f"{store}/{_STATE}", _PUBLISHING)
    _publish_staged(spark, store)


def get_affected_partitions(feed: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the clean table's parameter-year partitions that the raw feed rows map to."""
    enriched = join_params(feed, lookups.params).withColumn(
        "fact_year", year_of("fact_date")
    )
    return enriched.select(*PARTITION_KEY).distinct()


def read_merged(spark: SparkSession, store: str) -> DataFrame:
    """Read the store's clean table, including the ``first_load`` and ``last_load`` columns."""
    return read_release(spark, f"{store}/measurements", _STORE_SCHEMA)


def _merge_key_hash(**overrides: Column) -> Column:
    """Hash the merge key. Collisions within a partition are harmless: those keys are just recomputed together."""
    return xxhash64(*(overrides.get(name, name) for name in MEASUREMENT_KEY))


def _build_ledger_entries(
    readings: DataFrame, lookups: Lookups, load: int
) -> DataFrame:
    return readings.join(lookups.params, ["network", "feed_code"]).select(
        *FEED_COLUMNS,
        _merge_key_hash(units=first_present("units", "default_units")).alias("key"),
        "aqs_param_code",
        year_of("fact_date").alias("fact_year"),
        lit(load).cast("long").alias("load"),
    )


def _find_common_keys(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    if ledger.isEmpty():
        return ledger.select("key")
    tagged_keys = union_by_name(
        *(
            df.select("key", lit(i).alias("side"))
            for i, df in enumerate([ledger, entries])
        )
    )
    keys = (
        repartition_unless_skewed(tagged_keys, ["key"])
        .groupBy("key")
        .agg((F.min("side") < F.max("side")).alias("in_both"))
    )
    return keys.filter("in_both").select("key")


def _find_new_readings(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct incoming readings that are not already in ``history``."""

    def select_new_readings(df: DataFrame, key_cols: list[str]) -> DataFrame:
        readings = df.groupBy(*dict.fromkeys([*key_cols, *FEED_COLUMNS])).agg(
            F.min("load").alias("load")
        )
        return readings.filter(col("load").isNull()).select(*FEED_COLUMNS)

    return reduce_per_key(
        union_by_name(incoming, history.select(*FEED_COLUMNS, "load")),
        SITE_DAY,
        select_new_readings,
    )


def _rebuild_clean_rows(
    incoming: DataFrame, history: DataFrame, replaced: DataFrame, lookups: Lookups
) -> DataFrame:
    """Recompute clean rows from the incoming readings and their ledger history.

    The ledger ignores redelivered readings, so a key's latest load may be recorded only in ``replaced``.
    """
    previous_loads = replaced.select(*MEASUREMENT_KEY, col("last_load").alias("before"))
    enriched = join_params(
        history.select(*FEED_COLUMNS, "load", col("units").alias("as_sent")),
        lookups.params,
    )
    with_loads = join_null_safe(
        enriched, previous_loads, MEASUREMENT_KEY, "left"
    ).withColumn("units", col("as_sent"))
    readings = union_by_name(
        incoming, materialize(with_loads.select(*FEED_COLUMNS, "load", "before"))
    )
    with_load_range = readings.withColumns(
        {"first_load": col("load"), "last_load": greatest("load", "before")}
    )
    return clean_measurements(
        with_load_range, prune_lookups(readings, lookups), LOAD_COLUMNS
    )


def _publish_staged(spark: SparkSession, store: str) -> None:
    """Overwrite the clean table's partitions with the staged ones if a publish is pending."""
    state_path = f"{store}/{_STATE}"
    if (
        files.exists(spark, state_path)
        and files.read_bytes(spark, state_path) == _PUBLISHING
    ):
        write_measurements(
            spark.read.schema(_STORE_SCHEMA).parquet(f"{store}/{_STAGED}"),
            f"{store}/measurements",
        )
        files.write_bytes(spark, state_path, _PUBLISHED)
