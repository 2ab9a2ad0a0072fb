"""Collapse replicate readings into one row per key.

A POC identifies an instrument within a site. The lowest-numbered instrument is selected, even if its
values are null, and its readings are averaged. If a key has no numeric POC, a single row is kept.

Nearly every key has a single row, so map-side aggregation would save nothing: one shuffle and one
sort are enough. Hot keys are the exception. The same shuffle spreads their rows evenly across
partitions, where they are partially aggregated so that no single task processes an entire hot key.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    rank,
    row_number,
    shiftleft,
    struct,
    when,
)

from dustline.functions import to_double
from dustline.operators.relational import first_per_key, join_null_safe, union_by_name
from dustline.operators.skew import HotKeys
from dustline.schema import MEASUREMENT_KEY

Aggregate = Callable[[str], Column]

AVERAGED_COLUMNS = ("fact_value", "mdl")

# Tie-breakers for rows without a numeric POC, so that the selected row never depends on input order.
FALLBACK_ORDER = (*AVERAGED_COLUMNS, "poc", "longitude", "latitude")

_RANK_COLUMNS = ("instrument", "fallback")


def instrument_number() -> Column:
    """Parse the POC as a number so that 2 sorts before 10 and 01 equals 1.0. Non-numeric POCs map to infinity."""
    # Fast path: most readings come from instrument 1, which needs no parsing.
    return when(col("poc") == "1", 1.0).otherwise(
        coalesce(to_double("poc"), lit(math.inf))
    )


def filter_lowest_poc(
    readings: DataFrame,
    keys: Sequence[str] = MEASUREMENT_KEY,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Keep all rows from each key's lowest-numbered instrument, without aggregating them."""
    regular_df, hot_df = _shuffle(readings, keys, hot_keys)
    has_numeric_poc = isnull("fallback")
    rank_window = _key_window(keys).orderBy(*_RANK_COLUMNS)
    is_selected = (
        when(has_numeric_poc, rank().over(rank_window)).otherwise(
            row_number().over(rank_window)
        )
        == 1
    )
    results = [regular_df.withColumn("_kept", is_selected).filter("_kept")]
    if hot_df is not None:
        # Propagate each hot key's lowest instrument to all its splits, so its rows stay distributed.
        partial_mins = hot_df.groupBy("_sort_key", *keys).agg(
            F.min("instrument").alias("instrument")
        )
        key_mins = partial_mins.withColumn(
            "instrument", F.min("instrument").over(Window.partitionBy(*keys))
        )
        candidates = join_null_safe(hot_df, key_mins, key_mins.columns, "left_semi")
        results += [
            candidates.filter(has_numeric_poc),
            first_per_key(candidates.filter(~has_numeric_poc), keys, _RANK_COLUMNS),
        ]
    return union_by_name(*results).select(readings.columns)


def collapse_replicates(
    readings: DataFrame,
    keys: Sequence[str] = MEASUREMENT_KEY,
    *,
    distinct: bool = False,
    carry: Mapping[str, Aggregate] | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per key, averaging the ``n_replicates`` selected rows out of ``n_readings`` in total.

    With ``distinct``, duplicate rows count once. ``carry`` maps additional columns to ``F.min``,
    ``F.max`` or ``F.sum``; these are aggregated over all rows of the key and ignored when deduplicating.
    Callers that can detect hot keys more cheaply may pass ``hot_keys`` for any subset of ``keys``.
    """
    carry = carry or {}
    regular_df, hot_df = _shuffle(readings, keys, hot_keys)
    dfs = [regular_df.withColumn("n_readings", lit(1))]
    if hot_df is not None:
        dfs.append(
            _with_sort_key(
                _reduce_by_instrument(hot_df.drop("_sort_key"), keys, distinct, carry),
                keys,
            )
        )
    dedup_columns_per_df = [
        readings.drop(*keys, *carry).columns if distinct else None,
        None,
    ]
    return union_by_name(
        *(
            _collapse(df, keys, columns, carry)
            for df, columns in zip(dfs, dedup_columns_per_df)
        )
    )


def _shuffle(
    readings: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None
) -> tuple[DataFrame, DataFrame | None]:
    return (hot_keys or HotKeys.find(readings, keys)).shuffle(
        _with_sort_key(_with_rank(readings), keys), "_sort_key"
    )


def _collapse(
    df: DataFrame,
    keys: Sequence[str],
    dedup_columns: Sequence[str] | None,
    carry: Mapping[str, Aggregate],
) -> DataFrame:
    """Collapse each key to one row, first deduplicating its rows on ``dedup_columns`` if given."""
    value_columns = _value_columns(df)
    has_numeric_poc = isnull("fallback")
    key_aggregates = {"n_readings": F.sum}
    if dedup_columns:
        dedup_window = _key_window(keys).orderBy(*_RANK_COLUMNS, *dedup_columns)
        is_first = rank().over(dedup_window) == row_number().over(dedup_window)
        df = df.withColumns(
            {"_kept": is_first, **_aggregate_over_partition(dedup_window, carry)}
        ).filter("_kept")
    else:
        key_aggregates |= carry

    # The window frame of a key's first row covers that row and its ties: exactly the rows to average.
    rank_window = _key_window(keys).orderBy(*_RANK_COLUMNS)
    agg_exprs = {
        name: when(
            has_numeric_poc, _aggregate_column(name).over(rank_window)
        ).otherwise(col(name))
        for name in value_columns
    }
    agg_exprs["n_replicates"] = when(
        has_numeric_poc, F.sum("n_readings").over(rank_window)
    ).otherwise(1)
    agg_exprs |= _aggregate_over_partition(rank_window, key_aggregates)
    collapsed = df.withColumns(
        {**agg_exprs, "_kept": row_number().over(rank_window) == 1}
    ).filter("_kept")
    return collapsed.select(*keys, *value_columns, "n_replicates", "n_readings", *carry)


def _value_columns(readings: DataFrame) -> list[str]:
    return [name for name in FALLBACK_ORDER if name in readings.columns]


def _with_rank(readings: DataFrame) -> DataFrame:
    """Add the ranking columns: ``instrument``, and a ``fallback`` tie-breaker set only for non-numeric POCs."""
    nulls_last_key = struct(
        *(field for name in _value_columns(readings) for field in (isnull(name), name))
    )
    with_instrument = readings.withColumn("instrument", instrument_number())
    return with_instrument.withColumn(
        "fallback", when(col("instrument") == math.inf, nulls_last_key)
    )


def _with_sort_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 64-bit hash, ``_sort_key``, that resolves almost every comparison when sorting by key.

    The upper 32 bits cluster rows by site, which improves downstream compression.
    """
    site_hash, key_hash = (
        F.hash(*columns).cast("long") for columns in (keys[:1], keys)
    )
    return df.withColumn(
        "_sort_key", shiftleft(site_hash, 32).bitwiseOR(key_hash + 2**31)
    )


def _key_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_sort_key", *keys)


def _aggregate_over_partition(
    window: WindowSpec, aggregates: Mapping[str, Aggregate]
) -> dict[str, Column]:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        name: aggregate(name).over(unbounded_window)
        for name, aggregate in aggregates.items()
    }


def _aggregate_column(name: str) -> Column:
    return avg(name) if name in AVERAGED_COLUMNS else F.min(name)


def _reduce_by_instrument(
    df: DataFrame, keys: Sequence[str], distinct: bool, carry: Mapping[str, Aggregate]
) -> DataFrame:
    """Reduce to one row per key and instrument, using functions that support partial aggregation."""
    carry_exprs = [aggregate(name).alias(name) for name, aggregate in carry.items()]
    if distinct:
        df = df.groupBy(df.drop(*carry).columns).agg(count("*"), *carry_exprs)
    fallback = F.min("fallback")
    return df.groupBy(*keys, "instrument").agg(
        *(
            when(fallback.isNull(), _aggregate_column(name))
            .otherwise(fallback[name])
            .alias(name)
            for name in _value_columns(df)
        ),
        fallback.alias("fallback"),
        count("*").alias("n_readings"),
        *carry_exprs,
    )
