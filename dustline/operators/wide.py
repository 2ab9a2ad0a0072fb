"""Pivot readings to one column per parameter and compute pairwise correlations."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    signum,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from dustline.operators.relational import (
    distinct_rows,
    numeric_columns,
    select_existing_columns,
)
from dustline.operators.skew import reduce_per_key
from dustline.runtime.scratch import materialize
from dustline.runtime.session import ship_library
from dustline.schema import ELEMENT_COLUMNS, SITE_DAY

_MOMENTS = (
    "n",
    "mean_1",
    "mean_2",
    "squares_1",
    "squares_2",
    "products",
    "min_1",
    "min_2",
    "max_1",
    "max_2",
)


def pivot_params(
    readings: DataFrame, columns: Mapping[str, str] = ELEMENT_COLUMNS
) -> DataFrame:
    """Pivot to one row per site and day; ``columns`` maps parameter names to output columns.

    Conflicting values across instruments, networks or units resolve to the mean of the distinct values.
    """
    position = col("position")
    value = col("fact_value")
    # Conditional means need one aggregation fewer than `pivot`.
    means = [
        avg(when(position == k, value)).alias(name)
        for k, name in enumerate(columns.values(), 1)
    ]

    def pivot_values(df: DataFrame, by: list[str]) -> DataFrame:
        return (
            distinct_rows(df, [*by, "position", "fact_value"]).groupBy(*by).agg(*means)
        )

    indexed = readings.withColumn(
        "position", array_position(lit(list(columns)), col("param_name"))
    )
    return reduce_per_key(indexed, SITE_DAY, pivot_values)


def melt_matrix(
    wide: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    name: str = "column_name",
) -> DataFrame:
    """Unpivot the numeric columns into rows of keys, column name and ``value``."""
    columns = (
        columns
        or select_existing_columns(wide, exclude=keys, numeric_only=True).columns
    )
    return wide.unpivot(list(keys), list(columns), name, "value")


def screen_columns(wide: DataFrame) -> DataFrame:
    """Return the count, min and max of each numeric column, flagging non-constant ones as ``kept``."""
    columns = numeric_columns(wide)
    stat_exprs = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns
    ]
    stats = wide.agg(array(*stat_exprs).alias("figures")).select(inline("figures"))
    return stats.withColumn(
        "kept", coalesce(col("min_value") < col("max_value"), lit(False))
    )


def drop_constant_columns(wide: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Drop numeric columns that are constant or entirely null."""
    stats = screen_columns(wide) if stats is None else stats
    return wide.drop(*(row.column_name for row in stats.filter(~col("kept")).collect()))


def pairwise_corr(
    wide: DataFrame, columns: Mapping[str, str] = ELEMENT_COLUMNS
) -> DataFrame:
    """Compute Pearson correlations between non-constant columns using pairwise-complete rows.

    ``columns`` maps labels to columns. The result is the matrix in long format, including both triangles
    and the diagonal; a correlation is null if either column is constant over the pair's complete rows.
    Moments are computed per batch before any shuffle, then pooled using partial sums.
    """
    ship_library(wide.sparkSession)
    schema = ", ".join(
        ["first int", "second int", *(f"{name} double" for name in _MOMENTS)]
    )
    numeric_df = wide.select(*(col(name).cast("double") for name in columns.values()))
    moments = materialize(numeric_df.mapInArrow(_batch_moments, schema))

    n, means = col("n"), ("mean_1", "mean_2")
    mean_exprs = (
        try_divide(F.sum(n * col(mean)), F.sum(n)).alias(f"overall_{mean}")
        for mean in means
    )
    # Small enough to broadcast: one row per column pair.
    overall_means = broadcast(moments.groupBy("first", "second").agg(*mean_exprs))
    delta_1, delta_2 = (col(mean) - col(f"overall_{mean}") for mean in means)
    pooled = (
        moments.join(overall_means, ["first", "second"])
        .withColumns(
            {
                "squares_1": col("squares_1") + n * delta_1 * delta_1,
                "squares_2": col("squares_2") + n * delta_2 * delta_2,
                "products": col("products") + n * (delta_1 * delta_2),
            }
        )
        .groupBy("first", "second")
        .agg(
            F.sum(n).cast("long").alias("n_pairs"),
            try_divide(
                F.sum("products"), sqrt(F.sum("squares_1")) * sqrt(F.sum("squares_2"))
            ).alias("ratio"),
            (
                (F.min("min_1") < F.max("max_1")) & (F.min("min_2") < F.max("max_2"))
            ).alias("defined"),
        )
    )
    return _label_matrix(pooled, list(columns))


def _label_matrix(triangle: DataFrame, labels: list[str]) -> DataFrame:
    """Label and mirror the upper triangle, keeping only non-constant columns.

    The input has one row per label pair, so it is small enough to aggregate into a single row.
    """
    first, second = col("first"), col("second")
    varying = collect_list(when((first == second) & col("defined"), first)).alias(
        "varying"
    )
    cells = triangle.agg(varying, collect_list(struct("*")).alias("cells")).select(
        "varying", inline("cells")
    )
    valid_cells = cells.filter(
        (size("varying") > 1)
        & array_contains("varying", first)
        & array_contains("varying", second)
    )
    names = [lit(labels)[position] for position in (first, second)]
    symmetric_pairs = (
        struct(a.alias("var1"), b.alias("var2")) for a, b in (names, names[::-1])
    )
    clipped_corr = when(F.abs("ratio") > 1, signum("ratio")).otherwise(col("ratio"))
    return valid_cells.select(
        inline(array_distinct(array(*symmetric_pairs))),
        "n_pairs",
        when(first == second, 1.0)
        .when(col("defined"), clipped_corr)
        .alias("correlation"),
    )


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's pairwise-complete moments for the upper triangle, including the diagonal."""
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        moments = [
            _moments(values[i, mask], values[i:, mask])
            for i, mask in enumerate(is_finite)
        ]
        pair_indices = np.array(np.triu_indices(len(values)), dtype=np.int32)
        yield pa.record_batch(
            [*pair_indices, *np.hstack(moments)], names=["first", "second", *_MOMENTS]
        )


def _moments(column: np.ndarray, paired_columns: np.ndarray) -> np.ndarray:
    arrays = np.broadcast_arrays(column, paired_columns)
    mask = np.isfinite(paired_columns)
    n = mask.sum(axis=1)
    means = [values.sum(axis=1, where=mask) / np.maximum(n, 1) for values in arrays]
    a, b = (
        np.where(mask, values - mean[:, None], 0.0)
        for values, mean in zip(arrays, means)
    )
    sums = [
        np.einsum("ij,ij->i", left, right) for left, right in ((a, a), (b, b), (a, b))
    ]
    minima = [values.min(axis=1, where=mask, initial=np.inf) for values in arrays]
    maxima = [values.max(axis=1, where=mask, initial=-np.inf) for values in arrays]
    return np.stack([n, *means, *sums, *minima, *maxima])
