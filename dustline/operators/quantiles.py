"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in the memory of one task. This
module first aggregates to value counts, which greatly reduces instrument data, and derives ranks from
cumulative counts. If the counts are still large, they are range-partitioned and ranked in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    posexplode,
    spark_partition_id,
    when,
)

from dustline.functions import is_finite
from dustline.operators.relational import join_null_safe
from dustline.runtime.scratch import broadcast_if_small, materialize

# Approximate maximum number of distinct values ranked by one task.
VALUES_PER_TASK = 2_000_000


def count_values(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute and materialize the ``count`` of each finite ``value`` of ``column`` per group."""
    counts = (
        df.filter(is_finite(column)).groupBy(*by, col(column).alias("value")).count()
    )
    return materialize(counts)


def count_values_per_column(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> list[DataFrame]:
    """Compute :func:`count_values` for each of ``columns`` in a single scan."""
    counts = count_values(
        df.select(*by, posexplode(array(*columns))), [*by, "pos"], "col"
    )
    return [
        counts.filter(col("pos") == position).drop("pos")
        for position in range(len(columns))
    ]


def exact_quantiles(
    df: DataFrame, by: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of the finite values of ``column``.

    Returns ``by``, ``n_values`` and a column for each name in ``probabilities``. Groups without a
    finite value are omitted.
    """
    return quantiles_from_counts(count_values(df, by, column), by, probabilities)


def quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return an exact quantile of the whole column, or None if it has no finite values."""
    row = exact_quantiles(df, [], column, {"quantile": probability}).first()
    return row["quantile"] if row else None


def quantiles_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute :func:`exact_quantiles` from the output of :func:`count_values`."""

    def running_total(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    n_values = F.sum("count").over(Window.partitionBy(*by))
    num_partitions = -(-counts.count() // values_per_task)
    if num_partitions <= 1:
        ranked = counts.withColumns(
            {"through": running_total(by, "value"), "n_values": n_values}
        )
    else:
        partitioned = counts.repartitionByRange(num_partitions, *by, "value")
        partitioned = materialize(partitioned.withColumn("range", spark_partition_id()))
        partition_totals = partitioned.groupBy(*by, "range").agg(
            F.sum("count").alias("count")
        )
        offset = running_total(by, "range") - col("count")
        partition_offsets = partition_totals.select(
            *by, "range", offset.alias("before"), n_values.alias("n_values")
        )
        ranked = join_null_safe(
            partitioned, broadcast_if_small(partition_offsets), [*by, "range"]
        ).withColumn("through", col("before") + running_total([*by, "range"], "value"))
    return ranked.groupBy(*by, "n_values").agg(
        *(
            _interpolate(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def _interpolate(probability: float) -> Column:
    position = (col("n_values") - 1) * probability
    value = col("value")
    cumulative_count = col("through")
    lower, upper = (
        F.min(when(cumulative_count > round_fn(position), value))
        for round_fn in (floor, ceil)
    )
    return lower + (position - floor(position)) * (upper - lower)
