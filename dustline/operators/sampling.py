"""Deterministic previews and seeded sampling, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from dustline.operators.relational import (
    distinct_rows,
    first_per_key,
    join_null_safe,
    sort_keys,
)
from dustline.runtime.scratch import broadcast_if_small, materialize
from dustline.schema import DEFAULT_SEED

_MANTISSA_BITS = 53

# Keys are ranked in at most 2^16 hash ranges, which bounds the size of the offset table.
_RANGE_BITS = 16


def preview(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, numbered in ``sort_position``."""
    top_rows = df.orderBy(*sort_keys(order)).limit(n)
    position = row_number().over(Window.orderBy(*sort_keys(order)))
    return top_rows.select(position.alias("sort_position"), "*")


def _exponential_variate(*inputs: Column) -> Column:
    """Derive a deterministic standard exponential variate from a hash of the inputs."""
    bits = shiftrightunsigned(xxhash64(*inputs), 64 - _MANTISSA_BITS)
    return -log((bits + 1) / float(2**_MANTISSA_BITS))


def sample_per_group(
    df: DataFrame, by: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``n`` rows per group without replacement, adding the group size as ``n_population``.

    Each row is assigned an exponential waiting time, and the ``n`` smallest are selected. Duplicate
    rows must be sampled independently but are indistinguishable, so their times are generated as
    order statistics: for ``c`` duplicates, the first is an exponential variate divided by ``c``, the
    next adds another divided by ``c - 1``, and so on. At most ``n`` duplicates can be selected, so
    the rest are never generated.

    Sampling shuffles only row hashes; the selected rows are joined back afterwards.
    """
    # xxhash64 skips nulls, so add null flags to distinguish the same value in different columns.
    row_hash = xxhash64(
        lit(seed), *df.columns, *(col(name).isNull() for name in df.columns)
    )
    hashed = df.withColumn("_identity", row_hash)
    counts = materialize(distinct_rows(hashed, [*by, "_identity"], count_as="_copies"))
    candidates = counts.withColumn(
        "_copy", explode(sequence(lit(0), least("_copies", lit(n)) - 1))
    )
    waiting_time = aggregate(
        sequence(lit(0), "_copy"),
        lit(0.0),
        lambda acc, k: acc
        + _exponential_variate(col("_identity"), k) / (col("_copies") - k),
    )
    selected = first_per_key(
        candidates.withColumn("_time", waiting_time), by, ["_time", "_identity"], n
    )
    group_sizes = counts.groupBy(*by).agg(F.sum("_copies").alias("n_population"))
    sampled_keys = selected.groupBy(*by, "_identity").agg(
        collect_list("_copy").alias("_wins")
    )
    sampled = join_null_safe(
        hashed,
        broadcast_if_small(join_null_safe(sampled_keys, group_sizes, by)),
        [*by, "_identity"],
    )
    return (
        sampled.distinct()
        .withColumn("_copy", explode("_wins"))
        .select(*df.columns, "n_population")
    )


def assign_folds(
    df: DataFrame, key: str, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each distinct ``key`` a random 1-based ``fold``. Fold sizes differ by at most one.

    Keys are ranked in parallel within hash ranges, then offset to give a global rank.
    """
    hashed = df.select(key).distinct().withColumn("_hash", xxhash64(lit(seed), key))
    hashed = hashed.withColumn("_range", shiftright("_hash", 64 - _RANGE_BITS))
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = hashed.groupBy("_range").count().select("_range", offset.alias("_start"))
    rank = col("_start") + row_number().over(
        Window.partitionBy("_range").orderBy("_hash", key)
    )
    return hashed.join(broadcast(offsets), "_range").select(
        key, ((rank - 1) % n_folds + 1).cast("int").alias("fold")
    )


def mask_random(
    df: DataFrame, key: str, column: str, n: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set ``n`` random non-null values of ``column`` to null, and flag those rows as ``masked``.

    ``key`` must uniquely identify each row.
    """
    masked_keys = (
        df.filter(col(column).isNotNull())
        .select(key, lit(True).alias("masked"))
        .orderBy(xxhash64(lit(seed), key), key)
        .limit(n)
    )
    flagged = df.join(masked_keys, key, "left").fillna({"masked": False})
    return flagged.withColumn(column, when(~col("masked"), col(column)))
