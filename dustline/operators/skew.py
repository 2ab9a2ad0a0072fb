"""Hot key detection and salting for skewed joins and aggregations."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from dustline.runtime.scratch import broadcast_if_small, materialize
from dustline.schema import DEFAULT_SEED

# Approximate row threshold for a hot key. Sampling almost never misses a key ten times this size.
HOT_KEY_ROWS = 5_000

# A task needs at most a few hundred megabytes to sort or aggregate this many rows.
ROWS_PER_TASK = 1_000_000

_HOT_KEY_SAMPLE_HITS = 10


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys in ``columns`` (None if there are none) and the estimated table row count.

    Both come from a sample, which affects only the execution strategy and never the results.
    """

    columns: Sequence[str]
    hashes: DataFrame | None
    n_rows: float = 0

    @classmethod
    def find(
        cls, df: DataFrame, columns: Sequence[str], hot_rows: int = HOT_KEY_ROWS
    ) -> "HotKeys":
        """Detect hot keys by sampling ``columns`` in a single scan."""
        fraction = min(_HOT_KEY_SAMPLE_HITS / hot_rows, 1.0)
        min_hits = min(_HOT_KEY_SAMPLE_HITS, hot_rows)
        hits = materialize(
            df.sample(fraction, DEFAULT_SEED)
            .groupBy(xxhash64(*columns).alias("_hot_hash"))
            .count()
        )
        n_sampled, max_hits = (
            value or 0 for value in hits.agg(F.sum("count"), F.max("count")).first()
        )
        hot_hashes = hits.select(
            "_hot_hash", floor(col("count") / min_hits).alias("_shares")
        ).filter(col("_shares") > 0)
        return cls(
            columns,
            broadcast_if_small(hot_hashes) if max_hits >= min_hits else None,
            n_sampled / fraction,
        )

    def repartition(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition by ``columns``, sized from the estimated row count. Small tables use the session default."""
        n_partitions = math.ceil(self.n_rows / ROWS_PER_TASK)
        is_large = n_partitions > df.sparkSession.sparkContext.defaultParallelism
        return (
            df.repartition(n_partitions, *columns)
            if is_large
            else df.repartition(*columns)
        )

    def shuffle(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
        """Return non-hot rows partitioned by the integer column ``key``, and salted hot rows (or None).

        Both outputs reuse the same shuffle, so ``df`` is computed only once.
        """
        if self.hashes is None:
            return self.repartition(df, key), None
        is_hot = col("_shares").isNotNull()
        salted = self.repartition(
            self._with_shares(df).withColumn(key, col(key).bitwiseXOR(_salt())), key
        )
        # Use explode to block predicate pushdown, which would make Spark shuffle each output separately.
        salted = salted.withColumn("_is_hot", explode(array(is_hot)))
        return salted.filter("not _is_hot").select(df.columns), salted.filter(
            "_is_hot"
        ).select(df.columns)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into non-hot and hot rows without repartitioning."""
        if self.hashes is None:
            return df, df.limit(0)
        flagged = self._with_shares(df)
        is_hot = col("_shares").isNotNull()
        return flagged.filter(~is_hot).select(df.columns), flagged.filter(
            is_hot
        ).select(df.columns)

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left shuffle join, salting hot keys and replicating their lookup rows.

        This does not rely on adaptive query execution, which Spark disables in stateful streaming micro-batches.
        """
        if self.hashes is None:
            return facts.join(lookup, list(self.columns), how)
        salted = self._with_shares(facts).withColumn("_salt", _salt()).drop("_shares")
        salts = explode(sequence(lit(0), coalesce(col("_shares") - 1, lit(0))))
        replicated_lookup = (
            self._with_shares(lookup).withColumn("_salt", salts).drop("_shares")
        )
        return salted.join(replicated_lookup, [*self.columns, "_salt"], how).drop(
            "_salt"
        )

    def _with_shares(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.hashes, xxhash64(*self.columns) == col("_hot_hash"), "left"
        ).drop("_hot_hash")


def repartition_unless_skewed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns`` so that subsequent finer-grained aggregations need no further shuffle.

    If any key is hot, return ``df`` unchanged and rely on partial aggregation before each shuffle.
    """
    hot_keys = HotKeys.find(df, columns)
    return hot_keys.repartition(df, *columns) if hot_keys.hashes is None else df


def reduce_per_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Apply ``aggregate(rows, by)`` per key while keeping task sizes bounded.

    Every aggregation must group by at least ``by``, which is passed in place of ``keys``. Non-hot keys
    need a single shuffle. The same shuffle distributes the salted rows of hot keys, and only their
    partial aggregates are shuffled again.
    """
    non_hot_df, hot_df = HotKeys.find(df, keys).shuffle(
        df.withColumn("_part", F.hash(*keys).cast("long")), "_part"
    )
    aggregated = aggregate(non_hot_df, ["_part", *keys]).drop("_part")
    return (
        aggregated
        if hot_df is None
        else aggregated.unionByName(aggregate(hot_df, list(keys)))
    )


def _salt() -> Column:
    """Return a salt based on row position, so identical rows are distributed too. Non-hot keys get zero."""
    return coalesce(pmod(xxhash64(monotonically_increasing_id()), "_shares"), lit(0))
