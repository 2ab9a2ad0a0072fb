"""Update-mode aggregates that detect new and newly duplicated keys in the current micro-batch.

Streaming ``dropDuplicates`` and per-key Python state both shuffle every row by key, so a hot key, such
as a reading resent a billion times, is processed on one core. A streaming aggregation avoids this skew
by partially aggregating before the shuffle. To still detect new keys, rows are tagged with the batch
timestamp, which Spark sets once per micro-batch and restores on replay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, unix_millis

_BATCH_TIMESTAMP_COL = "_batch_stamp"


def _current_batch_timestamp() -> Column:
    return unix_millis(current_timestamp()).cast("decimal(18, 0)")


def with_batch_timestamp(stream_df: DataFrame) -> DataFrame:
    """Add the batch timestamp column required by the aggregates in this module."""
    return stream_df.withColumn(_BATCH_TIMESTAMP_COL, _current_batch_timestamp())


def is_new_key() -> Column:
    """Return whether the key first appeared in the current micro-batch."""
    return F.min(_BATCH_TIMESTAMP_COL) == F.max(_BATCH_TIMESTAMP_COL)


def is_newly_duplicated() -> Column:
    """Return whether the key now has multiple rows but had at most one before this micro-batch.

    This holds when the current batch timestamp is the key's minimum or maximum, and all rows other
    than those two have the current timestamp.
    """
    min_timestamp = F.min(_BATCH_TIMESTAMP_COL)
    max_timestamp = F.max(_BATCH_TIMESTAMP_COL)
    n_other_rows = count("*") - 2
    return (
        (n_other_rows >= 0)
        & _current_batch_timestamp().isin(min_timestamp, max_timestamp)
        & (
            F.sum(_BATCH_TIMESTAMP_COL) - min_timestamp - max_timestamp
            == n_other_rows * _current_batch_timestamp()
        )
    )
