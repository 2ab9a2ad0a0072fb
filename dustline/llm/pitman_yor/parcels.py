"""Message passing between shards, using compressed Arrow record batches as payloads.

One Spark row per token would shuffle several times the corpus size. Batched messages need only a few
bytes per token.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dustline.llm.support.arrays import run_offsets
from dustline.llm.support.batches import Columns, map_batches, column_to_numpy

# Each row holds either a serialized payload or a scalar amount that Spark can aggregate.
MESSAGE_SCHEMA = "shard long, kind string, payload binary, amount double"

_UNPACK_BATCH_BYTES = 1 << 19

Arrays = dict[str, np.ndarray]


def pack_by_shard(kind: str, shards: np.ndarray, **columns: np.ndarray) -> Columns:
    """Serialize rows into one message per destination shard, preserving row order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    sorted_rows = pa.record_batch(columns).take(order)
    offsets = run_offsets(shards[order])
    payloads = [
        _serialize_rows(sorted_rows[start:end]) for start, end in pairwise(offsets)
    ]
    return _build_message_rows(
        shards[order[offsets[:-1]]], [kind] * len(payloads), payloads
    )


def pack_for_shard(kind: str, shard: int, **columns: np.ndarray) -> Columns:
    """Serialize the columns into a single message for ``shard``."""
    return _build_message_rows(
        [shard], [kind], [_serialize_rows(pa.record_batch(columns))]
    )


def pack_scalars(shard: int, **values: float) -> Columns:
    rows = _build_message_rows(
        [shard] * len(values), list(values), [None] * len(values)
    )
    return rows | {"amount": [float(value) for value in values.values()]}


def unpack(payloads: Iterable[bytes]) -> Arrays:
    """Deserialize payloads of the same kind and concatenate their columns."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    # Use the system pool: Arrow's default allocator retains freed memory, so NumPy could not reuse it.
    streams = (
        pa.ipc.open_stream(
            payload, options=options, memory_pool=pa.system_memory_pool()
        )
        for payload in payloads
    )
    batches = [stream.read_next_batch() for stream in streams]
    return {
        name: np.concatenate([column_to_numpy(batch, name) for batch in batches])
        for name in batches[0].column_names
    }


def unpack_in_batches(messages: Iterable[tuple[str, bytes]]) -> Iterator[Arrays]:
    """Deserialize a stream of messages of the same kind in batches, to bound memory use."""
    buffer, buffered_bytes = [], 0
    for _, payload in messages:
        buffer.append(payload)
        buffered_bytes += len(payload)
        if buffered_bytes >= _UNPACK_BATCH_BYTES:
            yield unpack(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield unpack(buffer)


def map_shards(
    messages: DataFrame,
    func: Callable[[int, Iterator[tuple[str, bytes]]], Iterable[Columns]],
    schema: str = MESSAGE_SCHEMA,
    by: tuple[str, ...] = ("shard",),
    order: str = "kind",
) -> DataFrame:
    """Call ``func`` for each ``by`` group with its shard id and an iterator of ``(kind, payload)`` messages."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(batch[name].to_pylist() for name in (*by, "kind")), batch["payload"]
            )
        )
        for key, group in groupby(rows, lambda row: row[:-2]):
            yield from func(
                key[0], ((kind, payload.as_py()) for *_, kind, payload in group)
            )

    return map_batches(
        messages.repartition(*by).sortWithinPartitions(*by, order),
        process_partition,
        schema,
    )


def unpack_by_kind(messages: Iterable[tuple[str, bytes]]) -> dict[str, Arrays]:
    """Group messages by kind and deserialize each group into columns."""
    by_kind = groupby(sorted(messages, key=itemgetter(0)), itemgetter(0))
    return {kind: unpack(payload for _, payload in group) for kind, group in by_kind}


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write(rows)
    return sink.getvalue().to_pybytes()


def _build_message_rows(shards, kinds: list[str], payloads: list) -> Columns:
    return {
        "shard": shards,
        "kind": kinds,
        "payload": payloads,
        "amount": [None] * len(kinds),
    }
