"""Sequence packing of tokenized documents into training windows with the minimum bin slack heuristic.

A document is split only if it is longer than a window. The pieces are hash-partitioned into pools of
bounded size. Within each pool, the longest remaining piece starts a new window, and a subset-sum search
over the remaining lengths minimises the unused space (Gupta and Ho 1999; Fleszar and Hindi 2002).
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from dustline.llm.support.arrays import (
    binary_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
)
from dustline.llm.support.batches import (
    Columns,
    map_texts,
    column_to_numpy,
    configure_session,
)
from dustline.llm.support.text import TextBatch
from dustline.runtime.scratch import materialize_as_parquet

WINDOW_TOKENS = 2048
PIECES_PER_POOL = 10_000

_ID_BYTES = 4
_CHUNK_BYTES = 3 << 20
_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 256


class DocumentTokenizer:
    """A tokenizer loaded from a ``tokenizers`` file that appends ``end_id`` to each document.

    Special tokens in the input are encoded as ordinary text. Set ``by_word`` if the tokenizer discards
    whitespace and encodes each word independently. Each distinct word is then encoded once, which gives
    the same ids several times faster.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False):
        self._definition = Path(path).read_text("utf-8")
        self._end_id, self._by_word = end_id, by_word
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return (
            np.insert(ids, offsets[1:], self._end_id).astype("<u4", copy=False),
            np.diff(offsets) + 1,
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(
            np.array([len(token_ids) for token_ids in ids])
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct_words, word_ids, words_per_text = TextBatch(texts).distinct_words()
        packed_ids = self._look_up(distinct_words)
        word_offsets = sizes_to_offsets(
            (pc.binary_length(packed_ids).to_numpy() // _ID_BYTES)[word_ids]
        )
        token_buffer = packed_ids.take(word_ids).buffers()[2]
        return (
            np.frombuffer(token_buffer, np.uint32, word_offsets[-1]),
            word_offsets[sizes_to_offsets(words_per_text)],
        )

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return packed token ids for distinct words. Frequent words appear early, so a full cache just stops growing."""
        word_indices = pc.index_in(self._known["word"], words)
        cached_indices = word_indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[cached_indices] = False
        new_words = words.filter(is_new)
        encoded = map(
            self._encode_together,
            batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL),
        )
        new_ids = pa.array(chain.from_iterable(encoded), pa.binary())
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        if len(new_words) and self._known.nbytes < _CACHE_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return ids.take(np.argsort(np.append(cached_indices, np.flatnonzero(is_new))))

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Return each word's packed token ids from one tokenizer call. Tokens are assigned to words by start offset."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = sizes_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        bounds = _ID_BYTES * np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        ids = np.array(encoding.ids, np.uint32).tobytes()
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def tokenize_and_split_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = WINDOW_TOKENS
) -> DataFrame:
    """Tokenize each row of ``docs`` (``doc_id``, ``text``) and split it into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). A null or empty text produces one piece containing only
    the end id. Duplicate rows each produce their own pieces, null ids are preserved, and other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(rows: pa.RecordBatch) -> Columns:
        ids, doc_tokens = broadcast_tokenizer.value.encode(rows["text"])
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = sizes_to_parent_indices(n_pieces)
        starts = capacity * ranges(0, n_pieces)
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        return {
            "doc_id": rows["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": binary_array(_ID_BYTES * sizes_to_offsets(lengths), ids),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(
        docs.select("doc_id", "text"), tokenize_and_split, schema, _CHUNK_BYTES
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = WINDOW_TOKENS,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` so that the pieces of a sequence are contiguous.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Other columns are preserved, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are assigned in
    input order. Sequence ids are unique but not consecutive.
    """
    configure_session(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize the nondeterministic row ids so that a retried task gets the same pool.
    indexed_pieces = pieces.select(
        struct("*").alias("piece"), monotonically_increasing_id().alias("number")
    )
    indexed_pieces = materialize_as_parquet(indexed_pieces, "pieces")
    n_pools = max(1, math.ceil(indexed_pieces.count() / pieces_per_pool))

    def pack_pool(key: tuple, rows: pa.Table) -> pa.Table:
        pool_pieces = pa.Table.from_struct_array(rows.sort_by("number")["piece"])
        windows, offsets = pack_windows(
            column_to_numpy(pool_pieces, "length"), capacity
        )
        pool_pieces = pool_pieces.append_column(
            "sequence_id", pa.array(windows * n_pools + key[0].as_py())
        )
        return pool_pieces.append_column("offset", pa.array(offsets))

    schema = StructType(list(indexed_pieces.schema["piece"].dataType))
    schema = schema.add("sequence_id", LongType()).add("offset", LongType())
    pooled = indexed_pieces.withColumn("pool", pmod(xxhash64("number"), lit(n_pools)))
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its unpadded ``length``, piece offsets (``starts``) and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(capacity)
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded = rpad(concatenated, (_ID_BYTES * padded_length).cast("int"), padding)
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("starts"),
        padded.alias("ids"),
    )


def pack_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based window index and its offset within that window."""
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"Pieces must hold between 1 and {capacity} tokens.")
    slots = []
    for window, piece_lengths in enumerate(
        _iter_packed_windows(Counter(lengths.tolist()), capacity)
    ):
        offset = 0
        for length in piece_lengths:
            slots.append((length, window, offset))
            offset += length
    assignments = np.empty((len(lengths), 3), np.int64)
    assignments[np.argsort(lengths, kind="stable")] = sorted(slots)
    return assignments[:, 1], assignments[:, 2]


def _iter_packed_windows(length_counts: Counter, capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each window, reusing each packing pattern while enough pieces remain."""
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield from [sorted(pattern.elements(), reverse=True)] * repeats


def solve_subset_sum(length_counts: dict[int, int], capacity: int) -> Counter:
    """Return how many pieces of each length to select to maximise their total without exceeding ``capacity``.

    Reachable sums are stored in a bitset, where bit s is set if sum s is reachable. Lengths are tried in
    ``length_counts`` order, and backtracking uses as few of the later ones as possible, which saves short
    pieces for small gaps.
    """
    capacity_mask = (2 << capacity) - 1
    reachable = 1
    steps = []
    for length, count in length_counts.items():
        if reachable >> capacity:
            break
        if length > capacity:
            continue
        steps.append((length, reachable))
        remaining = min(count, capacity // length)
        multiplier = 1
        while remaining:
            multiplier = min(multiplier, remaining)
            reachable |= (reachable << multiplier * length) & capacity_mask
            remaining = remaining - multiplier
            multiplier = 2 * multiplier

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected
