"""Exact and near-duplicate line removal across a corpus.

Two lines are linked if their normalised forms are within a small edit distance. Only forms that share a search
key are compared, and :mod:`dustline.llm.support.seeds` generates as many keys as the similarity threshold needs.

The keys are larger than the texts, so they are searched in steps. In a large corpus, many forms share a key by
chance. A prefix filter removes these false positives within each candidate group (the ``cohort`` column), so
such pairs are never materialised as rows.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    least,
    length,
    lit,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
)

from dustline.llm.support import linking
from dustline.llm.support.arrays import (
    sizes_to_offsets,
    ranges,
    run_offsets,
    label_components,
)
from dustline.llm.support.batches import (
    Columns,
    chunks,
    document_key,
    map_groups,
    map_texts,
    column_to_numpy,
)
from dustline.llm.support.buckets import ENTRY_BYTES, shared_buckets
from dustline.llm.support.edits import max_edit_distance, within_edit_distance
from dustline.llm.support.openings import EncodedPrefixes, encode_prefixes
from dustline.llm.support.seeds import (
    LENGTH_TIERS,
    HashRound,
    list_hash_rounds,
    estimate_keys_per_round,
    is_eligible_for_keys,
    generate_search_keys,
)
from dustline.llm.support.text import ALPHANUMERIC, TextBatch
from dustline.operators.skew import HOT_KEY_ROWS, HotKeys
from dustline.runtime.scratch import broadcast_if_small, materialize_as_parquet
from dustline.runtime.session import session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LARGE_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100000"}

_NON_ALNUM_TO_SPACE = bytes(
    byte if is_alnum else ord(" ") for byte, is_alnum in enumerate(ALPHANUMERIC)
)

# Search key generation allocates several 64-bit values per character.
_KEY_CHUNK_BYTES = 1 << 19
_PAIRS_PER_BATCH = 1 << 18

# The shuffle budget per search step is this fraction of the total line bytes, with a floor for small inputs.
_STEP_FRACTION = 0.9
_LEAST_STEP_BYTES = 64 << 20


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for line deduplication.

    Lines are linked when their similarity is at least ``min_similarity``. Lower thresholds need more search
    keys per line. Similarity is ``1 - edit distance / longer length``. A line whose normalised form has fewer
    than ``min_bytes`` bytes is never removed. ``block_nodes`` and ``hot_bucket`` only affect partitioning.
    """

    min_similarity: float = 0.8
    min_bytes: int = 1
    block_nodes: int = linking.BLOCK_NODES
    hot_bucket: int = HOT_KEY_ROWS

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1.")


class NormalizedLines:
    """Lowercased lines of a text batch, with each run of ASCII punctuation and spaces collapsed to one space.

    Lines that are empty or shorter than ``min_bytes`` after normalisation are skipped.
    """

    def __init__(self, texts: pa.Array, min_bytes: int = 1):
        batch = TextBatch(pc.utf8_lower(texts))
        lines = batch.lines()
        translated = batch.translated(_NON_ALNUM_TO_SPACE)
        byte_mask = translated != ord(" ")
        byte_mask[1:] |= translated[:-1] != ord(" ")
        self._data = translated[byte_mask]
        # Each word keeps one trailing space. A line's final space is excluded from its normalised form.
        bounds = np.append(lines.starts, len(byte_mask))
        bounds -= np.searchsorted(np.flatnonzero(~byte_mask), bounds)
        line_mask = np.diff(bounds) > max(min_bytes, 1)
        self._starts = bounds[:-1][line_mask]
        self._ends = bounds[1:][line_mask] - 1
        self.owners = lines.owners[line_mask]
        self.line_numbers = ranges(0, lines.per_text)[line_mask]
        self.sizes = self._ends - self._starts

    def forms(self) -> pa.StringArray:
        bounds = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        ).astype(np.int32)
        with_gaps = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self._data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))


def _fingerprints(normalized_lines: pa.Array) -> np.ndarray:
    batch = TextBatch(normalized_lines)
    return batch.hashes(batch.offsets[:-1], batch.offsets[1:] - 1).view(np.int64)


def find_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Find duplicate lines in ``docs`` (``doc_id``, ``text``), excluding the first in each connected component.

    Occurrences are ordered by ``doc_id``, nulls last, and then by zero-based ``line`` number. Returns those
    two columns for each duplicate, ``kept_doc_id`` and ``kept_line`` for the retained occurrence, and the
    ``key`` that distinguishes documents with the same id.
    """
    keyed = docs.select("doc_id", document_key().alias("key"), "text")
    schema = "doc_id long, key long, line int, node long, size int, length int"
    lines = materialize_as_parquet(
        map_texts(keyed, partial(_hash_lines, settings), schema), "lines"
    )
    lines = lines.withColumn(
        "place",
        struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "line"),
    )
    # All lines in the last tier get the same number of keys, so this collects at most a few hundred rows.
    length_stats = (
        lines.groupBy(least("length", lit(LENGTH_TIERS[-1].shortest)))
        .agg(count("*"), F.sum("size"))
        .collect()
    )
    step_bytes = max(
        _STEP_FRACTION * sum(size for *_, size in length_stats), _LEAST_STEP_BYTES
    )

    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        distinct_lines = lines.groupBy("node", "size").agg(
            F.min("place").alias("place"), count("*").alias("weight")
        )
        distinct_lines = materialize_as_parquet(distinct_lines, "line-forms")
        candidates = _find_candidate_groups(
            keyed.select("text"),
            settings,
            dict(row[:2] for row in length_stats),
            step_bytes,
        )
        candidates = _refine_candidate_groups(
            candidates, distinct_lines, keyed, settings, step_bytes
        )
        verifier = linking.Verifier(
            partial(_make_comparator, settings), block_nodes=settings.block_nodes
        )
        links = linking.find_links(
            candidates,
            distinct_lines,
            partial(_with_normalized_lines, keyed, settings),
            verifier,
        )

    grouped = distinct_lines.join(linking.find_link_components(links), "node", "left")
    grouped = grouped.filter((col("weight") > 1) | col("component").isNotNull())
    grouped = materialize_as_parquet(
        grouped.select(
            "node", "place", coalesce("component", "node").alias("component")
        ),
        "groups",
    )
    first_occurrences = linking.with_group_totals(
        grouped, "component", F.min("place").alias("first")
    )
    duplicates = lines.join(
        broadcast_if_small(first_occurrences.select("node", "first")), "node"
    )
    kept_columns = col("first.doc_id").alias("kept_doc_id"), col("first.line").alias(
        "kept_line"
    )
    return duplicates.filter(col("place") != col("first")).select(
        "doc_id", "line", *kept_columns, "key"
    )


def drop_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove the lines reported by ``find_repeated_lines`` from each row and add their count as ``n_removed``.

    Lines with no letters or digits are always kept. Null and empty texts are unchanged, and a text with
    every line removed becomes empty. Rows with the same id and text count as one document and get the same
    result. Other columns are preserved, but an existing ``n_removed`` is replaced.
    """
    removals = (
        find_repeated_lines(docs, settings)
        .groupBy("key")
        .agg(collect_set("line").alias("removed"))
    )
    rows = docs.drop("n_removed").select(
        document_key().alias("key"), struct("*").alias("row")
    )
    rows = rows.join(broadcast_if_small(removals), "key", "left")
    has_removals = col("removed").isNotNull()
    rows = rows.withColumn("lines", when(has_removals, split("row.text", "\n")))
    kept_indices = array_except(sequence(lit(0), F.size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(kept_indices, lambda index: col("lines")[index]), "\n"
    )
    row = col("row").withField(
        "text", when(has_removals, deduplicated_text).otherwise(col("row.text"))
    )
    n_removed = coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed")
    return rows.select(row.alias("row"), n_removed).select("row.*", "n_removed")


def _hash_lines(settings: LineDedupSettings, rows: pa.RecordBatch) -> Columns:
    lines = NormalizedLines(rows["text"], settings.min_bytes)
    normalized_lines = lines.forms()
    return {
        "doc_id": rows["doc_id"].take(lines.owners),
        "key": rows["key"].take(lines.owners),
        "line": lines.line_numbers,
        "node": _fingerprints(normalized_lines),
        "size": lines.sizes,
        "length": pc.utf8_length(normalized_lines),
    }


def _find_candidate_groups(
    texts: DataFrame,
    settings: LineDedupSettings,
    lines_by_length: Mapping[int, int],
    step_bytes: float,
) -> DataFrame:
    """Find candidate groups covering all line pairs that share a search key. Only one step's keys are on disk at a time."""
    keys_per_round = {
        tier: estimate_keys_per_round(tier, lines_by_length, settings.min_similarity)
        for tier in LENGTH_TIERS
    }

    def estimate_key_count(draws: Sequence[HashRound]) -> float:
        return sum(keys_per_round[hash_round.tier] for hash_round in draws)

    def run_search_step(draws: Sequence[HashRound]) -> DataFrame:
        return materialize_as_parquet(
            shared_buckets(
                texts, partial(_entries, settings, draws), estimate_key_count(draws)
            ).distinct(),
            "cohorts",
        )

    steps = []
    for hash_round in list_hash_rounds(settings.min_similarity):
        if (
            not steps
            or ENTRY_BYTES * estimate_key_count([*steps[-1], hash_round]) > step_bytes
        ):
            steps.append([])
        steps[-1].append(hash_round)
    return reduce(DataFrame.union, map(run_search_step, steps))


def _entries(
    settings: LineDedupSettings, draws: Sequence[HashRound], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the search keys of the normalised lines for the given hash rounds, and the node id for each key."""
    lines = NormalizedLines(texts, settings.min_bytes).forms()
    lines = lines.filter(
        is_eligible_for_keys(
            pc.utf8_length(lines).to_numpy(), settings.min_similarity, draws
        )
    )
    nodes, first_indices = np.unique(_fingerprints(lines), return_index=True)
    node_indices, keys = generate_search_keys(
        lines.to_numpy(False)[first_indices].tolist(), settings.min_similarity, draws
    )
    return keys, nodes[node_indices]


def _refine_candidate_groups(
    candidates: DataFrame,
    distinct_lines: DataFrame,
    keyed: DataFrame,
    settings: LineDedupSettings,
    step_bytes: float,
) -> DataFrame:
    """Split candidate groups without losing similar pairs. Hot groups that would overload a task pass through unchanged."""

    def build_prefix_columns(lines: pa.Array) -> Columns:
        return {
            "length": pc.utf8_length(lines),
            "opening": encode_prefixes(lines.to_pylist(), settings.min_similarity),
        }

    members, hot_members = HotKeys.find(
        candidates, ["cohort"], settings.hot_bucket
    ).split(candidates)
    member_lines = materialize_as_parquet(
        distinct_lines.join(members.groupBy("node").count(), "node"), "cohort-members"
    )
    prefixes = materialize_as_parquet(
        _read_normalized_lines(
            keyed,
            settings,
            member_lines,
            build_prefix_columns,
            "length int, opening binary",
        ),
        "openings",
    )
    row_bytes = prefixes.select(
        "node", (length("opening") + 2 * ENTRY_BYTES).alias("bytes")
    )
    total_bytes = (
        member_lines.join(row_bytes, "node")
        .agg(F.sum(col("count") * col("bytes")))
        .first()[0]
    )
    # Reserve half of each step's budget for the two join inputs.
    n_steps = math.ceil(2 * (total_bytes or 1) / step_bytes)

    def run_refine_step(step: int) -> DataFrame:
        rows = (
            members.filter(pmod("cohort", lit(n_steps)) == step)
            .repartition("node")
            .distinct()
        )
        rows = rows.join(prefixes, "node")
        subgroups = map_groups(
            rows,
            ["cohort"],
            partial(_split_candidate_groups, settings),
            linking.CANDIDATE_GROUP_SCHEMA,
        )
        return materialize_as_parquet(subgroups.distinct(), "cohorts")

    with session_settings(keyed.sparkSession, _LARGE_ARROW_BATCH_CONF):
        return reduce(
            DataFrame.union, map(run_refine_step, range(n_steps)), hot_members
        )


def _split_candidate_groups(
    settings: LineDedupSettings, rows: pa.RecordBatch, offsets: np.ndarray
) -> Columns:
    """Split each candidate group into the connected components of the pairs that pass the prefix filter."""
    prefixes = EncodedPrefixes(
        rows["opening"], column_to_numpy(rows, "length"), settings.min_similarity
    )
    components = positions = np.arange(len(rows))
    n_following = np.repeat(offsets[1:], np.diff(offsets)) - positions - 1
    # Compare each group's first member before the rest, so a group of near-duplicates needs only linear work.
    remaining = np.delete(positions, offsets[:-1])
    split_points = run_offsets(np.cumsum(n_following[remaining]) // _PAIRS_PER_BATCH)[
        1:-1
    ]
    for members in (offsets[:-1], *np.split(remaining, split_points)):
        pairs = np.stack(
            [
                np.repeat(members, n_following[members]),
                ranges(members + 1, n_following[members]),
            ]
        )
        pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
        components = label_components(
            len(rows), *components[pairs[:, prefixes.may_be_similar(*pairs)]]
        )[components]
    merged_indices = np.flatnonzero(components != positions)
    members, group_ids = linking.build_candidate_groups(
        column_to_numpy(rows, "node"), merged_indices, components[merged_indices]
    )
    return {"cohort": group_ids, "node": column_to_numpy(rows, "node")[members]}


def _with_normalized_lines(
    keyed: DataFrame, settings: LineDedupSettings, planned: DataFrame
) -> DataFrame:
    planned = materialize_as_parquet(planned, "planned-forms")
    texts = _read_normalized_lines(
        keyed, settings, planned, lambda lines: {"form": lines}, "form string"
    )
    return planned.drop("place").join(texts, "node")


def _read_normalized_lines(
    keyed: DataFrame,
    settings: LineDedupSettings,
    nodes: DataFrame,
    build_columns: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Read each node's normalised line from its first occurrence and return ``node`` with the ``build_columns`` output."""

    def extract_lines(rows: pa.RecordBatch) -> Columns:
        line_numbers = rows["lines"]
        all_lines = pc.split_pattern(rows["text"], "\n")
        doc_offsets = np.repeat(
            all_lines.offsets.to_numpy()[:-1], line_numbers.value_lengths().to_numpy()
        )
        lines = NormalizedLines(
            all_lines.values.take(doc_offsets + line_numbers.flatten().to_numpy()),
            settings.min_bytes,
        ).forms()
        return {"node": _fingerprints(lines), **build_columns(lines)}

    lines_by_doc = nodes.groupBy("place.key").agg(
        collect_list("place.line").alias("lines")
    )
    source_docs = keyed.join(broadcast_if_small(lines_by_doc), "key").select(
        "text", "lines"
    )
    return map_texts(source_docs, extract_lines, f"node long, {schema}").distinct()


def _iter_line_search_keys(
    normalized_lines: pa.Array, min_similarity: float
) -> Iterator[np.ndarray]:
    for chunk in chunks(normalized_lines, _KEY_CHUNK_BYTES):
        line_indices, keys = generate_search_keys(
            normalized_lines[chunk].to_pylist(), min_similarity
        )
        counts = np.bincount(line_indices, minlength=chunk.stop - chunk.start)
        yield from np.split(
            keys[np.argsort(line_indices, kind="stable")],
            sizes_to_offsets(counts)[1:-1],
        )


def _key_overlap_matrix(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a boolean matrix whose (i, j) entry is true if ``left[i]`` and ``right[j]`` share a search key."""
    bitmask_by_key = defaultdict(int)
    row_bytes = len(right) // 8 + 1
    for column, keys in enumerate(right):
        for key in keys.tolist():
            bitmask_by_key[key] |= 1 << column
    rows = (
        reduce(or_, filter(None, map(bitmask_by_key.get, keys.tolist())), 0).to_bytes(
            row_bytes, "little"
        )
        for keys in left
    )
    packed = np.frombuffer(b"".join(rows), np.uint8).reshape(len(left), row_bytes)
    return np.unpackbits(packed, axis=1, count=len(right), bitorder="little").view(bool)


def _make_comparator(
    settings: LineDedupSettings, rows: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    """Build a comparator that finds enough links to preserve connectivity, skipping pairs already in one component."""
    keys = list(_iter_line_search_keys(rows["form"], settings.min_similarity))
    lines = rows["form"].to_pylist()
    components = np.arange(len(rows))

    def are_similar(first: str, second: str) -> bool:
        return within_edit_distance(
            first,
            second,
            max_edit_distance(max(len(first), len(second)), settings.min_similarity),
        )

    def compare(left: slice, right: slice) -> np.ndarray:
        is_candidate = _key_overlap_matrix(keys[left], keys[right])
        is_candidate = np.triu(is_candidate, 1) if left == right else is_candidate
        is_linked = np.zeros_like(is_candidate)
        tile_components = components[left.start : right.stop]
        for row in np.flatnonzero(is_candidate.any(axis=1)).tolist():
            first = left.start + row
            for column in np.flatnonzero(
                is_candidate[row] & (components[right] != components[first])
            ).tolist():
                second = right.start + column
                if components[first] != components[second] and are_similar(
                    lines[first], lines[second]
                ):
                    is_linked[row, column] = True
                    tile_components[tile_components == components[second]] = components[
                        first
                    ]
        return is_linked

    return compare
