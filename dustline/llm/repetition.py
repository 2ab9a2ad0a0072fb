"""Quality rules based on the fraction of duplicate lines and n-grams within a document.

Metrics are computed independently per document, so the job is a single scan with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dustline.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    sum_by_group,
)
from dustline.llm.support.batches import Columns, map_texts
from dustline.llm.support.text import Spans, TextBatch

# Maximum allowed fraction of characters in duplicate n-grams, keyed by n (Rae et al. 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
_BASE_WINDOW = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the ``measure_repetition`` metrics with two quality flags.

    ``base_failed``: the text is too short, or too many of its words are in repeated trigrams.
    ``kept``: the base check passes and no fraction exceeds its threshold. Null and empty texts are too short.
    """
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_word_percent * col("n_words")
    )
    thresholds = {"dup_line_share": rules.max_line_share}
    thresholds |= {
        _ngram_fraction_column(n): threshold
        for n, threshold in rules.max_ngram_shares.items()
    }
    passes_rules = reduce(
        and_,
        (col(name) <= threshold for name, threshold in thresholds.items()),
        ~base_failed,
    )
    metrics = measure_repetition(docs, tuple(rules.max_ngram_shares))
    return metrics.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        *thresholds,
    )


def measure_repetition(
    docs: DataFrame, lengths: Sequence[int] = tuple(NGRAM_LIMITS)
) -> DataFrame:
    """Compute repetition metrics for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Words are split on ASCII whitespace and compared without normalization.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur at least twice, including the first occurrence.
    - ``dup_line_share`` and ``dup_<n>gram_share``: the fraction of ``word_chars`` in duplicate lines or
      n-grams, excluding the first occurrence. Characters in overlapping n-grams are counted once.

    All metrics are zero for null or empty text. Null and duplicate ids are passed through.
    """
    fraction_columns = ["dup_line_share", *map(_ngram_fraction_column, lengths)]
    fields = [
        "doc_id long",
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in fraction_columns),
    ]
    return map_texts(
        docs.select("doc_id", "text"),
        partial(_compute_repetition_metrics, lengths),
        ", ".join(fields),
    )


def _ngram_fraction_column(n: int) -> str:
    return f"dup_{n}gram_share"


def _compute_repetition_metrics(
    lengths: Sequence[int], rows: pa.RecordBatch
) -> Columns:
    batch = TextBatch(rows["text"])
    words = batch.words()
    doc_indices, n_docs = words.owners, len(rows)
    char_offsets = sizes_to_offsets(_count_code_points(batch, words))
    word_chars = np.diff(char_offsets[sizes_to_offsets(words.per_text)])

    def compute_char_fraction(
        span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        covered_chars = sum_by_group(
            doc_indices[span_starts],
            char_offsets[span_ends] - char_offsets[span_starts],
            n_docs,
        )
        return covered_chars / np.maximum(word_chars, 1)

    line_starts, line_ends = _find_repeated_line_spans(batch, words)
    metrics = {
        "doc_id": rows["doc_id"],
        "n_words": words.per_text,
        "word_chars": word_chars,
        "n_symbols": batch.count_per_text(np.flatnonzero(batch.marks(_SYMBOLS))),
        "n_dup_lines": np.bincount(doc_indices[line_starts], minlength=n_docs),
        "dup_line_share": compute_char_fraction(line_starts, line_ends),
    }
    for n, starts, is_duplicate in _iter_repeated_ngrams(
        batch, words, max([_BASE_WINDOW, *lengths])
    ):
        if n == _BASE_WINDOW:
            metrics["n_repeat_words"] = sum_by_group(
                doc_indices[starts], _disjoint_ends(starts, n) - starts, n_docs
            )
        if n in lengths:
            metrics[_ngram_fraction_column(n)] = compute_char_fraction(
                starts[is_duplicate], _disjoint_ends(starts[is_duplicate], n)
            )
    return metrics


def _count_code_points(batch: TextBatch, words: Spans) -> np.ndarray:
    continuation_offsets = np.flatnonzero(batch.data >> 6 == 0b10)
    word_indices = np.searchsorted(words.ends, continuation_offsets, "right")
    return (
        words.ends
        - words.starts
        - np.bincount(word_indices, minlength=len(words.starts))
    )


def _find_repeated_line_spans(
    batch: TextBatch, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    lines = batch.lines()
    starts, ends = np.searchsorted(words.starts, [lines.starts, lines.ends])
    line_keys = batch.hashes(lines.starts, lines.ends) + mix64(lines.owners)
    is_duplicate = pd.Index(line_keys).duplicated() & (ends > starts)
    return starts[is_duplicate], ends[is_duplicate]


def _iter_repeated_ngrams(
    batch: TextBatch, words: Spans, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start indices of n-grams repeated within a text, and a mask of non-first occurrences.

    A rolling hash extends each n-gram by one word per step. An n-gram can only repeat if its prefix does,
    so most positions are pruned in the first few steps.
    """
    word_hashes = batch.hashes(words.starts, words.ends)
    text_ends = np.repeat(sizes_to_offsets(words.per_text)[1:], words.per_text)
    starts = np.arange(len(word_hashes))
    rolling_hashes = mix64(words.owners)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * GOLDEN_RATIO_64 + word_hashes[starts + n - 1]
        )
        is_repeated = pd.Index(rolling_hashes).duplicated(keep=False)
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield n, starts, pd.Index(rolling_hashes).duplicated()


def _disjoint_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return end indices for n-word windows with sorted ``starts``, truncated so the windows do not overlap."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
