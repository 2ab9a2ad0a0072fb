"""Language identification with unigram models that marginalise over all segmentations of a text.

Each language has its own distribution over the subword pieces of a shared vocabulary. The likelihood of a
text is the sum, over all segmentations, of the product of the piece probabilities. The forward algorithm
computes that sum, and expectation maximisation (EM) fits the probabilities (Kudo 2018). Pieces never
cross whitespace, so each distinct word in a batch is scored only once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod
from sentencepiece import SentencePieceProcessor

from dustline.llm.support.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    run_offsets,
)
from dustline.llm.support.batches import (
    Columns,
    chunks,
    document_key,
    map_batches,
    map_texts,
    column_to_numpy,
    make_text_udf,
)
from dustline.llm.support.text import TextBatch
from dustline.runtime.scratch import materialize_as_parquet
from dustline.runtime.session import create_local_df

UNDETERMINED = "und"
MAX_DOCS_PER_LANGUAGE = 4_000
MAX_LANGUAGES = 256

_PSEUDO_COUNT = 0.1
_TEXT_CHUNK_BYTES = 4_300_000
_LATTICE_CELLS = 1 << 18
_WORD_START_MARKER = "▁"


class Pieces:
    """A subword vocabulary stored as a byte trie. Includes all 256 single bytes, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        transitions, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def read(cls, path: str) -> "Pieces":
        """Load the regular pieces of a SentencePiece model, ignoring its scores and merge rules."""
        model = SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        return cls(
            [
                piece.replace(_WORD_START_MARKER, " ").encode()
                for piece in model.id_to_piece(ids)
            ]
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, piece ids) for each match length. Matches must end by ``limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            piece_ids = self._piece_at[nodes]
            yield length, starts[piece_ids >= 0], piece_ids[piece_ids >= 0]
            can_extend = (nodes > 0) & (starts + length < limits[starts])
            starts = starts[can_extend]
            nodes = nodes[can_extend]


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    At a position that no piece crosses, the sum over segmentations factorises into the sums on either
    side. The spans between such positions are processed in lockstep, so even a text with no whitespace
    needs only a few vectorised steps.
    """

    def __init__(self, words: pa.Array, vocabulary: Pieces):
        prefixed = pc.binary_join_element_wise("", words, " ")
        sizes = pc.binary_length(prefixed).to_numpy()
        offsets = sizes_to_offsets(sizes)
        data = np.frombuffer(prefixed.buffers()[2], np.uint8, offsets[-1])
        matches = list(vocabulary.matches(data, np.repeat(offsets[1:], sizes)))

        positions = np.arange(len(data))
        match_ends = np.zeros(len(data) + 1, np.int64)
        for length, starts, _ in matches:
            match_ends[starts + 1] = starts + length
        is_span_start = np.maximum.accumulate(match_ends)[:-1] <= positions
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1

        # A span of n bytes has n + 1 states.
        self._entries = span_starts + np.arange(len(span_starts))
        self._exits = np.append(self._entries[1:], len(data) + len(span_starts)) - 1
        self._word_of_stretch = sizes_to_parent_indices(sizes)[span_starts]
        self._steps = []
        for length, starts, pieces in matches:
            depths = starts - span_starts[span_ids[starts]]
            order = np.argsort(
                depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
            )
            depths = depths[order]
            states = (starts + span_ids[starts])[order]
            pieces = pieces[order]
            for start, end in pairwise(run_offsets(depths)):
                self._steps.append(
                    (depths[start], length, states[start:end], pieces[start:end])
                )
        self._steps.sort(key=lambda step: step[0])

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute a (words, languages) log-likelihood matrix from (pieces, languages) log probabilities."""
        span_log_likelihoods = self._forward(log_probabilities)[self._exits]
        return np.add.reduceat(
            span_log_likelihoods, run_offsets(self._word_of_stretch)[:-1]
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under one language's model with the forward-backward algorithm."""
        forward = self._forward(log_probabilities)
        backward = np.full_like(forward, -np.inf)
        counts = np.zeros(len(log_probabilities))
        backward[self._exits] = (
            np.log(word_counts[self._word_of_stretch]) - forward[self._exits]
        )
        for _, length, states, pieces in reversed(self._steps):
            outgoing = log_probabilities[pieces] + backward[states + length]
            backward[states] = _log_add(backward[states], outgoing)
            np.add.at(counts, pieces, np.exp(forward[states] + outgoing))
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full((self._exits[-1] + 1, *log_probabilities.shape[1:]), -np.inf)
        forward[self._entries] = 0
        for _, length, states, pieces in self._steps:
            incoming = forward.take(states, 0) + log_probabilities.take(pieces, 0)
            forward[states + length] = _log_add(
                forward.take(states + length, 0), incoming
            )
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """Unigram log probabilities of shape (pieces, languages). ``MAX_LANGUAGES`` bounds the model size."""

    vocabulary: Pieces
    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its posterior ``score`` under a uniform prior.

        The posterior includes an unknown language with a uniform piece distribution, so text in an unseen
        script scores low. Ties go to the first language in sorted order. The result is ``und`` with score 0
        if the text is null or has no letters, or if the model has no languages.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        return_type = "struct<lang_pred: string, score: double>"
        return make_text_udf(
            spark,
            lambda texts: broadcast_model.value.predict(texts),
            return_type,
            _TEXT_CHUNK_BYTES,
        )(text)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
        if self.languages and len(valid_indices):
            log_likelihoods = self.log_likelihoods(texts.take(valid_indices))
            odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            language_ids[valid_indices] = log_likelihoods[:, :-1].argmax(axis=1)
            scores[valid_indices] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages + 1) log-likelihood matrix. The last column is the unknown language."""
        distinct_words, word_ids, words_per_text = _distinct_lowercase_words(texts)
        log_probs = np.column_stack(
            [
                self.log_probabilities,
                _smoothed_log_probs(np.zeros(len(self.vocabulary))),
            ]
        )
        word_scores = np.empty((len(self.languages) + 1, len(distinct_words)))
        for chunk in chunks(distinct_words, _LATTICE_CELLS // len(word_scores)):
            word_scores[:, chunk] = (
                Lattice(distinct_words[chunk], self.vocabulary)
                .log_likelihoods(log_probs)
                .T
            )
        text_indices = sizes_to_parent_indices(words_per_text)
        return np.column_stack(
            [
                np.bincount(text_indices, scores[word_ids], len(texts))
                for scores in word_scores
            ]
        )


def fit_languages(
    docs: DataFrame,
    vocabulary: Pieces,
    max_docs_per_language: int = MAX_DOCS_PER_LANGUAGE,
    rounds: int = 3,
) -> LanguageModel:
    """Fit a unigram model per language on the full texts of ``docs`` (``doc_id``, ``text``, ``lang``).

    Languages with more than ``max_docs_per_language`` documents are downsampled by hash to about that
    many. Rows with a null text or language are ignored, and duplicate rows are each counted.
    """
    spark = docs.sparkSession
    labelled = docs.select("doc_id", "text", col("lang").cast("string")).where(
        col("lang").isNotNull()
    )
    doc_counts = sorted(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    fractions = [
        (lang, language_id, max_docs_per_language / n_docs)
        for language_id, (lang, n_docs) in enumerate(doc_counts)
    ]
    fractions = create_local_df(
        spark, fractions, "lang string, language long, share double"
    )
    uniform_hash = pmod(document_key(), lit(1 << 40)) / (1 << 40)
    sample = labelled.join(broadcast(fractions), "lang").where(
        uniform_hash < col("share")
    )

    schema = "language long, word string, n long"
    word_counts = map_texts(
        sample.select("language", "text"), _count_words, schema, _TEXT_CHUNK_BYTES
    )
    word_counts = materialize_as_parquet(
        word_counts.groupBy("language", "word").agg(F.sum("n").alias("n")),
        "language-words",
    )

    counts = np.zeros((len(vocabulary), len(doc_counts)))
    model = LanguageModel(
        vocabulary, [lang for lang, _ in doc_counts], _smoothed_log_probs(counts)
    )
    for _ in range(rounds):
        expected = _expected_counts(word_counts, model)
        counts[
            column_to_numpy(expected, "piece"), column_to_numpy(expected, "language")
        ] = column_to_numpy(expected, "n")
        model = LanguageModel(vocabulary, model.languages, _smoothed_log_probs(counts))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``. See ``LanguageModel.identify``.

    Predictions depend only on ``text``. Null and duplicate ids are passed through, and other columns are ignored.
    """
    return docs.select(
        "doc_id", model.identify(docs.sparkSession).alias("found")
    ).select("doc_id", "found.*")


def _distinct_lowercase_words(
    texts: pa.Array,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    return TextBatch(pc.utf8_lower(texts)).distinct_words()


def _count_words(rows: pa.RecordBatch) -> Columns:
    distinct_words, word_ids, words_per_text = _distinct_lowercase_words(rows["text"])
    keys, counts = np.unique(
        np.repeat(column_to_numpy(rows, "language"), words_per_text) << 32 | word_ids,
        return_counts=True,
    )
    return {
        "language": keys >> 32,
        "word": distinct_words.take(keys & 0xFFFFFFFF),
        "n": counts,
    }


def _expected_counts(words: DataFrame, model: LanguageModel) -> pa.Table:
    """Run the E-step and collect the expected counts, with at most one row per language and piece."""
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocabulary = broadcast_model.value.vocabulary
        log_probabilities = broadcast_model.value.log_probabilities
        counts = np.zeros_like(log_probabilities)
        for batch in batches:
            for language in np.unique(column_to_numpy(batch, "language")):
                language_rows = batch.filter(pc.equal(batch["language"], language))
                for chunk in chunks(language_rows["word"], _LATTICE_CELLS):
                    lattice = Lattice(language_rows["word"][chunk], vocabulary)
                    weights = column_to_numpy(language_rows[chunk], "n")
                    counts[:, language] += lattice.expected_counts(
                        log_probabilities[:, language], weights
                    )
        pieces, languages = np.nonzero(counts)
        yield {"language": languages, "piece": pieces, "n": counts[pieces, languages]}

    partial_counts = map_batches(
        words, accumulate_counts, "language long, piece long, n double"
    )
    return (
        partial_counts.groupBy("language", "piece").agg(F.sum("n").alias("n")).toArrow()
    )


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + _PSEUDO_COUNT) / (counts + _PSEUDO_COUNT).sum(axis=0))


def _log_add(log_a: np.ndarray, log_b: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` with functions NumPy vectorises. ``log_a`` may be ``-inf``; ``log_b`` must be finite."""
    return np.maximum(log_a, log_b) + np.log1p(
        np.exp(np.maximum(-abs(log_a - log_b), -50))
    )
