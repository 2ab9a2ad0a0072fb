"""A toxicity classifier: FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

Per-feature learning rates let the model learn a rare slur from a few occurrences while the weights of
common words converge, and the L1 penalty keeps nearly all weights at exactly zero (McMahan et al. 2013).
The non-zero weights are broadcast, so scoring is a single scan with no shuffle.

Weights are constrained to be non-negative and features are not length-normalized, so surrounding an
insult with harmless text does not lower its score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from dustline.llm.support.arrays import GOLDEN_RATIO_64, mix64, run_offsets
from dustline.llm.support.batches import (
    chunks,
    column_to_numpy,
    configure_session,
    make_text_udf,
    text_or_empty,
)
from dustline.llm.support.text import ALPHANUMERIC, TextBatch
from dustline.runtime.memory import release_memory
from dustline.runtime.scratch import broadcast_if_small

MAX_EXAMPLES = 40_000
EXAMPLES_PER_LEARNER = 5_000

# Unigrams and word pairs hash into separate halves, so the far more numerous pairs cannot collide with unigrams.
_HALF_BITS = 21
N_FEATURES = 2 << _HALF_BITS
_STEM_BYTES = (4, 5, 6, 7, 8)
_PAIR_DISTANCES = (1, 2)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 6


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model that stores only its non-zero weights, at most ``N_FEATURES`` of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or empty texts are scored on the bias alone."""
        model_bc = spark.sparkContext.broadcast(
            ToxicityModel(self.features, self.weights, self.bias)
        )
        return make_text_udf(
            spark, lambda texts: pa.array(model_bc.value.probabilities(texts)), "double"
        )(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_indices, features = extract_hashed_features(texts, self._is_weighted)
        weights = self.weights[np.searchsorted(self.features, features)]
        return _sigmoid(self.bias + np.bincount(text_indices, weights, len(texts)))

    @cached_property
    def _is_weighted(self) -> np.ndarray:
        mask = np.zeros(N_FEATURES, bool)
        mask[self.features] = True
        return mask


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    max_examples: int = MAX_EXAMPLES,
    examples_per_learner: int = EXAMPLES_PER_LEARNER,
) -> ToxicityModel:
    """Train on the full texts of ``docs`` (``doc_id``, ``text``) with a 0 or 1 ``toxic`` label in ``labels``.

    At most ``max_examples`` labelled documents are sampled by id hash. They are sharded across
    learners that train in parallel, and the learners' weights are averaged.

    Null labels and ids are ignored. An id with multiple labels is toxic if any label is positive, and an id
    with multiple texts uses the one that sorts first. With no examples, every text scores close to zero.
    """
    configure_session(docs.sparkSession)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
    )
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = broadcast_if_small(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    n_examples = sample.count()

    def train_shard(shard: pa.Table) -> pa.Table:
        order = np.argsort(column_to_numpy(shard, "doc_id"))
        features = [
            doc_features
            for texts in shard["text"].chunks
            for doc_features in _iter_feature_lists(texts)
        ]
        active, weights = _train_ftrl(
            [features[i] for i in order],
            column_to_numpy(shard, "toxic")[order],
            settings,
        )
        features.clear()
        release_memory()
        return pa.table(
            {"feature": active, "weight": weights * len(shard) / n_examples}
        )

    texts = docs.select("doc_id", text_or_empty()).join(sample, "doc_id")
    examples = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    n_learners = max(1, math.ceil(n_examples / examples_per_learner))
    shards = examples.withColumn("learner", pmod(F.hash("doc_id"), lit(n_learners)))
    shards = shards.repartitionById(n_learners, "learner").groupBy("learner")
    shards = shards.applyInArrow(train_shard, "feature long, weight double")
    averaged = (
        shards.groupBy("feature")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
        .sort_by("feature")
    )
    features = column_to_numpy(averaged, "feature")
    weights = column_to_numpy(averaged, "weight")
    is_bias = features == N_FEATURES
    bias = weights[is_bias].sum() if n_examples else -math.inf
    return ToxicityModel(features[~is_bias], weights[~is_bias], float(bias))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row of ``docs``.

    Only ``text`` is scored. Null and duplicate ids are passed through, and other columns are ignored.
    """
    scored = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``(text index, feature)`` pairs, optionally filtered by ``feature_mask``.

    Features are lowercased unigrams, their prefixes (used as stems so that inflections share weights),
    bigrams, and skip-grams with a one-word gap.
    """
    batch = TextBatch(pc.utf8_lower(texts))
    words = batch.words(ALPHANUMERIC)
    text_indices = words.owners
    hashes = batch.hashes(words.starts, words.ends)
    keys = []

    def add_features(
        row_indices: np.ndarray, feature_hashes: np.ndarray, namespace: int
    ) -> None:
        features = (feature_hashes >> (64 - _HALF_BITS)).view(np.int64) + (
            namespace << _HALF_BITS
        )
        selected = slice(None) if feature_mask is None else feature_mask[features]
        keys.append(row_indices[selected] * N_FEATURES + features[selected])

    add_features(text_indices, hashes, 0)
    for size in _STEM_BYTES:
        is_longer = words.ends - words.starts > size
        add_features(
            text_indices[is_longer],
            batch.hashes(words.starts[is_longer], words.starts[is_longer] + size),
            0,
        )
    for distance in _PAIR_DISTANCES:
        same_text = text_indices[distance:] == text_indices[:-distance]
        pair_hashes = mix64(
            hashes[:-distance] * GOLDEN_RATIO_64 + hashes[distance:] + distance
        )
        add_features(text_indices[distance:][same_text], pair_hashes[same_text], 1)
    keys = np.sort(np.concatenate(keys))
    return np.divmod(keys[run_offsets(keys)[:-1]], N_FEATURES)


def _iter_feature_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the feature indices of each text, with the bias index appended."""
    for chunk in chunks(texts):
        text_indices, features = extract_hashed_features(texts[chunk])
        split_points = np.searchsorted(
            text_indices, np.arange(1, chunk.stop - chunk.start)
        )
        yield from (
            np.append(indices, N_FEATURES).astype(np.int32)
            for indices in np.split(features, split_points)
        )


def _train_ftrl(
    examples: list[np.ndarray], y: np.ndarray, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit FTRL and return the active features and weights. The last is the bias, unregularized and unconstrained."""
    z_accum, grad_norms = np.zeros((2, N_FEATURES + 1), np.float32)

    def compute_weights(z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        numerator = np.maximum(-z - settings.l1, 0)
        numerator[-1] = -z[-1]
        return numerator / ((settings.beta + norms) / settings.alpha + settings.l2)

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for i in rng.permutation(len(examples)):
            features = examples[i].astype(np.intp)
            z, norms = z_accum[features], grad_norms[features]
            weights = compute_weights(z, norms)
            gradient = _sigmoid(weights.sum()) - y[i]
            new_norms = np.sqrt(norms**2 + gradient**2)
            z_accum[features] = (
                z + gradient - (new_norms - norms) / settings.alpha * weights
            )
            grad_norms[features] = new_norms
    active = np.append(np.flatnonzero(z_accum[:-1] < -settings.l1), N_FEATURES)
    return active, compute_weights(z_accum[active], grad_norms[active]).astype(
        np.float64
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
