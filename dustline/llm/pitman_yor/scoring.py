"""Document scoring with the Pitman-Yor bigram model, averaging token probabilities over Gibbs samples."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dustline.llm.pitman_yor import parcels
from dustline.llm.pitman_yor.gibbs import (
    Chain,
    ParentTotals,
    PitmanYorSettings,
    sample_seatings,
)
from dustline.llm.pitman_yor.layout import CHUNK_BYTES, Layout
from dustline.llm.pitman_yor.parcels import Arrays
from dustline.llm.support.arrays import run_offsets
from dustline.llm.support.batches import (
    Columns,
    document_key,
    map_texts,
    column_to_numpy,
)
from dustline.runtime.scratch import broadcast_if_small, materialize_as_parquet
from dustline.runtime.session import session_settings

# Log probabilities are summed in fixed point, as integer multiples of this unit, so the sums are exact.
_UNIT = 2.0**-32
_SUM_COLUMNS = ("n_tokens", "n_known", "base", "model")

# Every step is materialized, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    model: PitmanYorSettings = PitmanYorSettings(),
    waves: int = 2,
) -> DataFrame:
    """Fit the model on the rows of ``docs`` (``doc_id``, ``text``) matching ``train_filter``, and score all rows.

    Text is ASCII-lowercased, split on ASCII whitespace, and terminated with an end-of-text token.
    Returns, for each row:

    - ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``train_tokens`` (total training tokens);
    - ``base_score``: the log10 probability of the text under a unigram baseline with add-one smoothing;
    - ``score``: the log10 probability under the model, with each token's probability averaged over the samples;
    - ``perplexity``: ``10 ** (-score / n_tokens)``.

    A null or empty text has only the end-of-text token. Duplicate rows each count in training and are
    each scored. Null ids are passed through, a null ``train_filter`` is treated as false, and other columns
    are ignored. If the training set is empty, every token maps to the unknown word and scores are 0.

    Shards are scored in ``waves`` passes. More passes mean more scans of the texts but less scratch disk.
    """
    spark = docs.sparkSession
    is_training = coalesce(train_filter, lit(False)).alias("learn")
    texts = docs.select("doc_id", document_key().alias("key"), "text", is_training)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        layout = spark.sparkContext.broadcast(
            Layout.plan(texts, model.tokens_per_shard)
        )
        chain = sample_seatings(texts, layout, model)
        waves = min(waves, layout.value.n_shards)
        partial_scores = [
            materialize_as_parquet(
                _score_wave(texts, layout, chain, model, wave, waves), "scores"
            )
            for wave in range(waves)
        ]

    doc_keys = materialize_as_parquet(texts.select("doc_id", "key"), "documents")
    totals = (
        reduce(DataFrame.union, partial_scores)
        .groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    # Duplicate rows share a key and were summed together, so divide by the row count per key.
    totals = totals.join(doc_keys.groupBy("key").count(), "key")
    n_tokens, n_known, base_score, score = (
        col(name) / col("count") for name in _SUM_COLUMNS
    )
    return doc_keys.join(totals, "key").select(
        "doc_id",
        n_tokens.cast("long").alias("n_tokens"),
        n_known.cast("long").alias("n_known"),
        lit(int(chain.samples[-1][1].tokens)).cast("long").alias("train_tokens"),
        (base_score * _UNIT).alias("base_score"),
        (score * _UNIT).alias("score"),
        F.pow(lit(10.0), -score * _UNIT / n_tokens).alias("perplexity"),
    )


def _score_wave(
    texts: DataFrame,
    layout: Broadcast[Layout],
    chain: Chain,
    model: PitmanYorSettings,
    wave: int,
    waves: int,
) -> DataFrame:
    """Compute partial document scores for the shards assigned to one pass.

    Skewed shards are salted: their model state is replicated for each ``lane`` value, and their tokens
    are split across the replicas.
    """
    state = chain.counts.where(col("kind") != "load")
    for sample_index, (sample, _) in enumerate(chain.samples):
        sample = sample.where(col("kind").isin("seating", "totals"))
        state = state.union(
            sample.withColumn("kind", concat("kind", lit(f" {sample_index}")))
        )
    tokens = map_texts(
        texts.select("key", "text"),
        partial(_partition_tokens, layout, wave, waves),
        parcels.MESSAGE_SCHEMA,
        CHUNK_BYTES,
    )

    n_salts = ceil(col("amount") / (2 * model.tokens_per_shard)).alias("n_lanes")
    salt_counts = broadcast_if_small(
        chain.counts.where(col("kind") == "load").select("shard", n_salts)
    )
    state = state.where(col("shard") % waves == wave).join(salt_counts, "shard")
    state = state.withColumn("lane", explode(sequence(lit(0), col("n_lanes") - 1)))
    tokens = tokens.join(salt_counts, "shard").withColumn(
        "lane", pmod(xxhash64("payload"), "n_lanes")
    )

    messages = state.withColumn("is_text", lit(False)).union(
        tokens.withColumn("is_text", lit(True))
    )
    score_func = partial(
        _score_shard,
        layout,
        model,
        [parent_totals for _, parent_totals in chain.samples],
    )
    partial_scores = parcels.map_shards(
        messages, score_func, by=("shard", "lane"), order="is_text"
    )
    return parcels.map_shards(
        partial_scores,
        _sum_partial_scores,
        ", ".join(["key long", *(f"{name} double" for name in _SUM_COLUMNS)]),
    )


def _partition_tokens(
    layout: Broadcast[Layout], wave: int, waves: int, rows: pa.RecordBatch
) -> Columns:
    contexts, words, tokens_per_text = layout.value.bigrams(rows["text"])
    shards = layout.value.shard_of_pair(contexts, words)
    doc_keys = np.repeat(column_to_numpy(rows, "key"), tokens_per_text)
    selected = np.flatnonzero(shards % waves == wave)
    return parcels.pack_by_shard(
        "tokens",
        shards[selected],
        key=doc_keys[selected],
        context=contexts[selected],
        word=words[selected],
    )


def _score_shard(
    layout: Broadcast[Layout],
    model: PitmanYorSettings,
    parents: list[ParentTotals],
    _shard: int,
    inbox: Iterator[tuple[str, bytes]],
) -> Iterator[Columns]:
    """Load the shard's model state, which must come first in ``inbox``, then score its tokens in batches.

    A document has a partial score in nearly every shard, up to one per token, so these are also packed
    into messages to reduce shuffle size.
    """
    message_groups = groupby(inbox, lambda message: message[0] == "tokens")
    predictor = _Predictor(
        model, parents, parcels.unpack_by_kind(next(message_groups)[1])
    )
    for tokens in parcels.unpack_in_batches(
        message for _, group in message_groups for message in group
    ):
        counts, model_probs = predictor.predict(tokens["context"], tokens["word"])
        baseline_probs = (counts + 1) / (
            parents[-1].tokens + parents[-1].known_words + 1
        )
        token_metrics = (
            np.ones(len(counts)),
            counts > 0,
            np.log10(baseline_probs) / _UNIT,
            np.log10(model_probs) / _UNIT,
        )
        doc_starts = run_offsets(tokens["key"])[:-1]
        sums = {
            name: np.add.reduceat(np.rint(values).astype(np.int64), doc_starts)
            for name, values in zip(_SUM_COLUMNS, token_metrics)
        }
        doc_keys = tokens["key"][doc_starts]
        yield parcels.pack_by_shard(
            "sums", layout.value.shard_of(doc_keys), key=doc_keys, **sums
        )


def _sum_partial_scores(
    _shard: int, inbox: Iterator[tuple[str, bytes]]
) -> Iterator[Columns]:
    for partial_scores in parcels.unpack_in_batches(inbox):
        group_ids, doc_keys = pd.factorize(partial_scores["key"])
        yield {
            "key": doc_keys,
            **{
                name: np.bincount(group_ids, partial_scores[name])
                for name in _SUM_COLUMNS
            },
        }


class _Predictor:
    """Computes predictive probabilities for the bigrams in one shard."""

    def __init__(
        self,
        model: PitmanYorSettings,
        parents: list[ParentTotals],
        shard_state: dict[str, Arrays],
    ):
        self._slots = pd.Index(shard_state["words"]["code"])
        singleton_pairs = shard_state["single"]
        repeated_pairs = shard_state["repeated"]
        pair_keys = [
            self._pair_keys(pairs["context"], pairs["dish"])
            for pairs in (singleton_pairs, repeated_pairs)
        ]
        self._pairs = pd.Index(np.concatenate(pair_keys))
        mean_tables = np.mean(
            [shard_state[f"seating {i}"]["tables"] for i in range(len(parents))], axis=0
        )
        discounted_singletons = np.full(len(pair_keys[0]), 1 - model.discount)
        # The trailing zero is the discounted count for unseen bigrams, whose lookup returns index -1.
        self._seated = np.concatenate(
            [
                discounted_singletons,
                repeated_pairs["customers"] - model.discount * mean_tables,
                [0],
            ]
        )

        self._openings, self._from_parent = np.empty(
            (2, len(parents), len(self._slots))
        )
        self._counts = np.empty(len(self._slots), np.int64)
        self._strength = model.strength
        for sample_index, parent_totals in enumerate(parents):
            totals = shard_state[f"totals {sample_index}"]
            uniform_mass = (
                model.parent_strength + model.parent_discount * parent_totals.tables
            ) / (parent_totals.known_words + 1)
            discounted_counts = (
                totals["parent_customers"]
                - model.parent_discount * totals["parent_tables"]
            )
            self._from_parent[sample_index, totals["slot"]] = (
                discounted_counts + uniform_mass
            ) / (model.parent_strength + parent_totals.customers)
            self._openings[sample_index, totals["slot"]] = (
                model.strength + model.discount * totals["tables"]
            )
            self._counts[totals["slot"]] = totals["count"]

    def predict(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's training count and its probability given its context."""
        contexts = self._slots.get_indexer(contexts)
        words = self._slots.get_indexer(words)
        discounted_counts = self._seated[
            self._pairs.get_indexer(self._pair_keys(contexts, words))
        ]
        backoff_mass = (self._openings[:, contexts] * self._from_parent[:, words]).mean(
            axis=0
        )
        # A token's count as a context equals its unigram count: every word is followed by another token,
        # and the end-of-text token is the initial context once per text.
        return self._counts[words], (discounted_counts + backoff_mass) / (
            self._strength + self._counts[contexts]
        )

    def _pair_keys(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return contexts.astype(np.int64) * len(self._slots) + words
