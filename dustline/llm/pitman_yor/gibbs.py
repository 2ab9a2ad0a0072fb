"""Distributed blocked Gibbs sampler for a hierarchical Pitman-Yor bigram model.

In Chinese restaurant process terms, each context is a restaurant, each word is a dish, and each bigram
occurrence is a customer. The parent restaurant models the unigram distribution.

Two auxiliary variables make the dishes conditionally independent, so all shards can be sampled in
parallel: the parent's word distribution (``mass``), and a gamma-distributed new-table rate per restaurant
(``appetite``). Each sweep has two stages, each preceded by a shuffle:

1. Each shard resamples its bigram table counts and sends per-word totals to the shard that owns the word.
2. Each owning shard aggregates the totals, resamples its words' parent table counts, samples the
   auxiliary variables, and sends the results back to the source shards.

A bigram that occurs once always has one table, so sweeps only read the repeated bigrams.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dustline.llm.pitman_yor import parcels
from dustline.llm.pitman_yor.layout import CHUNK_BYTES, Layout
from dustline.llm.pitman_yor.parcels import Arrays
from dustline.llm.pitman_yor.seating import sample_table_counts
from dustline.llm.support.arrays import sum_by_group
from dustline.llm.support.batches import Columns, map_texts, column_to_numpy
from dustline.runtime.scratch import materialize_as_parquet

_MESSAGES_PER_MERGE = 4096


@dataclass(frozen=True)
class PitmanYorSettings:
    """Hyperparameters of the context and parent priors, and sampler settings."""

    discount: float = 0.8
    strength: float = 20.0
    parent_discount: float = 0.7
    parent_strength: float = 20.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    tokens_per_shard: int = 2_000_000


@dataclass(frozen=True)
class ParentTotals:
    """Aggregate statistics of the parent restaurant after a sweep."""

    customers: float = 0
    tables: float = 0
    known_words: float = 0
    tokens: float = 0
    drawn_mass: float = 0


@dataclass(frozen=True)
class Chain:
    """Message DataFrames for the bigram counts and for each retained sample, paired with its parent totals."""

    counts: DataFrame
    samples: list[tuple[DataFrame, ParentTotals]]


def sample_seatings(
    texts: DataFrame, layout: Broadcast[Layout], model: PitmanYorSettings
) -> Chain:
    """Run the Gibbs sampler on ``texts`` (``text``, ``learn``).

    Rows where ``learn`` is false add no training counts, but their words are still indexed in the shards.
    """
    pair_messages = map_texts(
        texts.select("text", "learn"),
        partial(_partition_pairs, layout),
        parcels.MESSAGE_SCHEMA,
        CHUNK_BYTES,
    )
    counts = materialize_as_parquet(
        parcels.map_shards(pair_messages, _build_shard), "bigrams"
    )
    static_messages = counts.where(col("kind").isin("words", "repeated"))

    history = []
    for iteration in range(1 + model.burn_in + model.samples):
        prev_state, parent_totals = history[-1] if history else (None, None)
        messages = (
            static_messages
            if prev_state is None
            else static_messages.union(prev_state.where(col("kind") == "draws"))
        )
        sweep = _GibbsSweep(model, layout, iteration, parent_totals)
        state = materialize_as_parquet(
            parcels.map_shards(
                parcels.map_shards(messages, sweep.reseat_pairs), sweep.reseat_words
            ),
            "seating",
        )
        totals = (
            state.where(col("amount").isNotNull()).groupBy("kind").agg(F.sum("amount"))
        )
        history.append((state, ParentTotals(**dict(totals.collect()))))
    return Chain(counts, history[-model.samples :])


def _aggregate_pairs(
    contexts: np.ndarray, words: np.ndarray, **value_columns: np.ndarray
) -> Arrays:
    indices, codes = pd.factorize(np.concatenate([contexts, words]))
    indices = indices[: len(words)] * len(codes) + indices[len(words) :]
    group_ids, pair_keys = pd.factorize(indices)
    sums = {
        name: sum_by_group(group_ids, values, len(pair_keys))
        for name, values in value_columns.items()
    }
    return {
        "contexts": codes[pair_keys // len(codes)],
        "words": codes[pair_keys % len(codes)],
        **sums,
    }


def _partition_pairs(layout: Broadcast[Layout], rows: pa.RecordBatch) -> Columns:
    contexts, words, tokens_per_text = layout.value.bigrams(rows["text"])
    is_training = np.repeat(column_to_numpy(rows, "learn"), tokens_per_text)
    pairs = _aggregate_pairs(
        contexts, words, customers=is_training, tokens=np.ones(len(words))
    )
    return parcels.pack_by_shard(
        "pairs", layout.value.shard_of_pair(pairs["contexts"], pairs["words"]), **pairs
    )


def _build_shard(shard: int, inbox: Iterable[tuple[str, bytes]]) -> Iterator[Columns]:
    """Merge partial counts into the shard's sorted vocabulary and its bigrams, sorted by vocabulary index."""
    pairs = dict.fromkeys(
        ("contexts", "words", "customers", "tokens"), np.empty(0, np.int64)
    )
    for message_batch in batched(inbox, _MESSAGES_PER_MERGE):
        new_pairs = parcels.unpack(payload for _, payload in message_batch)
        pairs = _aggregate_pairs(
            **{
                name: np.append(pairs.pop(name), new_pairs.pop(name))
                for name in list(pairs)
            }
        )
    vocab_indices, codes = pd.factorize(
        np.concatenate([pairs.pop("contexts"), pairs.pop("words")]), sort=True
    )
    contexts, words = vocab_indices.reshape(2, -1)
    order = np.argsort(contexts * len(codes) + words)
    contexts = contexts[order].astype("i4")
    words = words[order].astype("i4")
    customers = pairs["customers"][order]

    is_singleton = customers == 1
    is_repeated = customers > 1
    yield parcels.pack_for_shard(
        "single", shard, context=contexts[is_singleton], dish=words[is_singleton]
    )
    yield parcels.pack_for_shard(
        "repeated",
        shard,
        context=contexts[is_repeated],
        dish=words[is_repeated],
        customers=customers[is_repeated],
    )
    yield parcels.pack_for_shard(
        "words",
        shard,
        code=codes,
        served=sum_by_group(words, customers, len(codes)),
        single_as_dish=np.bincount(words[is_singleton], minlength=len(codes)),
        single_as_context=np.bincount(contexts[is_singleton], minlength=len(codes)),
    )
    yield parcels.pack_scalars(shard, load=pairs["tokens"].sum())


class _GibbsSweep:
    """One Gibbs iteration. The first has no auxiliary variables and sets table counts to customers ** discount."""

    def __init__(
        self,
        model: PitmanYorSettings,
        layout: Broadcast[Layout],
        number: int,
        parent_totals: ParentTotals | None,
    ):
        self.model = model
        self.layout = layout
        self.number = number
        self.parent = parent_totals
        if parent_totals is not None:
            rng = np.random.default_rng([model.seed, number])
            new_table_weight = (
                model.parent_strength + model.parent_discount * parent_totals.tables
            )
            self.unseated_mass = rng.gamma(new_table_weight)
            self.parent_appetite = rng.gamma(
                new_table_weight / model.parent_discount, model.parent_discount
            )

    def reseat_pairs(
        self, shard: int, inbox: Iterable[tuple[str, bytes]]
    ) -> Iterator[Columns]:
        messages = parcels.unpack_by_kind(inbox)
        discount = self.model.discount
        words = messages["words"]
        pairs = messages["repeated"]
        vocab_size = len(words["code"])
        if self.parent is None:
            tables = _initial_table_counts(pairs["customers"], discount)
        else:
            new_table_rate, mass = np.zeros((2, vocab_size))
            draws = messages["draws"]
            new_table_rate[draws["slot"]], mass[draws["slot"]] = (
                draws["appetite"],
                draws["mass"],
            )
            mass += self.unseated_mass / (self.parent.known_words + 1)
            weights = new_table_rate[pairs["context"]] * mass[pairs["dish"]]
            weights /= self.parent.drawn_mass + self.unseated_mass
            tables = sample_table_counts(
                pairs["customers"], weights, discount, self._random(shard, half=1)
            )

        yield parcels.pack_for_shard("seating", shard, tables=tables)
        yield parcels.pack_by_shard(
            "reports",
            self.layout.value.shard_of(words["code"]),
            code=words["code"],
            sender=np.full(vocab_size, shard),
            slot=np.arange(vocab_size, dtype="i4"),
            served=words["served"],
            as_dish=words["single_as_dish"]
            + sum_by_group(pairs["dish"], tables, vocab_size),
            as_context=words["single_as_context"]
            + sum_by_group(pairs["context"], tables, vocab_size),
            needs_draws=np.bincount(
                np.append(pairs["context"], pairs["dish"]), minlength=vocab_size
            )
            > 0,
        )

    def reseat_words(
        self, shard: int, inbox: Iterable[tuple[str, bytes]]
    ) -> Iterator[Columns]:
        messages = parcels.unpack_by_kind(inbox)
        model = self.model
        rng = self._random(shard, half=2)
        if "seating" in messages:
            yield parcels.pack_for_shard("seating", shard, **messages["seating"])
            empty = np.empty(0, "f4")
            yield parcels.pack_for_shard(
                "draws", shard, slot=np.empty(0, "i4"), appetite=empty, mass=empty
            )
        if "reports" not in messages:
            return
        reports = messages["reports"]
        word_indices, codes = pd.factorize(reports["code"], sort=True)
        word_counts, parent_customers, tables = (
            sum_by_group(word_indices, reports[name], len(codes))
            for name in ("served", "as_dish", "as_context")
        )
        if self.parent is None:
            parent_tables = _initial_table_counts(
                parent_customers, model.parent_discount
            )
        else:
            weights = np.full(
                len(codes), self.parent_appetite / (self.parent.known_words + 1)
            )
            parent_tables = sample_table_counts(
                parent_customers, weights, model.parent_discount, rng
            )
        mass = rng.gamma(
            parent_customers - model.parent_discount * parent_tables
        ).astype("f4")
        new_table_rate = rng.gamma(
            model.strength / model.discount + tables, model.discount
        ).astype("f4")

        source_shards = reports["sender"]
        slots = reports["slot"]
        needs_draws = reports["needs_draws"]
        draw_indices = word_indices[needs_draws]
        yield parcels.pack_by_shard(
            "draws",
            source_shards[needs_draws],
            slot=slots[needs_draws],
            appetite=new_table_rate[draw_indices],
            mass=mass[draw_indices],
        )
        if self.number > model.burn_in:
            yield parcels.pack_by_shard(
                "totals",
                source_shards,
                slot=slots,
                count=word_counts[word_indices],
                tables=tables[word_indices],
                parent_customers=parent_customers[word_indices],
                parent_tables=parent_tables[word_indices],
            )
        yield parcels.pack_scalars(
            shard,
            customers=parent_customers.sum(),
            tables=parent_tables.sum(),
            known_words=np.count_nonzero(word_counts),
            tokens=word_counts.sum(),
            drawn_mass=mass.sum(dtype=float),
        )

    def _random(self, shard: int, half: int) -> np.random.Generator:
        """Return an RNG seeded by iteration, stage and shard, so that task retries are deterministic."""
        return np.random.default_rng([self.model.seed, self.number, half, shard])


def _initial_table_counts(customers: np.ndarray, discount: float) -> np.ndarray:
    return (customers**discount).astype(np.int64)
