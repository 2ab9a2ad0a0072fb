import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dustline.llm import queries
from dustline.llm.pitman_yor.gibbs import PitmanYorSettings
from dustline.llm.pitman_yor.scoring import score_documents
from dustline.llm.pitman_yor.seating import sample_table_counts
from dustline.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, vocabulary

END_TOKEN = b""


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def bigrams(text):
    return list(itertools.pairwise([END_TOKEN, *tokens(text)]))


def table_count_distribution(customers, weight, discount):
    """Compute the exact table count distribution using the Chinese restaurant process recurrence."""
    pmf = np.array([0.0, 1.0])
    for seated in range(1, customers):
        pmf = np.append(
            pmf * (seated - discount * np.arange(seated + 1)), 0
        ) + weight * np.append(0, pmf)
        pmf /= pmf.sum()
    return pmf


def assert_base_columns(scored, rows, is_training_doc):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in tokens(text)
    )
    total = counts.total()

    def expected_baseline(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id or 0,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            score,
        )

    actual = sorted(
        (r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
        for r in scored
    )
    assert np.array(actual) == pytest.approx(
        np.array(sorted(expected_baseline(*row) for row in rows)), rel=1e-9
    )


@pytest.mark.parametrize(
    ("customers", "weight"), [(2, 0.3), (7, 2.0), (200, 0.01), (200, 15.0)]
)
def test_table_counts_match_exact_distribution(customers, weight):
    samples = sample_table_counts(
        np.full(40_000, customers),
        np.full(40_000, weight),
        0.8,
        np.random.default_rng(0),
    )
    frequencies = np.bincount(samples, minlength=customers + 1) / len(samples)
    assert frequencies == pytest.approx(
        table_count_distribution(customers, weight, 0.8), abs=0.01
    )


@pytest.mark.parametrize("weight", [0.01, 3.0, 100.0, 5000.0])
def test_mean_table_count_matches_expectation_for_many_customers(weight):
    samples = sample_table_counts(
        np.array([0, 1, *[600] * 5_000]),
        np.full(5_002, weight),
        0.8,
        np.random.default_rng(0),
    )
    assert samples[:2].tolist() == [0, 1]
    assert samples[2:].mean() == pytest.approx(
        table_count_distribution(600, weight, 0.8) @ np.arange(601), rel=0.03
    )


def sequential_gibbs(train_texts, texts, settings, sweeps=40):
    """Score texts with a reference Gibbs sampler that removes and reseats one customer at a time."""
    rng = random.Random(0)
    pairs = [pair for text in train_texts for pair in bigrams(text)]
    uniform = 1 / (len({word for _, word in pairs}) + 1)
    seating = {}
    customers = Counter()
    tables = Counter()

    def seating_probs(context, word):
        if context is None:
            discount, strength, base_prob = (
                settings.parent_discount,
                settings.parent_strength,
                uniform,
            )
        else:
            discount, strength, base_prob = (
                settings.discount,
                settings.strength,
                sum(seating_probs(None, word)),
            )
        weights = [size - discount for size in seating.get((context, word), [])]
        weights.append((strength + discount * tables[context]) * base_prob)
        return [weight / (strength + customers[context]) for weight in weights]

    def update_seating(context, word, delta):
        sizes = seating.setdefault((context, word), [])
        weights = seating_probs(context, word) if delta > 0 else sizes
        (table,) = rng.choices(range(len(weights)), weights)
        n_tables_before = len(sizes)
        sizes.append(0)
        sizes[table] += delta
        sizes[:] = filter(None, sizes)
        customers[context] += delta
        tables[context] += len(sizes) - n_tables_before
        if len(sizes) != n_tables_before and context is not None:
            update_seating(None, word, delta)

    prob_sums = Counter()
    for sweep in range(sweeps):
        for pair, delta in itertools.product(pairs, (-1, 1) if sweep else (1,)):
            update_seating(*pair, delta)
        if sweep >= sweeps / 2:
            prob_sums.update(
                {
                    pair: sum(seating_probs(*pair))
                    for text in texts
                    for pair in bigrams(text)
                }
            )
    return [
        sum(math.log10(prob_sums[pair] / (sweeps / 2)) for pair in bigrams(text))
        for text in texts
    ]


def test_sharded_sampler_matches_sequential_sampler(spark):
    rng = random.Random(14)
    words = vocabulary(14, 120)
    transitions = {word: rng.choices(words, k=4) for word in words}

    def generate_text():
        chain = [rng.choice(words)]
        for _ in range(25):
            chain.append(rng.choice(transitions[chain[-1]]))
        return " ".join(chain) + " very" * 12

    rows = [(n, generate_text()) for n in range(100)] + [
        (100, " ".join(rng.choices(words, k=30))),
        (101, "never seen"),
    ]
    settings = PitmanYorSettings(
        strength=2.0, burn_in=4, samples=4, tokens_per_shard=300
    )
    scored = sorted(
        score_documents(
            make_documents(spark, rows), col("doc_id") < 80, settings
        ).collect()
    )
    texts = [text for _, text in rows]
    assert [row.score for row in scored] == pytest.approx(
        sequential_gibbs(texts[:80], texts, settings), rel=0.03
    )
    assert (
        max(row.perplexity for row in scored[80:100])
        < 10
        < 100
        < scored[100].perplexity
    )
    assert_base_columns(scored, rows, lambda doc_id: doc_id < 80)


def test_scores_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "THE very ÜNÏ Ünï"), (2, "the same " * 40_000)]
    docs = make_documents(spark, rows).withColumns(
        {"learn": lit("clash"), "key": lit(0)}
    )
    settings = PitmanYorSettings(burn_in=0, samples=1, tokens_per_shard=2_000)
    scored = score_documents(docs, col("doc_id") != 1, settings, waves=1).collect()
    assert_base_columns(scored, rows, lambda doc_id: doc_id not in (None, 1))
    assert all(-math.inf < row.score < 0 for row in scored)


def test_empty_input_and_empty_training_set(spark):
    settings = PitmanYorSettings(burn_in=0, samples=1)
    assert (
        score_documents(make_documents(spark, []), lit(True), settings).collect() == []
    )
    assert score_documents(
        make_documents(spark, [(1, "a b")]), lit(False), settings
    ).collect() == [(1, 3, 0, 0, 0, 0, 1)]


def test_query_outperforms_baseline_on_held_out_text(spark, medium_dir):
    scored = queries.language_model_scores(spark, medium_dir).collect()
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    assert_base_columns(
        scored, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2
    )
    held_out = [row for row in scored if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9
