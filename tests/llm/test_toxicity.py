"""Tests for the toxicity classifier, using made-up words as insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from dustline.llm import queries, toxicity
from dustline.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text, vocabulary

LABELS_SCHEMA = "doc_id long, toxic int"
WORDS = [*vocabulary(6, 150), "you", "lout"]


@pytest.fixture(scope="module")
def rows():
    """Generate documents, 25% of which contain a toxic word or a toxic skip-gram of two benign words."""
    rng = random.Random(6)

    def generate_text(doc_id):
        insult = rng.choice(
            ["Grobnik!", "snarfle", f"you {rng.choice(WORDS)} lout"]
        ) * (doc_id % 4 == 0)
        return f"{random_text(rng, WORDS, rng.randint(3, 40))} {insult} {random_text(rng, WORDS, 5)}"

    return [(doc_id, generate_text(doc_id)) for doc_id in range(1600)]


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [(n, int(n % 4 == 0)) for n in range(1200)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
        (9004, 0),
        (9005, 0),
        (77_777, 1),
    ]
    docs = make_documents(spark, rows + EDGE_CASE_ROWS).withColumn("toxic", lit(1))
    return toxicity.fit_toxicity(
        docs, make_documents(spark, labels, LABELS_SCHEMA), examples_per_learner=700
    )


def test_model_is_sparse_and_accurate_on_held_out_data(spark, rows, model):
    scored = toxicity.score_toxicity(
        make_documents(spark, rows[1200:]), model
    ).collect()
    assert np.mean([row.predicted == (row.doc_id % 4 == 0) for row in scored]) > 0.98
    distinct_features = np.unique(
        toxicity.extract_hashed_features(pa.array([text for _, text in rows]))[1]
    )
    assert len(model.weights) < len(distinct_features) / 100


def test_scores_edge_case_rows_and_detects_trailing_insult(spark, model):
    long_text = random_text(random.Random(7), WORDS[:-2], 50_000)
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, long_text), (2, f"{long_text} grobnik")]
    ).withColumn("score", lit("clash"))
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.doc_id for row in scored if row.predicted] == [2]
    bias_only_score = pytest.approx(1 / (1 + np.exp(-model.bias)))
    assert [row.score for row in scored if row.doc_id in (9001, 9002)] == [
        bias_only_score,
        bias_only_score,
    ]


def test_features_do_not_cross_document_boundaries():
    texts = ["one two", "", "Three, two one two"]
    doc_indices, features = toxicity.extract_hashed_features(pa.array(texts))
    assert np.bincount(doc_indices).tolist() == [2 + 1, 0, 3 + 1 + 3 + 2]
    for index, text in enumerate(texts):
        assert (
            features[doc_indices == index].tolist()
            == toxicity.extract_hashed_features(pa.array([text]))[1].tolist()
        )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, rows):
    labels = make_documents(
        spark, [(n, int(n % 4 == 0)) for n in range(1600)], LABELS_SCHEMA
    )
    input_dfs = (make_documents(spark, rows, partitions=n) for n in (1, 5))
    first_model, second_model = (
        toxicity.fit_toxicity(docs, labels, max_examples=200) for docs in input_dfs
    )
    assert first_model.weights.tolist() == second_model.weights.tolist()
    assert (
        len(
            toxicity.fit_toxicity(
                make_documents(spark, rows), labels, max_examples=1
            ).weights
        )
        == 0
    )


def test_empty_tables(spark, model):
    assert toxicity.score_toxicity(make_documents(spark, []), model).collect() == []
    untrained = toxicity.fit_toxicity(
        make_documents(spark, EDGE_CASE_ROWS), make_documents(spark, [], LABELS_SCHEMA)
    )
    assert {
        row.score
        for row in toxicity.score_toxicity(
            make_documents(spark, EDGE_CASE_ROWS), untrained
        ).collect()
    } == {0}


def test_query_does_not_train_on_held_out_labels(spark, medium_dir, tmp_path):
    labels = read_table(spark, medium_dir, "labels")
    flipped = when(queries.in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored = sorted(queries.toxicity_scores(spark, medium_dir).collect())
    assert scored == sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    true_labels = dict(labels.select("doc_id", "toxic").collect())
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in scored
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.9
    )
