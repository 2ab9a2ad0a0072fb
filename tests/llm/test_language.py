import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dustline.llm import queries
from dustline.llm.language import Lattice, Pieces, fit_languages, identify_languages
from dustline.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sort_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
PIECES = Pieces([b" a", b"ab", b"ba", b"aba", b" bab", "é".encode(), b"aa"])


def iter_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    words = ["abab", "b", "babaé", "aaaaaaaaxaba", "漢"]
    word_counts = np.array([3, 1, 2, 1, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    likelihoods, piece_counts = [], Counter()
    for word, count in zip(words, word_counts):
        segmentations = [
            (path, probabilities[path].prod(axis=0))
            for path in iter_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(path_probs for _, path_probs in segmentations))
        for path, path_probs in segmentations:
            for piece_id in path:
                piece_counts[piece_id] += count * path_probs[0] / likelihoods[-1][0]

    lattice = Lattice(pa.array(words), PIECES)
    log_probs = np.log(probabilities)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(log_probs[:, 0], word_counts) == pytest.approx(
        [piece_counts[n] for n in range(len(PIECES))]
    )


def test_identifies_languages_with_shared_alphabet_and_handles_edge_cases(spark):
    rng = random.Random(8)
    syllables = {"doubled": ["aa", "bb"], "mixed": ["ab", "ba"]}

    def make_text(lang, n_words):
        return " ".join(
            "".join(rng.choices(syllables[lang], k=3)) for _ in range(n_words)
        )

    rows = [(n, make_text(lang, 20), lang) for n in range(60) for lang in syllables] + [
        (*row, None) for row in EDGE_CASE_ROWS
    ]
    train_df = make_documents(
        spark, [*rows, (None, None, "mixed")], LABELLED_SCHEMA
    ).withColumn("language", lit("clash"))
    model = fit_languages(train_df, PIECES, max_docs_per_language=30)
    mostly_mixed = f"{make_text('doubled', 3_000)} {make_text('mixed', 30_000)}"
    test_rows = [
        (1, make_text("doubled", 8).upper()),
        (2, make_text("mixed", 8)),
        (3, mostly_mixed),
        (4, "12 + 3 = 15 ¿"),
    ]
    predictions = identify_languages(
        make_documents(spark, test_rows + EDGE_CASE_ROWS).withColumn("score", lit(7)),
        model,
    ).collect()

    assert len(predictions) == len(test_rows + EDGE_CASE_ROWS)
    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[n].lang_pred for n in (1, 2, 3)] == ["doubled", "mixed", "mixed"]
    assert sort_rows(row for row in predictions if row.lang_pred == "und") == [
        (n, "und", 0) for n in (4, 9001, 9002, 9003)
    ]
    assert all(0.99 < by_id[n].score <= 1 for n in (1, 2, 3))
    # The edge-case rows belong to neither language, so their scores should be near zero.
    assert all(
        0 <= row.score < 0.01 for row in predictions if row.doc_id not in (1, 2, 3)
    )
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = fit_languages(
        make_documents(spark, [(1, "ab", "y"), (2, "ab", "x")], LABELLED_SCHEMA),
        PIECES,
        rounds=1,
    )
    p_x, p_y, p_unknown = np.exp(tied_model.log_likelihoods(pa.array(["ab"]))[0])
    assert p_x == p_y and p_unknown == pytest.approx(
        sum(len(PIECES) ** -len(path) for path in iter_segmentations(b" ab"))
    )
    short_pred, long_pred = tied_model.predict(pa.array(["ab", "ab " * 50])).to_pylist()
    assert short_pred == {
        "lang_pred": "x",
        "score": pytest.approx(p_x / (2 * p_x + p_unknown)),
    }
    assert long_pred == {"lang_pred": "x", "score": 0.5}
    assert math.isclose(np.exp(tied_model.log_probabilities[:, 0]).sum(), 1)
    empty_model = fit_languages(
        make_documents(spark, [], LABELLED_SCHEMA), PIECES, rounds=1
    )
    assert empty_model.predict(pa.array(["ab"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]


def test_query_held_out_accuracy(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    predictions = predictions.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )
