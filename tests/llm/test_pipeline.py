"""End-to-end tests for the corpus pipeline. The languages and the toxic term are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from dustline.runtime.scratch import materialize_as_parquet
from tests.llm.corpus import (
    make_documents,
    random_text,
    replace_random_words,
    vocabulary,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(15)
    words = {"aa": vocabulary(1, 300, "aeiklmn"), "bb": vocabulary(2, 300, "ourstvz")}
    rows = {
        n: (random_text(rng, words[lang], 60), lang)
        for n, lang in enumerate(["aa", "bb"] * 100)
    }
    rows |= {n: (f"{rows[n][0]} grobnik", rows[n][1]) for n in range(100, 140)}
    rows |= {n: (f"{rows[n][0]}\nAll rights reserved.", rows[n][1]) for n in (1, 2, 3)}
    rewrapped_text = (
        rows[5][0].replace(" ", "\n", 1).replace(" ", "\t", 30).replace(" ", "\n", 1)
    )
    rows |= {
        300: rows[4],
        301: (rewrapped_text, "bb"),
        302: (None, None),
        303: ("", "aa"),
        304: ("12 34", "aa"),
    }
    rows |= {
        None: (random_text(rng, words["aa"], 40), "aa"),
        305: (random_text(rng, words["bb"], 20_000), None),
    }
    rows |= {306: (random_text(rng, vocabulary(3, 300, "бвгджзия"), 60), None)}
    records = [
        (n, text, lang, None, text and len(text) or 0)
        for n, (text, lang) in rows.items()
    ]

    path = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents(spark, [*records, records[6]], DOCUMENTS_SCHEMA)
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("n_removed", "key", "score")}
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    make_documents(
        spark, [(n, int(100 <= n < 140)) for n in range(200)], LABELS_SCHEMA
    ).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids_by_stage = dict(
        toxicity=range(100, 140),
        language=[302, 303, 304, 306],
        line_dedup=[300],
        near_duplicates=[6, 301],
    )
    expected = [row.doc_id for row in docs_df.collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, folder), name)
        for doc_id in dropped_ids_by_stage[name]:
            expected.remove(doc_id)
        assert docs_df.dtypes == source_df.dtypes
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            expected, key=str
        )

    retained_rows = docs_df.collect()
    assert [row.doc_id for row in retained_rows if "rights" in row.text] == [1]
    assert all(
        row.n_chars == len(row.text) and row[5:] == ("n_removed", "key", "score")
        for row in retained_rows
    )
    assert {
        piece.doc_id for piece in corpus_pipeline.pack(spark, docs_df, folder).collect()
    } == set(expected)


def test_near_duplicate_with_word_edits_in_long_lines_is_not_packed(spark, tmp_path):
    rng = random.Random(17)
    words = vocabulary(1, 300, "aeiklmn")
    texts = [[random_text(rng, words, 60) for _ in range(6)] for _ in range(30)]
    near_duplicate = [
        *texts[0][:2],
        *(replace_random_words(rng, words, line, 5) for line in texts[0][2:]),
    ]
    rows = [
        (n, text, "aa", None, len(text))
        for n, text in enumerate(map("\n".join, [*texts, near_duplicate]))
    ]
    make_documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_documents(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == set(range(30))


def test_handles_empty_input(spark, tmp_path):
    make_documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_documents(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
