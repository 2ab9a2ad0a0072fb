import itertools
import random

import pytest
from pyspark.sql.functions import lit

from dustline.llm import queries
from dustline.llm.jaccard_join import (
    ChosenPathSettings,
    drop_near_duplicates,
    link_documents,
)
from dustline.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    summarize_components,
    random_text,
    vocabulary,
)

WORDS = vocabulary(9, 3000)


def brute_force_dedup(rows):
    def get_shingles(text):
        words = (text or "").lower().encode().split()
        return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}

    pairs = itertools.combinations(enumerate(get_shingles(text) for _, text in rows), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    return summarize_components([row[0] for row in rows], edges)


def collect_dedup_results(linked_df):
    return sort_rows(
        linked_df.select("doc_id", "n_links", "class_id", "kept").collect()
    )


def apply_word_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


@pytest.mark.parametrize(
    "settings",
    [ChosenPathSettings(), ChosenPathSettings(small_bucket=4, block_nodes=16)],
)
def test_links_match_brute_force_on_dense_clusters_chains_and_edge_cases(
    spark, settings
):
    rng = random.Random(9)
    base_text = random_text(rng, WORDS, 150)
    prefix = random_text(rng, WORDS, 60)
    long_text = random_text(rng, WORDS, 30_000)
    texts = [apply_word_edits(rng, base_text, rng.randint(0, 3)) for _ in range(110)]
    texts += itertools.accumulate(
        range(9),
        lambda prev, _: apply_word_edits(rng, prev, 2),
        initial=random_text(rng, WORDS, 150),
    )
    texts += [
        f"{prefix} {random_text(rng, WORDS, rng.randint(3, 40))}" for _ in range(60)
    ]
    texts += [
        long_text,
        apply_word_edits(rng, long_text, 200),
        long_text[: len(long_text) // 2] + random_text(rng, WORDS, 15_000),
    ]
    texts += ["Two words", "two\nWORDS"]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, base_text),
        (8000, ""),
        (8001, None),
    ]
    docs_df = make_documents(spark, rows).withColumns(
        {"node": lit(1), "class_id": lit(2)}
    )
    expected = brute_force_dedup(rows)
    assert collect_dedup_results(link_documents(docs_df, settings)) == expected
    retained_ids = {
        row.doc_id for row in drop_near_duplicates(docs_df, settings).collect()
    }
    assert retained_ids - {None} == {
        doc_id for doc_id, *_, is_retained in expected if is_retained
    }


def test_recall_at_threshold_and_no_matches_below_threshold(spark):
    rng, rows = random.Random(10), []
    for pair_id in range(600):
        words = rng.sample(WORDS, 104)
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 84 - pair_id % 2])),
        ]
    matched_pair_ids = [
        row.doc_id // 2
        for row in link_documents(make_documents(spark, rows))
        .filter("not kept")
        .collect()
    ]
    assert len(matched_pair_ids) >= 297 and not any(
        pair_id % 2 for pair_id in matched_pair_ids
    )
    assert ChosenPathSettings(recall=0.9).runs < ChosenPathSettings().runs


def test_keeps_exactly_one_row_per_duplicate_cluster(spark):
    text = random_text(random.Random(11), WORDS, 100)
    extra_rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} else"),
        (None, text),
        *[(None, "no id twice")] * 2,
    ]
    actual = drop_near_duplicates(
        make_documents(spark, EDGE_CASE_ROWS + extra_rows).withColumn("key", lit("own"))
    ).collect()
    assert sort_rows(row for row in actual if row.doc_id != 2) == sort_rows(
        (*row, "own") for row in {*EDGE_CASE_ROWS, extra_rows[-1]}
    )
    assert sum(row.doc_id == 2 for row in actual) == 1


def test_handles_empty_input_and_query_matches_brute_force(spark, small_dir):
    assert link_documents(make_documents(spark, [])).collect() == []
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert collect_dedup_results(
        queries.near_duplicate_classes(spark, small_dir)
    ) == brute_force_dedup(rows)
