import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dustline.llm import queries
from dustline.llm.embedding_dedup import FilterPlan, ProductCode, link_embeddings
from dustline.sources.tables import read_table
from tests.llm.corpus import make_documents, sort_rows, summarize_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    valid_vectors = {
        n: l2_normalize(np.array(vector) / max(map(abs, vector)))
        for n, (_, vector) in enumerate(rows)
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    pairs = itertools.combinations(valid_vectors.items(), 2)
    edges = [(m, n) for (m, a), (n, b) in pairs if len(a) == len(b) and a @ b >= 0.95]
    return summarize_components([row[0] for row in rows], edges)


def test_list_decoding_finds_exactly_the_directions_above_threshold():
    code = ProductCode(20, 3, 9, seed=1)
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((50, 20)))
    directions = np.array(
        [sum(codewords) for codewords in itertools.product(*code.blocks)]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    expected = set(zip(*np.nonzero(vectors @ directions.T >= 0.45)))
    assert len(expected) > 100 and set(zip(*code.decode(vectors, 0.45))) == expected


def test_filter_threshold_increases_with_vector_count():
    small_plan, large_plan = (
        FilterPlan.design(64, n, 0.95, 0.99) for n in (10**4, 10**9)
    )
    assert (
        small_plan.level < large_plan.level
        and large_plan.n_codewords <= 1024
        and large_plan.n_codes < 100
    )


def test_links_match_brute_force_on_dense_clusters_chains_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.standard_normal((60, 32)))
    chain = list(
        itertools.accumulate(
            range(6),
            lambda prev, _: make_vectors_at_cosine(rng, prev, 0.97),
            initial=centres[0],
        )
    )
    dense_cluster = make_vectors_at_cosine(rng, np.tile(centres[1], (90, 1)), 0.99)
    vectors = [
        *centres,
        *chain,
        *dense_cluster,
        *[centres[2]] * 50,
        *make_vectors_at_cosine(rng, centres[3:20], 0.9499),
    ]
    vectors += [
        row
        for cosine in (0.999, 0.97)
        for row in make_vectors_at_cosine(rng, np.tile(centres[25], (40, 1)), cosine)
    ]
    vectors += [
        centres[30] * 1e300,
        centres[30] * 1e-300,
        -centres[31],
        np.append(centres[32], 0),
    ]
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    rows += [
        (n, invalid)
        for invalid in (None, [], [0.0] * 32, [1.0, None], [1.0, math.nan], [math.inf])
        for n in (900, 901)
    ]
    rows += [(None, rows[40][1]), (None, [1.0, 2.0]), rows[41], (42, rows[43][1])]
    embeddings_df = make_documents(spark, rows, VECTORS_SCHEMA).withColumns(
        {"node": lit(1), "kept": lit(2)}
    )
    assert sort_rows(
        link_embeddings(embeddings_df, block_nodes=16).collect()
    ) == brute_force_dedup(rows)


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((1000, 64)))
    rows = enumerate(
        np.vstack(
            [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.9501)]
        ).tolist()
    )
    assert (
        link_embeddings(make_documents(spark, rows, VECTORS_SCHEMA))
        .filter("not kept")
        .count()
        >= 990
    )


def test_handles_empty_input_and_query_matches_brute_force(spark, small_dir):
    assert link_embeddings(make_documents(spark, [], VECTORS_SCHEMA)).collect() == []
    rows = (
        read_table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert sort_rows(
        queries.embedding_duplicates(spark, small_dir).collect()
    ) == brute_force_dedup(rows)
