import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from dustline.llm.support import buckets, edits, linking
from dustline.llm.support.batches import chunks
from dustline.llm.support.components import connected_components
from dustline.llm.support.edits import (
    max_edit_distance,
    edit_distance,
    within_edit_distance,
)
from dustline.llm.support.openings import (
    EncodedPrefixes,
    _edit_distances,
    encode_prefixes,
)
from dustline.llm.support.text import TextBatch
from dustline.runtime.session import create_local_df
from tests.llm.corpus import groups_of


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@given(st.text("abé ", max_size=80), st.text("abé ", max_size=80), st.integers(0, 40))
def test_edit_distance(first, second, limit):
    distance = levenshtein(first, second)
    assert edit_distance(first, second) == distance
    assert within_edit_distance(first, second, limit) == (distance <= limit)


def apply_random_edits(rng: random.Random, string: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(string))
        string = (
            string[:pos] + "_" * rng.randint(0, 5) + string[pos + rng.randint(0, 5) :]
        )
    return string


@pytest.mark.parametrize("alphabet", ["aaaaaaaab", "abcdefghijklmnopqrstuvwxyzé語 "])
def test_edit_distance_threshold_is_exact_for_near_duplicates(alphabet):
    rng = random.Random(3)
    for _ in range(300):
        first = "".join(rng.choices(alphabet, k=rng.randint(40, 200)))
        second = apply_random_edits(rng, first, rng.randint(0, 6))
        distance = edit_distance(first, second)
        assert within_edit_distance(
            first, second, distance
        ) and not within_edit_distance(first, second, distance - 1)


def test_long_near_duplicate_skips_full_edit_distance():
    rng = random.Random(4)
    first = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000))
    with mock.patch.object(
        edits, "edit_distance", wraps=edit_distance
    ) as edit_distance_spy:
        assert within_edit_distance(
            first,
            apply_random_edits(rng, first, 100),
            max_edit_distance(len(first), 0.8),
        )
    edit_distance_spy.assert_not_called()


def test_near_duplicate_with_frequent_substitutions_skips_full_edit_distance():
    first = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz ", k=6_500))
    second = "".join("_" if pos % 13 == 5 else char for pos, char in enumerate(first))
    with mock.patch.object(
        edits, "edit_distance", wraps=edit_distance
    ) as edit_distance_spy:
        assert within_edit_distance(first, second, 500)
    edit_distance_spy.assert_not_called()


@pytest.mark.parametrize("alphabet", ["aaaaaaaab", "abcdefghijklmnopqrstuvwxyzé語 "])
def test_bounded_edit_distance_is_exact_within_limit(alphabet):
    rng = random.Random(6)
    for _ in range(100):
        first = "".join(rng.choices(alphabet, k=rng.randint(90, 200)))
        shift = rng.randint(0, 30)
        second = apply_random_edits(
            rng, first[shift:] + "#" * rng.randint(0, 30), rng.randint(0, 8)
        )
        distance = levenshtein(first, second)
        for limit in (0, distance // 2, distance - 1, distance, distance + 1, 500):
            for pair in ((first, second), (second, first)):
                assert min(edit_distance(*pair, limit), limit + 1) == min(
                    distance, limit + 1
                )
                assert within_edit_distance(*pair, limit) == (distance <= limit)


@pytest.mark.parametrize("width", [64, 128, 192])
def test_prefix_edit_distances_are_exact(width):
    rng = np.random.default_rng(7)
    first, second = (
        rng.random((2, 20, width)) ** 4 * np.arange(1, 21)[:, None]
    ).astype(np.uint8)
    sizes = rng.integers(0, width + 1, 20)
    expected = [
        levenshtein(bytes(a), bytes(b[:size]))
        for a, b, size in zip(first, second, sizes)
    ]
    assert _edit_distances(first, second, sizes).tolist() == expected


@pytest.mark.parametrize("min_similarity", [0.5, 0.8, 1.0])
@pytest.mark.parametrize("alphabet", ["aaaaaaaab", "abcdefghijklmnopqrstuvwxyz0é語 "])
def test_prefix_filter_has_no_false_negatives(min_similarity, alphabet):
    rng, strings = random.Random(2), []
    for length in (1, 9, 63, 64, 65, 160, 161, 330, 700, 3_000) * 12:
        string = "".join(rng.choices(alphabet, k=length))
        edited = string
        n_edits = max_edit_distance(length, min_similarity) + rng.randint(0, 1)
        edit_ops = rng.sample([("", 1), ("_", 1), ("_", 0)], rng.randint(1, 3))
        for inserted, n_deleted in rng.choices(edit_ops, k=n_edits):
            pos = rng.randrange(2 * n_edits)
            edited = edited[:pos] + inserted + edited[pos + n_deleted :]
        strings += [string, edited]
    lengths = np.array([len(string) for string in strings])
    left = np.arange(0, len(strings), 2)
    candidate_mask = EncodedPrefixes(
        encode_prefixes(strings, min_similarity), lengths, min_similarity
    ).may_be_similar(left, left + 1)
    for first, second, may_be_similar in zip(
        strings[::2], strings[1::2], candidate_mask
    ):
        max_length = max(len(first), len(second))
        is_similar = edit_distance(first, second) <= max_edit_distance(
            max_length, min_similarity
        )
        is_fully_encoded = max_length <= 64 and len(set(alphabet)) == 2
        assert (
            may_be_similar == is_similar
            if is_fully_encoded
            else may_be_similar >= is_similar
        )


@given(st.lists(st.text("abé\x00 \n\x0b", max_size=60), min_size=1, max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    batch = TextBatch(pa.array(["sliced off", *texts])[1:])
    spans = batch.words()
    words = [word for text in texts for word in text.encode().split()]
    hashes = batch.hashes(spans.starts, spans.ends).tolist()
    assert spans.per_text.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words, strict=True)))
    )
    distinct, indices, _ = batch.distinct_words()
    assert [word.encode() for word in distinct.take(indices).to_pylist()] == words


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["a" * size for size in (3, 50, 0, 0, 4, 4, 4, 4)])
    assert [(chunk.start, chunk.stop) for chunk in chunks(texts, 10)] == [
        (0, 2),
        (2, 5),
        (5, 7),
        (7, 8),
    ]


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(201, 300)]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(90)]
    actual = dict(
        connected_components(
            create_local_df(spark, edges, "node long, other long"), edges_per_task
        ).collect()
    )
    expected = groups_of(500, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(
        expected[node] == expected[component] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})


def test_large_duplicated_cohort_is_split_into_bounded_blocks(spark):
    nodes = spark.range(600).select(col("id").alias("node"), lit(10).alias("size"))
    cohorts = nodes.select(explode(sequence(lit(1), lit(5))).alias("cohort"), "node")
    block_assignments = linking.assign_blocks(
        linking.build_candidate_clusters(cohorts, nodes), block_nodes=64
    )
    tile_plan = linking.plan_tiles(cohorts, block_assignments).collect()
    assert len(tile_plan) == 600
    assert max(np.unique([row.block for row in tile_plan], return_counts=True)[1]) < 100
    assert {len(row.partners) for row in tile_plan} == {10}


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_cluster_takes_linear_work_and_preserves_links(spark, count_links):
    """Link 1-D points within a distance of 100: a dense cluster, an attached chain, and an isolated point."""

    def make_comparator(max_distance):
        def comparator(rows):
            x = np.asarray(rows["x"])
            return lambda left, right: abs(x[left, None] - x[right]) <= max_distance

        return comparator

    def fetch(df):
        fetched.append(df)
        return df

    positions = np.array([n % 40 for n in range(600)] + [70, 125, 210, 300, 900])
    fetched = []
    weights = np.arange(len(positions)) % 3 + 1
    rows = zip(range(len(positions)), positions.tolist(), weights.tolist())
    nodes = create_local_df(spark, rows, "node long, x long, weight long").withColumn(
        "size", lit(10)
    )
    verifier = linking.Verifier(
        make_comparator(100),
        make_comparator(50) if count_links else None,
        block_nodes=16,
    )
    links = linking.find_links(
        nodes.withColumn("cohort", lit(1)), nodes, fetch, verifier
    )

    assert fetched[-1].agg(F.sum(F.size("partners"))).first()[0] < 2 * len(positions)
    components = dict(linking.find_link_components(links).collect())
    assert set(components) == set(range(604)) and len(set(components.values())) == 1
    if count_links:
        expected = (abs(positions[:, None] - positions) <= 100) @ weights - weights
        assert dict(links.groupBy("node").sum("linked").collect()) == dict(
            enumerate(expected[:-1])
        )


def test_skewed_bucket_is_sharded_but_remains_one_cohort():
    tasks = [
        *np.arange(40_000).reshape(20, -1),
        np.array([40_000]),
        np.arange(40_001, 40_131),
    ]
    packed = pa.concat_tables(
        pa.table(buckets.pack(np.full(len(nodes), 7), nodes, 16)) for nodes in tasks
    )
    shards = [
        packed.filter(packed["shard"].to_numpy() == shard).to_batches()
        for shard in range(16)
    ]
    shard_results = [next(buckets.cohorts_of_shard(shard)) for shard in shards]
    assert max(len(result["node"]) for result in shard_results) < 15_000
    members = sorted(
        member
        for result in shard_results
        for member in zip(result["cohort"], result["node"])
    )
    assert members == [(7, node) for node in range(40_131)]
