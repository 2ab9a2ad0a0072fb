"""All lines here, and the typos in them, are made up."""

import itertools
import random
import re
import tracemalloc
from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from dustline.llm import line_dedup, queries
from dustline.llm.line_dedup import (
    LineDedupSettings,
    NormalizedLines,
    drop_repeated_lines,
    find_repeated_lines,
)
from dustline.llm.support import linking
from dustline.llm.support.edits import edit_distance
from dustline.llm.support.seeds import MAX_SHORT_LENGTH, generate_search_keys
from dustline.runtime.session import session_settings
from dustline.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    groups_of,
    sort_rows,
    random_text,
    replace_random_words,
    vocabulary,
)

WORDS = vocabulary(12, 2000)


def normal(line: str) -> str:
    return " ".join(re.findall(r"[a-z0-9\x80-\U0010ffff]+", line.lower()))


def edit_similarity(first: str, second: str) -> float:
    return 1 - edit_distance(first, second) / max(len(first), len(second))


def find_similar_pairs(forms, min_similarity):
    """Every pair by edit similarity. An edit changes the length by one at most, and spoils at most two bigrams."""
    counted = (Counter(itertools.pairwise(form)) for form in forms)
    bigrams = [
        {(bigram, k) for bigram, count in counts.items() for k in range(count)}
        for counts in counted
    ]
    for (m, a), (n, b) in itertools.combinations(enumerate(forms), 2):
        too_many = (1 - min_similarity) * max(len(a), len(b)) + 1
        is_possible = (
            abs(len(a) - len(b)) < too_many
            and len(bigrams[m] - bigrams[n]) < 2 * too_many
        )
        if is_possible and edit_similarity(a, b) >= min_similarity:
            yield m, n


def brute_force_dedup(rows, settings=LineDedupSettings()):
    distinct = sorted(set(map(tuple, rows)), key=lambda row: (row[0] is None, row[0]))
    forms = sorted(
        {normal(line) for _, text in distinct for line in (text or "").split("\n")}
        - {""}
    )
    links = find_similar_pairs(forms, settings.min_similarity)
    group_of = dict(zip(forms, groups_of(len(forms), links)))
    seen = set()
    results = {}
    for doc_id, text in distinct:
        lines, staying = (text or "").split("\n"), []
        for line in lines:
            group = group_of.get(normal(line))
            if group is None or group not in seen:
                staying.append(line)
            seen.add(group)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(staying),
            len(lines) - len(staying),
        )
    return sort_rows(results[tuple(row)] for row in rows)


def add_typos(draw, line, n_typos):
    for position in draw.sample(range(len(line)), n_typos):
        line = line[:position] + draw.choice("xyz") + line[position + 1 :]
    return line


@given(st.lists(st.text("aB3é ,.\n\x00", max_size=40), min_size=1, max_size=5))
def test_normal_forms_and_their_keys_do_not_depend_on_the_batch(texts):
    texts = [*texts, random_text(random.Random(0), WORDS, 300)][
        : len(texts) + len(texts) % 2
    ]
    lines = NormalizedLines(pa.array(texts))
    expected = [
        (m, n, normal(line))
        for m, text in enumerate(texts)
        for n, line in enumerate(text.split("\n"))
    ]
    forms = lines.forms().to_pylist()
    assert list(zip(lines.owners, lines.line_numbers, forms)) == [
        line for line in expected if line[2]
    ]
    owners, keys = generate_search_keys(forms, 0.8)
    for n, form in enumerate(forms):
        assert (
            keys[owners == n].tolist()
            == generate_search_keys([form], 0.8)[1].tolist()
            != []
        )


def test_lines_are_measured_without_a_counter_for_every_byte():
    texts = pa.array([f"{random_text(random.Random(19), WORDS, 200)}.\n" * 10] * 100)
    tracemalloc.start()
    lines = NormalizedLines(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(lines.sizes) == 1_000 and peak < 6 * texts.nbytes


@pytest.mark.parametrize("min_similarity", [0.7, 0.8])
def test_similar_short_lines_always_share_a_key(min_similarity):
    draw = random.Random(14)
    forms = sorted(
        {
            "".join(draw.choices("aé", k=draw.randint(1, MAX_SHORT_LENGTH)))
            for _ in range(400)
        }
    )
    owners, keys = generate_search_keys(forms, min_similarity)
    own = [set(keys[owners == n]) for n in range(len(forms))]
    pairs = list(find_similar_pairs(forms, min_similarity))
    assert len(pairs) > 100 and all(own[m] & own[n] for m, n in pairs)


def test_recall_of_changed_words_and_typos_at_every_length(spark):
    draw = random.Random(16)
    lengths = (2, 5, 12, 30, 60, 150)
    lines = []
    for n_words, _ in itertools.product(lengths, range(30)):
        first = random_text(draw, WORDS, n_words)
        second = random_text(draw, WORDS, n_words)
        lines += [first, replace_random_words(draw, WORDS, first, max(n_words // 6, 1))]
        lines += [second, add_typos(draw, second, max(len(second) // 16, 1))]
    rows = list(enumerate(lines))
    expected = {doc_id for doc_id, _, n_removed in brute_force_dedup(rows) if n_removed}
    found = {
        row.doc_id for row in find_repeated_lines(make_documents(spark, rows)).collect()
    }
    assert found <= expected
    wanted, recalled = (
        Counter(lengths[doc_id // 120] for doc_id in ids) for ids in (expected, found)
    )
    assert all(recalled[n] >= 0.98 * wanted[n] > 20 for n in lengths), (
        recalled,
        wanted,
    )


@pytest.mark.parametrize(
    "settings",
    [
        LineDedupSettings(),
        LineDedupSettings(min_similarity=0.992, block_nodes=32, hot_bucket=100),
    ],
)
def test_it_matches_brute_force_on_a_crowd_of_variants_and_odd_rows(spark, settings):
    draw = random.Random(12)
    footer = random_text(draw, WORDS, 50)
    shared = [random_text(draw, WORDS, draw.randint(2, 70)) for _ in range(15)]

    def text():
        lines = [
            random_text(draw, WORDS, 8),
            "",
            "***",
            add_typos(draw, draw.choice(shared), draw.randint(0, 2)),
        ]
        return "\n".join(
            [*lines, add_typos(draw, footer, draw.randint(0, 3)), "Home | About"]
        )

    rows = [
        *((n, text()) for n in range(260)),
        *EDGE_CASE_ROWS,
        (None, footer),
        (700, "again\nAGAIN!\n" * 5_000),
    ]
    docs = make_documents(spark, rows).withColumns(
        {name: lit(name) for name in ("key", "lines", "n_removed")}
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}, force=True
    ):
        found = drop_repeated_lines(docs, settings).collect()
    assert sort_rows(
        (row.doc_id, row.text, row.n_removed) for row in found
    ) == brute_force_dedup(rows, settings)
    assert {(row.key, row.lines) for row in found} == {("key", "lines")}


def test_lines_that_share_a_key_by_chance_are_not_sent_to_be_verified(spark):
    draw = random.Random(17)
    sent = []
    plan_tiles = linking.plan_tiles
    lines = [random_text(draw, WORDS[:12], 25) for _ in range(400)]
    rows = list(enumerate([*lines, *(add_typos(draw, line, 3) for line in lines[:5])]))

    def counted(*arguments):
        planned = plan_tiles(*arguments)
        sent.append(planned.select(explode("partners")).count())
        return planned

    with mock.patch.object(linking, "plan_tiles", counted):
        found = drop_repeated_lines(make_documents(spark, rows)).collect()
    assert sort_rows(found) == brute_force_dedup(rows)
    assert 10 <= sum(sent) < 40


def test_a_repeat_names_the_line_that_stays(spark):
    line = random_text(random.Random(13), WORDS, 400)
    rows = [
        (5, f"ok\n{line}"),
        (8, f"{line[:900]}q{line[900:]}\nOK"),
        (9, line.upper()),
    ]
    found = find_repeated_lines(
        make_documents(spark, rows), LineDedupSettings(min_bytes=3)
    ).drop("key")
    assert sort_rows(found.collect()) == [(8, 0, 5, 1), (9, 0, 5, 1)]


def test_empty_table_and_query(spark, small_dir):
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert sort_rows(
        queries.deduplicated_lines(spark, small_dir).collect()
    ) == brute_force_dedup(rows)


def test_search_keys_are_shuffled_in_steps_of_about_the_size_of_the_text(spark):
    draw = random.Random(18)
    shuffled = []
    shared_buckets = line_dedup.shared_buckets
    lines = [
        random_text(draw, WORDS, n_words)
        for n_words in (2, 5, 12, 30, 60, 300)
        for _ in range(10)
    ]
    lines += [add_typos(draw, line, 1) for line in lines]
    rows = list(enumerate(lines))

    def measured(texts, list_entries, n_entries):
        shuffled.append(sum(column.nbytes for column in list_entries(pa.array(lines))))
        return shared_buckets(texts, list_entries, n_entries)

    with mock.patch.multiple(line_dedup, shared_buckets=measured, _LEAST_STEP_BYTES=1):
        found = drop_repeated_lines(make_documents(spark, rows)).collect()
    assert sort_rows(found) == brute_force_dedup(rows)
    assert max(shuffled) < len("".join(lines).encode()) < sum(shuffled)
    assert (
        sum(shuffled)
        == 2 * generate_search_keys(list(set(map(normal, lines))), 0.8)[1].nbytes
    )
