import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dustline.llm import packing, queries
from dustline.llm.support.vocabulary import resolve_tokenizer_path
from dustline.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    random_text,
    vocabulary,
)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    )
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def sequence_lengths(packed_pieces, capacity) -> list[int]:
    length_by_sequence = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == length_by_sequence[piece.sequence_id]
        length_by_sequence[piece.sequence_id] += piece.length
    assert max(length_by_sequence.values()) <= capacity
    return list(length_by_sequence.values())


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 4), max_size=5),
    st.integers(0, 90),
)
def test_subset_sum_is_optimal_within_capacity(length_counts, capacity):
    choices = itertools.product(*(range(count + 1) for count in length_counts.values()))
    sums = (
        sum(length * count for length, count in zip(length_counts, choice))
        for choice in choices
    )
    selected = packing.solve_subset_sum(length_counts, capacity)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert all(count <= length_counts[length] for length, count in selected.items())


def test_packing_beats_first_fit_decreasing_and_rejects_oversized_pieces():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    assert np.bincount(packing.pack_windows(lengths, 10)[0], lengths).tolist() == [
        10,
        10,
    ]
    with pytest.raises(ValueError, match="between 1 and 4"):
        packing.pack_windows(lengths, 4)


@pytest.fixture(scope="module")
def both_ways():
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    return [packing.DocumentTokenizer(path, 1, by_word) for by_word in (True, False)]


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(
                "aEs't1. \n\x0b\x1c\x85\u00a0\u0301\u0323\u0344İΣ한\u1161😀"
            )
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    per_word_encoding, full_text_encoding = (
        tokenizer.encode(pa.array(texts)) for tokenizer in both_ways
    )
    assert all(map(np.array_equal, per_word_encoding, full_text_encoding))


@pytest.mark.parametrize("by_word", [True, False])
def test_every_token_is_packed_exactly_once(spark, by_word):
    rng = random.Random(5)
    words = [*vocabulary(5), "It's", "e\u0301", "\u0301", "12,5%", "ΟΔΟΣ"]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(rng, words, rng.randint(1, 60))) for n in range(200)),
        *[(7, "tie")] * 80,
    ]
    tokenizer = packing.DocumentTokenizer(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE), 1, by_word
    )
    pieces_df = packing.tokenize_and_split_documents(
        make_documents(spark, rows).withColumn("length", lit(0)), tokenizer, 96
    )
    name_collision_df = pieces_df.withColumns(
        {"offset": lit("old"), "pool": lit("own"), "number": lit("own")}
    )
    packed_pieces = packing.pack_pieces(
        name_collision_df, 96, pieces_per_pool=150
    ).collect()
    assert sort_rows(piece[:5] for piece in packed_pieces) == sort_rows(
        expected_pieces(rows, 96)
    )
    assert {(piece.pool, piece.number) for piece in packed_pieces} == {("own", "own")}
    assert np.mean(sequence_lengths(packed_pieces, 96)) > 0.97 * 96


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    def serialize_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (1, 2, 1, serialize_ids(7)),
        (1, 0, 2, serialize_ids(5, 6)),
        (2, 0, 4, serialize_ids(1, 2, 3, 4)),
    ]
    packed_df = make_documents(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert sort_rows(packing.assemble_sequences(packed_df, 6, pad_id=9).collect()) == [
        (1, 3, [0, 2], serialize_ids(5, 6, 7, 9, 9, 9)),
        (2, 4, [0], serialize_ids(1, 2, 3, 4)),
    ]


def test_query_checksums_and_padding(spark, medium_dir):
    packed_pieces = queries.packed_pieces(spark, medium_dir).collect()
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*piece[:3], zlib.crc32(piece[4]), piece[3])
        for piece in expected_pieces(rows, 2048)
    ]
    assert sort_rows(piece[:5] for piece in packed_pieces) == sort_rows(expected)
    assert np.mean(sequence_lengths(packed_pieces, 2048)) > 0.99 * 2048


def test_handles_empty_input(spark):
    assert queries.build_packing_plan(make_documents(spark, [])).collect() == []
