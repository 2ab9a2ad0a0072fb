import hashlib
import random
from unittest import mock

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dustline.llm import queries
from dustline.llm.byte_bpe import (
    SPLIT_PATTERN,
    RankQueue,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from dustline.llm.support.pre_tokens import pre_tokenize
from dustline.llm.support.vocabulary import resolve_tokenizer_path
from dustline.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sort_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    reference = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: reference.encode_ordinary(text or "")


@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 5))))
def test_rank_queue_orders_by_rank_then_position(entries):
    queue = RankQueue(300_000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@settings(deadline=None)
@given(
    st.text(
        st.sampled_from("aeinst'ßé漢😀 019.\n\r\t\x1c\x85\u00a0\u2003\u200b\u0301²")
    )
)
def test_encoding_matches_tiktoken(vocabulary, expected_ids, text):
    assert vocabulary.encode([text]).to_pylist() == [expected_ids(text)]


_FRAGMENTS = st.sampled_from(
    [*"''  stmdlrve1².\n\x1c\x85\u2003漢\0", "'re", "'ve", "'ll"]
) | st.characters(codec="utf-8")


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\w+|\s"])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(_FRAGMENTS).map("".join), max_size=6))
def test_batched_pre_tokenization_matches_per_text_regex(pattern, texts):
    expected = [
        [piece.encode() for piece in regex.findall(pattern, text)] for text in texts
    ]
    assert pre_tokenize(texts, regex.compile(pattern)).to_pylist() == expected


def test_uncached_pre_tokens_are_merged_in_one_batch_and_cached(
    vocabulary, expected_ids
):
    rng = random.Random(5)
    fresh_vocab = Vocabulary(vocabulary.ranks)
    texts = [
        " ".join("".join(rng.choices("aeiournsté", k=9)) for _ in range(20))
        for _ in range(20)
    ] * 5
    with mock.patch.object(
        RankQueue, "drain", autospec=True, side_effect=RankQueue.drain
    ) as drain_spy:
        for _ in range(2):
            assert fresh_vocab.encode(texts).to_pylist() == [
                expected_ids(text) for text in texts
            ]
    assert drain_spy.call_count == 1


@pytest.mark.parametrize("seed", range(5))
def test_batched_merges_match_tiktoken_with_random_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab ", k=rng.randint(2, 5))) for _ in range(80)
    )
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        token: rank for rank, token in enumerate(tokens, 256)
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("aaaabbb ", k=size)) for size in range(200)]
    assert Vocabulary(ranks).encode(texts).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_encoding_and_decoding_share_one_broadcast(spark, vocabulary):
    fresh_vocab = Vocabulary(vocabulary.ranks)
    sc = spark.sparkContext
    with mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        decoded_df = decode_documents(
            encode_documents(make_documents(spark, [(1, "fine dust")]), fresh_vocab),
            fresh_vocab,
        )
    broadcast_spy.assert_called_once_with(fresh_vocab)
    assert decoded_df.first().decoded == b"fine dust"


def test_merge_can_enable_lower_rank_merge():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256,
        b"ab": 257,
        b"ca": 258,
    }
    assert Vocabulary(ranks).merge(b"abcab") == [256, 257]


def test_edge_cases_and_long_pre_tokens_round_trip(spark, vocabulary, expected_ids):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "".join(random.Random(4).choices("aeiournst", k=60_000))),
        (2, " " * 5_000),
    ]
    docs_df = make_documents(spark, rows).withColumn("ids", lit("clash"))
    actual = decode_documents(
        encode_documents(docs_df, vocabulary), vocabulary
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (n, expected_ids(text), (text or "").encode()) for n, text in rows
    )


def test_decoding_skips_nulls_and_handles_empty_input(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    encoded_df = make_documents(
        spark,
        [(1, None), (2, [token_id, None, token_id])],
        "doc_id long, ids array<int>",
    )
    assert sort_rows(
        decode_documents(encoded_df, vocabulary).drop("ids").collect()
    ) == [(1, b""), (2, b"aa")]
    assert (
        decode_documents(
            encode_documents(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_round_trip_query_returns_expected_digests(spark, small_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        payloads = ",".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert sort_rows(
        queries.byte_bpe_round_trip(spark, small_dir).collect()
    ) == sort_rows(build_expected_row(*row) for row in rows)
