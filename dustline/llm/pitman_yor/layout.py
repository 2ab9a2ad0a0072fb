"""Tokenization, token encoding, and assignment of bigrams to shards."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dustline.llm.support.arrays import mix64
from dustline.llm.support.batches import Columns, chunks, map_texts, column_to_numpy
from dustline.llm.support.text import TextBatch
from dustline.runtime.scratch import materialize_as_parquet

CHUNK_BYTES = 5 << 20

# Only broadcast words with at least this relative frequency, which caps the broadcast at 1 / fraction entries.
_FREQUENT_TOKEN_FRACTION = 2**-21
_HASHED = 1 << 62
_BOUNDARY = _HASHED


@dataclass(frozen=True)
class Layout:
    """Token encoding and sharding scheme.

    Frequent words are encoded by frequency rank, and all others by a hash that is larger than any rank.
    Bigrams are partitioned by their rarer word, so most words appear in only one shard. To avoid skew,
    bigrams of two hot keys (the ``n_busy`` most frequent words) are partitioned by a hash of both.
    """

    frequent: pd.Index
    n_busy: int
    n_shards: int

    @classmethod
    def plan(cls, texts: DataFrame, tokens_per_shard: int) -> "Layout":
        counts = map_texts(
            texts.select("text"), _count_tokens, "token long, n long", CHUNK_BYTES
        )
        counts = materialize_as_parquet(
            counts.groupBy("token").agg(F.sum("n").alias("n")), "tokens"
        )
        total_tokens = counts.agg(F.sum("n")).first()[0] or 1
        frequent_tokens = counts.where(
            col("n") >= max(2, _FREQUENT_TOKEN_FRACTION * total_tokens)
        ).toArrow()
        frequent_tokens = frequent_tokens.sort_by(
            [("n", "descending"), ("token", "ascending")]
        )
        n_hot_keys = int(
            (column_to_numpy(frequent_tokens, "n") > tokens_per_shard / 16).sum()
        )
        return cls(
            pd.Index(column_to_numpy(frequent_tokens, "token")),
            n_hot_keys,
            math.ceil(total_tokens / tokens_per_shard),
        )

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context codes, the token codes, and the number of tokens per text."""
        hashes, tokens_per_text = _tokens(texts)
        ranks = self.frequent.get_indexer(hashes)
        codes = np.where(ranks < 0, hashes, ranks)
        # Each end-of-text token is also the context of the next text's first word.
        return np.roll(codes, 1), codes, tokens_per_text

    def shard_of(self, codes: np.ndarray) -> np.ndarray:
        return (mix64(codes) % np.uint64(self.n_shards)).view(np.int64)

    def shard_of_pair(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        rarer_codes = np.maximum(contexts, words)
        return self.shard_of(
            np.where(rarer_codes < self.n_busy, contexts << 32 | words, rarer_codes)
        )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text counts. Tokens are ASCII-lowercased words plus an end-of-text token."""
    token_hashes, tokens_per_text = [], []
    for chunk in chunks(texts):
        batch = TextBatch(pc.ascii_lower(texts[chunk]))
        words = batch.words()
        hashes = (batch.hashes(words.starts, words.ends) >> 1).view(np.int64) | _HASHED
        token_hashes.append(np.insert(hashes, np.cumsum(words.per_text), _BOUNDARY))
        tokens_per_text.append(words.per_text + 1)
    return np.concatenate(token_hashes), np.concatenate(tokens_per_text)


def _count_tokens(rows: pa.RecordBatch) -> Columns:
    indices, unique_tokens = pd.factorize(_tokens(rows["text"])[0])
    return {"token": unique_tokens, "n": np.bincount(indices)}
