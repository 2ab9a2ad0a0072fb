import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dustline.llm.repetition import NGRAM_LIMITS, apply_repetition_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    random_text,
    vocabulary,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_repetition_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    word_chars = sum(map(len, words))
    duplicate_lines = [
        line
        for n, line in enumerate(lines)
        if WORD_PATTERN.search(line) and line in lines[:n]
    ]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    dup_trigram_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )

    shares = [
        sum(
            len(word) for line in duplicate_lines for word in WORD_PATTERN.findall(line)
        )
        / max(word_chars, 1)
    ]
    for size in NGRAM_LIMITS:
        seen, covered = set(), set()
        for n in range(len(words) - size + 1):
            if (ngram := tuple(words[n : n + size])) in seen:
                covered.update(range(n, n + size))
            seen.add(ngram)
        shares.append(sum(len(words[n]) for n in covered) / max(word_chars, 1))
    base_failed = len(words) < 50 or 2 * dup_trigram_words > len(words)
    passed = not base_failed and all(
        share <= limit for share, limit in zip(shares, [0.2, *NGRAM_LIMITS.values()])
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(duplicate_lines),
        dup_trigram_words,
        base_failed,
        passed,
        *shares,
    )


def test_metrics_match_reference_implementation(spark):
    rng, rows = random.Random(2), list(EDGE_CASE_ROWS)
    for doc_id in range(150):
        words = vocabulary(doc_id % 3, rng.choice([2, 5, 400]), "abé#<")
        lines = [
            random_text(rng, words, rng.randint(0, 25))
            for _ in range(rng.randint(1, 8))
        ]
        rows.append(
            (doc_id, "\n".join(rng.choices(lines, k=6) if doc_id % 2 else lines))
        )
    rows.append((500, random_text(rng, vocabulary(0, 9), 60_000)))
    docs = make_documents(spark, rows).withColumns(
        {"kept": lit("clash"), "n_words": lit(None)}
    )
    assert sort_rows(apply_repetition_rules(docs).collect()) == sort_rows(
        expected_repetition_metrics(*row) for row in rows
    )


def test_rejects_repeated_passage_that_passes_base_rules(spark):
    rng, words = random.Random(3), vocabulary(3)
    clean_text = random_text(rng, words, 200)
    passage = random_text(rng, words, 40)
    result_df = apply_repetition_rules(
        make_documents(
            spark, [(1, clean_text), (2, f"{passage} {clean_text} {passage}")]
        )
    )
    clean_row, repeated_row = result_df.orderBy("doc_id").collect()
    assert clean_row.kept and not repeated_row.kept and not repeated_row.base_failed
    assert repeated_row.dup_10gram_share == pytest.approx(
        len(passage.replace(" ", "")) / repeated_row.word_chars
    )


def test_empty_table(spark):
    assert apply_repetition_rules(make_documents(spark, [])).collect() == []
