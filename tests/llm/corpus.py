"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from dustline.runtime.session import create_local_df

DOCS_SCHEMA = "doc_id long, text string"

# Nulls, blanks, a duplicate row, a duplicate id, a long text without whitespace, and Unicode and control characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n "),
    (None, "a row that has no id at all"),
    (9004, "the very same row twice"),
    (9004, "the very same row twice"),
    (9005, "one id with one text"),
    (9005, "and with another"),
    (9006, "x" * 30_000),
    (-7, "Ünï çödé 漢字 😀\u00a0nbsp\x00nul\x1cfs\u2028sep İstanbul <|endoftext|>"),
]


def make_documents(
    spark, rows: Iterable[tuple], schema: str = DOCS_SCHEMA, partitions: int = 3
):
    return create_local_df(spark, rows, schema).repartition(partitions)


def vocabulary(
    seed: int, size: int = 400, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size)]


def random_text(rng: random.Random, words: list[str], n_words: int) -> str:
    return " ".join(rng.choices(words, k=n_words))


def replace_random_words(
    rng: random.Random, words: list[str], line: str, n_changes: int
) -> str:
    tokens = line.split(" ")
    for position in rng.sample(range(len(tokens)), n_changes):
        tokens[position] = rng.choice(words)
    return " ".join(tokens)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def groups_of(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def summarize_components(ids: list, edges: list[tuple[int, int]]) -> list[tuple]:
    """Return ``(id, degree, minimum id in the component, whether the node has that id)`` for each node."""
    labels, summary = groups_of(len(ids), edges), []
    for node, node_id in enumerate(ids):
        member_ids = (ids[n] for n, label in enumerate(labels) if label == labels[node])
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        summary.append(
            (
                node_id,
                sum(node in edge for edge in edges),
                min_id,
                node_id is not None and node_id == min_id,
            )
        )
    return sort_rows(summary)
