"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
scratch directory, so losing an executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from dustline.llm import jaccard_join, line_dedup, queries
from dustline.runtime.scratch import materialize_as_parquet

TOXICITY_THRESHOLD = 0.5
MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the input directory's ``labels``.

    Null and empty texts are scored like any other. If there are no labels, all documents are kept.
    """
    return docs.filter(
        queries.train_toxicity_model(docs, sf_dir).score(spark) < TOXICITY_THRESHOLD
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for a language in the ``lang`` column.

    Texts that are null or contain no letters are dropped. A document's own ``lang`` may be null and is
    not modified, but if no language can be learned from the corpus, all documents are dropped.
    """
    prediction = queries.train_language_id_model(docs).identify(spark)
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that become blank are dropped. Those that were already null or blank are kept unchanged.
    """
    nested_docs = docs.select("doc_id", "text", struct("*").alias("document"))
    deduplicated = line_dedup.drop_repeated_lines(nested_docs)
    deduplicated = deduplicated.filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    updated_doc = (
        col("document")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return deduplicated.select(updated_doc.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are all kept."""
    return jaccard_join.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences. Null text is treated as empty."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input directory's ``documents`` table and return the final stage's output."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
