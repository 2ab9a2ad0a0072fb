"""Predefined corpus queries. Each applies one operator to a full table in the input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from dustline.llm import (
    byte_bpe,
    embedding_dedup,
    jaccard_join,
    language,
    line_dedup,
    packing,
    repetition,
    toxicity,
)
from dustline.llm.pitman_yor import scoring
from dustline.llm.support.vocabulary import resolve_tokenizer_path
from dustline.llm.warc import salvage, writer
from dustline.runtime.scratch import scratch_folder
from dustline.sources.tables import read_table

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LANGUAGE_PIECES_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# (held-out fold, number of folds) for each model.
_TOXICITY_HELD_OUT = (0, 5)
_LANGUAGE_MODEL_HELD_OUT = (2, 7)
_LANGUAGE_HELD_OUT = (1, 3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning it if it has fewer partitions than the default parallelism."""
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate that is true when ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. One fifth of the labels is held out from training."""
    docs = read_corpus_table(spark, data_dir)
    scores = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return _with_held_out(scores, in_fold(*_TOXICITY_HELD_OUT))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~in_fold(*_TOXICITY_HELD_OUT)))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links, connected component, and keep flag."""
    return embedding_dedup.link_embeddings(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity. One seventh of the corpus is held out from training."""
    is_held_out = in_fold(*_LANGUAGE_MODEL_HELD_OUT)
    return _with_held_out(
        scoring.score_documents(read_corpus_table(spark, data_dir), ~is_held_out),
        is_held_out,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language. One third of the corpus is held out from training."""
    docs = read_corpus_table(spark, data_dir)
    return _with_held_out(
        language.identify_languages(docs, train_language_id_model(docs)),
        in_fold(*_LANGUAGE_HELD_OUT),
    )


def train_language_id_model(docs: DataFrame) -> language.LanguageModel:
    pieces = language.Pieces.read(resolve_tokenizer_path(LANGUAGE_PIECES_FILE))
    return language.fit_languages(docs.filter(~in_fold(*_LANGUAGE_HELD_OUT)), pieces)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, link count, and keep flag."""
    return jaccard_join.link_documents(read_corpus_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return line_dedup.drop_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return repetition.apply_repetition_rules(read_corpus_table(spark, data_dir))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back the valid records."""
    archive_dir = scratch_folder(spark, "warc")
    writer.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    valid_records = salvage.get_valid_records(salvage.scan_archives(spark, archive_dir))
    return valid_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(resolve_tokenizer_path(BYTE_RANKS_FILE))
    encoded = byte_bpe.encode_documents(read_corpus_table(spark, data_dir), vocabulary)
    return byte_bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document pieces to sequences, replacing token ids with a checksum to avoid shuffling them."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
    pieces = packing.tokenize_and_split_documents(
        docs,
        packing.DocumentTokenizer(tokenizer_path, END_OF_DOCUMENT_ID, by_word=True),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def _with_held_out(results: DataFrame, is_held_out: Column) -> DataFrame:
    return results.select(
        "doc_id", is_held_out.alias("held_out"), *results.drop("doc_id").columns
    )
