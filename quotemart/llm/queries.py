"""Queries that run each operator with its production settings on a directory of tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``), each
as ``<name>.parquet``. If an operator outputs text or token ids, its query returns their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.llm.embedding_dedup import link_near_duplicates
from quotemart.llm.jaccard_join import JaccardJoin
from quotemart.llm.mixing import DataMixture, cycling_weights
from quotemart.llm.packing import split_into_pieces, pack_pieces
from quotemart.llm.quality_classifier import classify_quality
from quotemart.llm.quality_rules import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    apply_quality_rules,
)
from quotemart.llm.substring_dedup import find_repeated_substrings
from quotemart.llm.token_counts import count_tokens, read_vocabulary
from quotemart.llm.token_files import read_token_files, write_token_files
from quotemart.llm.tokenizing import Encoder, vocabulary_path
from quotemart.llm.toxicity import fit_toxicity, score_toxicity
from quotemart.storage.scratch import new_scratch_path

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
WORD_PIECE_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
NUM_FOLDS = 5

# Documents have no URL, so use source as the host and language as the first path segment.
HOST, PATH = "source", "lang"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_encoder(spark: SparkSession) -> Encoder:
    return Encoder.from_file(spark, vocabulary_path(TOKENIZER_FILE), END_ID)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def packed_digests(docs: DataFrame) -> DataFrame:
    """Return the packed position of each piece of ``docs``, with a checksum replacing its ids."""
    pieces = split_into_pieces(docs, default_encoder(docs.sparkSession))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50 or more bytes that occur in an earlier document.

    Returns the amount removed from each document and a digest of the remaining text.
    """
    removed_bytes = F.col("n_bytes") - F.octet_length("kept")
    return find_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, whether it fails on those, and the overall result."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=signal_cols
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return evaluated_df.select(
        "doc_id", *signal_cols, base_failed.alias("base_failed"), "kept"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence and offset."""
    return packed_digests(read_table(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words allocated per document, cycling source weights 5, 2, 1, up to 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    return DataMixture(docs, cycling_weights(SOURCE_WEIGHTS)).allotments()


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine >= 0.95), connected component, and whether it is kept."""
    return link_near_duplicates(read_table(spark, data_dir, "embeddings"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (Jaccard >= 75% on 5-word shingles)."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy word-piece tokens and unknown words in each document."""
    vocabulary = read_vocabulary(vocabulary_path(WORD_PIECE_FILE))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def token_binary_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to encoded scratch files, then read them back and return checksums."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), default_encoder(spark), output_dir
    )
    decoded_df = read_token_files(spark, output_dir)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality from its text, source and language within that source."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, HOST, PATH)
