"""The corpus operators applied to stored tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    fingerprints,
    language,
    line_dedup,
    mixing,
    quality,
    shingle_join,
    token_alignment,
    token_lengths,
    toxicity,
    vector_codes,
    vector_search,
)
from tidemark.llm.storage import stored
from tidemark.operators.joins import join_small
from tidemark.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of distinct five-word shingles and its near-duplicate group."""
    return shingle_join.near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts, and the SHA-256 of its text without lines that many documents share."""
    kept = line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text.cast("binary"), 256).alias("kept_sha256"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it is there."""
    return decontamination.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, learnt from four fifths of the labels."""
    held_out = _fold(5) == 0
    scores = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from four fifths of the labels."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold(5) == 0
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, read_table(spark, data_dir, "labels"), ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs, held_out = read_table(spark, data_dir, "documents"), _fold(4) == 2
    found = language.identify_languages(docs, language.learn(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def token_totals_by_context_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals, truncated totals and quantiles of all documents for every context limit."""
    return token_lengths.length_histogram(token_lengths.encoded_lengths(read_table(spark, data_dir, "documents")))


def close_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's 64-bit SimHash of four-word shingles and the group of documents within four bits."""
    groups = fingerprints.fingerprint_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_code_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's 16-byte code, its squared error, that of all vectors with its label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    codes, codebooks = vector_codes.compress_vectors(vectors)
    numbers = ",".join(str(number) for book in codebooks for number in book.ravel().tolist())
    by_label = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    joined = join_small(codes, by_label, F.col("label").eqNullSafe(F.col("_label")), "left")
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest())
    return joined.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens in a byte-level vocabulary correspond to those of a sentence-piece model."""
    found = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), hashed=True).documents
    return found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), F.col("n_links").alias("n_groups"),
                        "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
