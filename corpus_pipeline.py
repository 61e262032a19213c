"""Cleaning a document corpus for language-model training, stage by stage.

``STAGES`` lists named functions of ``(spark, docs, data_dir)``. Each takes all
documents that the stage before kept, and all but the last return the columns
of ``documents``. ``run`` writes every stage's result to the shared folder and
reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, line_dedup, mixing, shingle_join, toxicity
from tidemark.llm.storage import stored
from tidemark.operators.joins import join_small
from tidemark.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among the ``rejected``; documents without an id stay."""
    return join_small(docs, stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; all stay when the labels don't show what toxic means."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"), F.lit(True))
    if not model.tells_apart:
        return docs
    return _without(docs, toxicity.score_toxicity(docs, model).where("score >= 0.5"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one of them."""
    kept = line_dedup.deduplicate_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the longest document of every near-duplicate group, and of equally long ones that with the largest id.

    Each repeated line was left in one document only. That one is longer than
    its near copies without the line, so the line isn't lost with it.
    """
    groups = stored(shingle_join.near_duplicates(docs), "near_duplicate_groups")
    shared = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    members = join_small(groups.select("doc_id", "component_id"), stored(shared, "shared_groups"), "component_id")
    members = stored(members, "group_members")
    sizes = join_small(docs.select("doc_id", F.length("text").alias("_size")), members, "doc_id")
    kept = sizes.groupBy("component_id").agg(F.max_by("doc_id", F.struct("_size", "doc_id")).alias("doc_id"))
    return _without(docs, sizes.join(kept, "doc_id", "left_anti"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of five words or more; shorter ones occur by chance."""
    return _without(docs, decontamination.contained_items(docs, read_table(spark, data_dir, "benchmark"), min_words=5))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights, one row per repetition."""
    return mixing.repeat_documents(mixing.mix_sources(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
