"""Test items that leaked into training documents, found by size-partitioned MinHash containment search.

An item is contained in a document when at least ``percent`` % of its
shingles occur there. Items are partitioned by their number of shingles, each
partition holding sizes up to twice its smallest. Of ``n`` shingles at most
``n - ceil(percent * n)`` may be missing, so among one more than that with the
smallest hashes, at least one is in every document that contains the item.
This number for the largest item of a partition is the length of all its
signatures.

The largest hash in a partition's signatures is its cut-off: a document's
signature for the partition is its shingles with hashes up to there, and it
has none if it is too short for the partition's smallest item. A signature of
fixed length would hardly ever meet that of a short item inside a long
document. Candidates are then verified on all shingles of the item.

Everything runs in Spark's own expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import shingle_hashes, word_count
from tidemark.operators.joins import join_small


def _needed(n: Column, percent: int) -> Column:
    """How many of ``n`` shingles a document must have."""
    return F.ceil(n * percent / 100).cast("int")


def _signatures(items: DataFrame, percent: int) -> DataFrame:
    """``items`` with their size ``n``, the shingles ``needed``, their size ``part`` and its MinHash ``signature``."""
    sized = items.withColumn("n", F.size("hashes")).where("n > 0")
    sized = sized.withColumn("needed", _needed(F.col("n"), percent)).withColumn("part", F.length(F.bin("n")))
    largest = F.pow(F.lit(2), F.col("part")).cast("int") - 1
    return sized.withColumn("signature", F.slice(F.sort_array("hashes"), F.lit(1), largest - _needed(largest, percent) + 1))


def _runs(text: Column, widths: list[int]) -> Column:
    """The hashes of all runs of each of these numbers of words."""
    return F.concat(*[shingle_hashes(text, width) for width in widths])


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", doc_text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", percent: int = 80, width: int = 5, min_words: int = 1) -> DataFrame:
    """All pairs of a document and a test item that it contains.

    Returns ``(doc_id, item_id, n_shingles, n_shared, containment)``: the
    item's distinct shingles of ``width`` words, how many of them the document
    has, and their ratio, at least ``percent`` / 100. Items and documents may
    be of any length. An item with fewer than ``width`` words is a single
    shingle, found wherever its words stand in a row; ``min_words`` leaves out
    items too short to prove a leak. Null texts and texts without words match
    nothing; documents or items without an id are left out; repeated rows
    count once. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text")).where("doc_id IS NOT NULL")
    tests = items.select(F.col(item_id).alias("item_id"), word_count(F.col(item_text)).alias("n_words"),
                         F.array_distinct(shingle_hashes(F.col(item_text), width)).alias("hashes"))
    tests = tests.where((F.col("item_id").isNotNull()) & (F.col("n_words") >= min_words))
    signed = stored(_signatures(tests, percent), "test_items")
    parts = signed.groupBy("part", F.least("n_words", F.lit(width)).alias("width")).agg(
        F.min("needed").alias("needed"), F.max(F.element_at("signature", -1)).alias("cut"), F.sum("n").alias("n_hashes")).collect()
    widths = sorted({int(part.width) for part in parts}) or [width]
    n_hashes = sum(part.n_hashes for part in parts)

    in_signature = reduce(lambda a, b: a | b, [(F.col("size") >= part.needed) & (F.col("hash") <= part.cut) for part in parts], F.lit(False))
    shingles = texts.select("doc_id", _runs(F.col("text"), widths).alias("hashes"))
    probes = shingles.select("doc_id", F.size("hashes").alias("size"), F.explode("hashes").alias("hash")).where(in_signature)
    lookup = signed.select("item_id", "needed", F.explode("signature").alias("hash"))
    candidates = stored(join_small(probes, lookup, "hash").where("size >= needed").select("doc_id", "item_id").distinct(),
                        "leak_candidates")

    found = join_small(texts, candidates.select("doc_id").distinct(), "doc_id")
    found = found.select("doc_id", _runs(F.col("text"), widths).alias("found"))
    shared = F.size(F.array_intersect("hashes", "found"))
    pairs = join_small(found.join(candidates, "doc_id"), signed.select("item_id", "hashes", "n", "needed"), "item_id", small_rows=n_hashes)
    return (pairs.withColumn("n_shared", shared).where("n_shared >= needed")
            .select("doc_id", "item_id", F.col("n").alias("n_shingles"), "n_shared", (F.col("n_shared") / F.col("n")).alias("containment"))
            .distinct())
