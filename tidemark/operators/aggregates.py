"""Whole-input aggregates per key: the final value of each keyed reduction.

All of them are hash aggregates with a map-side partial step, so a key that
holds a large share of the rows is pre-combined in every input partition
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_per_key(df: DataFrame, keys: list[str], cnt: str = "cnt") -> DataFrame:
    """Rows per key (no keys: one row with the total)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(cnt))


def sum_per_key(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(F.col(value)).cast("long").alias(out))


def earliest_per_key(df: DataFrame, key: str, ts: str, seq: str, fields: list[str]) -> DataFrame:
    """The whole record with the smallest ``ts`` per key; on equal ``ts`` the smallest ``seq`` wins."""
    packed = F.struct(F.col(ts).alias("_ts"), F.col(seq).alias("_seq"), *[F.col(c) for c in fields])
    return (
        df.groupBy(key)
        .agg(F.min(packed).alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in fields])
    )


def distinct_values_per_key(df: DataFrame, key: str, value: str, out: str = "urls",
                            count_out: str = "url_count") -> DataFrame:
    """The sorted set of distinct ``value`` per key, and its size.

    Pairs are made distinct first, on (key, value), which spreads a heavy
    key over many tasks; only the distinct values of each key are gathered.
    """
    pairs = df.select(key, value).distinct()
    return pairs.groupBy(key).agg(
        F.array_sort(F.collect_list(F.col(value))).alias(out),
        F.count(F.lit(1)).alias(count_out),
    )


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct ``value`` per key from an HLL sketch of fixed size per key.

    The sketch is fed hashes, since it leaves out empty strings.
    """
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(value).isNotNull(), F.xxhash64(value)), lg_k)).cast("long").alias(out)
    )


def leader_by_count(df: DataFrame, key: str, seq: str, cnt: str = "cnt") -> DataFrame:
    """The single key with most rows; ties go to the key whose last row has the largest ``seq``.

    The final pick is a distributed top-1 (``TakeOrderedAndProject``), not
    a sort of all keys in one task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(cnt), F.max(seq).alias("_last"))
    return per_key.orderBy(F.desc(cnt), F.desc("_last")).limit(1).select(key, cnt)


def leader_by_distinct(df: DataFrame, key: str, value: str, seq: str, out: str = "urls",
                       count_out: str = "url_count") -> DataFrame:
    """The key with the most distinct ``value`` and that sorted set; ties to the latest ``seq``.

    Sizes are counted without building any set; only the winner's set is
    gathered.
    """
    pairs = df.groupBy(key, value).agg(F.max(seq).alias("_last"))
    sizes = pairs.groupBy(key).agg(F.count(F.lit(1)).alias(count_out), F.max("_last").alias("_last"))
    winner = sizes.orderBy(F.desc(count_out), F.desc("_last")).limit(1).select(key, count_out)
    members = pairs.join(winner.select(key), key, "left_semi")
    urls = members.groupBy(key).agg(F.array_sort(F.collect_list(F.col(value))).alias(out))
    return winner.join(urls, key).select(key, out, count_out)
