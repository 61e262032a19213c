"""Which values occur together in the same groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import join_small
from tidemark.session import job_dir

LARGE_GROUP = 1_000


def top_companions(df: DataFrame, group: str, value: str, n: int, large_group: int = LARGE_GROUP) -> DataFrame:
    """Per ``value``, the ``n`` other values that share the most groups with it.

    Returns ``value``, ``rank``, ``other_<value>`` and ``cnt``, the number of
    groups that hold both; ties go to the smaller other value. A value counts
    once in a group. Rows without a value take no part.

    A group of ``m`` values has ``m * (m - 1)`` ordered pairs, and every one counts.
    Groups above ``large_group`` values are cut into slices of that size. Each
    slice meets the whole group in a task of its own, and pairs are counted
    there before they are exchanged.
    """
    spark, other = df.sparkSession, f"other_{value}"
    path = job_dir(spark, "companions")
    df.where(F.col(value).isNotNull()).select(group, value).distinct().write.parquet(path)
    held = spark.read.parquet(path)
    large = held.groupBy(group).count().where(F.col("count") > large_group)
    sliced = join_small(held, large.select(group, F.ceil(F.col("count") / large_group).alias("_slices")), group, "left")
    slices = F.coalesce("_slices", F.lit(1))
    left = sliced.select(group, value, F.pmod(F.xxhash64(value), slices).alias("_slice"))
    right = sliced.select(group, F.col(value).alias(other), F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("_slice"))
    together = left.join(right, [group, "_slice"]).where(F.col(value) != F.col(other))
    counts = together.groupBy(value, other).agg(F.count(F.lit(1)).alias("cnt"))
    best = Window.partitionBy(value).orderBy(F.desc("cnt"), other)
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(value, "rank", other, "cnt")
