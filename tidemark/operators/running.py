"""Running (per-row) forms of the keyed reductions, in arrival order.

A keyed reduction that emits after every input row gives one output row per
input row: the value so far for that row's key. These functions compute
that sequence in batch with the bucketed scan of
:mod:`tidemark.operators.scan`, so a heavy key or a global leader never
funnels into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import scan


def running_count(b: DataFrame, keys: list[str], order: list[str], out: str = "cnt") -> DataFrame:
    """Rows of the same key at or before each row (``b`` carries ``_bucket``)."""
    return scan.running(b, keys, order, F.lit(1).cast("long"), "sum", out)


def running_leader(b: DataFrame, score: str, seq: str, key: str, out: str = "_leader") -> DataFrame:
    """The overall leader after each row.

    Scores only grow and each row carries its key's current score, so the
    leader after a row is the largest ``(score, seq, key)`` among all rows
    so far: the highest score, ties going to the key whose latest row
    arrived last.
    """
    packed = F.struct(F.col(score).alias("score"), F.col(seq).alias("seq"), F.col(key).alias("key"))
    return scan.running(b, [], [seq], packed, "max", out)


def first_visit_flags(b: DataFrame, keys: list[str], order: list[str], out: str = "is_new") -> DataFrame:
    """True on the first row of each key combination (no earlier row has the same keys)."""
    counted = running_count(b, keys, order, "_nth")
    return counted.withColumn(out, F.col("_nth") == 1).drop("_nth")


def running_min_record(b: DataFrame, key: str, order: list[str], packed, out: str) -> DataFrame:
    """The smallest ``packed`` struct of the key so far (for example the earliest click)."""
    return scan.running(b, [key], order, packed, "min", out)
