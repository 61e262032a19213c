"""Row transforms: filters, tags, fan-out by value, reshaping and merging inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_min(df: DataFrame, column: str, minimum) -> DataFrame:
    """Rows whose ``column`` is at least ``minimum`` (nulls are dropped)."""
    return df.where(F.col(column) >= F.lit(minimum))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def age_group(age: Column | str, adult_age: int = 18) -> Column:
    """``child`` below ``adult_age`` (negative ages included), else ``adult``; null stays null."""
    a = F.col(age) if isinstance(age, str) else age
    return F.when(a < adult_age, F.lit("child")).when(a >= adult_age, F.lit("adult"))


def repeat_by_value(df: DataFrame, column: str, copies: dict[str, int], copy_col: str = "copy") -> DataFrame:
    """Each row repeated as many times as ``copies`` gives for its exact value; other values drop out.

    The count is a CASE expression and the fan-out a ``posexplode`` of
    ``array_repeat``, so it all stays in generated code.
    """
    times = F.lit(0)
    case = None
    for value, n in copies.items():
        case = (F.when(F.col(column) == F.lit(value), F.lit(n)) if case is None
                else case.when(F.col(column) == F.lit(value), F.lit(n)))
    times = case.otherwise(F.lit(0)) if case is not None else times
    kept = df.where(times > 0)
    return kept.select(
        *[F.col(c) for c in df.columns if c != column],
        F.posexplode(F.array_repeat(F.col(column), times)).alias("_pos", column),
    ).select(
        *[F.col(c) for c in df.columns if c != column],
        (F.col("_pos") + 1).cast("int").alias(copy_col),
        F.col(column),
    )


def union_all(*frames: DataFrame) -> DataFrame:
    """Inputs of one type merged; repeated rows stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def labelled(df: DataFrame, column: str, label: str, out: str = "label") -> DataFrame:
    """``<label><value>`` per row, with the value as plain decimal text."""
    return df.select(F.concat(F.lit(label), F.col(column).cast("string")).alias(out))


def connect_map(first: DataFrame, first_col: str, second: DataFrame, second_col: str,
                first_label: str = "Source 1: ", second_label: str = "Source 2: ") -> DataFrame:
    """Two inputs of different types mapped by their own function into one string output."""
    return labelled(first, first_col, first_label).unionByName(labelled(second, second_col, second_label))
