"""Bounded inputs from literal values or records, and number sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def from_elements(spark: SparkSession, elements: Sequence, schema: StructType | str,
                  seq: str = "seq") -> DataFrame:
    """Rows from caller-supplied literals, in the given order, numbered by ``seq`` from 0."""
    rows = [(i, *(e if isinstance(e, (tuple, list)) else (e,))) for i, e in enumerate(elements)]
    if isinstance(schema, str):
        schema = f"{seq} bigint, {schema}"
    else:
        schema = StructType([StructField(seq, LongType(), False), *schema.fields])
    return spark.createDataFrame(rows, schema)


def number_sequence(spark: SparkSession, a: int, b: int) -> DataFrame:
    """Longs from ``a`` to ``b``, both included; empty when ``a > b``."""
    if a > b:
        return spark.range(0).select(F.col("id").alias("value"))
    return spark.range(a, b + 1).select(F.col("id").alias("value"))
