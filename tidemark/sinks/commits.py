"""Exactly-once output of micro-batches without deleting anything.

Each micro-batch writes its rows into a fresh attempt folder,
``<root>/batch_id=<n>/attempt=<id>``, and then a small commit marker under
``<root>/_commits``. Readers take only committed attempts. A batch that
Spark replays after a failure finds its marker and is skipped; an attempt
that failed before its marker was written stays unread. Nothing is
overwritten or removed, so output never loses rows and never repeats them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKERS = "_commits"


def new_attempt() -> str:
    return uuid.uuid4().hex


def _markers(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/{MARKERS}")
    except AnalysisException:
        return None


def committed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The attempt id committed for ``batch_id``, or None.

    Only that batch's marker folder is read, so the lookup does not grow
    with the stream's history.
    """
    try:
        row = spark.read.parquet(f"{root}/{MARKERS}/batch_id={batch_id}").select("attempt").first()
    except AnalysisException:
        return None
    return row["attempt"] if row else None


def attempt_path(root: str, batch_id: int, attempt: str) -> str:
    return f"{root}/batch_id={batch_id}/attempt={attempt}"


def commit(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    spark.createDataFrame([(batch_id, attempt)], "batch_id bigint, attempt string").write.parquet(
        f"{root}/{MARKERS}/batch_id={batch_id}/attempt={attempt}"
    )


def commit_all(spark: SparkSession, roots: list[str], batch_id: int, attempt: str) -> None:
    """Commit one attempt that wrote to several outputs; the marker of the first decides.

    Call it when all outputs are written. After a stop between two markers,
    :func:`is_finished` adds those that are missing.
    """
    for root in roots:
        try:
            spark.read.parquet(f"{root}/{MARKERS}/batch_id={batch_id}/attempt={attempt}")
        except AnalysisException:
            commit(spark, root, batch_id, attempt)


def is_finished(spark: SparkSession, roots: list[str], batch_id: int) -> bool:
    """Whether the batch was committed to all ``roots``, completing a commit that was cut short."""
    attempt = committed_attempt(spark, roots[0], batch_id)
    if attempt is not None:
        commit_all(spark, roots, batch_id, attempt)
    return attempt is not None


def read_committed(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All committed rows under ``root``, with their ``batch_id``."""
    markers = _markers(spark, root)
    try:
        data = spark.read.parquet(root) if markers is not None else None
    except AnalysisException:
        data = None
    if data is None:
        if schema is None:
            raise AnalysisException(f"no committed output under {root}")
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    picked = markers.select("batch_id", "attempt")
    return data.join(picked, ["batch_id", "attempt"], "left_semi").drop("attempt")
