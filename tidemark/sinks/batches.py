"""Per-micro-batch output to a queryable Parquet table.

Each micro-batch result is written under ``<output>/batch_id=<n>`` and
committed with a marker (:mod:`tidemark.sinks.commits`), so together with
the query's checkpoint every batch lands exactly once. This replaces
printing results to the console: the output can be read back and queried
while the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sinks import commits


def write_batches(stream: DataFrame, output: str, checkpoint: str, output_mode: str = "update",
                  transform: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start a query that writes each micro-batch (optionally transformed) under its batch id."""
    out = output.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if commits.committed_attempt(spark, out, batch_id) is not None:
            # A replayed batch is already written, but its stateful operators still have to commit their state.
            batch.write.format("noop").mode("overwrite").save()
            return
        attempt = commits.new_attempt()
        rows = transform(batch) if transform is not None else batch
        rows.write.parquet(commits.attempt_path(out, batch_id, attempt))
        commits.commit(spark, out, batch_id, attempt)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_batches(spark: SparkSession, output: str, schema: str | None = None) -> DataFrame:
    """All committed batches, with their ``batch_id``."""
    return commits.read_committed(spark, output.rstrip("/"), schema)


def latest_per_key(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The most recently written row of every key: the current state of an update-mode result."""
    rows = read_batches(spark, output)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_batch(spark: SparkSession, output: str) -> DataFrame:
    """The rows of the last written batch: the current result of a complete-mode query."""
    rows = read_batches(spark, output)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
