"""The watermark in force when each row of a stream arrived, with the per-row rule.

Each micro-batch gets the exclusive running maximum of event time over its
own rows (the bucketed scan), combined with the largest event time of all
earlier batches. That value is carried between batches as a one-row table
per batch id, next to the query's checkpoint. Rows are written under
``<output>/batch_id=<n>`` and committed with a marker, so a replayed batch
is skipped (:mod:`tidemark.sinks.commits`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import duration_us
from tidemark.operators import scan
from tidemark.operators.event_time import ONE_MS_US
from tidemark.sinks import commits


def start_watermark_trace(stream: DataFrame, output: str, checkpoint: str, delay: str | int, ts: str = "ts",
                          seq: str = "seq", available_now: bool = True):
    delay_us = duration_us(delay)
    out = output.rstrip("/")
    clock = f"{checkpoint.rstrip('/')}/clock"

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if commits.committed_attempt(spark, out, batch_id) is not None:
            return  # replayed batch, already written
        attempt = commits.new_attempt()
        prior = None
        if batch_id:
            before_attempt = commits.committed_attempt(spark, out, batch_id - 1)
            prior = spark.read.parquet(commits.attempt_path(clock, batch_id - 1, before_attempt)).first()["max_us"]
        rows = batch.persist()
        b = scan.with_buckets(rows, seq)
        traced = scan.running(b, [], [seq], F.unix_micros(F.col(ts)), "max", "_before", inclusive=False)
        before = F.col("_before") if prior is None else F.greatest(F.col("_before"), F.lit(prior))
        traced = traced.withColumn(
            "watermark", F.timestamp_micros(before - F.lit(delay_us + ONE_MS_US))).drop("_before", scan.BUCKET)
        traced.write.parquet(commits.attempt_path(out, batch_id, attempt))
        batch_max = rows.agg(F.max(F.unix_micros(F.col(ts)))).first()[0]
        seen = [v for v in (prior, batch_max) if v is not None]
        spark.createDataFrame([(max(seen) if seen else None,)], "max_us bigint").write.parquet(
            commits.attempt_path(clock, batch_id, attempt))
        commits.commit(spark, out, batch_id, attempt)
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
