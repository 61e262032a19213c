"""Running counts per key on a stream, one output row per input row, and who leads after each.

Inside a micro-batch the counts come from the bucketed scan, so a heavy key is
spread over tasks. Between micro-batches, the totals of all keys so far and the
leading key are carried as committed state next to the query's checkpoint. The
rows are therefore the same however the stream is cut into batches, a restart
neither loses nor repeats any, and none is revised.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import running, scan
from tidemark.operators.joins import join_small
from tidemark.sinks import commits
from tidemark.streaming.ordered import OrderedTable, for_each_batch


class Standing(NamedTuple):
    """The last ``seq`` so far and the leader: its count, the ``seq`` of its latest row, and its key."""

    last: int | None = None
    score: int | None = None
    seq: int | None = None
    key: str | None = None

    def after(self, written: DataFrame, key: str, order: str) -> Standing:
        """The standing once the ``written`` rows of a micro-batch are out."""
        last, best = written.agg(F.max(order), F.max(F.struct("cnt", order, key))).first()
        if last is None:
            return self
        return Standing(last, *max(tuple(best), tuple(self[1:]) if self.score is not None else tuple(best)))


STANDING_SCHEMA = "last bigint, score bigint, seq bigint, key string"


def _previous(spark: SparkSession, state: str, batch_id: int) -> tuple[DataFrame | None, Standing]:
    """The totals per key and the standing after the batch before."""
    if batch_id == 0:
        return None, Standing()
    attempt = commits.committed_attempt(spark, state, batch_id - 1)
    if attempt is None:
        raise RuntimeError(f"batch {batch_id - 1} has no committed running counts")
    base = commits.attempt_path(state, batch_id - 1, attempt)
    return spark.read.parquet(f"{base}/totals"), Standing(*spark.read.schema(STANDING_SCHEMA).parquet(f"{base}/standing").first())


def start_running_counts(source: DataFrame | OrderedTable, output: str, checkpoint: str, key: str, order: list[str],
                         available_now: bool = True) -> StreamingQuery:
    """Write every row of ``source`` with ``cnt``, the rows of its ``key`` so far, and the leader at that point.

    ``order`` must be unique and start with ``seq``; a micro-batch that starts
    at or below the last one seen fails. The leader is the key with the highest
    count, ties going to the one whose latest row came last:
    ``leader_<key>`` and ``leader_cnt``. Rows without a key are left out.
    """
    out, state = output.rstrip("/"), f"{checkpoint.rstrip('/')}/running"

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if commits.is_finished(spark, [state, out], batch_id):
            return  # replayed batch, already written
        attempt = commits.new_attempt()
        base = commits.attempt_path(state, batch_id, attempt)
        totals, before = _previous(spark, state, batch_id)
        rows = batch.where(F.col(key).isNotNull()).persist()
        first = rows.agg(F.min(order[0])).first()[0]
        if first is not None and before.last is not None and first <= before.last:
            raise RuntimeError(f"rows arrived out of order: {order[0]} {first} came after {before.last}")
        counted = running.running_count(scan.with_buckets(rows, order[0]), [key], order)
        fresh = rows.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
        if totals is not None:
            counted = join_small(counted, totals, key, "left").withColumn("cnt", F.col("cnt") + F.coalesce("total", F.lit(0))).drop("total")
            fresh = totals.unionByName(fresh).groupBy(key).agg(F.sum("total").alias("total"))
        led = running.running_leader(counted, "cnt", order[0], key)
        if before.score is not None:
            carried = F.struct(F.lit(before.score).cast("long").alias("score"), F.lit(before.seq).cast("long").alias("seq"), F.lit(before.key).alias("key"))
            led = led.withColumn("_leader", F.greatest("_leader", carried))
        path = commits.attempt_path(out, batch_id, attempt)
        led.select(*batch.columns, "cnt", F.col("_leader.key").alias(f"leader_{key}"), F.col("_leader.score").alias("leader_cnt")).write.parquet(path)
        fresh.write.parquet(f"{base}/totals")
        standing = before.after(spark.read.parquet(path), key, order[0])
        spark.createDataFrame([tuple(standing)], STANDING_SCHEMA).write.parquet(f"{base}/standing")
        commits.commit_all(spark, [state, out], batch_id, attempt)
        rows.unpersist()

    writer = for_each_batch(source, each).option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
