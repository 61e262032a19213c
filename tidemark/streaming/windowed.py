"""Continuous windowed aggregates with the exact per-row lateness rule.

Spark's own watermark advances only between micro-batches, so it keeps some
rows that the per-row rule (the watermark in force when each row arrived)
drops. This job keeps the per-row rule on a stream:

* Each micro-batch is a static DataFrame. Rows that are on time for all their
  windows are aggregated per slide-long pane before they are spread over
  windows; only late rows are filtered window by window
  (:func:`tidemark.operators.event_time.on_time_panes`, given the largest
  event time of all earlier batches).
* Partial aggregates of windows that are still open are carried from one
  batch to the next as a small Parquet table, one version per batch id.
  They are merged with the new batch's partials.
* A window is emitted once, in the batch whose rows close it. Emitted rows
  go to ``<output>/batch_id=<n>``.

Every write of a batch goes to a fresh attempt folder and the batch is
committed with one marker at the end (:mod:`tidemark.sinks.commits`). A
replayed batch that was committed is skipped, and the next batch reads the
committed attempt of the one before. With Spark's checkpoint, a restart
therefore neither loses nor repeats rows, and nothing is overwritten. The carried table holds open
windows only, so its size follows the event rate times the window length,
not the stream's history.

Batches must follow each other in ``seq``: one that starts below the last
``seq`` seen fails, because its rows would wrongly count as late.

At the end of a bounded input, :meth:`WindowedStreamJob.flush` closes the
remaining windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tidemark.functions.time import duration_us
from tidemark.operators.event_time import ONE_MS_US, on_time_panes, on_time_ranges, with_watermark_trace
from tidemark.operators.windows import (count_ranges_per_window, least_ranked_sums, ranges_in_blocks, rows_and_values, session_counts,
                                        spread_over_windows, sum_over_ranges, tasks_for, window_bounds_of, without_overlaps)
from tidemark.sinks import commits
from tidemark.streaming import clock
from tidemark.streaming.ordered import OrderedTable, for_each_batch


@dataclass
class WindowedStreamJob:
    """One event-time windowed aggregate.

    ``prepare`` turns raw stream rows into the rows that move event time
    (they need ``seq`` and ``ts``); ``keep`` picks the rows that are counted.
    ``partial`` aggregates (row, window) pairs into partial rows keyed by
    ``window_start, window_end, *keys``; ``merge`` combines partial rows with
    the same key; ``finish`` turns merged rows of closed windows into output.
    ``side_output`` optionally gives extra rows per batch (for example
    quarantined input lines), written under ``<output>_side``.

    ``partial`` must also accept rows with the bounds of a pane, a part of
    several windows. ``fresh``, when given, takes the place of panes and
    ``partial``: it makes partial rows of a micro-batch and the clock before
    it. ``grace_us`` keeps windows open for so much longer. ``deal_by`` names
    columns by which partial rows are dealt out before ``merge``, over as many
    tasks as the micro-batch has rows for.
    """

    size: str
    slide: str | None
    delay: str | int
    keys: list[str]
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    keep: Column | None = None
    side_output: Callable[[DataFrame], DataFrame] | None = None
    fresh: Callable[[DataFrame, clock.Clock], DataFrame] | None = None
    grace_us: int = 0
    deal_by: list[str] | None = None
    ts: str = "ts"
    seq: str = "seq"
    _output: str = field(default="", init=False)
    _state: str = field(default="", init=False)

    # ------------------------------------------------------------ per batch

    def _previous(self, spark: SparkSession, batch_id: int):
        if batch_id == 0:
            return None, clock.Clock()
        attempt = commits.committed_attempt(spark, self._state, batch_id - 1)
        if attempt is None:
            raise RuntimeError(f"batch {batch_id - 1} has no committed window state")
        base = commits.attempt_path(self._state, batch_id - 1, attempt)
        carried, path = spark.read.parquet(f"{base}/open"), f"{base}/clock"
        closed = commits.committed_attempt(spark, self._closed, batch_id - 1)
        if closed is not None:  # every window was emitted at an earlier end of input
            carried, path = carried.limit(0), commits.attempt_path(self._closed, batch_id - 1, closed)
        return carried, clock.read(spark, path)

    @property
    def _closed(self) -> str:
        return f"{self._state}_closed"

    @property
    def _outputs(self) -> list[str]:
        return [self._state, self._output, *([f"{self._output}_side"] if self.side_output is not None else [])]

    def _closing_us(self) -> Column:
        """The event time, in microseconds, that closes a window."""
        return F.unix_micros("window_end") + F.lit(duration_us(self.delay) + self.grace_us)

    def _split(self, merged: DataFrame, max_us: int | None) -> tuple[DataFrame, DataFrame]:
        """Partial rows of the windows that event time ``max_us`` closes, and of those still open."""
        closed = F.lit(False) if max_us is None else self._closing_us() <= F.lit(max_us)
        return merged.where(closed), merged.where(~closed)

    def _per_window(self, rows: DataFrame, before: clock.Clock) -> DataFrame:
        whole, late = on_time_panes(rows, self.ts, self.seq, self.size, self.slide, self.delay, self.keep, before.max_us)
        if late is None:
            return self.partial(whole)
        return spread_over_windows(self.partial(whole), self.size, self.slide).unionByName(self.partial(late))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if commits.is_finished(spark, self._outputs, batch_id):
            return  # replayed batch, already written
        attempt = commits.new_attempt()
        state_path = commits.attempt_path(self._state, batch_id, attempt)
        rows = self.prepare(batch).persist()
        if self.side_output is not None:
            self.side_output(batch).write.parquet(commits.attempt_path(f"{self._output}_side", batch_id, attempt))
        carried, before = self._previous(spark, batch_id)
        after = clock.advance(before, rows, self.ts, self.seq)
        fresh = self.fresh(rows, before) if self.fresh is not None else self._per_window(rows, before)
        partial = fresh if carried is None else carried.unionByName(fresh)
        merged = self.merge(partial.repartition(tasks_for(rows), *self.deal_by) if self.deal_by else partial).persist()
        closed, still_open = self._split(merged, after.max_us)
        self.finish(closed).write.parquet(commits.attempt_path(self._output, batch_id, attempt))
        still_open.write.parquet(f"{state_path}/open")
        clock.write(spark, after, f"{state_path}/clock")
        commits.commit_all(spark, self._outputs, batch_id, attempt)
        merged.unpersist()
        rows.unpersist()

    # ------------------------------------------------------------ running

    def start(self, stream: DataFrame | OrderedTable, output: str, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        """Start the query; ``output`` receives emitted rows and ``checkpoint`` the progress and state."""
        self._output = output.rstrip("/")
        self._state = f"{checkpoint.rstrip('/')}/windows"
        writer = for_each_batch(stream, self.process_batch).option(
            "checkpointLocation", f"{checkpoint.rstrip('/')}/query"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "10 seconds"
        )
        return writer.start()

    def flush(self, spark: SparkSession) -> None:
        """End of input: emit every window still open after the last committed batch, and close it for good."""
        try:
            done = spark.read.parquet(f"{self._state}/{commits.MARKERS}")
        except AnalysisException:
            return  # no batch has run, so nothing is open
        last = done.agg(F.max("batch_id")).first()[0]
        if commits.is_finished(spark, [self._closed, self._output], last):
            return
        attempt = commits.committed_attempt(spark, self._state, last)
        base = commits.attempt_path(self._state, last, attempt)
        remaining = spark.read.parquet(f"{base}/open")
        end = remaining.agg(F.max(self._closing_us())).first()[0]
        mine = commits.new_attempt()
        self.finish(remaining).write.parquet(commits.attempt_path(self._output, last, mine))
        clock.write(spark, clock.read(spark, f"{base}/clock").at_least(end), commits.attempt_path(self._closed, last, mine))
        commits.commit_all(spark, [self._closed, self._output], last, mine)

    def run_to_end(self, stream: DataFrame | OrderedTable, output: str, checkpoint: str) -> DataFrame:
        """Process everything available, close all windows and return the emitted rows."""
        spark = stream.sparkSession
        query = self.start(stream, output, checkpoint, available_now=True)
        query.awaitTermination()
        self.flush(spark)
        return commits.read_committed(spark, self._output).drop("batch_id")


@dataclass
class RangesJob(WindowedStreamJob):
    """An aggregate over overlapping windows whose partial rows are ranges of windows.

    A row counts in consecutive windows, ``_first`` to ``_last``, numbered by
    their start in slides. A range is cut where windows close.
    """

    def _closing_us(self) -> Column:
        return F.col("_last") * duration_us(self.slide) + F.lit(duration_us(self.size) + duration_us(self.delay))

    def _split(self, merged: DataFrame, max_us: int | None) -> tuple[DataFrame, DataFrame]:
        if max_us is None:
            return merged.where("false"), merged
        last_closed = F.lit((max_us - duration_us(self.size) - duration_us(self.delay)) // duration_us(self.slide))
        closed = merged.where(F.col("_first") <= last_closed).withColumn("_last", F.least("_last", last_closed))
        return closed, merged.where(F.col("_last") > last_closed).withColumn("_first", F.greatest("_first", last_closed + 1))


@dataclass
class SlidingDistinctJob(RangesJob):
    """Distinct values per overlapping window, without a row for each window and value.

    ``merge`` leaves each window of a value in one range only. The ranges that
    contain a window are then as many as its values.
    """

    def _per_window(self, rows: DataFrame, before: clock.Clock) -> DataFrame:
        whole, late = on_time_panes(rows, self.ts, self.seq, self.size, self.slide, self.delay, self.keep, before.max_us)
        start, per = F.floor(F.unix_micros("window_start") / F.lit(duration_us(self.slide))), duration_us(self.size) // duration_us(self.slide)
        of_panes = whole.select((start - F.lit(per - 1)).alias("_first"), start.alias("_last"), *self.keys)
        return self.partial(of_panes.unionByName(late.select(start.alias("_first"), start.alias("_last"), *self.keys)))


@dataclass
class SlidingCountJob(RangesJob):
    """Rows per key and overlapping window, without a row for each of them before they are emitted.

    Partial rows are ranges of windows, the keys and the number ``_n`` of rows.
    For a ranking of each window's ``top`` keys, most counts that are too low
    for it are left out.
    """

    top: int | None = None

    def _split(self, merged: DataFrame, max_us: int | None) -> tuple[DataFrame, DataFrame]:
        closed, still_open = super()._split(merged, max_us)
        return closed, still_open.groupBy("_first", "_last", *self.keys).agg(F.sum("_n").alias("_n"))

    def _per_window(self, rows: DataFrame, before: clock.Clock) -> DataFrame:
        found = on_time_ranges(rows, self.ts, self.seq, self.size, self.slide, self.delay, self.keep, before.max_us)
        dealt = found.select("_first", "_last", *self.keys).repartition(tasks_for(rows), "_last", *self.keys)
        return dealt.groupBy("_first", "_last", *self.keys).agg(F.count(F.lit(1)).alias("_n"))

    def windows(self, ranges: DataFrame) -> DataFrame:
        """``window_start, window_end, *keys, cnt`` of all windows in the given ranges."""
        rows, n_ends = rows_and_values(ranges, F.col("_last"))
        per, tasks = duration_us(self.size) // duration_us(self.slide), tasks_for(ranges, rows)
        least = None if self.top is None else least_ranked_sums(ranges, self.keys, per, self.top, tasks)
        counted = sum_over_ranges(ranges, self.keys, tasks, least, n_ends * per)
        bounds = window_bounds_of(F.col("_m") * F.lit(duration_us(self.slide)), duration_us(self.size))
        return counted.select(*bounds, *self.keys, F.col("_n").alias("cnt"))


# ------------------------------------------------------------ common aggregates


def count_job(size: str, slide: str | None, delay: str | int, keys: list[str], keep: Column | None = None,
              prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
              finish: Callable[[DataFrame], DataFrame] | None = None,
              side_output: Callable[[DataFrame], DataFrame] | None = None, top: int | None = None) -> WindowedStreamJob:
    """Rows per window and key; with ``top``, ``finish`` needs only the keys among each window's ``top`` largest counts."""
    win = ["window_start", "window_end", *keys]
    if slide is not None and duration_us(slide) != duration_us(size):
        job = SlidingCountJob(
            size=size, slide=slide, delay=delay, keys=keys, keep=keep, prepare=prepare, side_output=side_output,
            partial=lambda p: p, merge=lambda m: m, top=top,
            finish=lambda ranges: finish(job.windows(ranges)) if finish else job.windows(ranges))
        return job
    return WindowedStreamJob(
        size=size, slide=slide, delay=delay, keys=keys, keep=keep, prepare=prepare, side_output=side_output,
        partial=lambda p: p.groupBy(*win).agg(F.count(F.lit(1)).alias("cnt")),
        merge=lambda m: m.groupBy(*win).agg(F.sum("cnt").cast("long").alias("cnt")),
        finish=finish or (lambda m: m.select(*win, "cnt")),
    )


def count_and_last_job(size: str, delay: str | int, keys: list[str], keep: Column | None = None) -> WindowedStreamJob:
    """Rows per window and key, and the event time of the last row to arrive (largest seq)."""
    win = ["window_start", "window_end", *keys]
    return WindowedStreamJob(
        size=size, slide=None, delay=delay, keys=keys, keep=keep,
        partial=lambda p: p.groupBy(*win).agg(F.count(F.lit(1)).alias("cnt"),
                                              F.max(F.struct("seq", "ts")).alias("_last")),
        merge=lambda m: m.groupBy(*win).agg(F.sum("cnt").cast("long").alias("cnt"), F.max("_last").alias("_last")),
        finish=lambda m: m.select(*win, "cnt", F.col("_last.ts").alias("last_event_ts")),
    )


def distinct_job(size: str, slide: str | None, delay: str | int, value: str, out: str = "distinct_urls",
                 keep: Column | None = None) -> WindowedStreamJob:
    """Exact distinct ``value`` per window; open windows carry their distinct values."""
    win = ["window_start", "window_end"]
    if slide is not None and duration_us(slide) != duration_us(size):
        return SlidingDistinctJob(
            size=size, slide=slide, delay=delay, keys=[value], keep=keep, deal_by=[value, "_block"],
            partial=lambda ranges: ranges_in_blocks(ranges.distinct(), [value]),
            merge=lambda m: without_overlaps(m, [value]),
            finish=lambda m: count_ranges_per_window(m, size, slide, out),
        )
    return WindowedStreamJob(
        size=size, slide=slide, delay=delay, keys=[value], keep=keep,
        partial=lambda p: p.select(*win, value).distinct(),
        merge=lambda m: m.distinct(),
        finish=lambda m: m.groupBy(*win).agg(F.count(F.lit(1)).alias(out)),
    )


def session_job(key: str, gap: str, delay: str | int) -> WindowedStreamJob:
    """Rows per key and session; a session ends after a gap longer than ``gap``.

    A row is late, and left out, when the watermark in force at its arrival
    has reached its own event time plus the gap. All other rows make the same
    sessions as in batch, wherever micro-batches end: a row can extend an open
    session or join two. A session is emitted once no row can reach it any
    more, one gap after the watermark passed its end.
    """
    gap_us, delay_us = duration_us(gap), duration_us(delay)

    def fresh(rows: DataFrame, before: clock.Clock) -> DataFrame:
        seen = F.unix_micros("_watermark")
        if before.max_us is not None:
            seen = F.greatest(seen, F.lit(before.max_us - delay_us - ONE_MS_US))
        traced = with_watermark_trace(rows, "ts", "seq", delay, "_watermark")
        on_time = traced.where(F.col(key).isNotNull() & F.coalesce(F.unix_micros("ts") + F.lit(gap_us - ONE_MS_US) > seen, F.lit(True)))
        return session_counts(on_time, "ts", key, gap, measured=rows).withColumnsRenamed({"session_start": "window_start", "session_end": "window_end"})

    def merge(sessions: DataFrame) -> DataFrame:
        earlier = Window.partitionBy(key).orderBy("window_start", "window_end")
        before = F.max("window_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
        marked = sessions.withColumn("_new", F.coalesce((F.col("window_start") > before).cast("int"), F.lit(1)))
        numbered = marked.withColumn("_n", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(key, "_n").agg(F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"),
                                               F.sum("cnt").alias("cnt")).drop("_n")

    return WindowedStreamJob(
        size=gap, slide=None, delay=delay, keys=[key], prepare=lambda df: df.select("seq", key, "ts"), deal_by=[key], fresh=fresh, grace_us=gap_us, partial=lambda p: p, merge=merge,
        finish=lambda m: m.select(key, F.col("window_start").alias("session_start"), F.col("window_end").alias("session_end"), "cnt"))
