"""Running a caller's own functions over clicks and behaviour records.

Built-in Column expressions are always preferred; these helpers are for
logic that has no built-in form. All of them move data as Arrow batches of
pandas frames, never row by row through Spark's row-at-a-time UDF path.

* :func:`map_rows`, :func:`keep_rows` -- a one-to-one function or a
  keep-predicate (one or zero rows out per row in).
* :func:`flat_map` -- zero or more output rows per input row.
* :func:`fold_per_key` -- a binary fold over each key's rows in arrival
  order, emitting the running value after every row or the final value.
* :func:`reduce_per_key` -- the same for an associative reduction, split
  over ranges of the order column so a heavy key spreads over tasks.
* :func:`aggregate_per_key` -- an accumulator with separate input, state
  and output types. Partial accumulators are built in every input
  partition and only they are shuffled and merged, so a heavy key costs
  one small state per partition.
* :func:`window_function` -- a caller's function called once per window
  and key with the window bounds and the window's pre-aggregate.
* :func:`map_with_hooks` -- a mapper with set-up and tear-down once per
  task, which sees the task index.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import WINDOWS_PER_BLOCK, _panes, assign_windows, tasks_for


def _records(pdf: pd.DataFrame):
    """The rows of a batch as dicts, without pandas' per-row object overhead."""
    cols = list(pdf.columns)
    for values in zip(*(pdf[c].tolist() for c in cols)):
        yield dict(zip(cols, values))


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every batch; it must return exactly one output row per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out) != len(pdf):
                raise ValueError("a one-to-one function changed the number of rows")
            yield out

    return df.mapInPandas(run, schema)


def keep_rows(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Rows for which the caller's vectorised predicate is true."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            mask = predicate(pdf).fillna(False).astype(bool)
            yield pdf[mask.values]

    return df.mapInPandas(run, df.schema)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Each row (as a dict) turned into zero or more output tuples."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [t for rec in _records(pdf) for t in fn(rec)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


def fold_per_key(df: DataFrame, key: str, order: str, step: Callable[[Any, dict], Any], zero: Any,
                 result: Callable[[Any], Any], schema: str, running: bool = True) -> DataFrame:
    """Fold ``step(acc, row)`` over each key's rows in ``order``, starting from ``zero``.

    Output columns are ``key`` and, with ``running``, ``order`` too, then
    the fields of ``result(acc)`` (a tuple) as described by ``schema``.
    Rows are hash-partitioned by key and sorted by (key, order); the fold
    streams through them with only the current accumulator in memory, so
    a key's rows are never gathered into one group.
    """
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    lead = [key, order] if running else [key]
    out_schema = ", ".join(
        [f"{key} {df.schema[key].dataType.simpleString()}"]
        + ([f"{order} {df.schema[order].dataType.simpleString()}"] if running else [])
        + [schema]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, first = None, None, True
        out: list[tuple] = []
        for pdf in batches:
            for rec in _records(pdf):
                k = rec[key]
                if first or k != current:
                    if not first and not running:
                        out.append((current, *result(acc)))
                    current, acc, first = k, zero, False
                acc = step(acc, rec)
                if running:
                    out.append((k, rec[order], *result(acc)))
            if out:
                yield pd.DataFrame(out, columns=lead + names)
                out = []
        if not first and not running:
            yield pd.DataFrame([(current, *result(acc))], columns=lead + names)

    ordered = df.repartition(key).sortWithinPartitions(key, order)
    return ordered.mapInPandas(run, out_schema)


@dataclass
class Accumulator:
    """A caller's aggregate: ``create() -> state``, ``add(state, row) -> state``,
    ``merge(a, b) -> state`` and ``result(state) -> tuple``."""

    create: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]


def aggregate_per_key(df: DataFrame, keys: list[str], acc: Accumulator, schema: str,
                      max_keys: int = 100_000) -> DataFrame:
    """The caller's accumulator per key: partial states per input partition, merged per key.

    A task keeps at most ``max_keys`` partial states in memory and hands
    them on when it has more, so memory stays bounded with many keys.
    """
    key_schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            out = []
            for rec in _records(pdf):
                k = tuple(rec[c] for c in keys)
                if k != current:
                    if current is not None:
                        out.append((*current, *acc.result(state)))
                    current, state = k, acc.create()
                state = acc.merge(state, pickle.loads(rec["_state"]))
            if out:
                yield pd.DataFrame(out, columns=[*keys, *names])
        if current is not None:
            yield pd.DataFrame([(*current, *acc.result(state))], columns=[*keys, *names])

    # At most one partial state per key and input partition reaches the merge,
    # which streams through them sorted by key.
    merged_in = _partial_states(df, keys, acc, max_keys).repartition(*keys).sortWithinPartitions(*keys)
    return merged_in.mapInPandas(final, f"{key_schema}, {schema}")


def _partial_states(df: DataFrame, keys: list[str], acc: Accumulator, max_keys: int = 100_000) -> DataFrame:
    """``*keys, _state``: the pickled state of each key's rows in every input partition."""
    key_schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for pdf in batches:
            for rec in _records(pdf):
                k = tuple(rec[c] for c in keys)
                states[k] = acc.add(states[k] if k in states else acc.create(), rec)
            if len(states) > max_keys:
                yield _flush(states)
                states = {}
        if states:
            yield _flush(states)

    def _flush(states: dict) -> pd.DataFrame:
        return pd.DataFrame([(*k, pickle.dumps(v)) for k, v in states.items()], columns=[*keys, "_state"])

    return df.mapInPandas(partial, f"{key_schema}, _state binary")


def window_function(df: DataFrame, ts: str, size: str, slide: str | None, keys: list[str], acc: Accumulator,
                    fn: Callable[[tuple, Any, Any, tuple], Iterable[tuple]], schema: str) -> DataFrame:
    """Call ``fn(key, window_start, window_end, aggregate)`` once per window and key.

    The window's rows are first reduced with ``acc`` (partial states per
    input partition), so the function sees the pre-aggregate, never a
    window's raw rows gathered in one place. For sliding windows made of
    whole panes, each row is added once, to its pane's state. The panes of a
    key then follow each other in one task, which merges their states into the
    windows still open and calls the function as soon as a window is complete.
    """
    panes = _panes(size, slide)
    if panes is not None:
        return _sliding_window_function(df, ts, *panes, keys, acc, fn, schema)
    blob = Accumulator(acc.create, acc.add, acc.merge, lambda s: (pickle.dumps(s),))
    pairs = assign_windows(df, ts, size, slide)
    reduced = aggregate_per_key(pairs, ["window_start", "window_end", *keys], blob, "_agg binary")
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in _records(pdf):
                key = tuple(rec[k] for k in keys)
                out.extend(fn(key, rec["window_start"], rec["window_end"], acc.result(pickle.loads(rec["_agg"]))))
            yield pd.DataFrame(out, columns=names)

    return reduced.mapInPandas(call, schema)


def _sliding_window_function(df: DataFrame, ts: str, size_us: int, slide_us: int, keys: list[str], acc: Accumulator,
                             fn: Callable[[tuple, Any, Any, tuple], Iterable[tuple]], schema: str) -> DataFrame:
    per, names = size_us // slide_us, [f.strip().split(" ")[0] for f in schema.split(",")]
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    rows = df.where(F.col(ts).isNotNull()).withColumn("_pane", F.floor(F.unix_micros(ts) / F.lit(slide_us)))
    blocks = F.sequence(F.floor((F.col("_pane") - (per - 1)) / WINDOWS_PER_BLOCK), F.floor(F.col("_pane") / WINDOWS_PER_BLOCK))
    cell = ["_block", *keys]  # block by block, so that few window bounds are in use at a time

    def slide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, states, out = None, {}, []

        @lru_cache(maxsize=4 * WINDOWS_PER_BLOCK)
        def bound(us: int) -> pd.Timestamp:
            return pd.Timestamp(us, unit="us", tz="UTC").tz_convert(zone).tz_localize(None)

        def call(upto: int | None = None) -> None:
            """Hand the windows before ``upto`` to the function; the first in ``states`` is the earliest."""
            while states and (upto is None or next(iter(states)) < upto):
                window = next(iter(states))
                start = window * slide_us
                out.extend(fn(current[1:], bound(start), bound(start + size_us), acc.result(states.pop(window))))

        for pdf in batches:
            for *at, pane, state in zip(*(pdf[c].tolist() for c in [*cell, "_pane", "_state"])):
                at = tuple(at)
                if at != current:
                    call()
                    current = at
                first = current[0] * WINDOWS_PER_BLOCK
                call(pane - per + 1)
                for window in range(max(pane - per + 1, first), min(pane, first + WINDOWS_PER_BLOCK - 1) + 1):
                    mine = pickle.loads(state)  # a copy for each window, since merging may change it
                    states[window] = acc.merge(states[window], mine) if window in states else mine
                if len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=names)
                    out.clear()
        call()
        if out:
            yield pd.DataFrame(out, columns=names)

    placed = _partial_states(rows, ["_pane", *keys], acc).withColumn("_block", F.explode(blocks))
    return placed.repartition(tasks_for(df), *cell).sortWithinPartitions(*cell, "_pane").mapInPandas(slide, schema)


def map_with_hooks(df: DataFrame, setup: Callable[[int], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                   teardown: Callable[[Any], None], schema: str) -> DataFrame:
    """Map batches with ``fn(resource, batch)``; ``setup(task_index)`` runs once per task before
    its first row and ``teardown(resource)`` once after its last row, even when the task fails."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        resource = setup(ctx.partitionId() if ctx is not None else 0)
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def with_task_index(df: DataFrame) -> DataFrame:
    """The task (partition) index of every row, from a built-in expression."""
    return df.withColumn("task_index", F.spark_partition_id())


def reduce_per_key(df: DataFrame, key: str, order: str, lift: Callable[[dict], Any],
                   combine: Callable[[Any, Any], Any], result: Callable[[Any], tuple], schema: str,
                   running: bool = True, rows_per_bucket: int | None = None,
                   min_buckets: int | None = None) -> DataFrame:
    """An ordered reduction per key with an associative ``combine`` (earlier value on the left).

    ``lift(row)`` makes a value from one row; the value after a row is
    ``combine`` of all earlier values of the key and the row's own, in
    ``order``. Because ``combine`` is associative, the work splits like the
    bucketed scan: every (key, range of ``order``) segment is reduced on
    its own, each key's segment totals are combined into prefixes (one row
    per segment), and every segment is replayed from its prefix. No task
    handles all rows of a heavy key. Output columns are ``key``, with
    ``running`` also ``order``, then ``result(value)`` as ``schema``.
    """
    from tidemark.operators import scan

    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    key_type = df.schema[key].dataType.simpleString()
    order_type = df.schema[order].dataType.simpleString()
    b = scan.with_buckets(df, order, rows_per_bucket or scan.DEFAULT_ROWS_PER_BUCKET, min_buckets)
    parts = scan.shuffle_partitions(df.sparkSession)

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, out = None, None, []
        for pdf in batches:
            for rec in _records(pdf):
                cell = (rec[key], rec[scan.BUCKET])
                value = lift(rec)
                if cell != current:
                    if current is not None:
                        out.append((*current, pickle.dumps(acc)))
                    current, acc = cell, value
                else:
                    acc = combine(acc, value)
            if out:
                yield pd.DataFrame(out, columns=[key, scan.BUCKET, "_total"])
                out = []
        if current is not None:
            yield pd.DataFrame([(*current, pickle.dumps(acc))], columns=[key, scan.BUCKET, "_total"])

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, out, finals = None, None, [], []
        for pdf in batches:
            for k, bucket, blob in zip(pdf[key].tolist(), pdf[scan.BUCKET].tolist(), pdf["_total"].tolist()):
                if k != current:
                    if current is not None:
                        finals.append((current, *result(acc)))
                    current, acc = k, None
                out.append((k, bucket, None if acc is None else pickle.dumps(acc)))
                value = pickle.loads(blob)
                acc = value if acc is None else combine(acc, value)
            if running:
                if out:
                    yield pd.DataFrame(out, columns=[key, scan.BUCKET, "_prefix"])
            elif finals:
                yield pd.DataFrame(finals, columns=[key, *names])
            out, finals = [], []
        if not running and current is not None:
            yield pd.DataFrame([(current, *result(acc))], columns=[key, *names])

    cells = (b.repartition(parts, key, scan.BUCKET).sortWithinPartitions(key, scan.BUCKET, order)
             .mapInPandas(totals, f"{key} {key_type}, {scan.BUCKET} long, _total binary"))
    by_key = cells.repartition(parts, key).sortWithinPartitions(key, scan.BUCKET)
    if not running:
        return by_key.mapInPandas(prefixes, f"{key} {key_type}, {schema}")
    starts = by_key.mapInPandas(prefixes, f"{key} {key_type}, {scan.BUCKET} long, _prefix binary")

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, None
        for pdf in batches:
            out = []
            for rec in _records(pdf):
                cell = (rec[key], rec[scan.BUCKET])
                if cell != current:
                    current = cell
                    acc = None if rec["_prefix"] is None else pickle.loads(rec["_prefix"])
                value = lift(rec)
                acc = value if acc is None else combine(acc, value)
                out.append((rec[key], rec[order], *result(acc)))
            yield pd.DataFrame(out, columns=[key, order, *names])

    joined = b.join(starts, [key, scan.BUCKET], "left")
    ordered = joined.repartition(parts, key, scan.BUCKET).sortWithinPartitions(key, scan.BUCKET, order)
    return ordered.mapInPandas(replay, f"{key} {key_type}, {order} {order_type}, {schema}")
