"""Event-time windows: tumbling, sliding and session windows and their aggregates.

Windows are half-open, ``[start, start + size)``, with starts at whole
multiples of the slide counted from the epoch. A sliding window assigns each
row to ``size / slide`` windows; Spark plans that as an ``Expand`` feeding a
partial (map-side) hash aggregate, so the fan-out never crosses the shuffle
as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import duration_us
from tidemark.operators import scan
from tidemark.operators.joins import join_small
from tidemark.session import shuffle_partitions

WINDOW_COLUMNS = ["window_start", "window_end"]
WINDOWS_PER_BLOCK = 1 << 12
ROWS_PER_TASK = 1 << 19


def _window_expr(ts: str, size: str, slide: str | None) -> Column:
    if slide is None or duration_us(slide) == duration_us(size):
        return F.window(ts, size)
    return F.window(ts, size, slide)


def assign_windows(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """One row per (row, window containing its ``ts``), with ``window_start`` and ``window_end``."""
    w = _window_expr(ts, size, slide)
    return df.select("*", w.alias("_w")).select(
        *[F.col(c) for c in df.columns],
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )


def window_bounds_of(start_us: Column, size_us: int) -> list[Column]:
    return [
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(size_us)).alias("window_end"),
    ]


def explicit_windows(df: DataFrame, ts: str, size: str | int, slide: str | int | None = None) -> DataFrame:
    """Like :func:`assign_windows`, computed from epoch microseconds.

    It works on any DataFrame, streaming or not, and gives the same windows.
    """
    size_us = duration_us(size)
    slide_us = duration_us(slide) if slide is not None else size_us
    us = F.unix_micros(F.col(ts))
    hi = F.floor(us / F.lit(slide_us))
    if slide_us == size_us:
        start = hi * F.lit(slide_us)
        return df.select("*", *window_bounds_of(start, size_us))
    lo = F.floor((us - F.lit(size_us)) / F.lit(slide_us)) + 1
    return (
        df.select("*", F.explode(F.sequence(lo, hi)).alias("_m"))
        .select(*[F.col(c) for c in df.columns], *window_bounds_of(F.col("_m") * F.lit(slide_us), size_us))
    )


def _panes(size: str, slide: str | None) -> tuple[int, int] | None:
    """(size, slide) in microseconds when a sliding window is a whole number of panes."""
    if slide is None:
        return None
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us == slide_us or size_us % slide_us:
        return None
    return size_us, slide_us


def _spread_panes(df: DataFrame, size_us: int, slide_us: int, *cols: str) -> DataFrame:
    """Each pane row repeated for the ``size / slide`` windows that contain the pane."""
    per = size_us // slide_us
    return df.select(F.explode(F.sequence(F.col("_pane") - F.lit(per - 1), F.col("_pane"))).alias("_m"), *cols)


def spread_over_windows(panes: DataFrame, size: str | int, slide: str | int) -> DataFrame:
    """Rows with the bounds of a slide-long pane, repeated with those of each window that contains it."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    others = [c for c in panes.columns if c not in WINDOW_COLUMNS]
    pane = (F.unix_micros("window_start") / F.lit(slide_us)).cast("long").alias("_pane")
    spread = _spread_panes(panes.select(pane, *others), size_us, slide_us, *others)
    return spread.select(*window_bounds_of(F.col("_m") * F.lit(slide_us), size_us), *others)


def _pane_of(ts: str, slide_us: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_us)).alias("_pane")


def tasks_for(df: DataFrame, rows: int | None = None) -> int:
    """How many tasks share the ``rows`` of ``df`` (counted if not given) so that none has many more than ``ROWS_PER_TASK``."""
    return max(shuffle_partitions(df.sparkSession), -(-(df.count() if rows is None else rows) // ROWS_PER_TASK))


def rows_and_values(df: DataFrame, value: Column) -> tuple[int, int]:
    """The number of rows of ``df`` and of the different values of ``value`` in them."""
    n, values = df.groupBy(value.alias("_v")).count().agg(F.sum("count"), F.count(F.lit(1))).first()
    return n or 0, values


def dealt_panes(df: DataFrame, ts: str, slide_us: int, keys: list[str], tasks: int) -> DataFrame:
    """``_pane, *keys`` of every row, dealt out over ``tasks``: the hash table of each task stays small, however many rows there are."""
    return df.select(_pane_of(ts, slide_us), *keys).repartition(tasks, "_pane", *keys)


def _sum_over_panes(panes: DataFrame, keys: list[str], size_us: int, slide_us: int, tasks: int,
                    least: DataFrame | None = None, least_rows: int = 0) -> DataFrame:
    """``_m, *keys, _n``: for every window, the sum of ``_n`` (above zero) over its panes."""
    return sum_over_ranges(_pane_ranges(panes, keys, size_us // slide_us), keys, tasks, least, least_rows)


def _pane_ranges(panes: DataFrame, keys: list[str], per: int) -> DataFrame:
    """A pane counts in the ``per`` windows from the one that ends with it to the one that starts with it."""
    return panes.select((F.col("_pane") - F.lit(per - 1)).alias("_first"), F.col("_pane").alias("_last"), *keys, "_n")


def least_ranked_sums(ranges: DataFrame, keys: list[str], per: int, top: int, tasks: int) -> DataFrame:
    """``_at, _least``: no key with a lower sum is among the ``top`` of any of the ``per`` windows from ``_at`` on.

    The keys found most often in single ranges are summed up over the windows.
    The window's ``top`` largest sums can't be below the ``top`` largest of
    these. Windows with too few such keys have no row.
    """
    def ranked(by: list[str], n: str) -> Column:
        return F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(n), *keys))

    often = ranges.where("_n > 1").withColumn("_rank", ranked(["_first", "_last"], "_n")).where(F.col("_rank") <= top)
    sums = sum_over_ranges(often.drop("_rank"), keys, tasks)
    last = sums.withColumn("_rank", ranked(["_m"], "_n")).where(F.col("_rank") <= top).where(F.col("_rank") == top)
    starts = last.select(F.explode(F.sequence(F.col("_m") - F.lit(per - 1), F.col("_m"))).alias("_at"), "_n")
    return starts.groupBy("_at").agg(F.min("_n").alias("_least"), F.count("_n").alias("_windows")).where(F.col("_windows") == per).drop("_windows")


def sum_over_ranges(ranges: DataFrame, keys: list[str], tasks: int, least: DataFrame | None = None, least_rows: int = 0) -> DataFrame:
    """``_m, *keys, _n``: for every window, the sum of ``_n`` (above zero) over the ranges ``_first`` to ``_last`` that contain it.

    The sum of a key changes at two windows per range. Between changes it stays
    the same: a running sum over the changes gives all windows, without a hash
    table of every window and key. The windows of a key are cut into blocks that
    don't depend on one another.

    ``least``, made by :func:`least_ranked_sums` and of about ``least_rows``
    rows, leaves out sums that no ranking needs before they are spread over
    windows.
    """
    first, last = F.col("_first"), F.col("_last")
    blocks = F.sequence(F.floor(first / F.lit(WINDOWS_PER_BLOCK)), F.floor(last / F.lit(WINDOWS_PER_BLOCK)))
    placed = ranges.select(*keys, "_first", "_last", "_n", F.explode(blocks).alias("_block"))
    start = F.col("_block") * F.lit(WINDOWS_PER_BLOCK)
    changes = F.explode(F.array(
        F.struct(F.greatest(first, start).alias("at"), F.col("_n").alias("by")),
        F.struct((F.least(last, start + F.lit(WINDOWS_PER_BLOCK - 1)) + 1).alias("at"), (-F.col("_n")).alias("by"))))
    changed = placed.repartition(tasks, *keys, "_block").select(*keys, "_block", changes.alias("_c")).select(
        *keys, "_block", F.col("_c.at").alias("_at"), F.col("_c.by").alias("_by"))
    in_order = Window.partitionBy(*keys, "_block").orderBy("_at")
    # Changes at the same window are summed together; the last of them stands for all.
    steps = changed.select(*keys, "_at", F.sum("_by").over(in_order).alias("_n"), F.lead("_at").over(in_order).alias("_next"))
    steps = steps.where("_next > _at AND _n > 0")
    if least is not None:  # no step is longer than the ranges it comes from
        steps = join_small(steps, least, "_at", "left", small_rows=least_rows).where("_least IS NULL OR _n >= _least")
    return steps.select(F.explode(F.sequence("_at", F.col("_next") - 1)).alias("_m"), *keys, "_n")


def ranges_in_blocks(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """``_first, _last, *keys`` with their ``_block``: ranges of windows, cut at the edges of blocks that don't depend on one another."""
    first, last = F.col("_first"), F.col("_last")
    blocks = F.sequence(F.floor(first / F.lit(WINDOWS_PER_BLOCK)), F.floor(last / F.lit(WINDOWS_PER_BLOCK)))
    start = F.col("_block") * F.lit(WINDOWS_PER_BLOCK)
    return ranges.select("_first", "_last", *keys, F.explode(blocks).alias("_block")).select(
        F.greatest(first, start).alias("_first"), F.least(last, start + F.lit(WINDOWS_PER_BLOCK - 1)).alias("_last"), *keys, "_block")


def without_overlaps(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The same windows per key as in ``ranges``, made by :func:`ranges_in_blocks`, but each window in one range only.

    In the order of their starts, each range keeps the windows after all earlier ones.
    """
    earlier = Window.partitionBy(*keys, "_block").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("_first"), F.max("_last").over(earlier) + 1)
    return ranges.select(new.alias("_first"), "_last", *keys, "_block").where("_first <= _last")


def count_ranges_per_window(ranges: DataFrame, size: str | int, slide: str | int, out: str) -> DataFrame:
    """``window_start, window_end, out``: how many of the ranges, none longer than a pane's, contain each window.

    Equal ranges are counted first, so what is spread over windows doesn't grow with the number of ranges.
    """
    slide_us = duration_us(slide)
    alike = ranges.groupBy("_first", "_last").agg(F.count(F.lit(1)).alias("_n"))
    panes = alike.select(*window_bounds_of(F.col("_last") * F.lit(slide_us), slide_us), "_first", "_n")
    spread = spread_over_windows(panes, size, slide).where(F.unix_micros("window_start") >= F.col("_first") * F.lit(slide_us))
    return spread.groupBy(*WINDOW_COLUMNS).agg(F.sum("_n").alias(out))


def window_counts(df: DataFrame, ts: str, keys: list[str], size: str, slide: str | None = None,
                  cnt: str = "cnt", top: int | None = None) -> DataFrame:
    """Rows per window and key.

    A sliding window made of whole panes (slide-long intervals) is counted
    per pane and key first; the pane counts are then summed up over windows.
    Rows are never exchanged once per window, and the number of tasks follows
    the number of rows. For a ranking of each window's ``top`` keys, most
    counts that are too low for it are left out.
    """
    panes = _panes(size, slide)
    if panes is None:
        w = _window_expr(ts, size, slide)
        return (
            df.groupBy(w.alias("_w"), *keys)
            .agg(F.count(F.lit(1)).alias(cnt))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, cnt)
        )
    size_us, slide_us = panes
    rows, n_panes = (None, 0) if top is None else rows_and_values(df, _pane_of(ts, slide_us))
    tasks = tasks_for(df, rows)
    per_pane = dealt_panes(df, ts, slide_us, keys, tasks).groupBy("_pane", *keys).agg(F.count(F.lit(1)).alias("_n"))
    per = size_us // slide_us
    least = None if top is None else least_ranked_sums(_pane_ranges(per_pane, keys, per), keys, per, top, tasks)
    counted = _sum_over_panes(per_pane, keys, size_us, slide_us, tasks, least, n_panes * per)
    return counted.select(*window_bounds_of(F.col("_m") * F.lit(slide_us), size_us), *keys, F.col("_n").alias(cnt))


def window_count_and_last(df: DataFrame, ts: str, seq: str, keys: list[str], size: str,
                          slide: str | None = None) -> DataFrame:
    """Rows per window and key, and the event time of the row that arrived last (largest ``seq``)."""
    w = _window_expr(ts, size, slide)
    return (
        df.groupBy(w.alias("_w"), *keys)
        .agg(F.count(F.lit(1)).alias("cnt"), F.max_by(F.col(ts), F.col(seq)).alias("last_event_ts"))
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                *keys, "cnt", "last_event_ts")
    )


def window_distinct_count(df: DataFrame, ts: str, value: str, size: str, slide: str | None = None,
                          out: str = "distinct_urls") -> DataFrame:
    """Exact number of distinct ``value`` per window.

    Spark plans a single distinct aggregate as two hash aggregates, first on
    (window, value) and then on the window, so no window's value set is ever
    held in one place. For sliding windows, values are made distinct per pane,
    and each value is then listed once for every window that has it.
    """
    panes = _panes(size, slide)
    if panes is None:
        w = _window_expr(ts, size, slide)
        return (
            df.groupBy(w.alias("_w"))
            .agg(F.count_distinct(F.col(value)).alias(out))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), out)
        )
    size_us, slide_us = panes
    tasks = tasks_for(df)
    per_pane = dealt_panes(df, ts, slide_us, [value], tasks).distinct().withColumn("_n", F.lit(1).cast("long"))
    found = _sum_over_panes(per_pane, [value], size_us, slide_us, tasks)
    return found.groupBy("_m").agg(F.count(value).alias(out)).select(
        *window_bounds_of(F.col("_m") * F.lit(slide_us), size_us), out
    )


def window_approx_distinct(df: DataFrame, ts: str, value: str, size: str, slide: str,
                           out: str = "approx_distinct_urls", lg_k: int = 12) -> DataFrame:
    """Approximate distinct ``value`` per sliding window from mergeable HLL sketches.

    One sketch is built per slide-long pane, then every window unions the
    sketches of its ``size / slide`` panes. Raw rows are never fanned out
    to windows and the state per window is a fixed-size sketch.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    panes = (
        df.where(F.col(value).isNotNull())
        .groupBy(F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_us)).alias("_pane"))
        .agg(F.hll_sketch_agg(F.xxhash64(value), lg_k).alias("_sk"))
    )
    per = size_us // slide_us
    spread = panes.select(
        F.explode(F.sequence(F.col("_pane") - F.lit(per - 1), F.col("_pane"))).alias("_m"), "_sk"
    )
    return (
        spread.groupBy("_m")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_sk", True)).alias(out))
        .select(*window_bounds_of(F.col("_m") * F.lit(slide_us), size_us), F.col(out).cast("long").alias(out))
    )


def session_counts(df: DataFrame, ts: str, key: str, gap: str, seq: str | None = None,
                   rows_per_bucket: int | None = None, measured: DataFrame | None = None) -> DataFrame:
    """Rows per key and session; a session ends after a gap longer than ``gap``.

    Clicks exactly ``gap`` apart stay in one session. ``session_end`` is the
    last event time plus the gap.

    The work is split so that no key is handled by one task alone: event
    time is cut into equal-width buckets sized by the row count, sessions are
    found per (key, bucket), and only the first and last session of each
    bucket, at most two per (key, bucket), are stitched together across
    bucket edges. Any bucket width gives the same sessions, so the buckets may
    be sized by ``measured``, rows like those of ``df`` but cheaper to read.
    """
    gap_us = duration_us(gap)
    rows = df.select(F.col(key).alias("_k"), F.unix_micros(F.col(ts)).alias("_us"))
    times = None if measured is None else measured.select(F.unix_micros(F.col(ts)).alias("_us"))
    rows, n = scan.with_buckets_counted(rows, "_us", rows_per_bucket or scan.DEFAULT_ROWS_PER_BUCKET, measured=times)
    rows = rows.withColumnRenamed(scan.BUCKET, "_b").repartition(tasks_for(df, n), "_k", "_b")
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_us")
    flagged = rows.withColumn(
        "_new", F.coalesce((F.col("_us") - F.lag("_us").over(in_bucket)) > F.lit(gap_us), F.lit(True)).cast("int")
    ).withColumn("_sid", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = flagged.groupBy("_k", "_b", "_sid").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("_cnt")
    )
    per_bucket = Window.partitionBy("_k", "_b")
    pieces = pieces.withColumn("_n", F.max("_sid").over(per_bucket))
    edge = (F.col("_sid") == 1) | (F.col("_sid") == F.col("_n"))
    inner = pieces.where(~edge).select("_k", "_first", "_last", "_cnt")
    # Stitch edge pieces across buckets: at most two per (key, bucket).
    by_key = Window.partitionBy("_k").orderBy("_first")
    stitched = (
        pieces.where(edge)
        .withColumn("_new", F.coalesce((F.col("_first") - F.lag("_last").over(by_key)) > F.lit(gap_us), F.lit(True)).cast("int"))
        .withColumn("_gid", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("_k", "_gid")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_cnt").alias("_cnt"))
        .select("_k", "_first", "_last", "_cnt")
    )
    return inner.unionByName(stitched).select(
        F.col("_k").alias(key),
        F.timestamp_micros(F.col("_first")).alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"),
        F.col("_cnt").cast("long").alias("cnt"),
    )
