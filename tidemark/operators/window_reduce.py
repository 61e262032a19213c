"""A caller's associative reduction of each key's rows in every sliding window, in arrival order.

The rows of neighbouring panes arrive mixed, so results per pane can't be put
together unless the function also ignores order. Results per range of arrival
order can: they are whole stretches that follow each other. Each stretch of a
key's rows is reduced on its own, for all windows at once, and the few results
of a window are then reduced in order. Stretches have a bounded number of
rows, so no task holds a heavy key or window.

Neighbouring windows often have the same result. It is passed on once, as a
range of windows, and repeated for each of them only at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import duration_us
from tidemark.operators import scan
from tidemark.operators.windows import window_bounds_of
from tidemark.session import shuffle_partitions

WINDOWS_PER_BLOCK = 128
_BLOCK, _FIRST, _LAST = "_block", "_first", "_last"


def _ranges(windows: dict[int, dict], stretch: int, block: int) -> list[list]:
    """Reduced rows with their stretch and block, each once for all neighbouring windows that share it, and the first and last of these."""
    found = []
    for window in sorted(windows):
        if found and windows[window] is found[-1][0] and window == found[-1][-1] + 1:
            found[-1][-1] = window
        else:
            found.append([windows[window], stretch, block, window, window])
    return found


def _batch(found: list[list], columns: list[str], schema: pa.Schema) -> pa.RecordBatch:
    """Rows made by :func:`_ranges` as one batch."""
    values = [*([row[c] for row, *_ in found] for c in columns), *([f[i] for f in found] for i in range(1, 5))]
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)


def _changes(batch: pa.RecordBatch, by: list[str]) -> pa.Array:
    """For every row but the first, whether it differs from the one before in ``by``."""
    n = batch.num_rows
    return reduce(pc.or_, [pc.not_equal(batch.column(c).slice(1), batch.column(c).slice(0, n - 1)) for c in by])


def _alone(batch: pa.RecordBatch, by: list[str]) -> pa.Array:
    """Whether a row differs from both neighbours in ``by``; false at either end, where one isn't known."""
    n = batch.num_rows
    if n < 3:
        return pa.array([False] * n, pa.bool_())
    new = _changes(batch, by)
    edge = pa.array([False])
    return pa.concat_arrays([edge, pc.and_(new.slice(0, n - 2), new.slice(1)), edge])


def _in_one_stretch(batch: pa.RecordBatch, by: list[str]) -> pa.Array:
    """Whether all rows with the same ``by`` are of one stretch; false for the first and last of them, which other batches may go on with."""
    n = batch.num_rows
    if n < 3:
        return pa.array([False] * n, pa.bool_())
    new, other = (_changes(batch, c).to_numpy(zero_copy_only=False) for c in (by, [scan.BUCKET]))
    group = np.concatenate([[0], np.cumsum(new)])
    return pa.array(~np.isin(group, [0, group[-1], *group[1:][other & ~new]]))


def reduce_per_window(df: DataFrame, key: str, ts: str, order: str, size: str, slide: str, combine: Callable[[dict, dict], dict],
                      rows_per_bucket: int = scan.DEFAULT_ROWS_PER_BUCKET, min_buckets: int | None = None) -> DataFrame:
    """One row per window and key: the key's rows in the window, reduced by ``combine``.

    ``combine(earlier, later)`` makes one row of two, both dicts of the columns
    of ``df``. It must be associative but needn't be commutative: rows are
    combined in ``order``, which must be unique. The result keeps the key. A
    single row stays as it is.
    Returns ``window_start``, ``window_end`` and the columns of ``df``. Rows
    without a key or time take no part.
    """
    size_us, slide_us, columns = duration_us(size), duration_us(slide), df.columns
    parts, cell = shuffle_partitions(df.sparkSession), [key, _BLOCK]
    us = F.unix_micros(ts)
    first, last = F.floor((us - size_us) / F.lit(slide_us)) + 1, F.floor(us / F.lit(slide_us))
    rows = scan.with_buckets(df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()), order, rows_per_bucket, min_buckets).where(first <= last)
    blocks = F.sequence(F.floor(first / WINDOWS_PER_BLOCK), F.floor(last / WINDOWS_PER_BLOCK))
    start = F.col(_BLOCK) * WINDOWS_PER_BLOCK
    in_block = F.greatest(first, start).alias(_FIRST), F.least(last, start + WINDOWS_PER_BLOCK - 1).alias(_LAST)
    ranges = T.StructType([*df.schema.fields, *[T.StructField(c, T.LongType()) for c in (scan.BUCKET, _BLOCK, _FIRST, _LAST)]])

    def reduce_by(by: list[str], is_done: Callable[[pa.RecordBatch, list[str]], pa.Array]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Reduces rows with the same ``by`` in the given order, in each of the windows from ``_first`` to ``_last``.

        Rows that ``is_done`` finds have no others in their windows and stay as they are.
        """
        def reduce_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, place, windows, schema = None, (0, 0), {}, None
            for batch in batches:
                schema, found = batch.schema, []
                done = is_done(batch, by)
                yield batch.filter(done)
                for row in batch.filter(pc.invert(done)).to_pylist():
                    at = [row[c] for c in by]
                    if at != current:
                        found += _ranges(windows, *place)
                        current, place, windows = at, (row[scan.BUCKET], row[_BLOCK]), {}
                    later = {c: row[c] for c in columns}
                    before, value = None, later
                    for window in range(row[_FIRST], row[_LAST] + 1):
                        earlier = windows.get(window)
                        if earlier is not before:  # windows with the same result so far share the next one, too
                            before, value = earlier, later if earlier is None else combine(earlier, later)
                        windows[window] = value
                yield _batch(found, columns, schema)
            if windows:
                yield _batch(_ranges(windows, *place), columns, schema)

        return reduce_cells

    stretches = (rows.select(*columns, scan.BUCKET, F.explode(blocks).alias(_BLOCK)).repartition(parts, *cell, scan.BUCKET)
                 .select("*", *in_block).sortWithinPartitions(*cell, scan.BUCKET, order).mapInArrow(reduce_by([*cell, scan.BUCKET], _alone), ranges))
    whole = stretches.repartition(parts, *cell).sortWithinPartitions(*cell, scan.BUCKET).mapInArrow(reduce_by(cell, _in_one_stretch), ranges)
    windows = whole.select(F.explode(F.sequence(_FIRST, _LAST)).alias("_window"), *columns)
    return windows.select(*window_bounds_of(F.col("_window") * slide_us, size_us), *columns)
