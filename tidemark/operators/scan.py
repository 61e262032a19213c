"""Running (prefix) aggregates in arrival order that no single task has to carry.

A running total per key written as ``sum(x) OVER (PARTITION BY key ORDER BY
seq)`` sends every row of a key to one task, and a running maximum over all
rows sends the whole input to one task. Both break when one key holds a
large share of the rows.

Here the order column is cut into ``n`` contiguous ranges ("buckets"). They
have equal widths between the outermost thousandths of the rows, which lie in
the first and the last bucket, so a few far-off values don't push all other
rows into one. Each row's result combines

* the aggregate over the same key in all earlier buckets, from a small
  table with one row per (key, bucket), and
* the running aggregate inside its own (key, bucket) cell, a window
  partitioned by key *and* bucket.

The cells are bounded by the bucket size, however heavy a key is. The
cross-bucket table has at most ``n`` rows per key; without keys it has
``n`` rows in all and is broadcast, its size bounded by ``max_buckets``.

The operation must be associative and commutative across buckets: ``sum``,
``min`` and ``max`` (of numbers or of structs, compared field by field).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shuffle_partitions

BUCKET = "_bucket"
DEFAULT_ROWS_PER_BUCKET = 1 << 21
MAX_BUCKETS = 1 << 16
EDGE = 0.001  # share of rows at either end that doesn't widen the buckets

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def with_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 min_buckets: int | None = None, max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Add ``_bucket``: the index of the range of ``order_col`` the row falls in.

    One small aggregate (two approximate quantiles and the count) sizes the
    buckets; the bucket itself is integer arithmetic on the row, so it is the
    same for equal values and grows with them.
    """
    return with_buckets_counted(df, order_col, rows_per_bucket, min_buckets, max_buckets)[0]


def with_buckets_counted(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                         min_buckets: int | None = None, max_buckets: int = MAX_BUCKETS,
                         measured: DataFrame | None = None) -> tuple[DataFrame, int]:
    """:func:`with_buckets`, also returning the row count it measured.

    ``measured`` may stand in for ``df`` there: nearly the same rows, but cheaper to read.
    """
    stats = (df if measured is None else measured).agg(F.percentile_approx(order_col, [EDGE, 1 - EDGE]).alias("edges"), F.count(F.lit(1)).alias("n")).first()
    lo, hi = stats["edges"] or (None, None)
    return _bucketed(df, order_col, lo, hi, stats["n"], rows_per_bucket, min_buckets, max_buckets), stats["n"]


def _bucketed(df: DataFrame, order_col: str, lo, hi, count: int, rows_per_bucket: int, min_buckets: int | None,
              max_buckets: int) -> DataFrame:
    spark = df.sparkSession
    if lo is None:
        return df.withColumn(BUCKET, F.lit(0).cast("long"))
    floor = min_buckets if min_buckets is not None else shuffle_partitions(spark)
    n = max(1, min(max_buckets, max(floor, math.ceil(count / rows_per_bucket))))
    width = max(1, -(-(int(hi) - int(lo) + 1) // n))
    inside = F.greatest(F.lit(int(lo)), F.least(F.lit(int(hi)), F.col(order_col).cast("long")))
    return df.withColumn(BUCKET, F.floor((inside - F.lit(int(lo))) / F.lit(width)).cast("long"))


def running(df: DataFrame, keys: list[str], order: list[str], value: Column, how: str, out: str,
            inclusive: bool = True, tasks: int | None = None) -> DataFrame:
    """Add ``out``: the running ``how`` of ``value`` per ``keys`` in ``order``.

    ``df`` must carry ``_bucket`` from :func:`with_buckets` on the first
    order column. With ``inclusive`` the row itself is included; otherwise
    only strictly earlier rows count (null when there are none, for ``min``
    and ``max``; zero for ``sum``). Key columns must not be null. ``tasks``
    is the number of tasks that share the rows, Spark's default if not given.
    """
    agg = _AGG[how]
    tmp = f"_{out}_v"
    rows = df.withColumn(tmp, value)
    cells = rows.groupBy(*keys, BUCKET).agg(agg(tmp).alias("_cell"))
    across = (Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = cells.select(*keys, BUCKET, agg("_cell").over(across).alias(f"_{out}_prior"))
    if not keys:
        prior = F.broadcast(prior)
    dealt = rows if tasks is None else rows.repartition(tasks, *keys, BUCKET)
    joined = dealt.join(prior, on=[*keys, BUCKET], how="left")
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    local = agg(tmp).over(inside)
    before = F.col(f"_{out}_prior")
    if how == "sum":
        result = F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))
    elif how == "max":
        result = F.greatest(before, local)
    else:
        result = F.least(before, local)
    return joined.withColumn(out, result).drop(tmp, f"_{out}_prior")
