"""Per-window top-N rankings.

Ranks start at 1; ties in the count are broken by the key ascending as a
string (code point order), so every rank is deterministic. A window with
fewer than N keys gives fewer rows.

In batch, ``row_number() <= n`` over a window partitioned by the window
bounds is planned with a partial ``WindowGroupLimit`` before the shuffle,
so at most N rows per window and input partition are exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.records import ranking_report


def top_n_per_window(counts: DataFrame, key: str, n: int = 5, cnt: str = "cnt") -> DataFrame:
    """``window_start, window_end, rank, <key>, cnt``: the first ``n`` keys of every window."""
    order = Window.partitionBy("window_start", "window_end").orderBy(F.desc(cnt), F.asc(key))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), key, cnt)
    )


def ranking_lists(ranked: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """One row per window with ``top``: its ranked entries as an ordered array of (key, cnt)."""
    return ranked.groupBy("window_start", "window_end").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(key), F.col(cnt)))),
            lambda x: F.struct(x[key].alias(key), x[cnt].alias(cnt)),
        ).alias("top")
    )


def ranking_reports(lists: DataFrame, key: str, label: str, end_shift_ms: int = 0, lead: str = "") -> DataFrame:
    """One printable report per window from :func:`ranking_lists`."""
    return lists.select(
        "window_end", ranking_report("top", "window_end", label, key, end_shift_ms, lead).alias("report")
    )
