"""Watermark traces, late-click reports and the exact event-time forms of the
windowed jobs, where rows that arrive after their window closed are left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import duration_us, utc_day
from tidemark.operators import ranking
from tidemark.operators.event_time import ONE_MS_US, on_time_pairs, with_watermark_trace
from tidemark.plans.behavior import (BEHAVIOR_RECORDS_SQL, FREQUENT_THRESHOLD, HOT_ITEMS_SIZE, HOT_ITEMS_SLIDE,
                                     HOT_ITEMS_TOP)
from tidemark.plans.clicks import (SLIDING_SIZE, SLIDING_SLIDE, TOP_URLS, TOP_URLS_PER_WINDOW_SQL, TOP_URLS_REPORT_SQL,
                                   TUMBLING)
from tidemark.plans.inputs import behavior_records, clicks

WATERMARK_TRACE_SQL = """
SELECT seq, url, user_id, ts,
       max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5001 MILLISECOND
         AS watermark
FROM click_stream
"""

WATERMARK_TRACE_MONOTONIC_SQL = """
SELECT seq, ts, watermark, coalesce(ts <= watermark, false) AS is_late FROM (
  SELECT seq, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MILLISECOND
           AS watermark
  FROM click_stream)
"""

DROPPED_LATE_CLICKS_SQL = """
SELECT seq, url, user_id, ts, window_end, epoch_ms(watermark) - epoch_ms(ts) AS lateness_ms FROM (
  SELECT *, to_timestamp((epoch_ms(ts) // 10000 * 10000 + 10000) // 1000) AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MILLISECOND
           AS watermark
  FROM click_stream)
WHERE watermark >= window_end - INTERVAL 1 MILLISECOND
"""


def _pairs_sql(source: str, size_ms: int, slide_ms: int, delay_ms: int, keep: str) -> str:
    # The running maximum must see every row once, before windows fan out.
    n = size_ms // slide_ms
    return f"""
    WITH s AS (SELECT *, max(epoch_ms(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                         AS maxbefore FROM ({source}))
    SELECT s.*, to_timestamp(ws // 1000) AS window_start, to_timestamp((ws + {size_ms}) // 1000) AS window_end
    FROM (SELECT s.*, (epoch_ms(ts) // {slide_ms} - i) * {slide_ms} AS ws FROM s, range(0, {n}) t(i)) s
    WHERE ({keep}) AND (maxbefore IS NULL OR maxbefore - {delay_ms} < ws + {size_ms})
    """


TUMBLING_USER_CLICKS_STREAM_SQL = f"""
SELECT window_start, window_end, user_id, count(*) AS cnt, arg_max(ts, seq) AS last_event_ts
FROM ({_pairs_sql('SELECT * FROM click_stream', 10000, 10000, 0, 'user_id IS NOT NULL')})
GROUP BY window_start, window_end, user_id
"""

TUMBLING_DISTINCT_URLS_STREAM_SQL = f"""
SELECT window_start, window_end, count(DISTINCT url) AS distinct_urls
FROM ({_pairs_sql('SELECT * FROM click_stream', 10000, 10000, 0, 'url IS NOT NULL')})
GROUP BY window_start, window_end
"""

SLIDING_USER_CLICKS_STREAM_SQL = f"""
SELECT window_start, window_end, user_id, count(*) AS cnt
FROM ({_pairs_sql('SELECT * FROM click_stream', 60000, 5000, 1000, 'user_id IS NOT NULL')})
GROUP BY window_start, window_end, user_id
"""

SLIDING_DISTINCT_URLS_STREAM_SQL = f"""
SELECT window_start, window_end, count(DISTINCT url) AS distinct_urls
FROM ({_pairs_sql('SELECT * FROM click_stream', 60000, 5000, 0, 'url IS NOT NULL')})
GROUP BY window_start, window_end
"""

TOP_URLS_PER_WINDOW_STREAM_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rank FROM (
    SELECT window_start, window_end, url, count(*) AS cnt
    FROM ({_pairs_sql('SELECT * FROM click_stream', 60000, 5000, 0, 'url IS NOT NULL')})
    GROUP BY window_start, window_end, url))
WHERE rank <= 5
"""


HOT_ITEMS_STREAM_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, item_id) AS rank FROM (
    SELECT window_start, window_end, item_id, count(*) AS cnt
    FROM ({_pairs_sql("SELECT * FROM (" + BEHAVIOR_RECORDS_SQL + ") WHERE behavior = 'pv'", 3600000, 300000, 1000, 'true')})
    GROUP BY window_start, window_end, item_id))
WHERE rank <= 5
"""

FREQUENT_USERS_STREAM_SQL = f"""
SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, user_id, count(*) AS cnt
FROM ({_pairs_sql(BEHAVIOR_RECORDS_SQL, 86400000, 86400000, 1000, 'true')})
GROUP BY window_start, user_id HAVING count(*) > 2
"""

TOP_URLS_REPORT_STREAM_SQL = TOP_URLS_REPORT_SQL.replace(TOP_URLS_PER_WINDOW_SQL, TOP_URLS_PER_WINDOW_STREAM_SQL)

ABANDONED_CARTS_STREAM_SQL = f"""
SELECT day, user_id, list(item_id ORDER BY item_id) AS items FROM (
  SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, user_id, item_id,
         max(ts) FILTER (WHERE behavior = 'cart') AS carted, max(ts) FILTER (WHERE behavior = 'buy') AS bought
  FROM ({_pairs_sql(BEHAVIOR_RECORDS_SQL, 86400000, 86400000, 1000, 'true')})
  GROUP BY window_start, user_id, item_id)
WHERE carted IS NOT NULL AND (bought IS NULL OR bought < carted)
GROUP BY day, user_id
"""


# ------------------------------------------------------------ jobs


def watermark_trace(spark: SparkSession, data_dir: str, delay: str = "5 seconds") -> DataFrame:
    """Every click with the watermark in force when it arrived."""
    c = clicks(spark, data_dir).select("seq", "url", "user_id", "ts")
    return with_watermark_trace(c, "ts", "seq", delay)


def watermark_trace_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark with no allowed disorder, and whether each click is behind it."""
    c = clicks(spark, data_dir).select("seq", "ts")
    t = with_watermark_trace(c, "ts", "seq", 0)
    return t.select("seq", "ts", "watermark", F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False)).alias("is_late"))


def dropped_late_clicks(spark: SparkSession, data_dir: str, size: str = TUMBLING) -> DataFrame:
    """Clicks whose 10-second window had already closed when they arrived, and by how much."""
    size_us = duration_us(size)
    c = clicks(spark, data_dir).select("seq", "url", "user_id", "ts")
    t = with_watermark_trace(c, "ts", "seq", 0)
    end_us = (F.floor(F.unix_micros("ts") / F.lit(size_us)) + 1) * F.lit(size_us)
    t = t.withColumn("window_end", F.timestamp_micros(end_us))
    late = t.where(F.unix_micros("watermark") >= F.unix_micros("window_end") - F.lit(ONE_MS_US))
    return late.select("seq", "url", "user_id", "ts", "window_end",
                       (F.unix_millis("watermark") - F.unix_millis("ts")).alias("lateness_ms"))


# Exact event-time forms: the same rows a continuous job with the per-row
# watermark rule emits once every window has closed.


def late_aware_tumbling_user_clicks(c: DataFrame, prior_max_us: int | None = None) -> DataFrame:
    pairs = on_time_pairs(c, "ts", "seq", TUMBLING, None, 0, F.col("user_id").isNotNull(), prior_max_us)
    return pairs.groupBy("window_start", "window_end", "user_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.max_by("ts", "seq").alias("last_event_ts")
    )


def late_aware_distinct_urls(c: DataFrame, size: str, slide: str | None, delay: str | int) -> DataFrame:
    pairs = on_time_pairs(c, "ts", "seq", size, slide, delay, F.col("url").isNotNull())
    return pairs.groupBy("window_start", "window_end").agg(F.count_distinct("url").alias("distinct_urls"))


def late_aware_counts(rows: DataFrame, keys: list[str], size: str, slide: str | None, delay: str | int,
                      keep: Column | None) -> DataFrame:
    pairs = on_time_pairs(rows, "ts", "seq", size, slide, delay, keep)
    return pairs.groupBy("window_start", "window_end", *keys).agg(F.count(F.lit(1)).alias("cnt"))


def tumbling_user_clicks_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_aware_tumbling_user_clicks(clicks(spark, data_dir).select("seq", "user_id", "ts"))


def tumbling_distinct_urls_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_aware_distinct_urls(clicks(spark, data_dir).select("seq", "url", "ts"), TUMBLING, None, 0)


def sliding_user_clicks_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clicks(spark, data_dir).select("seq", "user_id", "ts")
    return late_aware_counts(c, ["user_id"], SLIDING_SIZE, SLIDING_SLIDE, "1 second", F.col("user_id").isNotNull())


def sliding_distinct_urls_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_aware_distinct_urls(clicks(spark, data_dir).select("seq", "url", "ts"), SLIDING_SIZE, SLIDING_SLIDE, 0)


def top_urls_per_window_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clicks(spark, data_dir).select("seq", "url", "ts")
    counts = late_aware_counts(c, ["url"], SLIDING_SIZE, SLIDING_SLIDE, 0, F.col("url").isNotNull())
    return ranking.top_n_per_window(counts, "url", TOP_URLS)


def hot_items_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    pv = behavior_records(spark, data_dir).where(F.col("behavior") == "pv").select("seq", "item_id", "ts")
    counts = late_aware_counts(pv, ["item_id"], HOT_ITEMS_SIZE, HOT_ITEMS_SLIDE, "1 second", None)
    return ranking.top_n_per_window(counts, "item_id", HOT_ITEMS_TOP)


def frequent_users_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = behavior_records(spark, data_dir).select("seq", "user_id", "ts")
    counts = late_aware_counts(rec, ["user_id"], "1 day", None, "1 second", None)
    return counts.where(F.col("cnt") > FREQUENT_THRESHOLD).select(
        utc_day("window_start").alias("day"), "user_id", "cnt"
    )
