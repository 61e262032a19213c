"""Jobs over the web click stream: per-user aggregates, leaders, windows and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import click_record_line
from tidemark.functions.time import format_instant
from tidemark.operators import aggregates, ranking, windows
from tidemark.plans.inputs import clicks

TUMBLING = "10 seconds"
SLIDING_SIZE = "60 seconds"
SLIDING_SLIDE = "5 seconds"
SESSION_GAP = "5 seconds"
TOP_URLS = 5

# ------------------------------------------------------------ DuckDB SQL

CLICKS_PER_USER_SQL = """
SELECT user_id, count(*) AS cnt FROM click_stream WHERE user_id IS NOT NULL GROUP BY user_id
"""

VIEWS_PER_URL_SQL = """
SELECT url, count(*) AS cnt FROM click_stream WHERE url IS NOT NULL GROUP BY url
"""

TOTAL_CLICKS_SQL = "SELECT count(*) AS cnt FROM click_stream"

EARLIEST_EVENT_PER_USER_SQL = """
SELECT user_id, seq, url, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn
  FROM click_stream WHERE user_id IS NOT NULL)
WHERE rn = 1
"""

DISTINCT_URLS_PER_USER_SQL = """
SELECT user_id, list_sort(list(DISTINCT url)) AS urls, count(DISTINCT url) AS url_count
FROM click_stream WHERE user_id IS NOT NULL AND url IS NOT NULL GROUP BY user_id
"""

TOP_USER_BY_CLICKS_SQL = """
SELECT user_id, cnt FROM (
  SELECT user_id, count(*) AS cnt, max(seq) AS last_seq
  FROM click_stream WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY cnt DESC, last_seq DESC LIMIT 1
"""

TOP_USER_BY_DISTINCT_URLS_SQL = """
SELECT user_id, urls, url_count FROM (
  SELECT user_id, list_sort(list(DISTINCT url)) AS urls, count(DISTINCT url) AS url_count, max(seq) AS last_seq
  FROM click_stream WHERE user_id IS NOT NULL AND url IS NOT NULL GROUP BY user_id)
ORDER BY url_count DESC, last_seq DESC LIMIT 1
"""

TUMBLING_USER_CLICKS_SQL = """
SELECT to_timestamp(ws // 1000) AS window_start, to_timestamp((ws + 10000) // 1000) AS window_end,
       user_id, count(*) AS cnt, arg_max(ts, seq) AS last_event_ts
FROM (SELECT *, epoch_ms(ts) // 10000 * 10000 AS ws FROM click_stream WHERE user_id IS NOT NULL)
GROUP BY ws, user_id
"""

TUMBLING_DISTINCT_URLS_SQL = """
SELECT to_timestamp(ws // 1000) AS window_start, to_timestamp((ws + 10000) // 1000) AS window_end,
       count(DISTINCT url) AS distinct_urls
FROM (SELECT *, epoch_ms(ts) // 10000 * 10000 AS ws FROM click_stream WHERE url IS NOT NULL)
GROUP BY ws
"""

_SLIDING_PAIRS = """
SELECT c.*, (epoch_ms(c.ts) // 5000 - i) * 5000 AS ws FROM click_stream c, range(0, 12) t(i)
"""

SLIDING_USER_CLICKS_SQL = f"""
SELECT to_timestamp(ws // 1000) AS window_start, to_timestamp((ws + 60000) // 1000) AS window_end,
       user_id, count(*) AS cnt
FROM ({_SLIDING_PAIRS}) WHERE user_id IS NOT NULL GROUP BY ws, user_id
"""

SLIDING_DISTINCT_URLS_SQL = f"""
SELECT to_timestamp(ws // 1000) AS window_start, to_timestamp((ws + 60000) // 1000) AS window_end,
       count(DISTINCT url) AS distinct_urls
FROM ({_SLIDING_PAIRS}) WHERE url IS NOT NULL GROUP BY ws
"""

SLIDING_URL_VIEWS_SQL = f"""
SELECT to_timestamp(ws // 1000) AS window_start, to_timestamp((ws + 60000) // 1000) AS window_end,
       url, count(*) AS cnt
FROM ({_SLIDING_PAIRS}) WHERE url IS NOT NULL GROUP BY ws, url
"""

TOP_URLS_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rank
  FROM ({SLIDING_URL_VIEWS_SQL}))
WHERE rank <= 5
"""

TOP_URLS_WINDOW_LIST_SQL = f"""
SELECT window_start, window_end, list({{'url': url, 'cnt': cnt}} ORDER BY rank) AS top
FROM ({TOP_URLS_PER_WINDOW_SQL}) GROUP BY window_start, window_end
"""

TOP_URLS_REPORT_SQL = f"""
SELECT window_end,
       repeat('=', 65) || chr(10) || 'Window End: ' ||
       strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('No. ' || rank || ' Url = ' || url || ' Count = ' || cnt || chr(10), '' ORDER BY rank) ||
       repeat('=', 65) || chr(10) AS report
FROM ({TOP_URLS_PER_WINDOW_SQL}) GROUP BY window_end
"""

SESSION_USER_CLICKS_SQL = """
WITH f AS (
  SELECT user_id, ts, CASE WHEN epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) <= 5000
                           THEN 0 ELSE 1 END AS new_session
  FROM click_stream WHERE user_id IS NOT NULL),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 5 SECOND AS session_end, count(*) AS cnt
FROM g GROUP BY user_id, sid
"""

_TS_TEXT = """strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.' ||
       regexp_replace(lpad(CAST(epoch_ms(ts) % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', '')"""

FORMAT_EVENT_TIMES_SQL = f"SELECT seq, {_TS_TEXT} AS ts_text FROM click_stream"

FORMAT_CLICK_RECORDS_SQL = """
SELECT seq, 'Event{url=''' || coalesce(url, 'null') || ''', user=''' || coalesce(user_id, 'null') ||
       ''', timestamp=' || epoch_ms(ts) || '}' AS line
FROM click_stream
"""

TUMBLING_USER_CLICKS_REPORT_SQL = f"""
SELECT window_start, user_id,
       'User: ' || user_id || ' End Time: ' || {_TS_TEXT.replace('ts AT', 'last_event_ts AT').replace('epoch_ms(ts)', 'epoch_ms(last_event_ts)')} ||
       ' Click Count: ' || cnt AS line
FROM ({TUMBLING_USER_CLICKS_SQL})
"""

CLICK_USER_ONES_SQL = """
SELECT seq, user_id, 1 AS one, [url] AS urls FROM click_stream WHERE user_id IS NOT NULL AND url IS NOT NULL
"""

CLICK_STREAM_VIEW_SQL = "SELECT seq, url, user_id, ts FROM click_stream"

MERGE_CLICK_FEEDS_SQL = """
SELECT 'web' AS source, seq, url, user_id, ts FROM click_stream
UNION ALL
SELECT 'app' AS source, seq, url, user_id, ts FROM app_clicks
"""

USER_NAME_LENGTHS_SQL = "SELECT seq, user_id, CAST(length(user_id) AS INTEGER) AS name_length FROM click_stream"

APPROX_DISTINCT_URLS_PER_USER_EXACT_SQL = """
SELECT user_id, count(DISTINCT url) AS approx_url_count
FROM click_stream WHERE user_id IS NOT NULL AND url IS NOT NULL GROUP BY user_id
"""

APPROX_SLIDING_DISTINCT_URLS_EXACT_SQL = SLIDING_DISTINCT_URLS_SQL.replace(
    "AS distinct_urls", "AS approx_distinct_urls"
)


# ------------------------------------------------------------ building blocks


def with_user(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNotNull())


def with_url(df: DataFrame) -> DataFrame:
    return df.where(F.col("url").isNotNull())


def url_view_counts(c: DataFrame, size: str = SLIDING_SIZE, slide: str = SLIDING_SLIDE, top: int | None = None) -> DataFrame:
    return windows.window_counts(with_url(c).select("url", "ts"), "ts", ["url"], size, slide, top=top)


def top_urls_ranking(c: DataFrame, n: int = TOP_URLS) -> DataFrame:
    return ranking.top_n_per_window(url_view_counts(c, top=n), "url", n)


def tumbling_user_counts(c: DataFrame, size: str = TUMBLING) -> DataFrame:
    return windows.window_count_and_last(with_user(c).select("user_id", "ts", "seq"), "ts", "seq", ["user_id"], size)


# ------------------------------------------------------------ jobs


def clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user, repeated deliveries included; user handles are compared exactly."""
    return aggregates.count_per_key(with_user(clicks(spark, data_dir)), ["user_id"])


def views_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per URL, by summing a unit field per key."""
    ones = with_url(clicks(spark, data_dir)).select("url", F.lit(1).alias("one"))
    return aggregates.sum_per_key(ones, ["url"], "one", "cnt")


def total_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks under one constant key."""
    return aggregates.count_per_key(clicks(spark, data_dir), [])


def earliest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, the click with the smallest event time; on equal times the first to arrive."""
    c = with_user(clicks(spark, data_dir))
    return aggregates.earliest_per_key(c, "user_id", "ts", "seq", ["seq", "url", "ts"])


def distinct_urls_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted set of distinct URLs each user visited, and its size."""
    c = with_url(with_user(clicks(spark, data_dir)))
    return aggregates.distinct_values_per_key(c, "user_id", "url", "urls", "url_count")


def approx_distinct_urls_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct URLs per user from a fixed-size HLL sketch per user."""
    c = with_url(with_user(clicks(spark, data_dir)))
    return aggregates.approx_distinct_per_key(c, "user_id", "url", "approx_url_count")


def top_user_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single user with most clicks; ties go to the user whose last click arrived last."""
    return aggregates.leader_by_count(with_user(clicks(spark, data_dir)), "user_id", "seq")


def top_user_by_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user who visited most distinct URLs, with that sorted set; ties to the latest click."""
    c = with_url(with_user(clicks(spark, data_dir)))
    return aggregates.leader_by_distinct(c, "user_id", "url", "seq")


def tumbling_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 10-second window: clicks, and the event time of the last click to arrive."""
    return tumbling_user_counts(clicks(spark, data_dir))


def tumbling_user_clicks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable line per user and 10-second window with its last-arrived event time and count."""
    t = tumbling_user_counts(clicks(spark, data_dir))
    return t.select(
        "window_start", "user_id",
        F.concat(F.lit("User: "), F.col("user_id"), F.lit(" End Time: "), format_instant("last_event_ts"),
                 F.lit(" Click Count: "), F.col("cnt").cast("string")).alias("line"),
    )


def tumbling_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct URLs over all users per 10-second window."""
    c = with_url(clicks(spark, data_dir)).select("url", "ts")
    return windows.window_distinct_count(c, "ts", "url", TUMBLING)


def sliding_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in every 60-second window sliding by 5 seconds."""
    c = with_user(clicks(spark, data_dir)).select("user_id", "ts")
    return windows.window_counts(c, "ts", ["user_id"], SLIDING_SIZE, SLIDING_SLIDE)


def sliding_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct URLs over all users per 60-second window sliding by 5 seconds."""
    c = with_url(clicks(spark, data_dir)).select("url", "ts")
    return windows.window_distinct_count(c, "ts", "url", SLIDING_SIZE, SLIDING_SLIDE)


def approx_sliding_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct URLs per sliding minute, merging one HLL sketch per 5-second pane."""
    c = clicks(spark, data_dir).select("url", "ts")
    return windows.window_approx_distinct(c, "ts", "url", SLIDING_SIZE, SLIDING_SLIDE)


def sliding_url_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per URL in every 60-second window sliding by 5 seconds."""
    return url_view_counts(clicks(spark, data_dir))


def session_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user session; a session ends after more than 5 seconds without a click."""
    c = with_user(clicks(spark, data_dir)).select("user_id", "ts")
    return windows.session_counts(c, "ts", "user_id", SESSION_GAP)


def top_urls_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 URLs by clicks per 60-second window sliding by 5 seconds, one row per rank."""
    return top_urls_ranking(clicks(spark, data_dir))


def top_urls_window_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same top 5 URLs, as one ordered list of (url, cnt) per window."""
    return ranking.ranking_lists(top_urls_ranking(clicks(spark, data_dir)), "url").select(
        "window_start", "window_end", "top"
    )


def top_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable report per sliding window listing its top 5 URLs."""
    lists = ranking.ranking_lists(top_urls_ranking(clicks(spark, data_dir)), "url")
    return ranking.ranking_reports(lists, "url", "Url")


def format_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's event time as UTC text, milliseconds with trailing zeros trimmed."""
    return clicks(spark, data_dir).select("seq", format_instant("ts").alias("ts_text"))


def format_click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click as one labelled line of text, with null fields written as ``null``."""
    return clicks(spark, data_dir).select("seq", click_record_line().alias("line"))


def click_user_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click as (user, 1, [url]): the input shape of per-user reductions."""
    c = with_url(with_user(clicks(spark, data_dir)))
    return c.select("seq", "user_id", F.lit(1).alias("one"), F.array("url").alias("urls"))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT user_id) AS users, count(*) AS clicks
FROM click_stream WHERE user_id IS NOT NULL GROUP BY 1
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact number of distinct users (handles compared exactly) and their clicks."""
    from tidemark.functions.time import utc_day

    c = with_user(clicks(spark, data_dir)).select("user_id", "ts")
    return c.groupBy(utc_day("ts").alias("day")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks")
    )
