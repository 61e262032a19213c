"""Jobs about visitors: a clean click log, page-to-page transitions, retention, the checkout funnel and robots."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.time import utc_day
from tidemark.operators.joins import join_small
from tidemark.plans.inputs import app_clicks, clicks
from tidemark.session import job_dir

TRANSITION_GAP_SECONDS = 5
SLICE_SECONDS = 60  # a user's clicks are ordered within slices of this length

CLEAN_CLICK_LOG_SQL = """
WITH both_feeds AS (
  SELECT 'web' AS source, seq, url, user_id, ts FROM click_stream
  UNION ALL SELECT 'app', seq, url, user_id, ts FROM app_clicks)
SELECT source, min(seq) AS seq, url, nfc_normalize(lower(trim(user_id, ' '))) AS user_id, ts
FROM both_feeds GROUP BY 1, 3, 4, 5
"""

PAGE_TRANSITIONS_SQL = """
WITH c AS (SELECT user_id, url, ts, min(seq) AS seq FROM click_stream
           WHERE user_id IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT url AS from_url, lead(url) OVER w AS to_url, lead(ts) OVER w - ts AS gap
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT from_url, to_url, count(*) AS cnt FROM n WHERE gap <= INTERVAL 5 SECOND GROUP BY 1, 2
"""

USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
           FROM click_stream WHERE user_id IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS users FROM f GROUP BY 1, 2
"""


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def clean_handle(user_id: Column) -> Column:
    """A user handle without outer spaces, in lower case and composed Unicode form."""
    return _composed(F.lower(F.trim(user_id)))


def clean_clicks(feeds: dict[str, DataFrame]) -> DataFrame:
    """Clicks of all ``feeds`` (by source name) with clean handles, each repeated delivery once.

    Rows of one source with equal handle, page and time are one click, which
    keeps its smallest ``seq``. Null handles and pages equal each other.
    """
    merged = None
    for source, feed in feeds.items():
        part = feed.select(F.lit(source).alias("source"), "seq", "url", clean_handle(F.col("user_id")).alias("user_id"), "ts")
        merged = part if merged is None else merged.unionByName(part)
    found = merged.groupBy("source", "url", "user_id", "ts").agg(F.min("seq").alias("seq"))
    return found.select("source", "seq", "url", "user_id", "ts")


def clean_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean click log of the web and app feeds, written as a table for further reports."""
    log = clean_clicks({"web": clicks(spark, data_dir), "app": app_clicks(spark, data_dir)})
    path = job_dir(spark, "clean_click_log")
    log.write.parquet(path)
    return spark.read.schema(log.schema).parquet(path)


def transitions(visits: DataFrame, gap_seconds: int = TRANSITION_GAP_SECONDS) -> DataFrame:
    """``from_url, to_url, cnt``: how often a user's next click within ``gap_seconds`` leads from page to page.

    Each user's clicks are ordered within short slices of time, so a very
    active user is spread over many tasks. Clicks in the last seconds of a
    slice are also shown to the next one, where they only serve as the page
    that a visitor came from.
    """
    micros = F.unix_micros("ts")
    width, gap = SLICE_SECONDS * 1_000_000, gap_seconds * 1_000_000
    once = visits.where("user_id IS NOT NULL AND url IS NOT NULL").groupBy("user_id", "url", "ts").agg(F.min("seq").alias("seq"))
    own = F.floor(micros / width)
    slices = once.withColumn("own", own).withColumn("slice", F.explode(F.array_distinct(F.array(own, F.floor((micros + gap) / width)))))
    order = "PARTITION BY user_id, slice ORDER BY ts, seq"
    steps = slices.select(
        F.expr(f"lag(url) OVER ({order})").alias("from_url"), F.col("url").alias("to_url"),
        (micros - F.expr(f"lag(unix_micros(ts)) OVER ({order})")).alias("gap"), (F.col("own") == F.col("slice")).alias("here"))
    return steps.where(F.col("here") & (F.col("gap") <= gap)).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("cnt"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page is followed by each other page within a session."""
    return transitions(clicks(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users first seen on a UTC day come back on each later day."""
    seen = clicks(spark, data_dir).where("user_id IS NOT NULL").groupBy("user_id").agg(F.collect_set(utc_day("ts")).alias("days"))
    visits = seen.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    return visits.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("users"))


# ------------------------------------------------------------ funnels and robots

FUNNEL_PAGES = {"product": None, "cart": "/cart", "checkout": "/checkout", "payment": "/payment"}  # any product page is the first step
ROBOT_HOURS = 20  # people aren't active in this many different hours of one day

CHECKOUT_FUNNEL_SQL = f"""
WITH c AS (SELECT user_id, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, rtrim(lower(string_split(url, '?')[1]), ' /') AS page
           FROM ({CLEAN_CLICK_LOG_SQL}) WHERE user_id IS NOT NULL AND url IS NOT NULL),
s1 AS (SELECT user_id, day, min(ts) AS reached FROM c WHERE page LIKE '/product/%' GROUP BY 1, 2),
s2 AS (SELECT user_id, day, min(ts) AS reached FROM c JOIN s1 USING (user_id, day) WHERE page = '/cart' AND ts >= reached GROUP BY 1, 2),
s3 AS (SELECT user_id, day, min(ts) AS reached FROM c JOIN s2 USING (user_id, day) WHERE page = '/checkout' AND ts >= reached GROUP BY 1, 2),
s4 AS (SELECT user_id, day, min(ts) AS reached FROM c JOIN s3 USING (user_id, day) WHERE page = '/payment' AND ts >= reached GROUP BY 1, 2),
r AS (SELECT day, 1 AS step FROM s1 UNION ALL SELECT day, 2 FROM s2 UNION ALL SELECT day, 3 FROM s3 UNION ALL SELECT day, 4 FROM s4)
SELECT d.day, n.step, n.step_name, count(r.step) AS users
FROM (SELECT DISTINCT day FROM c) d
CROSS JOIN (VALUES (1, 'product'), (2, 'cart'), (3, 'checkout'), (4, 'payment')) n(step, step_name)
LEFT JOIN r ON r.day = d.day AND r.step = n.step
GROUP BY 1, 2, 3
"""

ROBOT_FREE_CLICK_LOG_SQL = f"""
WITH c AS ({CLEAN_CLICK_LOG_SQL}),
robots AS (SELECT user_id FROM c WHERE user_id IS NOT NULL GROUP BY user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE)
           HAVING count(DISTINCT date_trunc('hour', ts AT TIME ZONE 'UTC')) >= 20)
SELECT * FROM c WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM robots)
"""


def page_of(url: Column) -> Column:
    """A URL's page: without the query, in lower case, without spaces and slashes at the end."""
    return F.regexp_replace(F.lower(F.substring_index(url, "?", 1)), "[ /]+$", "")


def funnel(log: DataFrame) -> DataFrame:
    """``day, step, step_name, users``: how many users get to each step of a purchase on each UTC day.

    A user reaches a step with the first click on its page that isn't before
    the one that reached the step before. Each step is one join with the users
    who got that far, so no task has to walk through all clicks of a user.
    """
    seen = log.where("user_id IS NOT NULL AND url IS NOT NULL").select("user_id", "ts", utc_day("ts").alias("day"), page_of(F.col("url")).alias("page"))
    reached, users = None, None
    for step, page in enumerate(FUNNEL_PAGES.values(), 1):
        visits = seen.where(F.col("page").startswith("/product/") if page is None else F.col("page") == page)
        if reached is not None:
            visits = visits.join(reached, ["user_id", "day"]).where("ts >= reached_at")
        reached = visits.groupBy("user_id", "day").agg(F.min("ts").alias("reached_at"))
        count = reached.groupBy("day").agg(F.count(F.lit(1)).alias("users")).withColumn("step", F.lit(step))
        users = count if users is None else users.unionByName(count)
    names = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name")) for i, name in enumerate(FUNNEL_PAGES, 1)])
    steps = seen.select("day").distinct().select("day", F.inline(names))
    return steps.join(users, ["day", "step"], "left").select("day", "step", "step_name", F.coalesce("users", F.lit(0)).alias("users"))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors get from a product page to cart, checkout and payment each day, on web and app together."""
    return funnel(clean_click_log(spark, data_dir))


def without_robots(log: DataFrame, hours: int = ROBOT_HOURS) -> DataFrame:
    """``log`` without the clicks of users who were active in at least ``hours`` different hours of one UTC day.

    The rule looks at how steadily somebody clicks, not at how much, so it
    means the same for small and large logs. Clicks without a user stay.
    """
    active = log.where("user_id IS NOT NULL").select("user_id", F.date_trunc("hour", "ts").alias("hour")).distinct()
    days = active.groupBy("user_id", utc_day("hour").alias("day")).count()
    robots = days.where(F.col("count") >= hours).select("user_id").distinct()
    return join_small(log, robots, "user_id", "left_anti").select(*log.columns)


def robot_free_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean click log without the clicks of robots, which distort counts, rankings and leaders."""
    return without_robots(clean_click_log(spark, data_dir))
