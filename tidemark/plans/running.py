"""Running jobs: one output row per input row, as a keyed reduction emits them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import split_words
from tidemark.operators import running as run
from tidemark.operators import scan
from tidemark.plans.inputs import clicks, text_lines

RUNNING_CLICK_COUNT_SQL = """
SELECT seq, user_id, count(*) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt
FROM click_stream WHERE user_id IS NOT NULL
"""

RUNNING_CLICKS_LEADER_SQL = f"""
WITH r AS ({RUNNING_CLICK_COUNT_SQL}),
l AS (SELECT *, max({{'c': cnt, 's': seq, 'u': user_id}}) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS lead FROM r)
SELECT seq, user_id, cnt, lead.u AS leader_user_id, lead.c AS leader_cnt FROM l
"""

RUNNING_URL_SET_SQL = """
WITH c AS (SELECT seq, user_id, url FROM click_stream WHERE user_id IS NOT NULL AND url IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id, url ORDER BY seq) = 1 AS is_new FROM c)
SELECT seq, user_id, url, is_new,
       sum(CAST(is_new AS BIGINT)) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS url_count
FROM f
"""

RUNNING_URL_SET_LEADER_SQL = f"""
WITH r AS ({RUNNING_URL_SET_SQL}),
l AS (SELECT *, max({{'c': url_count, 's': seq, 'u': user_id}}) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS lead
      FROM r)
SELECT seq, user_id, url_count, lead.u AS leader_user_id, lead.c AS leader_url_count FROM l
"""

EARLIEST_CLICK_RUNNING_SQL = """
WITH m AS (
  SELECT seq, user_id,
         min({'t': ts, 's': seq, 'u': url}) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS e
  FROM click_stream WHERE user_id IS NOT NULL)
SELECT seq, user_id, e.s AS earliest_seq, e.u AS earliest_url, e.t AS earliest_ts FROM m
"""

_TOKENS_SQL = """
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, tok AS word FROM (
  SELECT seq, generate_subscripts(toks, 1) AS pos, unnest(toks) AS tok FROM (
    SELECT seq, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []
                     ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM text_lines))
"""

WORD_COUNT_RUNNING_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM ({_TOKENS_SQL})
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({_TOKENS_SQL}) GROUP BY word"

WORD_COUNT_SQL_CHANGELOG_SQL = f"""
SELECT true AS is_add, word, cnt FROM ({WORD_COUNT_RUNNING_SQL}) WHERE cnt > 1
"""

RUNNING_VIEW = "word_count_running"


def _click_rows(spark: SparkSession, data_dir: str, need_url: bool = False) -> DataFrame:
    c = clicks(spark, data_dir).where(F.col("user_id").isNotNull())
    if need_url:
        c = c.where(F.col("url").isNotNull())
    return c


def running_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's click count after each of its clicks."""
    b = scan.with_buckets(_click_rows(spark, data_dir).select("seq", "user_id"), "seq")
    return run.running_count(b, ["user_id"], ["seq"]).select("seq", "user_id", "cnt")


def running_clicks_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every click, the user's running count and the overall leading user."""
    b = scan.with_buckets(_click_rows(spark, data_dir).select("seq", "user_id"), "seq")
    counted = run.running_count(b, ["user_id"], ["seq"])
    led = run.running_leader(counted, "cnt", "seq", "user_id")
    return led.select("seq", "user_id", "cnt", F.col("_leader.key").alias("leader_user_id"),
                      F.col("_leader.score").alias("leader_cnt"))


def _url_set_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    b = scan.with_buckets(_click_rows(spark, data_dir, need_url=True).select("seq", "user_id", "url"), "seq")
    flagged = run.first_visit_flags(b, ["user_id", "url"], ["seq"])
    return scan.running(flagged, ["user_id"], ["seq"], F.col("is_new").cast("long"), "sum", "url_count")


def running_url_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every click, a first-visit flag and the size of the user's URL set so far."""
    return _url_set_rows(spark, data_dir).select("seq", "user_id", "url", "is_new", "url_count")


def running_url_set_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every click, the user's URL-set size and the user with the largest set."""
    led = run.running_leader(_url_set_rows(spark, data_dir), "url_count", "seq", "user_id")
    return led.select("seq", "user_id", "url_count", F.col("_leader.key").alias("leader_user_id"),
                      F.col("_leader.score").alias("leader_url_count"))


def earliest_click_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every click, the user's click with the smallest event time so far."""
    b = scan.with_buckets(_click_rows(spark, data_dir).select("seq", "user_id", "url", "ts"), "seq")
    packed = F.struct(F.col("ts").alias("ts"), F.col("seq").alias("seq"), F.col("url").alias("url"))
    m = run.running_min_record(b, "user_id", ["seq"], packed, "_e")
    return m.select("seq", "user_id", F.col("_e.seq").alias("earliest_seq"), F.col("_e.url").alias("earliest_url"),
                    F.col("_e.ts").alias("earliest_ts"))


def tokens(lines: DataFrame) -> DataFrame:
    """``seq, pos, word``: one row per token of every line."""
    return lines.select("seq", F.posexplode(split_words("value")).alias("pos", "word")).select(
        "seq", F.col("pos").cast("int").alias("pos"), "word"
    )


def running_word_counts(lines: DataFrame) -> DataFrame:
    b = scan.with_buckets(tokens(lines), "seq")
    return run.running_count(b, ["word"], ["seq", "pos"]).select("seq", "pos", "word", "cnt")


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's count after each of its occurrences, in (line, position) order."""
    return running_word_counts(text_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all lines."""
    return tokens(text_lines(spark, data_dir)).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def changelog_by_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts above one, as an insert-only changelog, selected with column expressions."""
    counts = running_word_counts(text_lines(spark, data_dir))
    return counts.where(F.col("cnt") > 1).select(F.lit(True).alias("is_add"), "word", "cnt")


def word_count_sql_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same changelog as :func:`changelog_by_expressions`, selected with SQL from a registered view."""
    running_word_counts(text_lines(spark, data_dir)).createOrReplaceTempView(RUNNING_VIEW)
    return spark.sql(f"SELECT true AS is_add, word, cnt FROM {RUNNING_VIEW} WHERE cnt > 1")
