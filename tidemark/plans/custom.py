"""Jobs that run caller-supplied functions: the example functions here show each helper
on the click stream and the behaviour log."""

from __future__ import annotations

import time
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import click_record_line
from tidemark.functions.time import format_instant, truncate_to_millis
from tidemark.operators import custom
from tidemark.operators.window_reduce import reduce_per_window
from tidemark.plans.clicks import SLIDING_SIZE, SLIDING_SLIDE
from tidemark.plans.inputs import behavior_records, clicks
from tidemark.session import job_dir
from tidemark.sinks import batches, rolling_text
from tidemark.sources import generator
from tidemark.sources.tables import MAX_FILES_PER_TRIGGER, read_table_stream, table_path
from tidemark.sources.text import read_text_lines
from tidemark.streaming import processors

FOLLOW_UP_MS = 10_000
ALERT_PARTS = 16

CLICK_FOLLOWUP_ALERTS_SQL = """
WITH c AS (SELECT seq, user_id, arrival_ts FROM click_stream WHERE user_id IS NOT NULL),
k AS (
  SELECT seq, 'arrived' AS kind, user_id, arrival_ts AS "at", ' Processing Time: ' AS label FROM c
  UNION ALL
  SELECT seq, 'fired' AS kind, user_id, arrival_ts + INTERVAL 10 SECOND AS "at", ' Triggered: ' AS label FROM c)
SELECT seq, kind, user_id, "at",
       user_id || label || strftime("at" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.' ||
       regexp_replace(lpad(CAST(epoch_us("at") // 1000 % 1000 AS VARCHAR), 3, '0'), '0{1,2}$', '') AS line
FROM k
"""

CLICKS_TO_ROLLING_TEXT_SQL = """
SELECT 'Event{url=''' || coalesce(url, 'null') || ''', user=''' || coalesce(user_id, 'null') ||
       ''', timestamp=' || epoch_ms(ts) || '}' AS line
FROM click_stream
"""


# ------------------------------------------------------------ follow-up alerts


def followup_alerts(c: DataFrame, delay_ms: int = FOLLOW_UP_MS) -> DataFrame:
    """Batch form: each click's arrival notice and its follow-up ``delay_ms`` later."""
    c = c.where(F.col("user_id").isNotNull())
    kinds = F.explode(F.array(
        F.struct(F.lit("arrived").alias("kind"), F.col("arrival_ts").alias("at"), F.lit(" Processing Time: ").alias("label")),
        F.struct(F.lit("fired").alias("kind"), (F.col("arrival_ts") + F.expr(f"INTERVAL {delay_ms} MILLISECONDS")).alias("at"),
                 F.lit(" Triggered: ").alias("label")),
    ))
    rows = c.select("seq", "user_id", kinds.alias("k"))
    return rows.select(
        "seq", F.col("k.kind").alias("kind"), "user_id", F.col("k.at").alias("at"),
        F.concat(F.col("user_id"), F.col("k.label"), format_instant(truncate_to_millis(F.col("k.at")))).alias("line"),
    )


def click_followup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's arrival notice and its follow-up 10 seconds of wall clock later, as rows and text."""
    return followup_alerts(clicks(spark, data_dir))


def click_alerts_stream(spark: SparkSession, data_dir: str, stall_s: float = 600.0) -> DataFrame:
    """Live alerts with processing-time timers: run until every click has arrived and every follow-up fired, then stop.

    However long that takes, the job goes on while new alerts come; after
    ``stall_s`` seconds without any it fails.
    """
    base = job_dir(spark, "click_alerts_stream")
    expected = clicks(spark, data_dir).where(F.col("user_id").isNotNull()).count()
    # Follow-ups don't depend on one another, so a heavy user's are dealt to several keys.
    stream = read_table_stream(spark, data_dir, "click_stream").where(F.col("user_id").isNotNull()).select(
        "user_id", F.pmod("seq", F.lit(ALERT_PARTS)).alias("part"))
    alerts = processors.keyed_process(stream, ["user_id", "part"], processors.FollowUpAlerts(FOLLOW_UP_MS),
                                      processors.ALERT_SCHEMA, time_mode="ProcessingTime")
    query = batches.write_batches(alerts, f"{base}/output", f"{base}/checkpoint", "append", available_now=False,
                                  processing_time="1 second")
    written = lambda: batches.read_batches(spark, f"{base}/output", processors.ALERT_SCHEMA)
    seen, changed = {}, time.monotonic()
    try:
        while not seen.get("arrived", 0) == seen.get("fired", 0) == expected:
            if time.monotonic() - changed > stall_s:
                raise TimeoutError(f"no new alert for {stall_s} s; of {expected} clicks, {seen.get('arrived', 0)} arrived "
                                   f"and {seen.get('fired', 0)} follow-ups fired")
            query.awaitTermination(2)
            now = {r["kind"]: r["count"] for r in written().groupBy("kind").count().collect()}
            if now != seen:
                seen, changed = now, time.monotonic()
    finally:
        query.stop()
    return written().drop("batch_id")


# ------------------------------------------------------------ caller functions


def _product_number(pdf: pd.DataFrame) -> pd.Series:
    return pdf["url"].fillna("").str.startswith("/product/")


def custom_map_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's predicate (product pages only) and one-to-one map (path depth) over every click."""
    kept = custom.keep_rows(clicks(spark, data_dir).select("seq", "url", "user_id"), _product_number)
    return custom.map_rows(
        kept, lambda pdf: pd.DataFrame({"seq": pdf["seq"], "url": pdf["url"],
                                        "depth": pdf["url"].str.count("/").astype("int32")}),
        "seq bigint, url string, depth int",
    )


def _segments(rec: dict):
    url = rec["url"]
    if url is None:
        return []
    path = url.split("?", 1)[0]
    return [(rec["seq"], i, part) for i, part in enumerate(p for p in path.split("/") if p)]


def custom_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's function giving one row per path segment of the click's URL (zero for a null URL)."""
    c = clicks(spark, data_dir).select("seq", "url")
    return custom.flat_map(c, _segments, "seq bigint, position int, segment string")


def _url_run(rec):
    """One click as (first url, last url, changes so far)."""
    return (rec["url"], rec["url"], 0)


def _join_runs(a, b):
    """Two consecutive stretches of clicks; a change where the first ends on another url than the second starts."""
    return (a[0], b[1], a[2] + b[2] + (1 if a[1] != b[0] else 0))


def custom_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's reduction per user in arrival order: how often the user's URL changed so far.

    The reduction is associative, so each user's clicks are split over
    ranges of seq and no task holds all clicks of a heavy user.
    """
    c = clicks(spark, data_dir).where(F.col("user_id").isNotNull()).select("seq", "user_id", "url")
    return custom.reduce_per_key(c, "user_id", "seq", _url_run, _join_runs, lambda a: (a[2],),
                                 "url_changes bigint", running=True)


CUSTOM_WINDOW_REDUCE_SQL = """
SELECT to_timestamp(ws / 1000) AS window_start, to_timestamp(ws / 1000 + 60) AS window_end, user_id, seq, url, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY ws, user_id ORDER BY ts DESC, seq DESC) AS place FROM (
    SELECT *, (epoch_ms(ts) // 5000 - i) * 5000 AS ws FROM click_stream, range(0, 12) t(i) WHERE user_id IS NOT NULL))
WHERE place = 1
"""


def _latest_click(earlier: dict, later: dict) -> dict:
    return earlier if earlier["ts"] > later["ts"] else later


def custom_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's reduction of each user's clicks in every sliding minute: the click with the latest event time."""
    c = clicks(spark, data_dir).select("user_id", "seq", "url", "ts")
    return reduce_per_window(c, "user_id", "ts", "seq", SLIDING_SIZE, SLIDING_SLIDE, _latest_click)


ACTIVITY = custom.Accumulator(
    create=lambda: (0, None, None),
    add=lambda s, r: (s[0] + 1, r["ts"] if s[1] is None else min(s[1], r["ts"]),
                      r["ts"] if s[2] is None else max(s[2], r["ts"])),
    merge=lambda a, b: (a[0] + b[0], min(x for x in (a[1], b[1]) if x is not None) if (a[1] or b[1]) else None,
                        max(x for x in (a[2], b[2]) if x is not None) if (a[2] or b[2]) else None),
    result=lambda s: (s[0], (s[2] - s[1]).total_seconds() if s[0] else None),
)


def custom_accumulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's accumulator per user: event count and active span in seconds, for clicks and
    for behaviour records, with partial states merged per key."""
    web = clicks(spark, data_dir).where(F.col("user_id").isNotNull()).select(F.lit("click").alias("source"),
                                                                            "user_id", "ts")
    shop = behavior_records(spark, data_dir).select(F.lit("behavior").alias("source"), "user_id", "ts")
    return custom.aggregate_per_key(web.unionByName(shop), ["source", "user_id"], ACTIVITY,
                                    "events bigint, active_seconds double")


COUNTER = custom.Accumulator(create=lambda: 0, add=lambda s, r: s + 1, merge=lambda a, b: a + b,
                             result=lambda s: s)


@lru_cache(maxsize=1 << 14)
def _bounds_text(start, end) -> str:
    return f"[{start}, {end})"


def _window_line(key, start, end, n):
    return [(start, end, key[0], n, f"{key[0]} had {n} views in {_bounds_text(start, end)}")]


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's function per URL and sliding minute, given the window bounds and its view count."""
    c = clicks(spark, data_dir).where(F.col("url").isNotNull()).select("url", "ts")
    return custom.window_function(c, "ts", "60 seconds", "5 seconds", ["url"], COUNTER, _window_line,
                                  "window_start timestamp, window_end timestamp, url string, cnt bigint, line string")


def custom_keyed_process(spark: SparkSession, data_dir: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A per-user processor with list state and event-time timers: every behaviour record, released when its UTC day is over.

    Timers fire as event time passes. At the end of the input, a last row
    from the far future fires those still pending.
    """
    from tidemark.sources import behavior as behavior_source

    base = job_dir(spark, "custom_keyed_process")
    end = spark.createDataFrame([("9999-12-31",)], "ts string").select(F.col("ts").cast("timestamp"))
    end.limit(0).write.parquet(table_path(base, "end"))
    day_ms = 86_400_000

    def run() -> None:
        lines = read_table_stream(spark, data_dir, "behavior_lines", max_files_per_trigger=max_files_per_trigger)
        records = behavior_source.parse_valid(lines.select("seq", "value")).select("seq", "user_id", "ts")
        timed = records.unionByName(read_table_stream(spark, base, "end", end.schema), allowMissingColumns=True)
        ts_ms = F.unix_millis("ts")
        # Without the event-time column itself, Spark drops no late record.
        rows = timed.withWatermark("ts", "1 second").select(
            "seq", "user_id", ts_ms.alias("ts_ms"), ((F.floor(ts_ms / day_ms) + 1) * day_ms).alias("midnight_ms"))
        processors.use_rocksdb(spark)
        out = rows.groupBy("user_id", "midnight_ms").transformWithState(
            processors.HeldUntilMidnight(), processors.HELD_SCHEMA, "Append", "EventTime")
        batches.write_batches(out, f"{base}/output", f"{base}/checkpoint", "append").awaitTermination()

    run()
    end.write.mode("append").parquet(table_path(base, "end"))
    run()
    return batches.read_batches(spark, f"{base}/output", processors.HELD_SCHEMA).select(
        "user_id", F.timestamp_millis("released_ms").alias("released_at"), "seq", F.timestamp_millis("ts_ms").alias("ts"))


def _open(task_index: int) -> dict:
    return {"task": task_index, "rows": 0}


def _name_lengths(resource: dict, pdf: pd.DataFrame) -> pd.DataFrame:
    resource["rows"] += len(pdf)
    lengths = pdf["user_id"].map(lambda u: None if u is None else len(u)).astype("Int32")
    return pd.DataFrame({"seq": pdf["seq"], "user_id": pdf["user_id"], "name_length": lengths})


def _close(resource: dict) -> None:
    resource["rows"] = 0


def user_name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-point length of each click's user handle, from a mapper with per-task hooks."""
    c = clicks(spark, data_dir).select("seq", "user_id")
    return custom.map_with_hooks(c, _open, _name_lengths, _close, "seq bigint, user_id string, name_length int")


def _tag_task(resource: dict, pdf: pd.DataFrame) -> pd.DataFrame:
    resource["rows"] += len(pdf)
    return pd.DataFrame({"seq": pdf["seq"], "task_index": resource["task"],
                         "rows_before": resource["rows"] - len(pdf)})


def map_with_task_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click tagged with the index of the task that mapped it, set up once per task."""
    c = clicks(spark, data_dir).select("seq")
    return custom.map_with_hooks(c, _open, _tag_task, _close, "seq bigint, task_index int, rows_before bigint")


# ------------------------------------------------------------ generated clicks and files


def generate_clicks(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Stand-in clicks sized and started like the click stream."""
    stats = clicks(spark, data_dir).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("start")).first()
    return generator.generate_clicks(spark, stats["n"], seed, stats["start"])


def clicks_to_rolling_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click as one text line in rolling parts from four writers, streamed, then read back."""
    base = job_dir(spark, "clicks_to_rolling_text")
    max_bytes = clicks(spark, data_dir).agg(F.max(F.octet_length(click_record_line()))).first()[0] or 1
    stream = read_table_stream(spark, data_dir, "click_stream").select(click_record_line().alias("line"), "ts")
    rolling_text.stream_rolling_text(stream, f"{base}/text", f"{base}/checkpoint", "line", "ts", max_bytes
                                     ).awaitTermination()
    return read_text_lines(spark, f"{base}/text").select(F.col("value").alias("line"))
