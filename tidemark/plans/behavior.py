"""Jobs over the shop's behaviour log: ingestion, hot items, daily frequent users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.records import behavior_record_line
from tidemark.functions.time import next_midnight as next_midnight_expr
from tidemark.functions.time import utc_day
from tidemark.operators import pairs, ranking, scan, timers, windows
from tidemark.plans.inputs import behavior_records
from tidemark.session import job_dir
from tidemark.sinks import commits
from tidemark.sources import behavior as behavior_source
from tidemark.sources.tables import read_table_stream

HOT_ITEMS_SIZE = "60 minutes"
HOT_ITEMS_SLIDE = "5 minutes"
HOT_ITEMS_TOP = 5
TOGETHER_TOP = 5
FREQUENT_THRESHOLD = 2  # a user-day is frequent with more than this many events

# Valid behaviour records, as DuckDB SQL over the raw lines.
BEHAVIOR_RECORDS_SQL = """
SELECT seq, p[1] AS user_id, p[2] AS item_id, p[3] AS category_id, p[4] AS behavior,
       to_timestamp(CAST(p[5] AS BIGINT)) AS ts
FROM (SELECT seq, string_split(value, ',') AS p FROM behavior_lines)
WHERE len(p) >= 5 AND regexp_full_match(p[5], '[0-9]+')
  AND length(ltrim(p[5], '0')) <= 12
  AND coalesce(TRY_CAST(nullif(ltrim(p[5], '0'), '') AS BIGINT), 0) < 253402300800
"""

SLIDING_ITEM_VIEWS_SQL = f"""
WITH rec AS ({BEHAVIOR_RECORDS_SQL}),
pv AS (SELECT item_id, epoch_ms(ts) AS ms FROM rec WHERE behavior = 'pv'),
c AS (SELECT (ms // 300000 - i) * 300000 AS ws, item_id, count(*) AS cnt
      FROM pv, range(0, 12) t(i) GROUP BY 1, 2)
SELECT to_timestamp(ws // 1000) AS window_start, to_timestamp((ws + 3600000) // 1000) AS window_end,
       item_id, cnt
FROM c
"""

HOT_ITEMS_SQL = f"""
WITH v AS ({SLIDING_ITEM_VIEWS_SQL})
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, item_id) AS rank FROM v)
WHERE rank <= 5
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH h AS ({HOT_ITEMS_SQL})
SELECT window_end,
       repeat('=', 65) || chr(10) || 'Window End: ' ||
       strftime((window_end + INTERVAL 100 MILLISECOND) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.1' || chr(10) ||
       string_agg(' No. ' || rank || ' ItemId = ' || item_id || ' Count = ' || cnt || chr(10), '' ORDER BY rank) ||
       repeat('=', 65) || chr(10) AS report
FROM h GROUP BY window_end
"""

FREQUENT_USERS_DAILY_SQL = f"""
WITH rec AS ({BEHAVIOR_RECORDS_SQL})
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, user_id, count(*) AS cnt
FROM rec GROUP BY 1, 2 HAVING count(*) > 2
"""

FREQUENT_USERS_REPORT_SQL = f"""
SELECT day, user_id, 'Frequent User: ' || user_id || ' visit Count: ' || cnt AS line
FROM ({FREQUENT_USERS_DAILY_SQL})
"""

NEXT_MIDNIGHT_SQL = f"""
SELECT seq, ts, to_timestamp((epoch_ms(ts) // 86400000 + 1) * 86400) AS next_midnight
FROM ({BEHAVIOR_RECORDS_SQL})
"""

FORMAT_BEHAVIOR_RECORDS_SQL = f"""
SELECT seq, 'UserBehavior{{userId=''' || user_id || ''', itemId=''' || item_id || ''', categoryId=''' ||
       category_id || ''', behavior=''' || behavior || ''', timestamp=' || epoch_ms(ts) || '}}' AS line
FROM ({BEHAVIOR_RECORDS_SQL})
"""


def page_views(records: DataFrame) -> DataFrame:
    """Records whose behaviour is exactly ``pv`` (``PV`` and `` pv`` are other behaviours)."""
    return records.where(F.col("behavior") == F.lit("pv"))


def item_view_counts(records: DataFrame, size: str = HOT_ITEMS_SIZE, slide: str = HOT_ITEMS_SLIDE) -> DataFrame:
    """Page views per item in every sliding window."""
    views = page_views(records).select("item_id", "ts")
    return windows.window_counts(views, "ts", ["item_id"], size, slide)


def hot_items_ranking(records: DataFrame, n: int = HOT_ITEMS_TOP, size: str = HOT_ITEMS_SIZE,
                      slide: str = HOT_ITEMS_SLIDE) -> DataFrame:
    """Top ``n`` items by page views per sliding window, one row per rank."""
    return ranking.top_n_per_window(item_view_counts(records, size, slide), "item_id", n)


def frequent_user_days(records: DataFrame, threshold: int = FREQUENT_THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` records on a UTC calendar day."""
    return (
        records.groupBy(utc_day("ts").alias("day"), "user_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > threshold)
    )


# ---------------------------------------------------------------- jobs


def behavior_ingest(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse the raw log, read as a stream of lines, into typed records and a quarantine, and return the records."""
    out = job_dir(spark, "behavior_ingest")
    lines = read_table_stream(spark, data_dir, "behavior_lines").select("seq", "value")
    behavior_source.ingest_stream(lines, f"{out}/records", f"{out}/quarantine", f"{out}/checkpoint", strict=strict).awaitTermination()
    return commits.read_committed(spark, f"{out}/records").drop("batch_id")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 items by page views per 60-minute window sliding by 5 minutes, written as a table."""
    out = job_dir(spark, "hot_items")
    hot_items_ranking(behavior_records(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable report per window; the printed end is 100 ms after the true window end."""
    ranked = hot_items_ranking(behavior_records(spark, data_dir))
    return ranking.ranking_reports(ranking.ranking_lists(ranked, "item_id"), "item_id", "ItemId",
                                   end_shift_ms=100, lead=" ")


def sliding_item_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per item in every 60-minute window sliding by 5 minutes."""
    return item_view_counts(behavior_records(spark, data_dir))


def frequent_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than two behaviour records on a UTC calendar day, with the day and the count."""
    return frequent_user_days(behavior_records(spark, data_dir)).select("day", "user_id", "cnt")


def frequent_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable line per frequent user and day: ``Frequent User: <user> visit Count: <n>``."""
    days = frequent_user_days(behavior_records(spark, data_dir))
    return days.select(
        "day", "user_id",
        F.concat(F.lit("Frequent User: "), F.col("user_id"), F.lit(" visit Count: "), F.col("cnt").cast("string"))
        .alias("line"),
    )


def next_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid record, the first UTC midnight strictly after its event time (the report's timer time)."""
    rec = behavior_records(spark, data_dir)
    return rec.select("seq", "ts", next_midnight_expr("ts").alias("next_midnight"))


def format_behavior_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record as one labelled line of text, with its event time in epoch ms."""
    rec = behavior_records(spark, data_dir)
    return rec.select("seq", behavior_record_line().alias("line"))


def frequent_users_timer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timer-driven daily report: count until each user's midnight timer fires, report above two."""
    return timers.timer_report(behavior_records(spark, data_dir), FREQUENT_THRESHOLD, "1 second",
                               work_dir=job_dir(spark, "frequent_users_timer"))


# ------------------------------------------------------------ further shop reports

HOT_CATEGORIES_SQL = f"""
WITH rec AS ({BEHAVIOR_RECORDS_SQL}),
pv AS (SELECT category_id, epoch_ms(ts) AS ms FROM rec WHERE behavior = 'pv'),
c AS (SELECT (ms // 300000 - i) * 300000 AS ws, category_id, count(*) AS cnt
      FROM pv, range(0, 12) t(i) GROUP BY 1, 2)
SELECT to_timestamp(ws // 1000) AS window_start, to_timestamp((ws + 3600000) // 1000) AS window_end,
       CAST(rank AS INTEGER) AS rank, category_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, category_id) AS rank FROM c)
WHERE rank <= 5
"""

ITEM_FUNNEL_SQL = f"""
SELECT item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM ({BEHAVIOR_RECORDS_SQL}) GROUP BY item_id
"""

FUNNEL_STEPS = ["pv", "cart", "fav", "buy"]  # behaviours of the shop log, from viewing to buying


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 categories by page views per 60-minute window sliding by 5 minutes."""
    views = page_views(behavior_records(spark, data_dir)).select("category_id", "ts")
    counts = windows.window_counts(views, "ts", ["category_id"], HOT_ITEMS_SIZE, HOT_ITEMS_SLIDE)
    return ranking.top_n_per_window(counts, "category_id", HOT_ITEMS_TOP)


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: how many views, cart adds, favourites and purchases it got (exact behaviour names)."""
    rec = behavior_records(spark, data_dir)
    counts = [F.count(F.when(F.col("behavior") == F.lit(b), F.lit(1))).alias(b) for b in FUNNEL_STEPS]
    return rec.groupBy("item_id").agg(*counts)


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, item_id
           FROM ({BEHAVIOR_RECORDS_SQL}) WHERE behavior = 'buy'),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS cnt
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id <> y.item_id GROUP BY ALL)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, other_item_id) AS rank FROM p)
WHERE rank <= 5
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the 5 other items that most users bought on the same UTC day."""
    bought = behavior_records(spark, data_dir).where(F.col("behavior") == "buy")
    baskets = bought.select(F.struct("user_id", utc_day("ts").alias("day")).alias("basket"), "item_id")
    return pairs.top_companions(baskets, "basket", "item_id", TOGETHER_TOP)


# ------------------------------------------------------------ credit for views, recommendations

PURCHASE_ATTRIBUTION_SQL = f"""
WITH r AS (SELECT user_id, item_id, category_id, behavior, ts, min(seq) AS seq FROM ({BEHAVIOR_RECORDS_SQL}) GROUP BY 1, 2, 3, 4, 5)
SELECT b.seq, b.user_id, b.item_id, b.ts AS buy_ts, count(v.ts) AS views, min(v.ts) AS first_view_ts, max(v.ts) AS last_view_ts
FROM r b LEFT JOIN r v ON v.behavior = 'pv' AND v.user_id = b.user_id AND v.item_id = b.item_id AND v.ts <= b.ts
WHERE b.behavior = 'buy' GROUP BY 1, 2, 3, 4
"""

RECOMMENDED = 5
CATEGORY_WEIGHT = 0.5  # what a record says about other items of its category, against 1 for its own item
POPULAR_WEIGHT = 5  # records' worth of trust in what all users like; much more would give everybody the same list


def attribute_purchases(records: DataFrame) -> DataFrame:
    """``seq, user_id, item_id, buy_ts, views, first_view_ts, last_view_ts`` for every purchase.

    Counts the buyer's earlier views of the item and gives the first and last
    of them; null times when there are none. Repeated records count once. The
    counts run over ranges of time, so a pair of user and item with very many
    records is spread over tasks.
    """
    once = records.where("behavior IN ('buy', 'pv')").groupBy("user_id", "item_id", "category_id", "behavior", "ts").agg(F.min("seq").alias("seq"))
    bought = records.where("behavior = 'buy'").select("user_id", "item_id").distinct()
    path = job_dir(records.sparkSession, "purchase_paths")
    once.join(bought, ["user_id", "item_id"], "left_semi").withColumn("is_buy", F.col("behavior") == "buy").write.parquet(path)
    steps = scan.with_buckets(records.sparkSession.read.parquet(path).withColumn("second", F.unix_seconds("ts")), "second")
    view_ts = F.when(~F.col("is_buy"), F.col("ts"))
    for out, value, how in (("views", F.when(F.col("is_buy"), 0).otherwise(1), "sum"), ("first_view_ts", view_ts, "min"), ("last_view_ts", view_ts, "max")):
        steps = scan.running(steps, ["user_id", "item_id"], ["ts", "is_buy"], value, how, out)
    return steps.where("is_buy").select("seq", "user_id", "item_id", F.col("ts").alias("buy_ts"), "views", "first_view_ts", "last_view_ts")


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every purchase, how often its buyer had viewed the item before, and when first and last."""
    return attribute_purchases(behavior_records(spark, data_dir))


def recommend_items(records: DataFrame, n: int = RECOMMENDED, category_weight: float = CATEGORY_WEIGHT,
                    popular_weight: float = POPULAR_WEIGHT) -> DataFrame:
    """``user_id, rank, item_id``: the ``n`` items that each user is likeliest to turn to next.

    An item's score adds up the user's own records of it, the user's interest
    in its category times the item's share of that category, and the share of
    all users who know it, the last two weighted. They are only added for the
    ``n`` leading items of each category and of the whole shop, so every user
    has a few candidates.
    """
    path = job_dir(records.sparkSession, "item_interest")
    records.groupBy("user_id", "item_id", "category_id").agg(F.count(F.lit(1)).alias("cnt")).write.parquet(path)
    interest = records.sparkSession.read.parquet(path)

    items = interest.groupBy("category_id", "item_id").agg(F.sum("cnt").alias("cnt"))
    totals = items.groupBy("category_id").agg(F.sum("cnt").alias("total"))
    in_category = Window.partitionBy("category_id").orderBy(F.desc("cnt"), "item_id")
    leading = items.withColumn("_rank", F.row_number().over(in_category)).where(F.col("_rank") <= n).join(totals, "category_id")
    leading = leading.select("category_id", "item_id", (category_weight * F.col("cnt") / F.col("total")).alias("share"))
    known = interest.select("user_id", "item_id").distinct()
    popular = known.groupBy("item_id").count().orderBy(F.desc("count"), "item_id").limit(n)
    everyone = max(1, interest.select("user_id").distinct().count())
    liked = [F.struct(F.lit(row["item_id"]).alias("item_id"), F.lit(popular_weight * row["count"] / everyone).alias("score"))
             for row in popular.collect()]

    own = interest.select("user_id", "item_id", F.col("cnt").cast("double").alias("score"))
    categories = interest.groupBy("user_id", "category_id").agg(F.sum("cnt").alias("cnt"))
    similar = categories.join(leading, "category_id").select("user_id", "item_id", (F.col("cnt") * F.col("share")).alias("score"))
    scores = own.unionByName(similar)
    if liked:
        scores = scores.unionByName(interest.select("user_id").distinct().select("user_id", F.inline(F.array(*liked))))
    scores = scores.groupBy("user_id", "item_id").agg(F.round(F.sum("score"), 9).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("user_id", "rank", "item_id")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five items that each shop user is likely to turn to next, learnt from all days but the last, which is left for tests."""
    records = behavior_records(spark, data_dir).withColumn("day", utc_day("ts"))
    last = records.agg(F.max("day")).first()[0]
    return recommend_items(records.where(F.col("day") < F.lit(last)))
