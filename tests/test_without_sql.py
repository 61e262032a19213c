"""Jobs whose result SQL cannot state: checked against brute force, exact round trips or accuracy bounds."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.tables import write_clicks
from tidemark.operators import custom
from tidemark.plans import behavior, clicks, custom as custom_jobs
from tidemark.plans.inputs import behavior_records
from tidemark.sources import generator

DAY_US = 86_400_000_000


def brute_force_timers(records: pd.DataFrame, threshold=2, delay_us=1_000_000):
    """Replay the keyed midnight-timer job one record at a time."""
    state, out, top = {}, [], None
    for seq, user, ts in records.sort_values("seq")[["seq", "user_id", "ts"]].itertuples(index=False):
        if user is None:
            continue
        us = int(pd.Timestamp(ts).value // 1000)
        cnt, timer, first = state.get(user, (0, None, None))
        cnt += 1
        if timer is None:
            timer, first = (us // DAY_US + 1) * DAY_US, int(seq)
        state[user] = (cnt, timer, first)
        if top is None or us > top:
            top = us
            mark = top - delay_us - 1000
            for u, (c, t, f) in list(state.items()):
                if t is not None and t <= mark:
                    if c > threshold:
                        out.append((u, t, f, c))
                    state[u] = (0, None, None)
    out += [(u, t, f, c) for u, (c, t, f) in state.items() if t is not None and c > threshold]
    return sorted(out)


def spark_timers(df):
    return sorted((r["user_id"], int(pd.Timestamp(r["fire_time"]).value // 1000) if r["fire_time"].tzinfo else
                   int((r["fire_time"] - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000), r["first_seq"], r["cnt"])
                  for r in df.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_timer_report_equals_replay(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    expected = brute_force_timers(behavior_records(spark, folder).toPandas())
    assert spark_timers(behavior.frequent_users_timer(spark, folder)) == expected


def test_approx_distinct_within_bounds(spark, medium_dir):
    exact = {r["user_id"]: r["n"] for r in clicks.clicks(spark, medium_dir).where("user_id IS NOT NULL AND url IS NOT NULL")
             .groupBy("user_id").agg(F.count_distinct("url").alias("n")).collect()}
    approx = {r["user_id"]: r["approx_url_count"] for r in clicks.approx_distinct_urls_per_user(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    errors = sorted(abs(approx[u] - d) / d for u, d in exact.items())
    assert errors[int(0.95 * len(errors)) - 1] <= 0.05 and errors[-1] <= 0.15
    assert all(abs(approx[u] - d) <= 2 for u, d in exact.items() if d <= 100)


def test_approx_sliding_distinct_within_bounds(spark, medium_dir):
    exact = {r["window_start"]: r["distinct_urls"] for r in clicks.sliding_distinct_urls(spark, medium_dir).collect()}
    approx = {r["window_start"]: r["approx_distinct_urls"] for r in
              clicks.approx_sliding_distinct_urls(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[w] - d) <= 2 for w, d in exact.items() if d <= 100)
    errors = sorted(abs(approx[w] - d) / d for w, d in exact.items())
    assert errors[-1] <= 0.15


def test_generator_is_seeded_and_partition_free(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    a = generator.generate_clicks(spark, 500, 7, start, partitions=1).collect()
    b = generator.generate_clicks(spark, 500, 7, start, partitions=9).orderBy("seq").collect()
    c = generator.generate_clicks(spark, 500, 8, start).orderBy("seq").collect()
    assert a == b and a != c
    assert {r["user_id"] for r in a} == set(generator.USERS) and {r["url"] for r in a} == set(generator.URLS)
    assert (a[1]["ts"] - a[0]["ts"]).total_seconds() == 1


def test_fold_and_accumulator_equal_builtins(spark, small_dir):
    c = clicks.clicks(spark, small_dir).where("user_id IS NOT NULL").select("seq", "user_id", "url")
    folded = custom.fold_per_key(c, "user_id", "seq", lambda a, r: a + 1, 0, lambda a: (a,), "n bigint")
    from tidemark.plans import running

    expected = {r["seq"]: r["cnt"] for r in running.running_click_count(spark, small_dir).collect()}
    assert {r["seq"]: r["n"] for r in folded.collect()} == expected
    counter = custom.Accumulator(lambda: 0, lambda s, r: s + 1, lambda a, b: a + b, lambda s: (s,))
    agg = custom.aggregate_per_key(c.repartition(5), ["user_id"], counter, "n bigint")
    assert {r["user_id"]: r["n"] for r in agg.collect()} == {
        r["user_id"]: r["cnt"] for r in clicks.clicks_per_user(spark, small_dir).collect()}
    final = custom.fold_per_key(c, "user_id", "seq", lambda a, r: a + 1, 0, lambda a: (a,), "n bigint", running=False)
    assert {r["user_id"]: r["n"] for r in final.collect()} == {
        r["user_id"]: r["cnt"] for r in clicks.clicks_per_user(spark, small_dir).collect()}


def test_hooks_run_once_per_task(spark, scratch):
    df = spark.range(0, 1000, 1, 4).select(F.col("id").alias("seq"), F.lit("u").alias("user_id"))

    def setup(index):
        return {"task": index, "id": os.urandom(8).hex()}

    def teardown(resource):
        with open(os.path.join(scratch, f"closed-{resource['task']}-{resource['id']}"), "w"):
            pass

    def fn(resource, pdf):
        return pd.DataFrame({"seq": pdf["seq"], "task": resource["task"], "rid": resource["id"]})

    out = custom.map_with_hooks(df, setup, fn, teardown, "seq long, task int, rid string").collect()
    per_task = {}
    for r in out:
        per_task.setdefault(r["task"], set()).add(r["rid"])
    assert sorted(per_task) == [0, 1, 2, 3] and all(len(v) == 1 for v in per_task.values())
    assert len([f for f in os.listdir(scratch) if f.startswith("closed-")]) == 4


def test_user_name_lengths_count_code_points(spark, scratch):
    # Made-up handles: composed and decomposed accents, a trailing space, an emoji.
    write_clicks(spark, scratch, [(0, "/", "José", 0), (1, "/", "José", 0), (2, "/", "u1 ", 0),
                                  (3, "/", None, 0), (4, "/", "a😀", 0)])
    got = {r["seq"]: r["name_length"] for r in custom_jobs.user_name_lengths(spark, scratch).collect()}
    assert got == {0: 4, 1: 5, 2: 3, 3: None, 4: 2}


def test_flat_map_and_filter(spark, scratch):
    write_clicks(spark, scratch, [(0, "/product/12?x=1", "a", 0), (1, None, "a", 0), (2, "/cart/", "b", 0)])
    segs = sorted((r["seq"], r["position"], r["segment"]) for r in custom_jobs.custom_flat_map(spark, scratch).collect())
    assert segs == [(0, 0, "product"), (0, 1, "12"), (2, 0, "cart")]
    kept = [(r["seq"], r["depth"]) for r in custom_jobs.custom_map_filter(spark, scratch).collect()]
    assert kept == [(0, 2)]


@pytest.mark.parametrize("buckets", [1, 4, 30])
def test_associative_reduce_equals_plain_fold(spark, small_dir, buckets):
    from tidemark.plans import custom as jobs

    c = clicks.clicks(spark, small_dir).where("user_id IS NOT NULL").select("seq", "user_id", "url")
    want = {}
    last = {}
    for r in sorted(c.collect(), key=lambda r: r["seq"]):
        u = r["user_id"]
        n = want.get(("n", u), 0) + (1 if u in last and last[u] != r["url"] else 0)
        want[("n", u)] = n
        want[r["seq"]] = n
        last[u] = r["url"]
    running = custom.reduce_per_key(c, "user_id", "seq", jobs._url_run, jobs._join_runs, lambda a: (a[2],),
                                    "url_changes bigint", min_buckets=buckets)
    assert {r["seq"]: r["url_changes"] for r in running.collect()} == {k: v for k, v in want.items()
                                                                        if not isinstance(k, tuple)}
    final = custom.reduce_per_key(c, "user_id", "seq", jobs._url_run, jobs._join_runs, lambda a: (a[2],),
                                  "url_changes bigint", running=False, min_buckets=buckets)
    assert {r["user_id"]: r["url_changes"] for r in final.collect()} == {k[1]: v for k, v in want.items()
                                                                          if isinstance(k, tuple)}


def test_recommendations_follow_each_user(spark):
    # Made-up records: two tastes, one item that everybody likes, and a newcomer with a single record.
    rows = [(f"u{i}", item, "tea" if i % 2 else "wool") for i in range(20) for item in [f"{'tea' if i % 2 else 'wool'}{i % 3}"] * 30 + ["all"]]
    rows += [("", "tea0", "tea")]
    records = spark.createDataFrame(rows, "user_id string, item_id string, category_id string")
    got = {}
    for r in behavior.recommend_items(records, 3).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r.item_id)
    assert len(got) == 21 and all(len(set(items)) == 3 for items in got.values())
    assert all("all" in items for items in got.values())
    assert all(got[f"u{i}"][0] == f"{'tea' if i % 2 else 'wool'}{i % 3}" for i in range(20))
    assert behavior.recommend_items(records.limit(0)).count() == 0


def test_recommendations_meet_the_last_day(spark, small_dir):
    records = behavior_records(spark, small_dir).withColumn("day", F.to_date("ts"))
    last = records.agg(F.max("day")).first()[0]
    earlier, later = records.where(F.col("day") < F.lit(last)), records.where(F.col("day") == F.lit(last)).select("user_id", "item_id").distinct()
    got = behavior.item_recommendations(spark, small_dir).cache()
    popular = earlier.groupBy("item_id").agg(F.countDistinct("user_id").alias("users")).orderBy(F.desc("users"), "item_id").limit(5)
    same_for_all = later.join(popular, "item_id").join(earlier.select("user_id").distinct(), "user_id").count()
    assert got.join(later, ["user_id", "item_id"]).count() >= same_for_all / 2
    assert got.select("user_id").distinct().count() == earlier.select("user_id").distinct().count()
    assert got.groupBy("user_id").agg(F.collect_set("item_id").alias("items")).select(F.sort_array("items")).distinct().count() > 1
