"""Reductions per window, companions in groups, and small sources, against plain Python."""

import random
from collections import Counter, defaultdict

from tests.tables import ms
from tests.test_plans import plan_text
from tidemark.operators.pairs import top_companions
from tidemark.operators.window_reduce import reduce_per_window
from tidemark.plans import clicks, custom, running
from tidemark.sources.elements import from_elements


def test_window_reduction_keeps_the_order_of_arrival(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["hot", "hot", "a", None]), rnd.randrange(0, 40_000), rnd.choice([str(i), None])) for i in range(400)]
    df = spark.createDataFrame([(s, u, ms(t), x) for s, u, t, x in rows], "seq long, user string, ts timestamp, text string")

    def joined(earlier, later):  # joining texts is associative, but not commutative
        return {**earlier, "text": f"{earlier['text']} {later['text']}"}

    expected = defaultdict(list)
    for _, user, t, text in rows:
        for start in range(t // 5000 * 5000 - 15_000, t + 1, 5000):
            if user is not None:
                expected[start, user].append(str(text))
    got = reduce_per_window(df, "user", "ts", "seq", "20 seconds", "5 seconds", joined, rows_per_bucket=50, min_buckets=8)
    found = {(int(r["start"]), r["user"]): r["text"] for r in got.selectExpr("unix_millis(window_start) AS start", "user", "text").collect()}
    assert {k: str(v) for k, v in found.items()} == {k: " ".join(v) for k, v in expected.items()}
    assert not reduce_per_window(df.limit(0), "user", "ts", "seq", "20 seconds", "5 seconds", joined).collect()


def test_results_are_repeated_for_windows_after_the_last_shuffle(spark):
    rows = [(0, "u", ms(0), None), (1, "u", ms(7_000), "b"), (2, "u", ms(7_000), "b"), (3, "v", ms(3_000), ""), (4, "u", None, "x"), (5, None, ms(0), "x")]
    df = spark.createDataFrame(rows, "seq long, user string, ts timestamp, text string")
    got = reduce_per_window(df, "user", "ts", "seq", "20 seconds", "5 seconds", lambda earlier, later: later)
    found = got.selectExpr("unix_seconds(window_start)", "unix_seconds(window_end)", "user", "seq", "text").collect()
    assert sorted(map(tuple, found)) == sorted(
        [(-15, 5, "u", 0, None), *[(s, s + 20, "u", 2, "b") for s in (-10, -5, 0, 5)], *[(s, s + 20, "v", 3, "") for s in (-15, -10, -5, 0)]])
    last_step = plan_text(got).split("Exchange")[0]
    assert "Generate explode(sequence(_first" in last_step


def test_companions_of_large_groups_match_all_pairs(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("ggggabc"), f"v{rnd.randrange(60)}") for _ in range(500)] + [("a", None), (None, "v1"), (None, "v2")]
    held, counts = defaultdict(set), Counter()
    for group, value in rows:
        if group is not None and value is not None:
            held[group].add(value)
    for values in held.values():
        counts.update((x, y) for x in values for y in values if x != y)
    expected = []
    for value in {x for x, _ in counts}:
        best = sorted((-n, y) for (x, y), n in counts.items() if x == value)[:3]
        expected += [(value, rank, y, -n) for rank, (n, y) in enumerate(best, 1)]
    got = top_companions(spark.createDataFrame(rows, "basket string, item string"), "basket", "item", 3, large_group=7)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_caller_window_function_sees_every_view(spark, small_dir):
    got = custom.custom_window_function(spark, small_dir)
    views = clicks.sliding_url_views(spark, small_dir)
    key = got.columns[:4]
    assert Counter(map(tuple, got.select(*key).collect())) == Counter(map(tuple, views.select("window_start", "window_end", "url", "cnt").collect()))


def test_both_changelog_forms_give_the_same_rows(spark, small_dir):
    by_sql = running.word_count_sql_changelog(spark, small_dir)
    by_api = running.changelog_by_expressions(spark, small_dir)
    assert Counter(map(tuple, by_sql.collect())) == Counter(map(tuple, by_api.collect()))


def test_elements_keep_their_order(spark):
    assert [r[-1] for r in from_elements(spark, ["red", "white", "red"], "value string").collect()] == ["red", "white", "red"]


def test_far_off_values_leave_buckets_even(spark):
    from tidemark.operators import scan

    values = spark.range(5000).selectExpr("id + 1000000 AS seq").union(spark.createDataFrame([(-(10**15),), (10**17,)], "seq long"))
    sizes = [r["count"] for r in scan.with_buckets(values, "seq", min_buckets=10).groupBy(scan.BUCKET).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 520


def test_held_records_share_an_entry_of_the_list_state():
    from types import SimpleNamespace

    from tidemark.streaming.processors import HeldUntilMidnight

    entries, timers = [], []
    held = SimpleNamespace(appendValue=entries.append, appendList=entries.extend, get=lambda: iter(entries), clear=lambda: None)
    job = HeldUntilMidnight()
    job.init(SimpleNamespace(getListState=lambda *_: held, registerTimer=timers.append))
    rows = [{"seq": i if i else None, "ts_ms": -i} for i in range(6)]
    assert not list(job.handleInputRows(("ann", 99), iter(rows), None)) and len(entries) == 1 and timers == [99]
    assert [tuple(r) for r in job.handleExpiredTimer(("ann", 99), None, None)] == [("ann", 99, i, -i) for i in range(1, 6)]


def test_rows_alone_in_their_window_are_told_apart():
    import pyarrow as pa

    from tidemark.operators.window_reduce import _alone

    batch = pa.RecordBatch.from_pydict({"w": [1, 1, 1, 2, 2, 2, 3, 4], "k": ["a", "b", "b", "b", "c", "d", "d", "d"]})
    assert _alone(batch, ["w", "k"]).to_pylist() == [False, False, False, True, True, True, True, False]
    assert _alone(batch.slice(0, 2), ["w", "k"]).to_pylist() == [False, False]


def test_keys_with_one_stretch_only_are_told_apart():
    import pyarrow as pa

    from tidemark.operators.window_reduce import _in_one_stretch

    batch = pa.RecordBatch.from_pydict({"k": ["a", "b", "b", "c", "c", "d", "e", "e"], "_bucket": [0, 1, 1, 1, 2, 2, 3, 3]})
    assert _in_one_stretch(batch, ["k"]).to_pylist() == [False, True, True, False, False, True, False, False]
    assert _in_one_stretch(batch.slice(0, 2), ["k"]).to_pylist() == [False, False]
