"""Properties that hold for any input: scans, sessions and sliding windows against plain Python."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import running as run
from tidemark.operators import scan, windows

HOUR_MS = 3_600_000


def _brute_sessions(events, gap_ms):
    out = []
    by_user = {}
    for u, t in events:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last > gap_ms:
                out.append((u, start, last + gap_ms, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((u, start, last + gap_ms, n))
    return sorted(out)


def _ms(v):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)


def test_sessions_across_hour_buckets(spark):
    # Clicks every 4 s over three hours (one session crossing two bucket edges), a gap of exactly
    # 5 s at an hour edge, and a second user with a gap just over 5 s at an hour edge.
    events = [("a", t) for t in range(HOUR_MS - 40_000, 3 * HOUR_MS + 20_000, 4_000)]
    events += [("b", HOUR_MS - 2_500), ("b", HOUR_MS + 2_500), ("b", 2 * HOUR_MS - 1), ("b", 2 * HOUR_MS + 5_000)]
    events += [("a", 5 * HOUR_MS), ("a", 5 * HOUR_MS)]
    df = spark.createDataFrame([(u, _ms(t)) for u, t in events], "user_id string, ts timestamp")
    want = [(u, _ms(s), _ms(e), n) for u, s, e, n in _brute_sessions(events, 5_000)]
    for per_bucket in (None, 1, 7, 100):
        got = sorted((r["user_id"], r["session_start"], r["session_end"], r["cnt"]) for r in
                     windows.session_counts(df, "ts", "user_id", "5 seconds", rows_per_bucket=per_bucket).collect())
        assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 50)), min_size=1, max_size=60),
       st.integers(1, 9))
def test_running_count_and_leader_equal_plain_python(spark, rows, buckets):
    data = [(i * 3 + 1, u, v) for i, (u, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, user_id string, v bigint")
    b = scan.with_buckets(df, "seq", min_buckets=buckets)
    counted = run.running_count(b, ["user_id"], ["seq"])
    led = run.running_leader(counted, "cnt", "seq", "user_id")
    got = {r["seq"]: (r["cnt"], r["_leader"]["key"], r["_leader"]["score"]) for r in led.collect()}
    seen, best, want = {}, None, {}
    for s, u, _ in data:
        seen[u] = seen.get(u, 0) + 1
        cand = (seen[u], s, u)
        best = cand if best is None or cand > best else best
        want[s] = (seen[u], best[2], best[0])
    assert got == want
    mins = {r["seq"]: r["m"] for r in scan.running(b, ["user_id"], ["seq"], b["v"], "min", "m").collect()}
    low = {}
    for s, u, v in data:
        low[u] = min(low.get(u, v), v)
        assert mins[s] == low[u]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 400_000), min_size=1, max_size=80))
def test_sliding_counts_sum_to_twelve_per_row(spark, times):
    df = spark.createDataFrame([(f"k{t % 4}", _ms(t)) for t in times], "k string, ts timestamp")
    counts = windows.window_counts(df, "ts", ["k"], "60 seconds", "5 seconds")
    assert sum(r["cnt"] for r in counts.collect()) == 12 * len(times)
    plain = windows.window_counts(df, "ts", ["k"], "60 seconds", "5 seconds", cnt="cnt")
    via_expand = df.groupBy(F.window("ts", "60 seconds", "5 seconds"), "k").count()
    assert plain.count() == via_expand.count()
