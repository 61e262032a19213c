"""Continuous jobs: several micro-batches, stops and restarts, compared with the batch results."""

import os
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.tables import CLICKS, ms, utc
from tidemark.operators import  windows
from tidemark.operators.aggregates import approx_distinct_per_key
from tidemark.plans import late
from tidemark.sinks import batches, commits, rolling_text
from tidemark.sources.behavior import is_valid_behavior_line
from tidemark.sources.tables import read_table_stream
from tidemark.sources.text import read_text_lines
from tidemark.streaming import windowed


def _drop_file(spark, folder, rows, index):
    path = f"{folder}/part-{index:03d}"
    spark.createDataFrame(rows, CLICKS).coalesce(1).write.parquet(path)
    stamp = time.time() - 1000 + index  # files are picked up oldest first
    for root, _, files in os.walk(path):
        for f in files:
            os.utime(os.path.join(root, f), (stamp, stamp))
    return path


def _stream(spark, folder):
    return spark.readStream.schema(CLICKS).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def _click(seq, key, t):
    return (seq, "/u", key, ms(t), ms(t))


LATE_ROWS = [[_click(0, "a", 12000)], [_click(1, "lag", 3000)], [_click(2, "part", 7000), _click(3, "gone", 3000)],
             [_click(4, "z", 99000)]]


def _sliding_counts_job():
    return windowed.count_job("10 seconds", "5 seconds", 0, ["user_id"], keep=F.col("user_id").isNotNull())


def _as_set(df):
    return sorted((r["window_end"], r["user_id"], r["cnt"]) for r in df.collect())


EXPECTED_LATE = [(utc(15000), "a", 1), (utc(15000), "part", 1), (utc(20000), "a", 1),
                 (utc(100000), "z", 1), (utc(105000), "z", 1)]


def test_late_rows_per_row_rule_across_batches_and_restart(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    for i, rows in enumerate(LATE_ROWS[:2]):
        _drop_file(spark, src, rows, i)
    first = _sliding_counts_job()
    first.start(_stream(spark, src), out, ckpt).awaitTermination()
    for i, rows in enumerate(LATE_ROWS[2:], start=2):
        _drop_file(spark, src, rows, i)
    second = _sliding_counts_job()  # a fresh process would build the job again
    result = second.run_to_end(_stream(spark, src), out, ckpt)
    assert _as_set(result) == EXPECTED_LATE
    assert result.groupBy("window_end", "user_id").count().where("count > 1").count() == 0
    ran = [d for d in os.listdir(f"{ckpt}/windows/_commits") if d.startswith("batch_id=")]
    assert len(ran) == 4  # one micro-batch per file, over two runs


def test_single_batch_equals_many_batches(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    _drop_file(spark, src, [r for rows in LATE_ROWS for r in rows], 0)
    one = _sliding_counts_job().run_to_end(_stream(spark, src), f"{scratch}/out", f"{scratch}/ckpt")
    assert _as_set(one) == EXPECTED_LATE


def test_stream_matches_batch_replay_on_table(spark, small_dir, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    c = spark.read.parquet(f"{small_dir}/click_stream.parquet")
    bounds = list(c.selectExpr("percentile_approx(seq, array(0.25, 0.5, 0.75))").first()[0])
    edges = [None, *bounds, None]
    for i in range(4):
        part = c
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        _drop_file(spark, src, part.collect(), i)
    job = windowed.count_and_last_job("10 seconds", 0, ["user_id"], keep=F.col("user_id").isNotNull())
    streamed = job.run_to_end(_stream(spark, src), f"{scratch}/out", f"{scratch}/ckpt")
    replay = late.late_aware_tumbling_user_clicks(c.select("seq", "user_id", "ts"))
    key = lambda df: sorted(tuple(r) for r in df.select("window_start", "user_id", "cnt", "last_event_ts").collect())
    assert key(streamed) == key(replay)


def test_replayed_batch_is_skipped(spark, scratch):
    from pyspark.sql import functions as G

    out = f"{scratch}/out"
    df = spark.range(5).select(G.col("id").alias("seq"))
    job = windowed.count_job("10 seconds", None, 0, [])
    job._output, job._state = out, f"{scratch}/state"
    rows = spark.createDataFrame([_click(0, "a", 1000), _click(1, "a", 25000)], CLICKS)
    job.process_batch(rows, 0)
    job.process_batch(rows, 0)  # Spark replays a batch whose commit it did not record
    assert [r["cnt"] for r in batches.read_batches(spark, out).collect()] == [1]
    assert df.count() == 5


def test_update_mode_restart_counts_each_click_once(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    parts = [[_click(i * 10 + j, f"u{j % 3}", 1000 * i + j) for j in range(10)] for i in range(4)]
    counts = lambda: _stream(spark, src).groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"))
    for i in range(2):
        _drop_file(spark, src, parts[i], i)
    batches.write_batches(counts(), out, ckpt, "update").awaitTermination()
    for i in range(2, 4):
        _drop_file(spark, src, parts[i], i)
    batches.write_batches(counts(), out, ckpt, "update").awaitTermination()
    latest = {r["user_id"]: r["cnt"] for r in batches.latest_per_key(spark, out, ["user_id"]).collect()}
    assert latest == {"u0": 16, "u1": 12, "u2": 12}


def test_text_stream_reads_new_files_once(spark, scratch):
    src, out, ckpt = f"{scratch}/text", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    # Made-up lines with spaces, tabs and an empty line.
    with open(f"{src}/a.txt", "w", encoding="utf-8") as f:
        f.write("  lead\n\ntab\there \n")
    batches.write_batches(read_text_lines(spark, src, streaming=True), out, ckpt, "append").awaitTermination()
    with open(f"{src}/b.txt", "w", encoding="utf-8") as f:
        f.write("ß ﬁ 😀\n")
    batches.write_batches(read_text_lines(spark, src, streaming=True), out, ckpt, "append").awaitTermination()
    got = sorted(r["value"] for r in batches.read_batches(spark, out).collect())
    assert got == sorted(["  lead", "", "tab\there ", "ß ﬁ 😀"])


def test_rolling_text_restart_leaves_no_duplicates(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/text", f"{scratch}/ckpt"
    os.makedirs(src)
    from tidemark.functions.records import click_record_line

    parts = [[_click(i * 5 + j, "Nancy", 3_600_000 * i + j) for j in range(5)] for i in range(3)]
    run = lambda: rolling_text.stream_rolling_text(
        _stream(spark, src).select(click_record_line().alias("line"), "ts"), out, ckpt, "line", "ts", 80,
        limit_bytes=200).awaitTermination()
    _drop_file(spark, src, parts[0], 0)
    run()
    for i in (1, 2):
        _drop_file(spark, src, parts[i], i)
    run()
    lines = [r["value"] for r in read_text_lines(spark, out).collect()]
    assert len(lines) == 15 and len(set(lines)) == 15
    hours = [d for d in os.listdir(out) if d.startswith("event_hour=")]
    assert len(hours) == 3
    for h in hours:
        for f in os.listdir(f"{out}/{h}"):
            if f.endswith(".txt"):
                assert os.path.getsize(f"{out}/{h}/{f}") <= 200


def test_behaviour_ingest_stream_restart(spark, scratch):
    from tidemark.sources import behavior as source

    src, rec, bad, ckpt = f"{scratch}/lines", f"{scratch}/rec", f"{scratch}/bad", f"{scratch}/ckpt"
    os.makedirs(src)
    # Made-up log lines, one malformed per file.
    files = [["u1,i1,c1,pv,100", "header"], ["u2,i2,c2,buy,200", "u2,i2"], ["u3,i3,c3,pv,300", ""]]
    schema = "seq bigint, value string"

    def drop(i):
        path = f"{src}/part-{i}"
        spark.createDataFrame([(i * 10 + j, v) for j, v in enumerate(files[i])], schema).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for root, _, names in os.walk(path):
            for n in names:
                os.utime(os.path.join(root, n), (stamp, stamp))

    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    drop(0)
    source.ingest_stream(stream(), rec, bad, ckpt).awaitTermination()
    drop(1)
    drop(2)
    source.ingest_stream(stream(), rec, bad, ckpt).awaitTermination()
    assert sorted(r["seq"] for r in batches.read_batches(spark, rec).collect()) == [0, 10, 20]
    assert sorted(r["seq"] for r in batches.read_batches(spark, bad).collect()) == [1, 11, 21]


def test_stream_running_counts_and_watermark_trace(spark, scratch):
    from tidemark.streaming import processors, trace

    src = f"{scratch}/src"
    os.makedirs(src)
    rows = [_click(0, "a", 5000), _click(1, "b", 1000), _click(2, "a", 9000), _click(3, "a", 2000),
            _click(4, "b", 12000), _click(5, "a", 11000)]
    _drop_file(spark, src, rows[:3], 0)
    _drop_file(spark, src, rows[3:], 1)
    counts = processors.running_counts(_stream(spark, src), "user_id")
    batches.write_batches(counts, f"{scratch}/counts", f"{scratch}/ck1", "append").awaitTermination()
    got = sorted((r["seq"], r["user_id"], r["cnt"]) for r in batches.read_batches(spark, f"{scratch}/counts").collect())
    assert got == [(0, "a", 1), (1, "b", 1), (2, "a", 2), (3, "a", 3), (4, "b", 2), (5, "a", 4)]
    trace.start_watermark_trace(_stream(spark, src), f"{scratch}/trace", f"{scratch}/ck2", 0).awaitTermination()
    marks = {r["seq"]: r["watermark"] for r in batches.read_batches(spark, f"{scratch}/trace").collect()}
    assert marks[0] is None
    assert [marks[s] for s in range(1, 6)] == [utc(4999), utc(4999), utc(8999), utc(8999), utc(11999)]


def test_stream_running_earliest_and_url_sets_equal_batch(spark, small_dir, scratch):
    from tidemark.plans import running
    from tidemark.streaming import processors

    src = f"{scratch}/src"
    os.makedirs(src)
    c = spark.read.parquet(f"{small_dir}/click_stream.parquet")
    mid = c.selectExpr("percentile_approx(seq, 0.5)").first()[0]
    _drop_file(spark, src, c.where(F.col("seq") <= mid).collect(), 0)
    _drop_file(spark, src, c.where(F.col("seq") > mid).collect(), 1)
    early = processors.running_earliest(_stream(spark, src))
    batches.write_batches(early, f"{scratch}/e", f"{scratch}/ck1", "append").awaitTermination()
    sets = processors.running_url_sets(_stream(spark, src))
    batches.write_batches(sets, f"{scratch}/s", f"{scratch}/ck2", "append").awaitTermination()
    key = lambda df, cols: sorted(tuple(r[x] for x in cols) for r in df.collect())
    e_cols = ["seq", "user_id", "earliest_seq", "earliest_url", "earliest_ts"]
    assert key(batches.read_batches(spark, f"{scratch}/e"), e_cols) == key(
        running.earliest_click_running(spark, small_dir), e_cols)
    s_cols = ["seq", "user_id", "url", "is_new", "url_count"]
    assert key(batches.read_batches(spark, f"{scratch}/s"), s_cols) == key(running.running_url_set(spark, small_dir), s_cols)


def test_live_generator_emits_seeded_clicks(spark, scratch):
    from tidemark.sources import generator

    stream = generator.click_stream_generator(spark, seed=3, rows_per_second=5)
    query = batches.write_batches(stream, f"{scratch}/gen", f"{scratch}/ck", "append", available_now=False,
                                  processing_time="1 second")
    from pyspark.errors import AnalysisException

    rows = []
    try:
        deadline = time.time() + 30
        while time.time() < deadline and len(rows) < 5:
            query.awaitTermination(2)
            try:
                rows = batches.read_batches(spark, f"{scratch}/gen").collect()
            except AnalysisException:
                rows = []  # no batch committed yet
    finally:
        query.stop()
    rows = batches.read_batches(spark, f"{scratch}/gen").collect()
    assert rows
    assert {r["user_id"] for r in rows} <= set(generator.USERS)
    assert {r["url"] for r in rows} <= set(generator.URLS)
    assert len({r["seq"] for r in rows}) == len(rows)


def test_follow_up_alerts_fire_once_per_click(spark, scratch):
    from pyspark.errors import AnalysisException

    from tidemark.streaming import processors

    src = f"{scratch}/src"
    os.makedirs(src)
    _drop_file(spark, src, [_click(0, "tom", 0), _click(1, "tom", 1), _click(2, "ann", 2)], 0)
    stream = _stream(spark, src).select("user_id", "seq")
    alerts = processors.keyed_process(stream, "user_id", processors.FollowUpAlerts(2_000), processors.ALERT_SCHEMA,
                                      time_mode="ProcessingTime")
    query = batches.write_batches(alerts, f"{scratch}/out", f"{scratch}/ck", "append", available_now=False,
                                  processing_time="1 second")
    try:
        deadline = time.time() + 40
        while time.time() < deadline:
            query.awaitTermination(2)
            try:
                kinds = [r["kind"] for r in batches.read_batches(spark, f"{scratch}/out").collect()]
            except AnalysisException:
                continue  # no batch committed yet
            if kinds.count("fired") >= 3:
                break
    finally:
        query.stop()
    rows = batches.read_batches(spark, f"{scratch}/out").collect()
    by_user = {}
    for r in rows:
        by_user.setdefault((r["user_id"], r["kind"]), []).append(r["at"])
    assert len(by_user[("tom", "arrived")]) == 2 and len(by_user[("tom", "fired")]) == 2
    assert len(by_user[("ann", "arrived")]) == 1 and len(by_user[("ann", "fired")]) == 1
    gap = (min(by_user[("ann", "fired")]) - min(by_user[("ann", "arrived")])).total_seconds()
    assert gap == 2.0


def test_click_alerts_wait_for_all_clicks_or_fail(spark, scratch, monkeypatch):
    from tests.tables import write_clicks
    from tidemark.plans import custom

    write_clicks(spark, scratch, [(0, "/u", "tom", 0), (1, "/u", "ann", 1), (2, "/u", None, 2)])
    with pytest.raises(TimeoutError, match="of 2 clicks"):
        custom.click_alerts_stream(spark, scratch, stall_s=0)
    monkeypatch.setattr(custom, "FOLLOW_UP_MS", 1000)
    kinds = [r["kind"] for r in custom.click_alerts_stream(spark, scratch).collect()]
    assert sorted(kinds) == ["arrived"] * 2 + ["fired"] * 2


def test_keyed_process_releases_every_record_of_every_day(spark, scratch):
    from tidemark.plans import custom

    day = 86_400
    # Made-up log lines in files read one by one: a late record of the first day comes after the third day began.
    files = [[("a", 10), ("a", day + 5), ("b", 20)], [("a", 2 * day + 1)], [("a", 30), ("b", 2 * day + 2)]]
    for i, records in enumerate(files):
        lines = [(10 * i + j, f"{user},1,2,pv,{t}") for j, (user, t) in enumerate(records)]
        spark.createDataFrame(lines, "seq bigint, value string").coalesce(1).write.mode("append").parquet(
            f"{scratch}/behavior_lines.parquet")
        time.sleep(0.01)
    got = custom.custom_keyed_process(spark, scratch, max_files_per_trigger=1).collect()
    assert sorted((r["seq"], r["user_id"], r["ts"], r["released_at"]) for r in got) == [
        (10 * i + j, user, utc(1000 * t), utc(1000 * day * (t // day + 1)))
        for i, records in enumerate(files) for j, (user, t) in enumerate(records)]


def test_strict_stream_ingest_fails_on_malformed_line(spark, scratch):
    from pyspark.errors import StreamingQueryException

    from tidemark.sources import behavior as source

    src = f"{scratch}/lines"
    os.makedirs(src)
    # Made-up log lines; the second is malformed.
    spark.createDataFrame([(0, "u1,i1,c1,pv,100"), (1, "u1,i1")], "seq bigint, value string").coalesce(1).write.parquet(
        f"{src}/part-0")
    stream = spark.readStream.schema("seq bigint, value string").option("recursiveFileLookup", "true").parquet(src)
    query = source.ingest_stream(stream, f"{scratch}/rec", f"{scratch}/bad", f"{scratch}/ckpt", strict=True)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    assert not os.path.exists(f"{scratch}/rec/_commits")


def test_commit_cut_short_between_two_outputs_is_completed(spark, scratch):
    roots = [f"{scratch}/state", f"{scratch}/output"]
    attempt = commits.new_attempt()
    for root in roots:
        spark.range(3).write.parquet(commits.attempt_path(root, 0, attempt))
    commits.commit(spark, roots[0], 0, attempt)
    assert commits.is_finished(spark, roots, 0)
    assert commits.read_committed(spark, roots[1]).count() == 3
    assert not commits.is_finished(spark, roots, 1)


def test_folder_table_streams_in_several_batches(spark, scratch):
    spark.range(100).repartition(5).write.parquet(f"{scratch}/numbers.parquet")
    seen = []
    query = (read_table_stream(spark, scratch, "numbers", max_files_per_trigger=2).writeStream
             .foreachBatch(lambda batch, batch_id: seen.append(batch.count()))
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert len(seen) == 3 and sum(seen) == 100


def _plan(df):
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_every_click_is_in_a_session_or_late(spark, scratch):
    # Gap 5 s, 2 s of disorder. u's clicks at 3 s and 12 s are joined by one that comes later; the click at 1 s comes too late.
    batches_ = [[_click(0, "u", 3000), _click(1, "u", 12_000)], [_click(2, "u", 7500)], [_click(3, "u", 1000), _click(4, "v", 90_000)],
                [_click(5, None, 200_000), _click(6, "v", 95_000)]]
    expected = [("u", utc(3000), utc(17_000), 3), ("v", utc(90_000), utc(95_000), 1)]
    for cuts in (batches_, [sum(batches_, [])]):
        src = f"{scratch}/{len(cuts)}"
        os.makedirs(f"{src}/in")
        for i, rows in enumerate(cuts):
            _drop_file(spark, f"{src}/in", rows, i)
        got = windowed.session_job("user_id", "5 seconds", "2 seconds").run_to_end(_stream(spark, f"{src}/in"), f"{src}/out", f"{src}/ckpt")
        assert sorted(map(tuple, got.collect())) == expected


def test_running_leader_goes_on_after_a_restart(spark, scratch):
    from tidemark.streaming.running import start_running_counts

    users = ["a", "b", "b", None, "a", "a", "c", "b", "b"]
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    for i in range(3):
        _drop_file(spark, src, [_click(j, users[j], 0) for j in range(3 * i, 3 * i + 3)], i)
        start_running_counts(_stream(spark, src).select("seq", "user_id"), out, f"{scratch}/ckpt", "user_id", ["seq"]).awaitTermination()
    got = sorted(map(tuple, commits.read_committed(spark, out).drop("batch_id").collect()))
    assert got == [(0, "a", 1, "a", 1), (1, "b", 1, "b", 1), (2, "b", 2, "b", 2), (4, "a", 2, "a", 2), (5, "a", 3, "a", 3),
                   (6, "c", 1, "a", 3), (7, "b", 3, "b", 3), (8, "b", 4, "b", 4)]


def test_batch_below_the_last_seq_fails(spark, scratch):
    from pyspark.errors import StreamingQueryException

    src = f"{scratch}/src"
    os.makedirs(src)
    _drop_file(spark, src, [_click(5, "a", 50_000)], 0)
    _drop_file(spark, src, [_click(1, "a", 1000)], 1)
    with pytest.raises(StreamingQueryException, match="out of order"):
        _sliding_counts_job().run_to_end(_stream(spark, src), f"{scratch}/out", f"{scratch}/ckpt")


def test_time_field_ending_in_a_carriage_return_is_malformed(spark):
    rows = spark.createDataFrame([("1,2,3,pv,100",), ("1,2,3,pv,100\r",)], "value string")
    assert [r[0] for r in rows.select(is_valid_behavior_line("value")).collect()] == [True, False]


def test_sketch_counts_an_empty_string(spark):
    rows = spark.createDataFrame([("a", ""), ("a", None)], "user string, url string")
    assert approx_distinct_per_key(rows, "user", "url", "n").first()["n"] == 1


def test_distinct_urls_count_once_per_window_over_micro_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(windows, "WINDOWS_PER_BLOCK", 7)
    rnd = random.Random(11)
    clicks = [(seq, rnd.choice(["/hot", "/hot", "/a", "/b", "/B", "", None]), None, ms(max(0, seq * 900 - rnd.choice([0, 0, 0, 9_000, 40_000]))), None)
              for seq in range(300)] + [(300, "/no-time", "u", None, None)]
    latest, expected = None, defaultdict(set)
    for _, url, _, ts, _ in clicks:
        t = None if ts is None else round(ts.timestamp() * 1000)
        for end in range(t // 5000 * 5000 + 5000, t // 5000 * 5000 + 60_001, 5000) if url is not None and t is not None else []:
            if latest is None or latest < end:
                expected[end].add(url)
        latest = max(x for x in (latest, t) if x is not None)
    os.makedirs(f"{scratch}/in")
    for i, (start, stop) in enumerate([(0, 130), (130, 131), (131, 301)]):
        _drop_file(spark, f"{scratch}/in", clicks[start:stop], i)
    job = windowed.distinct_job("60 seconds", "5 seconds", 0, "url", keep=F.col("url").isNotNull())
    found = job.run_to_end(_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt").collect()
    assert sorted((r["window_end"], r["distinct_urls"]) for r in found) == sorted((utc(end), len(urls)) for end, urls in expected.items())
