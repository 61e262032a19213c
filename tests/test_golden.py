"""Small hand-made inputs with results worked out by hand, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.tables import ms, utc, write, write_clicks, write_lines
from tidemark.functions.text import split_words
from tidemark.plans import behavior, clicks, late, people, running


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# ---------------------------------------------------------------- words

FRUIT = "kiwi plum kiwi fig plum kiwi"


def test_word_counts(spark, scratch):
    write_lines(spark, scratch, "text_lines", [FRUIT])
    assert sorted(rows(running.word_count(spark, scratch), "word", "cnt")) == [("fig", 1), ("kiwi", 3), ("plum", 2)]
    run = running.word_count_running(spark, scratch).orderBy("seq", "pos")
    assert [r["cnt"] for r in run.collect()] == [1, 1, 2, 1, 2, 3]
    log = running.word_count_sql_changelog(spark, scratch)
    assert sorted(rows(log, "is_add", "word", "cnt")) == [(True, "kiwi", 2), (True, "kiwi", 3), (True, "plum", 2)]


@pytest.mark.parametrize("line, tokens", [
    ("a  b ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    ("x\ty", ["x\ty"]),
    ("Cat, cat", ["Cat,", "cat"]),
])
def test_tokenizer_edges(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "value string").select(split_words("value").alias("t")).first()["t"]
    assert got == tokens


# ---------------------------------------------------------------- people and colours


def test_people_filters_and_tags(spark, scratch):
    write(spark, scratch, "people",
          [(0, "Mira", 52), (1, "Ilya", 9), (2, "Sana", 23), (3, "Ann", 17), (4, "Eve", 18), (5, None, 40),
           (6, "Zed", None), (7, "Neg", -1), (8, "Old", 130), (9, "Sana", 23)], "seq bigint, name string, age int")
    adults = rows(people.adult_people(spark, scratch).orderBy("seq"), "seq")
    assert adults == [(0,), (2,), (4,), (5,), (8,), (9,)]
    tags = dict(rows(people.tag_age_group(spark, scratch), "seq", "tag"))
    assert tags == {0: "adult", 1: "child", 2: "adult", 3: "child", 4: "adult", 5: "adult", 7: "child",
                    8: "adult", 9: "adult"}
    kept = rows(people.tag_adults(spark, scratch).orderBy("seq"), "seq", "name", "tag")
    assert kept[0] == (0, "Mira", "adult") and all(t == "adult" for _, _, t in kept)


def test_colours(spark, scratch):
    write(spark, scratch, "color_words",
          [(0, "red"), (1, "white"), (2, "green"), (3, "Red"), (4, " red"), (5, "white "), (6, None), (7, ""),
           (8, "weiß")], "seq bigint, value string")
    got = sorted(rows(people.repeat_colors(spark, scratch), "seq", "copy", "value"))
    assert got == [(0, 1, "red"), (0, 2, "red"), (1, 1, "white"), (1, 2, "white"), (1, 3, "white")]
    upper = dict(rows(people.upper_case_values(spark, scratch), "seq", "value_upper"))
    assert upper[8] == "WEISS" and upper[4] == " RED" and upper[6] is None and upper[7] == ""
    assert [r["value"] for r in people.number_sequence(spark, scratch, 1, 5).orderBy("value").collect()] == [1, 2, 3, 4, 5]
    assert people.number_sequence(spark, scratch, 3, 2).count() == 0


def test_two_sources(spark, scratch):
    write(spark, scratch, "people", [(0, "p", 40), (1, "q", 7), (2, "r", 7)], "seq bigint, name string, age int")
    write_clicks(spark, scratch, [(3, "/x", "u", 0), (12, "/y", "u", 0)], name="app_clicks")
    got = sorted(r["label"] for r in people.label_two_sources(spark, scratch).collect())
    assert got == ["Source 1: 40", "Source 1: 7", "Source 1: 7", "Source 2: 12", "Source 2: 3"]


# ---------------------------------------------------------------- clicks: running forms

# Two visitors overtake each other; both return to a page, and one click arrives after a later one.
VISITS = [(0, "/search", "kim", 500), (1, "/item/1", "lee", 700), (2, "/search", "kim", 900),
          (3, "/item/2", "lee", 650), (4, "/help", "kim", 1200), (5, "/item/1", "lee", 1300), (6, "/item/3", "lee", 1400)]


def test_click_counts_and_leader(spark, scratch):
    write_clicks(spark, scratch, VISITS)
    led = running.running_clicks_leader(spark, scratch).orderBy("seq")
    assert [r["cnt"] for r in led.collect()] == [1, 1, 2, 2, 3, 3, 4]
    assert rows(led, "leader_user_id", "leader_cnt") == [
        ("kim", 1), ("lee", 1), ("kim", 2), ("lee", 2), ("kim", 3), ("lee", 3), ("lee", 4)]
    assert sorted(rows(clicks.clicks_per_user(spark, scratch), "user_id", "cnt")) == [("kim", 3), ("lee", 4)]
    assert rows(clicks.top_user_by_clicks(spark, scratch), "user_id", "cnt") == [("lee", 4)]


def test_url_sets_and_leader(spark, scratch):
    write_clicks(spark, scratch, VISITS)
    led = running.running_url_set_leader(spark, scratch).orderBy("seq")
    assert rows(led, "leader_user_id", "leader_url_count") == [
        ("kim", 1), ("lee", 1), ("kim", 1), ("lee", 2), ("kim", 2), ("lee", 2), ("lee", 3)]
    sets = {r["user_id"]: r["urls"] for r in clicks.distinct_urls_per_user(spark, scratch).collect()}
    assert sets == {"kim": ["/help", "/search"], "lee": ["/item/1", "/item/2", "/item/3"]}
    flags = running.running_url_set(spark, scratch).orderBy("seq")
    assert [r["is_new"] for r in flags.collect()] == [True, True, False, True, True, False, True]


def test_earliest_click(spark, scratch):
    write_clicks(spark, scratch, [*VISITS, (7, None, "joe", 50), (8, "/a", "joe", 50)])
    run = running.earliest_click_running(spark, scratch).orderBy("seq")
    assert rows(run, "earliest_url") == [("/search",), ("/item/1",), ("/search",), ("/item/2",), ("/search",),
                                         ("/item/2",), ("/item/2",), (None,), (None,)]
    final = {r["user_id"]: (r["seq"], r["url"]) for r in clicks.earliest_event_per_user(spark, scratch).collect()}
    assert final == {"kim": (0, "/search"), "lee": (3, "/item/2"), "joe": (7, None)}


def test_running_scan_does_not_depend_on_buckets(spark, scratch):
    from tidemark.operators import running as run
    from tidemark.operators import scan

    data = [(i * 7, f"u{i % 3}") for i in range(200)]
    df = spark.createDataFrame(data, "seq bigint, user_id string")
    outs = []
    for n in (1, 3, 17):
        b = scan.with_buckets(df, "seq", min_buckets=n)
        outs.append(sorted(rows(run.running_count(b, ["user_id"], ["seq"]), "seq", "cnt")))
    assert outs[0] == outs[1] == outs[2]
    assert dict(outs[0])[(199 * 7)] == 67


# ---------------------------------------------------------------- clicks: windows

FX10 = [(0, "fav/", "Bob", 1000), (1, "cart/", "Bob", 6000), (2, "fav/", "Tom", 9999), (3, "fav/", "Bob", 4000),
        (4, "cart/", "Tom", 10000), (5, "exit/", "Bob", 11000), (6, "cart/", "Tom", 15001)]


def test_windows(spark, scratch):
    write_clicks(spark, scratch, FX10)
    t = {(r["window_start"], r["user_id"]): (r["cnt"], r["last_event_ts"])
         for r in clicks.tumbling_user_clicks(spark, scratch).collect()}
    assert t == {(utc(0), "Bob"): (3, utc(4000)), (utc(0), "Tom"): (1, utc(9999)),
                 (utc(10000), "Bob"): (1, utc(11000)), (utc(10000), "Tom"): (2, utc(15001))}
    d = sorted(rows(clicks.tumbling_distinct_urls(spark, scratch), "window_start", "distinct_urls"))
    assert d == [(utc(0), 2), (utc(10000), 2)]
    s = sorted(rows(clicks.session_user_clicks(spark, scratch), "user_id", "session_start", "session_end", "cnt"))
    assert s == [("Bob", utc(1000), utc(16000), 4), ("Tom", utc(9999), utc(15000), 2), ("Tom", utc(15001), utc(20001), 1)]
    trace = late.watermark_trace(spark, scratch).orderBy("seq")
    got = [None if r["watermark"] is None else int(r["watermark"].timestamp() * 1000) for r in trace.collect()]
    assert got == [None, -4001, 999, 4998, 4998, 4999, 5999]


def test_sliding_windows_and_ranking(spark, scratch):
    write_clicks(spark, scratch, FX10)
    per_user = {(r["window_end"], r["user_id"]): r["cnt"] for r in clicks.sliding_user_clicks(spark, scratch).collect()}
    assert per_user[(utc(5000), "Bob")] == 2 and per_user[(utc(15000), "Tom")] == 2
    assert per_user[(utc(65000), "Bob")] == 2 and per_user[(utc(75000), "Tom")] == 1
    assert sum(per_user.values()) == 12 * 7
    assert len({e for e, _ in per_user}) == 15
    top = clicks.top_urls_per_window(spark, scratch)
    at = lambda end: [(r["url"], r["cnt"]) for r in top.where(F.col("window_end") == ms(end)).orderBy("rank").collect()]
    assert at(15000) == [("fav/", 3), ("cart/", 2), ("exit/", 1)]
    assert at(30000) == [("cart/", 3), ("fav/", 3), ("exit/", 1)]
    assert at(65000) == [("cart/", 3), ("exit/", 1), ("fav/", 1)]
    lists = {r["window_end"]: [(x["url"], x["cnt"]) for x in r["top"]]
             for r in clicks.top_urls_window_list(spark, scratch).collect()}
    assert lists[utc(30000)] == at(30000)
    from tidemark.operators import ranking

    two = ranking.top_n_per_window(clicks.url_view_counts(clicks.clicks(spark, scratch)), "url", 2)
    assert [(r["url"]) for r in two.where(F.col("window_end") == ms(30000)).orderBy("rank").collect()] == ["cart/", "fav/"]
    report = {r["window_end"]: r["report"] for r in clicks.top_urls_report(spark, scratch).collect()}[utc(75000)]
    assert report == ("=" * 65 + "\nWindow End: 1970-01-01 00:01:15.0\nNo. 1 Url = cart/ Count = 1\n" + "=" * 65 + "\n")


# ---------------------------------------------------------------- behaviour log

FX11 = ["u1,i1,c1,pv,85800", "u1,i2,c1,pv,85860", "u2,i1,c1,pv,86100", "u2,i2,c1,cart,86200",
        "u1,i1,c1,buy,86399", "u2,i2,c1,pv,86400"]


def test_behaviour_parsing_edges(spark, scratch):
    # Made-up log lines: a header, short rows, bad times, extra fields and padding.
    lines = ["user_id,item_id,category_id,behavior,timestamp", "1,2,3,pv,100", "1,2", "1,2,3,pv,abc", "",
             "1,2,3,pv, 100", "1,2,3,pv,100.0", "1,2,3,pv,", "1,2,3,pv,100,app", ",,,,5", "1,2,3,PV,7",
             "1,2,3,pv,253402300799", "1,2,3,pv,253402300800", "1,2,3,pv,000000000000000042", "1,2,3,pv,-5"]
    write_lines(spark, scratch, "behavior_lines", lines)
    rec = {r["seq"]: r for r in behavior.behavior_ingest(spark, scratch).collect()}
    assert sorted(rec) == [1, 8, 9, 10, 11, 13]
    assert rec[9]["user_id"] == "" and rec[10]["behavior"] == "PV" and rec[13]["ts"] == utc(42_000)
    from tidemark.plans.inputs import behavior_lines
    from tidemark.sources import behavior as source

    bad = sorted(r["seq"] for r in source.malformed(behavior_lines(spark, scratch)).collect())
    assert sorted(bad + sorted(rec)) == list(range(len(lines)))
    with pytest.raises(Exception):
        source.parse_strict(behavior_lines(spark, scratch)).collect()


def test_hot_items_and_daily_users(spark, scratch):
    write_lines(spark, scratch, "behavior_lines", FX11)
    hot = behavior.hot_items(spark, scratch)
    at = lambda end: [(r["item_id"], r["cnt"]) for r in
                      hot.where(F.col("window_end") == dt.datetime.fromtimestamp(end, dt.timezone.utc)).orderBy("rank").collect()]
    assert at(86100) == [("i1", 1), ("i2", 1)]
    assert at(86400) == [("i1", 2), ("i2", 1)]
    assert at(87000) == [("i1", 2), ("i2", 2)]
    assert at(89700) == [("i1", 1), ("i2", 1)]
    assert at(90000) == [("i2", 1)]
    daily = rows(behavior.frequent_users_daily(spark, scratch), "day", "user_id", "cnt")
    assert daily == [(dt.date(1970, 1, 1), "u1", 3)]
    timer = sorted(rows(behavior.frequent_users_timer(spark, scratch), "user_id", "first_seq", "cnt"))
    assert timer == [("u1", 0, 3), ("u2", 2, 3)]
    report = rows(behavior.frequent_users_report(spark, scratch), "line")
    assert report == [("Frequent User: u1 visit Count: 3",)]
    text = {r["window_end"]: r["report"] for r in behavior.hot_items_report(spark, scratch).collect()}
    end = utc(86_400_000)
    assert text[end] == ("=" * 65 + "\nWindow End: 1970-01-02 00:00:00.1\n No. 1 ItemId = i1 Count = 2\n"
                         " No. 2 ItemId = i2 Count = 1\n" + "=" * 65 + "\n")


# ---------------------------------------------------------------- text of records and times


def test_record_and_time_text(spark, scratch):
    write_clicks(spark, scratch, [(0, "/faq", "kim", 7000), (1, None, "lee", 1_772_409_600_120),
                                  (2, "/x", None, 1_772_409_600_123)])
    lines = dict(rows(clicks.format_click_records(spark, scratch), "seq", "line"))
    assert lines[0] == "Event{url='/faq', user='kim', timestamp=7000}"
    assert lines[1] == "Event{url='null', user='lee', timestamp=1772409600120}"
    times = dict(rows(clicks.format_event_times(spark, scratch), "seq", "ts_text"))
    assert times == {0: "1970-01-01 00:00:07.0", 1: "2026-03-02 00:00:00.12", 2: "2026-03-02 00:00:00.123"}
