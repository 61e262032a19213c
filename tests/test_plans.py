"""Physical plans: built-in jobs stay in the JVM, scans are pruned, nothing global runs in one task."""

import re

import pytest

from tidemark.operators import ranking, windows
from tidemark.plans import behavior, clicks, custom, late, running


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILT_IN = [clicks.clicks_per_user, clicks.sliding_url_views, clicks.top_urls_per_window, clicks.session_user_clicks,
            running.running_clicks_leader, running.word_count_running, late.watermark_trace,
            late.sliding_user_clicks_replay, behavior.hot_items_report, behavior.frequent_users_daily]


@pytest.mark.parametrize("job", BUILT_IN, ids=lambda j: j.__name__)
def test_no_python_in_built_in_jobs(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_scan_is_pruned_and_filtered(spark, small_dir):
    text = plan_text(clicks.clicks_per_user(spark, small_dir))
    assert "PushedFilters: [IsNotNull(user_id)]" in text
    assert "ReadSchema: struct<user_id:string>" in text


def test_running_leader_has_no_global_window_over_rows(spark, small_dir):
    df = running.running_clicks_leader(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    # Every Window node is partitioned (by bucket, or by key and bucket); only the per-bucket
    # prefix table, one row per bucket, is ordered without a partition.
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]


def test_top_n_limits_before_the_shuffle(spark, small_dir):
    df = clicks.top_urls_per_window(spark, small_dir)
    df.count()
    text = plan_text(df)
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [clicks.sliding_user_clicks, clicks.sliding_url_views, clicks.top_urls_per_window,
                                 clicks.top_urls_report, clicks.top_urls_window_list, clicks.sliding_distinct_urls],
                         ids=lambda j: j.__name__)
def test_no_hash_table_of_every_window_and_key(spark, small_dir, job):
    assert not re.search(r"Aggregate\(keys=\[_m#\d+L?, ", plan_text(job(spark, small_dir)))


@pytest.mark.parametrize("job", [clicks.sliding_url_views, clicks.top_urls_per_window, clicks.top_urls_report, clicks.top_urls_window_list,
                                 clicks.sliding_distinct_urls], ids=lambda j: j.__name__)
def test_panes_are_dealt_out_over_tasks_that_follow_the_rows(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 100)
    first = plan_text(job(spark, small_dir)).split("Exchange hashpartitioning(_pane")[-1]
    tasks = re.match(r"#\d+L, url#\d+, (\d+)\), REPARTITION_BY_NUM", first)
    assert tasks and int(tasks[1]) > 20 and "Aggregate" not in first


def test_window_function_shuffles_pane_states_once(spark, small_dir):
    assert plan_text(custom.custom_window_function(spark, small_dir)).count("Exchange hashpartitioning") == 1


def test_number_of_session_tasks_follows_the_rows(spark, monkeypatch):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 10)
    df = spark.range(2000).selectExpr("'u' AS k", "timestamp_seconds(id * 3) AS ts")
    assert "_b#" in (text := plan_text(windows.session_counts(df, "ts", "k", "5 seconds"))) and ", 200), REPARTITION_BY_NUM" in text


def test_ranking_leaves_out_low_counts_before_they_are_spread(spark):
    # One minute with five pages of 20 views each and 300 pages of one view.
    views = spark.range(400).selectExpr("timestamp_seconds(600 + id % 5) AS ts", "CASE WHEN id < 100 THEN concat('/top', id % 5) ELSE concat('/', id) END AS url")
    every, needed = clicks.url_view_counts(views), clicks.url_view_counts(views, top=5)
    assert every.count() == 12 * 305 and needed.count() == 12 * 5
    assert sorted(clicks.top_urls_ranking(views).collect()) == sorted(ranking.top_n_per_window(every, "url", 5).collect())


@pytest.mark.parametrize("job", [clicks.top_urls_per_window, clicks.top_urls_report, clicks.top_urls_window_list], ids=lambda j: j.__name__)
def test_ranking_jobs_drop_low_counts_by_a_broadcast(spark, small_dir, job):
    assert re.search(r"BroadcastHashJoin \[_at#\d+L?\], \[_at#\d+L?\], LeftOuter", plan_text(job(spark, small_dir)))
