"""Typed inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import behavior as behavior_source
from tidemark.sources.tables import read_table


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web clicks: ``seq, url, user_id, ts, arrival_ts``."""
    return read_table(spark, data_dir, "click_stream")


def app_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_clicks")


def behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_lines")


def behavior_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid behaviour records parsed from the raw log; malformed lines are skipped."""
    return behavior_source.parse_valid(behavior_lines(spark, data_dir))


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def color_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "color_words")
