"""Jobs over people, colour words and the two click feeds: filters, tags and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import to_upper
from tidemark.operators import transforms
from tidemark.plans.inputs import app_clicks, clicks, color_words, people
from tidemark.sources.elements import number_sequence as number_range

ADULT_AGE = 18
COLOR_COPIES = {"red": 2, "white": 3}  # colour words and how many copies each gives

ADULT_PEOPLE_SQL = "SELECT seq, name, age FROM people WHERE age >= 18"

TAG_AGE_GROUP_SQL = """
SELECT seq, name, age, CASE WHEN age < 18 THEN 'child' ELSE 'adult' END AS tag FROM people WHERE age IS NOT NULL
"""

TAG_ADULTS_SQL = f"SELECT * FROM ({TAG_AGE_GROUP_SQL}) WHERE tag = 'adult'"

REPEAT_COLORS_SQL = """
SELECT seq, CAST(copy AS INTEGER) AS copy, value FROM (
  SELECT seq, value, unnest(range(1, CASE value WHEN 'red' THEN 2 WHEN 'white' THEN 3 END + 1)) AS copy
  FROM color_words WHERE value IN ('red', 'white'))
"""

NUMBER_SEQUENCE_SQL = "SELECT range AS value FROM range(1, (SELECT count(*) FROM color_words) + 1)"

LABEL_TWO_SOURCES_SQL = """
SELECT 'Source 1: ' || age AS label FROM people WHERE age IS NOT NULL
UNION ALL
SELECT 'Source 2: ' || seq AS label FROM app_clicks
"""


def adult_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 18 or more (unknown ages are dropped)."""
    return transforms.filter_min(people(spark, data_dir), "age", ADULT_AGE).select("seq", "name", "age")


def _tagged(spark: SparkSession, data_dir: str, uppercase_name: bool = False) -> DataFrame:
    p = people(spark, data_dir).where(F.col("age").isNotNull())
    name = to_upper("name").alias("name") if uppercase_name else F.col("name")
    return p.select("seq", name, "age", transforms.age_group("age", ADULT_AGE).alias("tag"))


def tag_age_group(spark: SparkSession, data_dir: str, uppercase_name: bool = False) -> DataFrame:
    """Tag every person ``child`` or ``adult``; names keep their case unless ``uppercase_name``."""
    return _tagged(spark, data_dir, uppercase_name)


def tag_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag, then keep the rows tagged ``adult``; names keep their case."""
    return transforms.filter_equals(_tagged(spark, data_dir), "tag", "adult")


def repeat_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exact ``red`` twice and each exact ``white`` three times, numbered; other values drop out."""
    return transforms.repeat_by_value(color_words(spark, data_dir).select("seq", "value"), "value", COLOR_COPIES)


def upper_case_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each colour word upper-cased by full Unicode rules ('weiß' becomes 'WEISS')."""
    return color_words(spark, data_dir).select("seq", to_upper("value").alias("value_upper"))


def number_sequence(spark: SparkSession, data_dir: str, a: int = 1, b: int | None = None) -> DataFrame:
    """Longs from ``a`` to ``b``; ``b`` defaults to the number of colour words."""
    if b is None:
        b = color_words(spark, data_dir).count()
    return number_range(spark, a, b)


def label_two_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages (int) and app click seqs (long), each mapped to its own label, in one output."""
    ages = people(spark, data_dir).where(F.col("age").isNotNull())
    return transforms.connect_map(ages, "age", app_clicks(spark, data_dir), "seq")


def merge_click_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web and app clicks in one output of the same type, tagged with their feed."""
    cols = ["seq", "url", "user_id", "ts"]
    web = clicks(spark, data_dir).select(F.lit("web").alias("source"), *cols)
    app = app_clicks(spark, data_dir).select(F.lit("app").alias("source"), *cols)
    return transforms.union_all(web, app)


def click_stream_view(spark: SparkSession, data_dir: str, view: str = "click_stream_view") -> DataFrame:
    """Register the clicks as a named view with named columns and read it back through SQL."""
    c = clicks(spark, data_dir).select("seq", "url", "user_id", "ts").toDF("seq", "url", "user_id", "ts")
    c.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")
