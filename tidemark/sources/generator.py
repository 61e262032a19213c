"""A seeded, distributed generator of stand-in clicks, for demos and load tests.

Clicks are one second apart over five users and ten URLs. Every field is
a hash of the row number and the seed, so the same ``n``, seed and start
give the same rows however the range is partitioned, and the generator
scales out like ``spark.range``. As a stream it uses the ``rate`` source,
which emits rows at a set pace until stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

USERS = ["Bob", "Nancy", "Kyle", "Tom", "Kevin"]  # visitor names of the stand-in clicks
URLS = ["fav/", "order/", "cart/", "payment/", "referral/", "view/", "exit/", "refresh/", "signup/", "signin/"]  # their pages


def _pick(values: list[str], n: Column, seed: int, field: str) -> Column:
    idx = F.pmod(F.xxhash64(n, F.lit(seed), F.lit(field)), F.lit(len(values)))
    return F.element_at(F.array(*[F.lit(v) for v in values]), (idx + 1).cast("int"))


def _clicks(n: Column, ts: Column, seed: int) -> list[Column]:
    return [n.alias("seq"), _pick(URLS, n, seed, "url").alias("url"), _pick(USERS, n, seed, "user").alias("user_id"),
            ts.alias("ts")]


def generate_clicks(spark: SparkSession, n: int, seed: int = 0, start: dt.datetime | None = None,
                    partitions: int | None = None) -> DataFrame:
    """``seq, url, user_id, ts`` for seq 0 .. n-1, with ts = start + seq seconds."""
    start = start or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    start_us = int(start.timestamp()) * 1_000_000 + start.microsecond
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    ts = F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(1_000_000))
    return ids.select(*_clicks(F.col("id"), ts, seed))


def click_stream_generator(spark: SparkSession, seed: int = 0, rows_per_second: int = 1) -> DataFrame:
    """A live stream of stand-in clicks, about ``rows_per_second`` per second, stamped with the wall clock."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(*_clicks(F.col("value"), F.col("timestamp"), seed))
