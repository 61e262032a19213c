"""Writing small hand-made tables into a scratch data folder, in the stored layout."""

from __future__ import annotations

import datetime as dt

CLICKS = "seq bigint, url string, user_id string, ts timestamp, arrival_ts timestamp"


def ms(v: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(v / 1000, tz=dt.timezone.utc)


def write(spark, folder: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def write_clicks(spark, folder: str, rows, name: str = "click_stream") -> None:
    """``rows`` of (seq, url, user_id, ts_ms[, arrival_ms]); arrival defaults to the event time."""
    full = [(s, u, p, ms(t), ms(a[0] if a else t)) for s, u, p, t, *a in rows]
    write(spark, folder, name, full, CLICKS)


def write_lines(spark, folder: str, name: str, values) -> None:
    write(spark, folder, name, list(enumerate(values)), "seq bigint, value string")


def utc(v: int) -> dt.datetime:
    """Epoch milliseconds as the naive UTC datetime that a collected timestamp comes back as."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
