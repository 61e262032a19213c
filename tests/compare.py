"""Comparing a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["click_stream", "app_clicks", "behavior_lines", "text_lines", "people", "color_words"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return ("ts", int(v.value // 1000))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.toordinal())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    if type(v).__name__.startswith("float"):
        return float(v)
    if type(v).__name__ == "bool_":
        return bool(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(t):
    return tuple((x is None, repr(x)) for x in t)


def assert_same(spark_df, pdf: pd.DataFrame, limit: int = 5) -> int:
    cols = spark_df.columns
    assert list(pdf.columns) == cols, f"columns differ: {list(pdf.columns)} vs {cols}"
    pdf = pdf.copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date":
            pdf[field.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in pdf[field.name]]
    a = sorted(rows_of_spark(spark_df), key=_key)
    b = sorted(rows_of_pandas(pdf, cols), key=_key)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:limit]
        only_b = [r for r in b if r not in sa][:limit]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} duckdb rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
        )
    return len(a)
