"""One-line record text and multi-line ranking reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.time import format_instant_tenths

RULE = "=" * 65  # separator line of the window reports: 65 '=' characters


def _text(c: Column | str) -> Column:
    """A value as text, with null written as the four letters ``null``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def click_record_line(url="url", user_id="user_id", ts="ts") -> Column:
    """``Event{url='/cart', user='Tom', timestamp=1000}`` with the event time in epoch ms."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(
        F.lit("Event{url='"),
        _text(url),
        F.lit("', user='"),
        _text(user_id),
        F.lit("', timestamp="),
        _text(F.unix_millis(ts_col)),
        F.lit("}"),
    )


def behavior_record_line(
    user_id="user_id", item_id="item_id", category_id="category_id", behavior="behavior", ts="ts"
) -> Column:
    """``UserBehavior{userId='1', itemId='2', categoryId='3', behavior='pv', timestamp=1000}``."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(
        F.lit("UserBehavior{userId='"),
        _text(user_id),
        F.lit("', itemId='"),
        _text(item_id),
        F.lit("', categoryId='"),
        _text(category_id),
        F.lit("', behavior='"),
        _text(behavior),
        F.lit("', timestamp="),
        _text(F.unix_millis(ts_col)),
        F.lit("}"),
    )


def ranking_report(top: Column | str, window_end: Column | str, label: str, key_field: str,
                   end_shift_ms: int = 0, lead: str = "") -> Column:
    """A window's ranking as one printable report.

    ``top`` is an array of structs with ``key_field`` and ``cnt`` in rank
    order. The report is a rule line, ``Window End: <time>``, one line per
    rank ``No. <rank> <label> = <key> Count = <cnt>`` and a closing rule,
    each line ending in a newline. ``end_shift_ms`` moves the printed end
    time; ``lead`` is put in front of every rank line.
    """
    top_col = F.col(top) if isinstance(top, str) else top
    end_col = F.col(window_end) if isinstance(window_end, str) else window_end
    shown_end = end_col + F.expr(f"INTERVAL {end_shift_ms} MILLISECONDS") if end_shift_ms else end_col
    rank_lines = F.transform(
        top_col,
        lambda x, i: F.concat(
            F.lit(f"{lead}No. "),
            (i + 1).cast("string"),
            F.lit(f" {label} = "),
            _text(x[key_field]),
            F.lit(" Count = "),
            x["cnt"].cast("string"),
            F.lit("\n"),
        ),
    )
    return F.concat(
        F.lit(RULE + "\n"),
        F.lit("Window End: "),
        format_instant_tenths(shown_end),
        F.lit("\n"),
        F.array_join(rank_lines, ""),
        F.lit(RULE + "\n"),
    )
