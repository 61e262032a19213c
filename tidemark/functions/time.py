"""Time expressions.

Everything is computed from epoch micro- or milliseconds, so results are in
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_MS = 1_000
US_PER_SECOND = 1_000_000
US_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_us(text: str) -> int:
    """Length of a duration such as ``"10 seconds"``, ``"60 minutes"`` or ``"1 day"`` in microseconds."""
    units = {
        "microsecond": 1,
        "millisecond": US_PER_MS,
        "ms": US_PER_MS,
        "second": US_PER_SECOND,
        "s": US_PER_SECOND,
        "minute": 60 * US_PER_SECOND,
        "min": 60 * US_PER_SECOND,
        "hour": 3600 * US_PER_SECOND,
        "h": 3600 * US_PER_SECOND,
        "day": US_PER_DAY,
        "d": US_PER_DAY,
    }
    total = 0
    parts = text.strip().lower().split()
    if len(parts) % 2:
        raise ValueError(f"cannot read duration {text!r}")
    for amount, unit in zip(parts[::2], parts[1::2]):
        unit = unit.rstrip("s") if unit not in ("s", "ms") else unit
        if unit not in units:
            raise ValueError(f"unknown time unit in {text!r}")
        total += int(float(amount) * units[unit])
    return total


def duration_us(d: str | int) -> int:
    return d if isinstance(d, int) else interval_us(d)


def epoch_seconds_to_ts(seconds: Column | str) -> Column:
    """Epoch seconds (a long) to a timestamp."""
    return F.timestamp_seconds(_col(seconds))


def next_midnight(ts: Column | str) -> Column:
    """The first 00:00:00.000 UTC strictly after ``ts`` (midnight itself gives the next one)."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros((F.floor(us / F.lit(US_PER_DAY)) + 1) * F.lit(US_PER_DAY))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(US_PER_DAY)).cast("int"))


def _utc_parts(ts: Column | str):
    ms = F.unix_millis(_col(ts))
    msod = F.pmod(ms, F.lit(MS_PER_DAY))
    day = F.date_from_unix_date(((ms - msod) / F.lit(MS_PER_DAY)).cast("int"))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (msod / 3_600_000).cast("int"),
        F.pmod((msod / 60_000).cast("long"), F.lit(60)),
        F.pmod((msod / 1_000).cast("long"), F.lit(60)),
    )
    frac = F.pmod(msod, F.lit(1000))
    return day, clock, frac


def format_instant(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.`` then the milliseconds with trailing zeros removed,
    keeping at least one digit (``.000`` -> ``.0``, ``.120`` -> ``.12``), in UTC.

    This is how a JVM ``Timestamp`` prints an instant cut to milliseconds.
    """
    day, clock, frac = _utc_parts(ts)
    digits = F.regexp_replace(F.lpad(frac.cast("string"), 3, "0"), "0{1,2}$", "")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), clock, F.lit("."), digits)


def format_instant_tenths(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.S`` in UTC: one digit of tenths of a second."""
    day, clock, frac = _utc_parts(ts)
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit(" "), clock, F.lit("."), (frac / 100).cast("int").cast("string")
    )


def epoch_millis(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def truncate_to_millis(ts: Column | str) -> Column:
    return F.timestamp_millis(F.unix_millis(_col(ts)))
