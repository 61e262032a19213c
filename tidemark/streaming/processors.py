"""Stateful processors for ``transformWithState``: per-key state and timers on streams.

``transformWithState`` needs the RocksDB state store; :func:`use_rocksdb`
sets it on the session before such a query starts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import batched, chain, repeat

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ALERT_SCHEMA = "user_id string, kind string, at timestamp"
HELD_SCHEMA = "user_id string, released_ms bigint, seq bigint, ts_ms bigint"


def use_rocksdb(spark) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _ts(ms: int):
    import datetime as dt

    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


class FollowUpAlerts(StatefulProcessor):
    """For each click: an ``arrived`` row now and a ``fired`` row ``delay_ms`` of wall clock later.

    A micro-batch has one processing time, so two clicks of a user in one
    batch share a timer; the map state keeps how many follow-ups each
    expiry owes, and a later click never cancels an earlier follow-up.
    """

    def __init__(self, delay_ms: int = 10_000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.owed = handle.getMapState("owed", "expiry long", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        expiry = now + self.delay_ms
        n = sum(1 for _ in rows)
        if n:
            before = self.owed.getValue((expiry,))
            self.owed.updateValue((expiry,), ((before[0] if before else 0) + n,))
            self.handle.registerTimer(expiry)
        return repeat(Row(user_id=key[0], kind="arrived", at=_ts(now)), n)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        expiry = expiredTimerInfo.getExpiryTimeInMs()
        owed = self.owed.getValue((expiry,))
        if owed is None:
            return iter(())
        self.owed.removeKey((expiry,))
        return repeat(Row(user_id=key[0], kind="fired", at=_ts(expiry)), owed[0])

    def close(self) -> None:
        pass


class HeldUntilMidnight(StatefulProcessor):
    """Per user and UTC day: keep the day's records in a list, and release them when a timer says the day is over.

    Keys are ``(user_id, midnight_ms)``. A record that comes after its day
    was released follows on its own, so how rows are split into
    micro-batches doesn't change the result. Rows without ``seq`` only move
    event time. An entry of the list holds many records, packed as integers,
    since every entry is sent to the state store and back on its own.
    """

    ROW = Row("user_id", "released_ms", "seq", "ts_ms")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", "records binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        records = ((r["seq"], r["ts_ms"]) for r in rows if r["seq"] is not None)
        for some in batched(records, 10_000):
            self.held.appendValue((array("q", chain.from_iterable(some)).tobytes(),))
            self.handle.registerTimer(key[1])
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        for (packed,) in self.held.get():
            numbers = iter(array("q", bytes(packed)))
            for seq, ts_ms in zip(numbers, numbers):
                yield self.ROW(key[0], key[1], seq, ts_ms)
        self.held.clear()

    def close(self) -> None:
        pass


def keyed_process(stream: DataFrame, key: str | list[str], processor: StatefulProcessor, output_schema: str,
                  time_mode: str = "None", output_mode: str = "Append") -> DataFrame:
    """Run a caller's per-key processor (value, list and map state, timers) over a stream."""
    use_rocksdb(stream.sparkSession)
    return stream.groupBy(key).transformWithState(processor, output_schema, output_mode, time_mode)


class RunningCounter(StatefulProcessor):
    """Per key: the count after every input row, in ``order`` within each micro-batch.

    Emits one row per input row, as a keyed reduction does on a stream.
    Only the key's count is kept as state.
    """

    def __init__(self, order: str = "seq", out: str = "cnt"):
        self.order = order
        self.out = out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        current = self.count.get()
        n = current[0] if current is not None else 0
        for r in sorted(rows, key=lambda r: r[self.order]):
            n += 1
            yield Row(**{self.order: r[self.order], "key": key[0], self.out: n})
        self.count.update((n,))

    def close(self) -> None:
        pass


def running_counts(stream: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """``order, key, cnt`` for every row of a stream: the key's running count.

    Rows of a micro-batch are counted in ``order``; batches must arrive in
    that order too (as a log read in arrival order does).
    """
    order_type = stream.schema[order].dataType.simpleString()
    key_type = stream.schema[key].dataType.simpleString()
    return keyed_process(stream.select(key, order), key, RunningCounter(order),
                         f"{order} {order_type}, key {key_type}, cnt bigint").withColumnRenamed("key", key)


class RunningEarliest(StatefulProcessor):
    """Per user: after every click, the click with the smallest event time so far
    (the smaller seq on equal times). State is the one earliest click."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.best = handle.getValueState("earliest", "ts_us long, seq long, url string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        best = self.best.get()
        for r in sorted(rows, key=lambda r: r["seq"]):
            if best is None or (r["ts_us"], r["seq"]) < (best[0], best[1]):
                best = (r["ts_us"], r["seq"], r["url"])
            yield Row(seq=r["seq"], user_id=key[0], earliest_seq=best[1], earliest_url=best[2], earliest_us=best[0])
        if best is not None:
            self.best.update(best)

    def close(self) -> None:
        pass


class RunningUrlSet(StatefulProcessor):
    """Per user: after every click, whether its URL is new for the user and the set's size.
    The set lives in map state, one entry per visited URL."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.urls = handle.getMapState("urls", "url string", "first_seq long")
        self.size = handle.getValueState("size", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        current = self.size.get()
        n = current[0] if current is not None else 0
        for r in sorted(rows, key=lambda r: r["seq"]):
            new = not self.urls.containsKey((r["url"],))
            if new:
                self.urls.updateValue((r["url"],), (r["seq"],))
                n += 1
            yield Row(seq=r["seq"], user_id=key[0], url=r["url"], is_new=new, url_count=n)
        self.size.update((n,))

    def close(self) -> None:
        pass


EARLIEST_SCHEMA = "seq bigint, user_id string, earliest_seq bigint, earliest_url string, earliest_us bigint"
URL_SET_SCHEMA = "seq bigint, user_id string, url string, is_new boolean, url_count bigint"


def running_earliest(stream: DataFrame) -> DataFrame:
    """Clicks with non-null users -> the user's earliest click after every click."""
    rows = stream.where("user_id IS NOT NULL").select("user_id", "seq", "url", F.unix_micros("ts").alias("ts_us"))
    out = keyed_process(rows, "user_id", RunningEarliest(), EARLIEST_SCHEMA)
    return out.select("seq", "user_id", "earliest_seq", "earliest_url",
                      F.timestamp_micros("earliest_us").alias("earliest_ts"))


def running_url_sets(stream: DataFrame) -> DataFrame:
    """Clicks with non-null users and URLs -> first-visit flag and URL-set size after every click."""
    rows = stream.where("user_id IS NOT NULL AND url IS NOT NULL").select("user_id", "seq", "url")
    return keyed_process(rows, "user_id", RunningUrlSet(), URL_SET_SCHEMA)
