"""Rolling text part files: one UTF-8 line per record.

Parts are written by a fixed number of writers (tasks) into folders per
event hour, and a writer starts a new part before a part could pass the
size limit. Spark rolls parts by record count, so the count per part is
derived from the size limit and an upper bound on the bytes of one line
(plus its line break).

As a stream, the file sink commits parts through its metadata log only
when a micro-batch completes; readers of the folder see committed parts
only, and a restart from the checkpoint leaves no partial or duplicate
part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PART_LIMIT_BYTES = 1 << 30  # largest part file: 1 GiB


def records_per_part(max_line_bytes: int, limit_bytes: int = PART_LIMIT_BYTES) -> int:
    return max(1, limit_bytes // (max_line_bytes + 1))


def _lines(df: DataFrame, line: str, ts: str) -> DataFrame:
    hours = F.floor(F.unix_micros(F.col(ts)) / 3_600_000_000)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / 24).cast("int"))
    hour = F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0")
    return df.select(F.col(line).alias("value"), F.concat_ws("--", day.cast("string"), hour).alias("event_hour"))


def write_rolling_text(df: DataFrame, folder: str, line: str, ts: str, max_line_bytes: int, writers: int = 4,
                       limit_bytes: int = PART_LIMIT_BYTES) -> None:
    """Batch: write ``line`` of every row as text parts under ``event_hour=...`` folders of a new ``folder``."""
    (_lines(df, line, ts).repartition(writers).write.partitionBy("event_hour")
     .option("maxRecordsPerFile", records_per_part(max_line_bytes, limit_bytes)).text(folder))


def stream_rolling_text(stream: DataFrame, folder: str, checkpoint: str, line: str, ts: str, max_line_bytes: int,
                        writers: int = 4, limit_bytes: int = PART_LIMIT_BYTES,
                        available_now: bool = True) -> StreamingQuery:
    """Stream: the same layout, committed per micro-batch through the file sink's log."""
    writer = (_lines(stream, line, ts).repartition(writers).writeStream.format("text")
              .option("path", folder).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", records_per_part(max_line_bytes, limit_bytes))
              .partitionBy("event_hour").outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_rolling_text(df_reader, folder: str) -> DataFrame:
    """The committed lines of a rolling-text folder, as ``line``."""
    return df_reader.read.text(folder).select(F.col("value").alias("line"))
