"""Folders of UTF-8 text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, folder: str, streaming: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """``value``: every line of every file in ``folder``, byte for byte, without its line break.

    As a stream, new files are read as they appear; the file source's
    checkpointed log makes sure a restarted query reads no file twice.
    """
    if not streaming:
        return spark.read.text(folder, lineSep="\n")
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_ordered_lines(spark: SparkSession, folder: str, order: str = "line_no") -> DataFrame:
    """``order, value``: the lines of all files in ``folder``, numbered from 0 in their original order.

    Lines count through the files in ascending order of name. Only a line
    feed ends a line. Jobs that need an arrival order can take these lines
    with ``order="seq"``.

    Lines aren't sorted: each block of a file is counted, and a line's number
    is that of its block's first line plus its place in the block. Only the
    short list of blocks is put in order.
    """
    block = ["file", "start"]
    lines = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), "value")
    blocks = lines.groupBy(*block).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.orderBy(*block)) - F.col("lines")
    numbered = lines.join(blocks.select(*block, (before - F.col("first")).alias("shift")), block)
    return numbered.select((F.col("place") + F.col("shift")).alias(order), "value")


def write_ordered_lines(df: DataFrame, folder: str, order: str = "seq", column: str = "value", files: int = 4) -> None:
    """Write one line per row into ``files`` text files whose names ascend with ``order``."""
    df.repartitionByRange(files, order).sortWithinPartitions(order).select(column).write.text(folder)


def write_text_lines(df: DataFrame, folder: str, column: str = "value", files: int = 4) -> None:
    """Write one line per row into ``files`` UTF-8 text files in a new ``folder``."""
    df.select(column).repartition(files).write.text(folder)
