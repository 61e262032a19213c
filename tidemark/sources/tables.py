"""Reading the stored input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reads go through ``spark.read.parquet`` so Catalyst can push
filters and prune columns into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_FILES_PER_TRIGGER = 64


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a stored table as a stream, at most ``max_files_per_trigger`` files a micro-batch.

    A table may be a single Parquet file or a folder of part files. A file
    stream takes either when the path is a pattern, so the last letter of the
    name is written as one; the table's own file system resolves it. New part
    files dropped into a folder table are picked up as they appear, oldest
    first. Jobs that need rows in the order of ``seq`` over a stored table use
    :class:`tidemark.streaming.ordered.OrderedTable`.
    """
    path = table_path(data_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
