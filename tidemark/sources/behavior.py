"""The shop's behaviour log: raw CSV lines into typed behaviour records.

A line is ``user_id,item_id,category_id,behavior,epoch_seconds``. There is
no quoting and no header handling: a header line simply fails validation.
A line is valid when it has at least five comma-separated fields and the
fifth is only ASCII digits with a value below 253402300800 (the first
second of year 10000). Further fields are ignored and the first four are
kept verbatim. Every other line is malformed and goes to a quarantine with
its ``seq`` and text, so valid and quarantined lines together are exactly
the input lines.

Parsing is a plain projection (``split`` and ``regexp``), so it runs in the
scan's code-generated stage; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import split_fields

MAX_EPOCH_SECONDS = 253402300800  # 10000-01-01T00:00:00Z, first instant past year 9999

BEHAVIOR_COLUMNS = ["seq", "user_id", "item_id", "category_id", "behavior", "ts"]


def _seconds_field(fields: Column) -> Column:
    return fields.getItem(4)


def is_valid_behavior_line(value: Column | str = "value") -> Column:
    """True for a well-formed line, false for any other (null lines are invalid)."""
    v = F.col(value) if isinstance(value, str) else value
    fields = split_fields(v, ",")
    secs = _seconds_field(fields)
    significant = F.regexp_replace(secs, "^0+", "")
    return F.coalesce(
        (F.size(fields) >= 5)
        & secs.rlike(r"^[0-9]+\z")
        & (F.length(significant) <= 12)
        & (F.when(significant == "", F.lit(0)).otherwise(significant.try_cast("long")) < F.lit(MAX_EPOCH_SECONDS)),
        F.lit(False),
    )


def with_validity(lines: DataFrame, value: str = "value") -> DataFrame:
    return lines.withColumn("_valid", is_valid_behavior_line(value))


def parse_valid(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed records of the valid lines; malformed lines give no row."""
    fields = split_fields(F.col(value), ",")
    return lines.where(is_valid_behavior_line(value)).select(
        F.col("seq"),
        fields.getItem(0).alias("user_id"),
        fields.getItem(1).alias("item_id"),
        fields.getItem(2).alias("category_id"),
        fields.getItem(3).alias("behavior"),
        F.timestamp_seconds(F.regexp_replace(_seconds_field(fields), "^0+(?=.)", "").try_cast("long")).alias("ts"),
    )


def malformed(lines: DataFrame, value: str = "value") -> DataFrame:
    """The quarantine: ``seq`` and the raw text of every malformed line."""
    return lines.where(~is_valid_behavior_line(value)).select("seq", F.col(value).alias("value"))


def parse_strict(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed records, failing the job at the first malformed line.

    ``raise_error`` runs on the executors, so no line is brought to the driver.
    """
    checked = lines.select(
        "seq",
        F.when(is_valid_behavior_line(value), F.col(value))
        .otherwise(F.raise_error(F.concat(F.lit("malformed behaviour line at seq "), F.col("seq").cast("string"))))
        .alias(value),
    )
    fields = split_fields(F.col(value), ",")
    return checked.select(
        F.col("seq"),
        fields.getItem(0).alias("user_id"),
        fields.getItem(1).alias("item_id"),
        fields.getItem(2).alias("category_id"),
        fields.getItem(3).alias("behavior"),
        F.timestamp_seconds(F.regexp_replace(_seconds_field(fields), "^0+(?=.)", "").try_cast("long")).alias("ts"),
    )


def ingest(lines: DataFrame, records_path: str, quarantine_path: str, strict: bool = False,
           value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Write valid records and the quarantine as new Parquet tables and return both, read back.

    The paths must not exist yet. In strict mode the first malformed line
    fails the job and nothing is quarantined.
    """
    spark = lines.sparkSession
    if strict:
        parse_strict(lines, value).write.parquet(records_path)
        spark.createDataFrame([], "seq bigint, value string").write.parquet(quarantine_path)
    else:
        parse_valid(lines, value).write.parquet(records_path)
        malformed(lines, value).write.parquet(quarantine_path)
    return spark.read.parquet(records_path), spark.read.parquet(quarantine_path)


def ingest_stream(lines: DataFrame, records_path: str, quarantine_path: str, checkpoint: str,
                  strict: bool = False, available_now: bool = True, value: str = "value"):
    """Continuous ingestion: every micro-batch's records and quarantined lines, written under its batch id.

    Both outputs of a batch are committed together with markers, and the
    query's checkpoint says which batches are done, so a restart after a
    stop loses and repeats no line (read them with
    :func:`tidemark.sinks.commits.read_committed`). In strict mode the
    first malformed line fails the query.
    """
    from tidemark.sinks import commits

    outputs = [records_path] if strict else [records_path, quarantine_path]

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if commits.is_finished(spark, outputs, batch_id):
            return  # replayed batch, already written
        attempt = commits.new_attempt()
        batch.persist()
        parsed = parse_strict(batch, value) if strict else parse_valid(batch, value)
        parsed.write.parquet(commits.attempt_path(records_path, batch_id, attempt))
        if not strict:
            malformed(batch, value).write.parquet(commits.attempt_path(quarantine_path, batch_id, attempt))
        commits.commit_all(spark, outputs, batch_id, attempt)
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
