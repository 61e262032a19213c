"""URL filtering against the lists that were in force when a page was fetched.

Dated list changes become validity intervals, and every capture is joined as
of its fetch time with the entries for its host and the domains above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.operators.joins import BROADCAST_MAX_ROWS

_SALTS = 32


def host_of(url: Column) -> Column:
    """The lower-case host of an absolute URL, or an empty string; null for null."""
    return F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1))


def _domains(host: Column) -> Column:
    """The host and every domain above it: ``a.b.c``, ``b.c``, ``c``."""
    def above(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))

    return F.element_at(F.transform(F.array(F.split(host, r"\.")), above), 1)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes ``(host, changed_at, listed)`` into intervals ``(host, valid_from, valid_to)``.

    A host is listed from an addition up to its next removal, which isn't
    included; ``valid_to`` is null while it is still listed. Of several
    changes at one instant an addition wins. Repeated additions extend
    nothing, and changes with a null in any column mean nothing.
    """
    known = entries.where("host IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL")
    changes = known.groupBy(F.lower("host").alias("host"), "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("host").orderBy("changed_at")
    turns = changes.withColumn("before", F.coalesce(F.lag("listed").over(order), F.lit(False))).where("listed <> before")
    return (turns.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("host", F.col("changed_at").alias("valid_from"), "valid_to"))


def listed_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at", broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Say for every capture whether its host, or a domain above it, was listed when it was fetched.

    Returns ``(id_col, host, listed, entry, listed_since)``: the most specific
    entry in force and its start, or nulls. A capture without a host or a
    fetch time is not listed. Rows that repeat all three columns give one row.

    A short list is broadcast. A longer one is copied to a fixed number of
    salts, over which the captures of each host are spread, so a host with
    very many captures is no single task's work.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"))
    rows = rows.select("id", "at", host_of(F.col("url")).alias("host"), F.pmod(F.xxhash64("id", "url"), F.lit(_SALTS)).cast("int").alias("salt"))
    intervals = stored(validity_intervals(entries), "list_intervals").withColumnRenamed("host", "entry")
    keys = rows.withColumn("entry", F.explode_outer(_domains(F.col("host"))))
    on = ["entry"]
    if intervals.count() <= broadcast_rows:
        intervals = F.broadcast(intervals)
    else:
        intervals, on = intervals.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))), ["entry", "salt"]
    k, i = keys.alias("k"), intervals.alias("i")
    match = (F.col("k.at") >= F.col("i.valid_from")) & (F.col("i.valid_to").isNull() | (F.col("k.at") < F.col("i.valid_to")))
    for column in on:
        match &= F.col(f"k.{column}") == F.col(f"i.{column}")
    found = F.when(F.col("i.valid_from").isNotNull(), F.struct(F.length("k.entry").alias("length"), F.col("k.entry").alias("entry"), F.col("i.valid_from").alias("since")))
    best = k.join(i, match, "left").select("k.id", "k.at", "k.host", found.alias("found")).groupBy("id", "at", "host").agg(F.max("found").alias("found"))
    return best.select(F.col("id").alias(id_col), "host", F.col("found").isNotNull().alias("listed"),
                       F.col("found.entry").alias("entry"), F.col("found.since").alias("listed_since"))
