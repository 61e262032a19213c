"""Mixing sources to target weights by capped water-filling.

Each source should supply words in proportion to its weight, but at most a
number of whole passes ("epochs") over its own words. Water rises over all
sources at a speed given by their weights; a source that is full stops, and
what it can't take goes to the others by weight.

Documents are then repeated: as often as the target holds the whole source,
and once more for a seeded random part that makes up the rest. The part is
stated as one cut-off per source, so documents are never sorted or moved.

Everything runs in Spark's own expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import word_count
from tidemark.operators.joins import join_small

ROWS_PER_RANGE = 100_000


def water_filling(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight`` (above 0).

    Targets add up to ``total``, or to all that ``max_epochs`` allows if that
    is less. There is one row per source, so sorting them all is cheap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), "place")
    rows = sources.withColumn("cap", cap)
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.lit(float(total)) - full) / open_weight)
    everywhere = Window.partitionBy()
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everywhere)
    return rows.withColumn("level", level["level"]).withColumn(
        "target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap")).drop("cap", "level")


def _unsigned(key: Column) -> Column:
    """A value that orders keys as unsigned numbers, as their ranges do."""
    return key.bitwiseXOR(F.lit(-(1 << 63)))


def _cutoffs(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: whole repetitions, and the key up to which documents are taken once more.

    ``rows`` holds ``place, key, size``. Keys are first summed by range, then
    only the range in which the cut falls is looked at row by row.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    parts = sources.withColumn("whole", whole).withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    bits = max(1, (rows.count() // ROWS_PER_RANGE).bit_length())
    ranged = rows.withColumn("range", F.shiftrightunsigned("key", 64 - bits))

    def before(*columns: str):
        return Window.partitionBy("place").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)

    sums = ranged.groupBy("place", "range").agg(F.sum("size").alias("size"))
    sums = sums.withColumn("before", F.coalesce(F.sum("size").over(before("range")), F.lit(0)))
    at = join_small(sums, parts, "place").where("before < extra AND extra <= before + size").select("place", "range", "before", "extra")
    keys = join_small(ranged, at, ["place", "range"]).groupBy("place", "key").agg(
        F.sum("size").alias("size"), F.first("before").alias("before"), F.first("extra").alias("extra"))
    keys = keys.withColumn("unsigned", _unsigned(F.col("key")))
    keys = keys.withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(before("unsigned")), F.lit(0)))
    cuts = keys.where("before < extra AND extra <= before + size").select(
        "place", F.col("key").alias("cut"), ((F.col("extra") - F.col("before")) / F.col("size")).alias("part"))
    return parts.join(cuts, "place", "left")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2, seed: int = 0) -> DataFrame:
    """State how many words of each document a weighted mix takes.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times all words; none gives more than ``max_epochs`` times its
    own. Adds to ``docs`` (replacing columns of these names) ``size``, the
    document's words; ``source_size`` and ``target`` of its source; and
    ``taken``, the words taken from it with repetitions counted. Per source,
    ``taken`` adds up to the target but for rounding.

    A document is taken whole as often as possible; one document per source
    is cut to meet the target. Equal rows are treated alike and share a cut.
    Texts that are null or have no word have size 0 and are never taken.
    The same rows, settings and ``seed`` give the same mix.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    key = F.xxhash64(F.lit(seed), id_col, text_col)
    rows = stored(docs.select(F.col(source_col).alias("name"), key.alias("key"), word_count(F.col(text_col)).alias("size")), "mix_sizes")
    sources = rows.groupBy("name").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1)
    sources = stored(sources.withColumn("weight", weight), "mix_sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    placed = join_small(rows, sources.select(F.col("name").alias("_name"), "place"), F.col("name").eqNullSafe(F.col("_name")))
    plan = stored(_cutoffs(placed.select("place", "key", "size"), water_filling(sources, share * total, max_epochs)), "mix_plan")

    plan = plan.select(F.struct("name", "source_size", "target", "whole", "cut", "part").alias("_plan"))
    planned = join_small(docs, plan, F.col(source_col).eqNullSafe(F.col("_plan.name")))
    planned = planned.withColumn("_key", key).withColumn("size", word_count(F.col(text_col)))
    once = (F.when(_unsigned(F.col("_key")) < _unsigned(F.col("_plan.cut")), F.col("size"))
            .when(F.col("_key") == F.col("_plan.cut"), F.round(F.col("size") * F.col("_plan.part")))
            .otherwise(0))
    taken = (F.col("_plan.whole") * F.col("size") + once).cast("long")
    return planned.select(*docs.columns, "size", F.col("_plan.source_size").alias("source_size"),
                          F.col("_plan.target").alias("target"), taken.alias("taken"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per repetition of the documents in a mix.

    Adds ``repetition`` (from 1) and ``n_words``, how many of the text's
    words that repetition uses: all, or fewer in a cut one. Documents of
    which nothing is taken leave no row.
    """
    taken = mixed.where("taken > 0")
    repeated = taken.withColumn("repetition", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("repetition") - 1) * F.col("size"))
    return repeated.withColumn("n_words", words).drop("size", "source_size", "target", "taken")
