"""Nearest neighbours by inner product with a permutation index.

A few vectors serve as pivots. Every vector is represented by its nearest
pivots in order of distance, and posted in the inverted file of each of them
together with the pivot's rank. A query walks the inverted files of its own
nearest pivots and adds up the footrule distance between both orders: how far
apart the ranks are. The closest orders are then reranked by inner product.

To make a large inner product mean a small distance, vectors get one extra
component that brings them all to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.session import shuffle_partitions

PIVOTS, ORDERED = 512, 64
RERANKED = 12  # times the square root of a block's size: 2,172 of 32,768 vectors
BLOCK_VECTORS, BLOCK_QUERIES = 1 << 15, 1 << 13


class PermutationIndex:
    """Inverted files over one block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, length: float) -> None:
        """``length`` is the greatest length of any vector; ``pivots`` are already brought to it."""
        self.vectors, self.pivots, self.ordered = vectors, pivots, min(ORDERED, len(pivots))
        extra = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
        order = self._nearest(np.column_stack([vectors, extra]))
        rows = np.repeat(np.arange(len(vectors)), self.ordered)
        ranks = np.tile(np.arange(self.ordered, dtype=np.int16), len(vectors))
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.rows, self.ranks = rows[by_pivot], ranks[by_pivot]
        self.starts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        far = -(vectors @ self.pivots.T)
        nearest = np.argpartition(far, self.ordered - 1, axis=1)[:, :self.ordered]
        return np.take_along_axis(nearest, np.argsort(np.take_along_axis(far, nearest, 1), axis=1, kind="stable"), 1)

    def search(self, queries: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query: the rows with the largest inner products among those with the closest orders, and these products."""
        keep = min(len(self.vectors), max(4 * count, int(np.ceil(RERANKED * len(self.vectors) ** 0.5))))
        for query, order in zip(queries, self._nearest(np.column_stack([queries, np.zeros(len(queries))]))):
            # A pivot missing from one order counts as ranked just behind it, so every shared one saves distance.
            saved = np.zeros(len(self.vectors), np.int16)
            for rank, pivot in enumerate(order.tolist()):
                posted = slice(self.starts[pivot], self.starts[pivot + 1])
                ranks = self.ranks[posted]
                saved[self.rows[posted]] += (2 * self.ordered - rank - ranks - np.abs(ranks - rank)).astype(np.int16)
            rows = np.argpartition(-saved, keep - 1)[:keep] if keep < len(saved) else np.arange(len(saved))
            products = self.vectors[rows] @ query
            if len(rows) > count:
                edge = np.partition(products, len(rows) - count)[len(rows) - count]
                rows, products = rows[products >= edge], products[products >= edge]
            yield rows, products


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", n_pivots: int = PIVOTS) -> DataFrame:
    """The ``count`` vectors with the largest inner product with each query.

    ``queries`` has the columns of ``vectors``. Returns ``(query_id, rank,
    vec_id, score)``, rank 1 being the nearest and ties going to the smaller
    id. A query's own id is never among its neighbours. The search is
    approximate: the index decides which vectors of a block are reranked, a
    number that grows with the square root of the block's size; scores are
    exact inner products in double precision.

    Vectors that are null, zero, or hold a null or a non-finite component take
    no part, nor do those without an id or of another size than most. Equal
    vectors are searched once, with as many of their smallest ids as can be
    in a result, so a very common vector costs no more than another.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        square = F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x)
        rows = rows.select(F.col(id_col).cast("long").alias("id"), v.alias("v"), square.alias("square"))
        return rows.where("id IS NOT NULL AND square > 0 AND square < double('Infinity')")

    smallest = Window.partitionBy("v").orderBy("id")
    ranked = usable(vectors).withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= count + 1)
    distinct = stored(ranked.groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids"), F.first("square").alias("square")), "vectors")
    sizes = distinct.groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max("square").alias("square"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    result = "query_id long, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits, length = F.size("v") == common["size"], float(common["square"]) ** 0.5
    sample = distinct.where(fits).orderBy(F.xxhash64("v")).limit(n_pivots).select("v").collect()
    pivots = np.array([row[0] for row in sample])
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(length**2 - (pivots**2).sum(1), 0))])

    asked = usable(queries).where(fits)
    blocks = -(-common["n"] // BLOCK_VECTORS)
    groups = max(-(-asked.count() // BLOCK_QUERIES), -(-shuffle_partitions(spark) // blocks))

    def spread(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = distinct.where(fits).select("ids", "v", F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int").alias("block"), spread(groups).alias("group"))
    questions = asked.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), spread(blocks).alias("block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        if len(left) and len(right):
            block = PermutationIndex(np.stack(right["v"]), pivots, length)
            ids = right["ids"].tolist()
            for query, (rows, products) in zip(left["id"].tolist(), block.search(np.stack(left["v"]), count + 1)):
                near = [(-score, other) for row, score in zip(rows.tolist(), products.tolist()) for other in ids[row] if other != query]
                found += [(query, other, -score) for score, other in sorted(near)[:count]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = questions.groupBy("block", "group").cogroup(index.groupBy("block", "group")).applyInPandas(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
