"""Compression of vectors to short codes with a codebook for each part of a vector.

Codebooks are refined in rounds of k-means on whole numbers. Most parts keep
their entry from one round to the next, and bounds show which ones do without
comparing them with every entry. A part keeps a lower bound on its distance to
all entries but its own, stamped with the round that measured it. All former
codebooks are retained, so a bound is lowered by how far entries have moved
since its stamp *on balance*, the norm of the summed moves. That is never more
than the sum of their norms, which bounds without a stamp have to subtract.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

LARGEST = 1 << 22  # scaled components stay exact in double precision up to here
_ROWS = 1 << 13


class Compressed(NamedTuple):
    """``codes``: the input's rows with their codes; ``codebooks``: per part, the entries as whole numbers."""

    codes: DataFrame
    codebooks: list[np.ndarray]


def nearest_two(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry's place (ties: the first), its squared distance, and the next best squared distance."""
    squares = (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)
    rows, nearest = np.arange(len(points)), squares.argmin(1)
    best = squares[rows, nearest]
    squares[rows, nearest] = np.inf
    return nearest, best, squares.min(1)


def reassign(points: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray, history: list[np.ndarray]) -> np.ndarray:
    """Move ``points`` to their nearest entries of ``history[-1]`` and return the squared distances.

    ``codes``, ``bounds`` and ``stamps`` hold what earlier rounds found and
    are updated in place. Only points whose own entry isn't surely the nearest
    are compared with all entries.
    """
    now, current = len(history) - 1, history[-1]
    errors = ((points - current[codes]) ** 2).sum(1)
    moved = np.zeros((now + 1, len(current)))
    for stamp, entries in enumerate(history[:-1]):
        moves = np.sqrt(((current - entries) ** 2).sum(1))
        farthest = moves.argmax()
        moved[stamp] = moves[farthest]
        moved[stamp, farthest] = np.delete(moves, farthest).max(initial=0)
    # Bounds are kept in single precision, hence the margin.
    left = np.flatnonzero(~(np.sqrt(errors) < (bounds - moved[stamps, codes]) * (1 - 1e-5) - 1e-5))
    if len(left):
        codes[left], errors[left], second = nearest_two(points[left], current)
        bounds[left], stamps[left] = np.sqrt(second), now
    return errors


def _assign(state: DataFrame, history: list[list[np.ndarray]], cuts: list[int]) -> DataFrame:
    """One round for all parts: ``history`` holds the codebooks of every round so far."""
    parts, columns = len(cuts) - 1, state.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), _ROWS):
                batch = whole.slice(first, _ROWS)
                n = len(batch)
                numbers = batch.column("numbers").flatten().to_numpy(zero_copy_only=False).reshape(n, -1).astype(np.float64)
                codes, bounds, stamps = (
                    np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(n, -1).copy() if len(history) > 1
                    else np.zeros((n, parts), kind)
                    for name, kind in (("codes", np.uint8), ("bounds", np.float32), ("stamps", np.uint8)))
                errors = np.zeros(n)
                for part in range(parts):
                    known = codes[:, part].astype(np.int64), bounds[:, part].copy(), stamps[:, part].astype(np.int64)
                    errors += reassign(numbers[:, cuts[part]:cuts[part + 1]], *known, [books[part] for books in history])
                    codes[:, part], bounds[:, part], stamps[:, part] = known
                found = [pa.array([row.tobytes() for row in values], pa.binary()) for values in (codes, bounds, stamps)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("numbers"), *found, pa.array(errors.astype(np.int64))], columns)

    return stored(state.mapInArrow(assign, state.schema), "vector_codes")


def _means(state: DataFrame, books: list[np.ndarray], cuts: list[int]) -> list[np.ndarray]:
    """Each entry replaced by the floored mean of its parts; entries without parts stay."""
    size, width = len(books[0]), cuts[-1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, width + len(cuts) - 1), np.int64)
        for batch in batches:
            numbers = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(batch), -1)
            for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
                np.add.at(sums[:, start:end], codes[:, part], numbers[:, start:end])
                sums[:, width + part] += np.bincount(codes[:, part], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    sums = state.select("numbers", "codes").mapInArrow(add_up, "place long, total long")
    rows = sums.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    sums = np.array([row["total"] for row in rows]).reshape(size, -1)
    totals, counts = sums[:, :width], sums[:, width:]
    renewed = []
    for part, (book, start, end) in enumerate(zip(books, cuts, cuts[1:])):
        used = counts[:, part] > 0
        means = book.copy()
        means[used] = totals[used, start:end] // counts[used, part, None]
        renewed.append(means)
    return renewed


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16,
                     entries: int = 64, rounds: int = 2, scale: int = 256) -> Compressed:
    """Replace every vector by one codebook entry per part.

    A component ``x`` becomes ``floor(scale * x)`` (beyond four million either
    way it counts as that). Vectors are cut into ``parts`` equal consecutive
    parts, or nearly equal ones if their size doesn't divide. The codebooks
    start as the parts of the vectors with the ``entries`` (at most 256)
    smallest ids. Each round assigns all parts to their nearest entries, ties
    going to the first, and moves entries to the floored means of their parts.

    ``codes`` has the columns of ``vectors`` except the vector and any ``codes``
    or ``error``, followed by these two: one byte per part, and the squared
    distance between the scaled vector and its entries. Null and empty
    vectors and those with a null or non-finite component are left out, as are
    vectors of another size than the one with the smallest id. Equal ids are
    ordered by their vectors, nulls come last.
    """
    spark = vectors.sparkSession
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(value, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int"))
    kept = [c for c in vectors.columns if c not in (vector_col, "codes", "error")]
    usable = vectors.where((F.size(value) > 0) & finite)
    state = usable.select(F.struct(*kept).alias("row"), scaled.alias("numbers"), *[F.lit(b"").alias(c) for c in ("codes", "bounds", "stamps")],
                          F.lit(0).cast("long").alias("error"))
    smallest = usable.select(F.col(id_col).alias("id"), scaled.alias("numbers")).orderBy(F.asc_nulls_last("id"), "numbers").limit(entries).collect()
    if not smallest:
        return Compressed(state.select("row.*", "codes", "error"), [])
    width = len(smallest[0]["numbers"])
    first = np.array([row["numbers"] for row in smallest if len(row["numbers"]) == width], np.int64)
    cuts = [width * i // parts for i in range(parts + 1)]
    history = [[first[:, start:end] for start, end in zip(cuts, cuts[1:])]]
    state = _assign(state.where(F.size("numbers") == width), history, cuts)
    for _ in range(rounds):
        history.append(_means(state, history[-1], cuts))
        state = _assign(state, history, cuts)
    return Compressed(state.select("row.*", "codes", "error"), history[-1])
