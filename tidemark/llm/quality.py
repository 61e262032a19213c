"""Text quality by regularised quadratic discriminant analysis.

Each document is described by a few statistics of its bytes and words, on
logarithmic scales. Every class has a mean and a covariance of these, the
latter shrunk towards the covariance of all rows. A document's score
compares its Mahalanobis distances to both classes. The moments are sums over
all labelled rows, so fitting is one small aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.textbytes import Bytes, lists, text_chunks

SHRINKAGE = 0.1
STATISTICS = ("words", "bytes a word", "upper case", "symbols", "repeated words", "words without letters", "words a line")


def _statistics(hasher: Bytes, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text."""
    starts, ends, bounds = hasher.words(data, offsets)
    hashes = hasher.range_hashes(data, starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    upper = (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    usual = np.isin(data, np.frombuffer(b".,;:'\"-()?", np.uint8))

    def until(marks: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(marks)])

    letters = until(letter)
    bare = until(letters[ends] == letters[starts])

    def count(marks: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
        return np.diff(until(marks)[at])

    words, inked = np.diff(bounds), count(~hasher.space[data])
    lettered = np.diff(letters[offsets])

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (whole + 20))

    return np.column_stack([
        np.log1p(words), np.log((inked + 6) / (words + 1)), share(count(upper), lettered),
        share(count(~(letter | digit | usual | hasher.space[data])), inked), share(count(again, bounds), words),
        share(np.diff(bare[bounds]), words), np.log((words + 10) / (count(data == 10) + 1))])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, x`` for each row: the statistics of its whole text as an array. Null texts count as empty."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Bytes()
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                rows = list(_statistics(hasher, data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], lists(rows, pa.float64())], ["id", "x"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(describe, "id long, x array<double>")


class Discriminant:
    """Class means and Cholesky factors, computed once and used for every row."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float) -> None:
        """``counts[c]``, ``sums[c]`` and ``squares[c]`` (of outer products) for classes 0 and 1."""
        size = sums.shape[1]
        weights = counts + 1.0
        self.means = (sums + sums.sum(0) / max(1.0, counts.sum())) / weights[:, None]
        centre = sums.sum(0) / max(1.0, counts.sum())
        overall = squares.sum(0) / max(1.0, counts.sum()) - np.outer(centre, centre) + 1e-3 * np.eye(size)
        self.factors, self.offsets = [], np.log(weights)
        for label in (0, 1):
            mean = sums[label] / max(1.0, counts[label])
            own = squares[label] / max(1.0, counts[label]) - np.outer(mean, mean)
            trust = (1 - shrinkage) * counts[label] / (counts[label] + size)
            factor = np.linalg.cholesky(trust * own + (1 - trust) * overall)
            self.factors.append(np.linalg.inv(factor))
            self.offsets[label] -= np.log(np.diag(factor)).sum()

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        logs = [self.offsets[c] - 0.5 * (((x - self.means[c]) @ self.factors[c].T) ** 2).sum(1) for c in (0, 1)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(described: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on all rows of ``described`` (``id, x``) that ``labels`` (``id, label``) marks 0 or 1."""
    size = len(STATISTICS)
    x = [F.col("x")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    moments = described.join(labels, "id").where("label IN (0, 1)").groupBy("label").agg(
        F.count(F.lit(1)), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    counts, sums, squares = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for label, count, *values in moments:
        counts[label], sums[label] = count, values[:size]
        for (i, j), value in zip(pairs, values[size:]):
            squares[label, i, j] = squares[label, j, i] = value
    return Discriminant(counts, sums, squares, shrinkage)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", shrinkage: float = SHRINKAGE) -> DataFrame:
    """Score every document's quality, learning from labelled ones.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1; others are
    ignored), and only its rows for which ``learn_from`` is true are used.
    Returns ``(id_col, score)`` for every row of ``docs``; the score is the
    probability of label 1. Empty and null texts have statistics like any
    other and get a score. Without any labels all scores are 0.5. A document
    labelled twice counts twice.
    """
    described = stored(document_statistics(docs, id_col, text_col), "document_statistics")
    known = labels.where(learn_from).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"))
    model = fit(described, known, shrinkage)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(x))], ["id", "score"])

    return described.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col)
