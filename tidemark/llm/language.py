"""Language identification with language-bitmask n-gram filters.

One Bloom filter serves all languages at once: each slot holds a bit per
language, and combining an n-gram's slots with AND gives the set of languages
that use it. A text's n-grams are counted per language, the filter's known
rate of false positives is taken off, and the highest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.textbytes import mix, text_chunks
from tidemark.operators.joins import join_small

HASHES = 2
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """Bytes with ``A``-``Z`` lower-cased and everything in ASCII that isn't a letter as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    other = [c for c in range(128) if not chr(c).isalpha()]
    table[other] = 32
    return table


def _grams(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The four-byte windows of every text as numbers, and where each text begins and ends among them. Blank windows are left out."""
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    b = table[data].astype(np.uint32)
    grams = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    usable = (b[1:-2] != 32) | (b[2:-1] != 32)
    for back in (1, 2, 3):
        crossing = offsets[1:-1] - back
        usable[crossing[(crossing >= 0) & (crossing < len(usable))]] = False
    at = np.flatnonzero(usable)
    return grams[at], np.searchsorted(at, offsets)


class LanguageFilter:
    """The bit-sliced filter over languages' n-grams."""

    def __init__(self, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> None:
        self.languages = languages
        size = 1 << max(10, int(8 * len(grams)).bit_length())
        self.slots = np.zeros((-(-max(1, len(languages)) // 64), size), np.uint64)
        for place in self._places(grams):
            np.bitwise_or.at(self.slots, (owners // 64, place), np.uint64(1) << (owners % 64).astype(np.uint64))
        filled = [np.mean(self.slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
        self.false_rate = np.array(filled) ** HASHES

    def _places(self, grams: np.ndarray) -> list[np.ndarray]:
        spread, mask = mix(grams.astype(np.uint64)), np.uint64(self.slots.shape[1] - 1)
        return [(spread >> np.uint64(32 * i) & mask).astype(np.int64) for i in range(HASHES)]

    def decide(self, grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the index of the best language, and its corrected share of the text's n-grams."""
        places, totals = self._places(grams), np.diff(bounds)
        shares = np.zeros((len(totals), len(self.languages)))
        for i in range(len(self.languages)):
            if i % 64 == 0:
                sets = self.slots[i // 64][places[0]] & self.slots[i // 64][places[1]]
            hits = np.concatenate([[0], np.cumsum(sets >> np.uint64(i % 64) & np.uint64(1))])
            found = np.diff(hits[bounds].astype(np.int64)) / np.maximum(totals, 1)
            shares[:, i] = (found - self.false_rate[i]) / max(1e-9, 1 - self.false_rate[i])
        best = shares.argmax(1)
        return best, np.clip(shares[np.arange(len(best)), best], 0, 1)


def learn(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          max_per_language: int = 1000, min_share: float = 1e-5, min_ratio: float = 0.2) -> LanguageFilter:
    """Build the filter from about ``max_per_language`` documents of each language, or all if there are fewer.

    The hash of its id and text decides whether a document is taken, so no task has to
    rank the documents of a language.

    A language contains an n-gram that makes up at least ``min_share`` of its
    n-grams, which bounds the filter's size, and at least ``min_ratio`` of the
    share it has in the language where it is most common.
    """
    known = docs.where(learn_from & F.col(lang_col).isNotNull())
    known = known.select(F.xxhash64(id_col, text_col).alias("_draw"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = known.groupBy("lang").agg((F.lit(max_per_language) / F.count("*")).alias("_share"))
    draw = F.pmod("_draw", F.lit(1 << 30)) / (1 << 30)
    texts = join_small(known, stored(sizes, "language_sizes"), "lang").where(draw < F.col("_share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _letters()
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, end, data, offsets in text_chunks(batch.column(1)):
                grams, bounds = _grams(table, data, offsets)
                frame = pd.DataFrame({"lang": np.repeat(np.array(names[first:end], object), np.diff(bounds)), "gram": grams.astype(np.int64)})
                counts = frame.groupby(["lang", "gram"]).size().reset_index(name="n")
                yield pa.RecordBatch.from_pandas(counts, pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())]), False)

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang"))).where(F.col("share") >= min_share)
    kept = shares.withColumn("top", F.max("share").over(Window.partitionBy("gram"))).where(F.col("share") >= min_ratio * F.col("top"))
    frame = kept.select("lang", "gram").toPandas()
    languages = sorted(frame["lang"].unique())
    owners = frame["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilter(languages, frame["gram"].to_numpy(np.int64), owners)


def identify_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row of ``docs``.

    The score is the share of the text's n-grams that the language uses, from
    0 to 1. A null text or one without a letter is ``und`` with score 0. With
    equal shares, as in a text too short for any n-gram, the first language
    in code-point order wins.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names = _letters(), np.array(model.languages + [UNDETERMINED], object)
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for first, end, data, offsets in text_chunks(batch.column(1)):
                if model.languages:
                    best, score = model.decide(*_grams(table, data, offsets))
                    best, score = np.where(lettered[first:end], best, -1), np.where(lettered[first:end], score, 0.0)
                else:
                    best, score = np.full(end - first, -1), np.zeros(end - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                    [id_col, "lang_pred", "score"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col), lettered.alias("_lettered"))
    return rows.mapInArrow(predict, f"`{id_col}` long, lang_pred string, score double")
