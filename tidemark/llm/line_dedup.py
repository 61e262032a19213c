"""Removal of lines repeated across documents, by probing a minimal perfect hash.

The hashes of all lines found in enough documents are dealt into shards. Each
shard becomes a minimal perfect hash, which gives every one of its keys its
own slot without storing the keys, with three arrays beside it: the key's
fingerprint, its number of documents, and the document that keeps the line.
Documents probe these arrays; their lines are never joined with other lines.

Arrays up to a checked size are broadcast. Beyond it, the lines' hashes (not
the lines) travel to the shards in small even groups instead.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.storage import stored
from tidemark.llm.textbytes import Bytes, mix, text_chunks

KEYS_PER_SHARD = 1 << 16
BROADCAST_KEYS = 2_000_000
_SALTS = 16
_DROPS = "_dropped_keys"


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * Bytes.BASE % (1 << 64))
    return (mix(keys + seed) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """A minimal perfect hash of distinct 64-bit keys, built in levels.

    On each level keys fall into twice as many bits as there are keys; those
    alone on their bit stay and the others go on to the next level. A key's
    slot is the number of set bits before its own.
    """
    levels, used = [], 0
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        places = _places(keys, len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        words = np.packbits(alone, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(words).astype(np.int64)
        levels.append((size, words, used + np.cumsum(counts) - counts))
        used += int(counts.sum())
        keys = keys[~alone[places]]
    return levels


def slots(levels: list[tuple[int, np.ndarray, np.ndarray]], keys: np.ndarray) -> np.ndarray:
    """Each key's slot. A key outside the hashed set gets any slot, or -1."""
    found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
    for level, (size, words, before) in enumerate(levels):
        places = _places(keys[left], level, size)
        word, bit = words[places >> 6], (places & 63).astype(np.uint64)
        hit = (word >> bit) & np.uint64(1) == 1
        below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
        found[left[hit]] = before[places[hit] >> 6] + np.bitwise_count(below)
        left = left[~hit]
    return found


def make_shard(frame: pd.DataFrame) -> dict:
    """The perfect hash of one shard's keys, with each slot's fingerprint, count and keeper."""
    keys = frame["key"].to_numpy(np.int64).view(np.uint64)
    levels = perfect_hash(keys)
    order = np.argsort(slots(levels, keys))
    return {"levels": levels, "fingerprints": keys[order], "counts": frame["count"].to_numpy(np.int64)[order],
            "keepers": frame["keeper"].to_numpy(np.int64)[order]}


def is_dropped(shard: dict, keys: np.ndarray, ids: np.ndarray, known: np.ndarray, min_docs: int) -> np.ndarray:
    """Whether documents ``ids`` (null where not ``known``) lose their lines with the given keys."""
    at = slots(shard["levels"], keys)
    found = (at >= 0) & (shard["fingerprints"][at] == keys) & (shard["counts"][at] >= min_docs)
    return found & ~(known & (shard["keepers"][at] == ids))


def _lines(hasher: Bytes, data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, ...]:
    """Start and end of every line, its key, whether it is long enough to count, and its text."""
    breaks = np.flatnonzero(data == 10)
    text_ends = offsets[1:]
    ends = np.sort(np.concatenate([breaks, text_ends]), kind="stable")
    texts = np.searchsorted(breaks, text_ends) + np.arange(len(text_ends))
    owner = np.searchsorted(texts, np.arange(len(ends)))
    starts = np.empty_like(ends)
    starts[0] = 0
    last = np.zeros(len(ends), bool)
    last[texts] = True
    starts[1:] = ends[:-1] + ~last[:-1]
    solid = np.flatnonzero(~hasher.space[data])
    first, past = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = past > first
    trimmed_starts, trimmed_ends = starts.copy(), starts.copy()
    if len(solid):
        trimmed_starts[some], trimmed_ends[some] = solid[first[some]], solid[past[some] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    counted = chars[trimmed_ends] - chars[trimmed_starts] >= min_chars
    return starts, ends, hasher.range_hashes(data, trimmed_starts, trimmed_ends), counted & some, owner


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``id, key`` of the distinct countable lines of each row."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Bytes()
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                _, _, hashes, counted, owner = _lines(hasher, data, offsets, min_chars)
                pairs = pd.DataFrame({"row": owner[counted], "key": hashes[counted].view(np.int64)}).drop_duplicates()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end].take(pa.array(pairs["row"], pa.int64())), pa.array(pairs["key"], pa.int64())],
                    ["id", "key"])

    return docs.mapInArrow(keys, "id long, key long")


def _rewrite(docs: DataFrame, id_col: str, text_col: str, min_chars: int, lost: Callable) -> DataFrame:
    """Drop the lines for which ``lost(batch, rows, keys)`` is true and count them."""
    columns = [c for c in docs.columns if c != _DROPS]
    added = ["n_lines", "n_dropped"]
    schema = T.StructType([f for f in docs.schema.fields if f.name != _DROPS] + [T.StructField(c, T.LongType()) for c in added])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Bytes()
        for batch in batches:
            place = columns.index(text_col)
            for first, end, data, offsets in text_chunks(batch.column(place)):
                part = batch.slice(first, end - first)
                starts, ends, hashes, counted, owner = _lines(hasher, data, offsets, min_chars)
                gone = np.zeros(len(hashes), bool)
                gone[counted] = lost(part, owner[counted], hashes[counted])
                n_dropped = np.bincount(owner[gone], minlength=len(part))
                texts = part.column(place)
                if gone.any():
                    texts = texts.to_pylist()
                    bounds = np.searchsorted(owner, np.arange(len(part) + 1))
                    for row in np.flatnonzero(n_dropped).tolist():
                        kept = np.flatnonzero(~gone[bounds[row]:bounds[row + 1]]) + bounds[row]
                        texts[row] = b"\n".join(data[starts[i]:ends[i]].tobytes() for i in kept).decode()
                    texts = pa.array(texts, part.column(place).type)
                arrays = [texts if c == text_col else part.column(i) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array(np.bincount(owner, minlength=len(part)), pa.int64()), pa.array(n_dropped, pa.int64())],
                    [*columns, *added])

    return docs.mapInArrow(rewrite, schema)


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                      min_docs: int = 3, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Remove lines that occur in many documents, except from the document with the largest id.

    Returns the rows and columns of ``docs`` with ``text_col`` rewritten and
    two columns added (replacing any of the same name): ``n_lines``, the
    lines before removal, and ``n_dropped``. Lines are compared without the
    white space at their ends and with ``A``-``Z`` in lower case; those of
    fewer than ``min_chars`` code points are never removed.

    A null or empty text has one empty line, and a null stays null. A text
    that loses every line becomes empty. Each row counts as a document; rows
    that share the largest id all keep their lines, and rows without an id
    never do.
    """
    docs = docs.drop("n_lines", "n_dropped")
    docs = docs.withColumn(id_col, F.col(id_col).cast("long"))
    found = _line_keys(docs.select(id_col, text_col), min_chars)
    repeated = stored(
        found.groupBy("key").agg(F.count(F.lit(1)).alias("count"), F.max("id").alias("keeper"))
        .where((F.col("count") >= min_docs) & F.col("keeper").isNotNull()), "repeated_lines")
    total = repeated.count()
    shards = max(1, -(-total // KEYS_PER_SHARD))
    home = F.pmod("key", F.lit(shards)).alias("shard")
    packed = stored(repeated.select("*", home).groupBy("shard").applyInPandas(
        lambda key, frame: pd.DataFrame({"shard": [key[0]], "arrays": [pickle.dumps(make_shard(frame))]}),
        "shard long, arrays binary"), "line_shards")
    if total > broadcast_keys:
        return _probe_by_shuffle(docs, found.select("*", home), packed, id_col, text_col, min_chars, min_docs)

    arrays = docs.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["arrays"]) for r in packed.toLocalIterator()})
    id_place, opened = docs.columns.index(id_col), {}

    def lost(batch: pa.RecordBatch, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        if not opened:
            opened.update((number, pickle.loads(shard)) for number, shard in arrays.value.items())
        ids = batch.column(id_place)
        known, ids = ids.is_valid().to_numpy(False)[rows], ids.fill_null(0).to_numpy(zero_copy_only=False)[rows]
        gone, homes = np.zeros(len(keys), bool), np.mod(keys.view(np.int64), shards)
        for number in np.unique(homes).tolist():
            if number in opened:
                here = homes == number
                gone[here] = is_dropped(opened[number], keys[here], ids[here], known[here], min_docs)
        return gone

    return _rewrite(docs, id_col, text_col, min_chars, lost)


def _probe_by_shuffle(docs: DataFrame, found: DataFrame, packed: DataFrame, id_col: str, text_col: str, min_chars: int,
                      min_docs: int) -> DataFrame:
    """The same removal when the arrays are too large to send everywhere: hashes travel to their shard."""
    def probe(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "key": []})
        known = left["id"].notna().to_numpy()
        ids, keys = left["id"].fillna(0).to_numpy(np.int64), left["key"].to_numpy(np.int64)
        gone = is_dropped(pickle.loads(right["arrays"].iloc[0]), keys.view(np.uint64), ids, known, min_docs)
        return left.loc[gone, ["id", "key"]]

    salted = found.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(_SALTS)))
    copies = packed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))).alias("salt"))
    drops = salted.groupBy("shard", "salt").cogroup(copies.groupBy("shard", "salt")).applyInPandas(probe, "id long, key long")
    drops = drops.groupBy(F.col("id").alias("_id")).agg(F.collect_set("key").alias(_DROPS))
    listed = docs.join(drops, F.col(id_col).eqNullSafe(F.col("_id")), "left").drop("_id")

    def lost(batch: pa.RecordBatch, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        listed_keys = batch.column(batch.num_columns - 1)
        pairs = pd.DataFrame({"row": rows, "key": keys.view(np.int64)})
        marks = pd.DataFrame({"row": np.repeat(np.arange(len(batch)), listed_keys.value_lengths().fill_null(0)),
                              "key": listed_keys.flatten().to_numpy(zero_copy_only=False)})
        return (pairs.merge(marks, "left", indicator=True)["_merge"] == "both").to_numpy()

    return _rewrite(listed, id_col, text_col, min_chars, lost)
