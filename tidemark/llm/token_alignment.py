"""Which tokens of one vocabulary correspond to which of another, counted over a whole corpus.

Both tokenizers encode the same bytes. Where tokens of both end at the same
offset, these two tokens are linked; how often a pair is linked over all
documents shows whether the link is more than chance.

There are too many links to hold, so they are counted through sorted runs:

1. Encoding tasks collect links as (pair, document) records. Full buffers are
   sorted, dealt by the second vocabulary's token into radix partitions and
   written as compressed runs.
2. The runs of a partition are merged through a heap, which counts every pair
   in order of the second token. Frequent tokens have many runs; these are
   merged in slices whose counts are added up.
3. With the totals and each second token's maximum known, the runs are read
   once more and give every document its share.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.pieces import ByteLevelTokenizer, PieceCache, pieces
from tidemark.llm.storage import stored
from tidemark.operators.joins import join_small

FIRST_VOCABULARY = "byte_bpe_50k.json"
SECOND_VOCABULARY = "piece_bpe_32k.model"
RADIX = 16
RUN_LINKS = 1 << 21
SLICE_BYTES = 64 << 20
_ID_BITS, _DOC_BITS = 20, 24
_SPACE = "▁"
_ROWS = 512
_LOT_CHARS = 1 << 18  # short texts are looked up together up to about this length


class Alignment(NamedTuple):
    """``documents``: every document's figures; ``pairs``: how often each pair of tokens is linked."""

    documents: DataFrame
    pairs: DataFrame


class Piece(NamedTuple):
    """A piece's tokens in both vocabularies: how many, their groups in writing, and the linked pairs."""

    first: int
    second: int
    groups: str
    links: list[int]


def _spelled(numbers: int, end: str) -> np.ndarray:
    return np.array([f"{number}{end}" for number in range(numbers)], object)


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, first: str, second: bytes) -> None:
        """``first`` is the content of a tokenizer in JSON form, ``second`` that of a sentence-piece model."""
        from sentencepiece import SentencePieceProcessor

        self.first, self.second = ByteLevelTokenizer(first), SentencePieceProcessor(model_proto=second)
        self.bytes = [
            bytes([int(token[3:5], 16)]) if self.second.is_byte(i) else token.replace(_SPACE, " ").encode()
            for i, token in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.lengths = np.array(list(map(len, self.bytes)))
        self.space = self.second.piece_to_id(_SPACE)
        size = max(len(self.bytes), len(self.first.bytes))
        self.inner, self.middle, self.final = _spelled(size, ","), _spelled(size, "|"), _spelled(size, ";")

    def align(self, found: list[str]) -> list[Piece | None]:
        """The aligned tokens of pieces, as :class:`PieceCache` asks for them.

        None stands for pieces whose bytes one of the vocabularies doesn't give back.
        """
        if not found:
            return []
        text = " ".join(found)
        first, second = self.first.encode(" " + text), self.second.encode(text, num_threads=1) or [self.space]
        whole = (" " + text).encode()
        if b"".join(map(self.first.bytes.__getitem__, first)) != whole or b"".join(map(self.bytes.__getitem__, second)) != whole:
            half = len(found) // 2
            return self.align(found[:half]) + self.align(found[half:]) if half else [None]
        return self._aligned(found, np.array(first), np.array(second))

    def _aligned(self, found: list[str], first: np.ndarray, second: np.ndarray) -> list[Piece]:
        first_ends, second_ends = np.cumsum(self.first.lengths[first]), np.cumsum(self.lengths[second])
        _, a, b = np.intersect1d(first_ends, second_ends, True, True)
        links = (second[b] << _ID_BITS | first[a]).tolist()
        # In writing, a group's first tokens precede its second tokens; each token brings the sign behind it.
        groups_a, groups_b = np.searchsorted(a, np.arange(len(first))), np.searchsorted(b, np.arange(len(second)))
        signs_a, signs_b = self.inner[first], self.inner[second]
        signs_a[a], signs_b[b] = self.middle[first[a]], self.final[second[b]]
        signs = np.empty(len(first) + len(second), object)
        signs[np.arange(len(first)) + np.concatenate([[0], b + 1])[groups_a]] = signs_a
        signs[np.arange(len(second)) + a[groups_b] + 1] = signs_b
        signs = signs.tolist()

        ends = np.searchsorted(first_ends[a], np.cumsum([len(piece.encode()) + 1 for piece in found]))
        counts_a, counts_b = a[ends] + 1, b[ends] + 1
        result, start, link = [], 0, 0
        for end, next_link, n_first, n_second in zip((counts_a + counts_b).tolist(), (ends + 1).tolist(), np.diff(counts_a, prepend=0).tolist(),
                                                     np.diff(counts_b, prepend=0).tolist()):
            result.append(Piece(n_first, n_second, "".join(signs[start:end]), links[link:next_link]))
            start, link = end, next_link
        return result


class Runs:
    """Collects links and cuts them into sorted runs, one per radix partition."""

    def __init__(self) -> None:
        self.links: list[np.ndarray] = []
        self.docs: list[int] = []
        self.size = self.start = 0

    def add(self, doc: int, links: np.ndarray) -> bool:
        """Take over one document's links; True when the buffer is full."""
        if not self.docs:
            self.start = doc
        self.links.append(links)
        self.docs.append(doc)
        self.size += len(links)
        return self.size >= RUN_LINKS or doc - self.start >= (1 << _DOC_BITS) - 1

    def cut(self) -> Iterator[dict]:
        """The buffered links as one run per radix partition; the buffer is empty afterwards."""
        if self.size:
            pairs, docs = np.concatenate(self.links), np.repeat(np.array(self.docs) - self.start, list(map(len, self.links)))
            # Ids fit 20 bits each, which leaves 24 for the document's place in the run.
            records = np.sort(pairs.astype(np.uint64) << np.uint64(_DOC_BITS) | docs.astype(np.uint64))
            changes = np.flatnonzero(np.concatenate([[True], records[1:] != records[:-1]]))
            times, records = np.diff(np.append(changes, len(records))), records[changes]
            homes = (records >> np.uint64(_ID_BITS + _DOC_BITS)) % np.uint64(RADIX)
            for home in range(RADIX):
                here = homes == home
                if here.any():
                    yield {"home": home, "start": self.start, "run": pack(records[here], times[here])}
        self.__init__()


def pack(records: np.ndarray, times: np.ndarray) -> bytes:
    """A run as compressed bytes: distinct pairs, their numbers of documents, then places and times."""
    pairs = records >> np.uint64(_DOC_BITS)
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    docs = (records & np.uint64((1 << _DOC_BITS) - 1)).astype(np.uint32)
    arrays = pairs[starts], np.diff(np.append(starts, len(pairs))).astype(np.uint32), docs, times.astype(np.uint32)
    return zstandard.compress(np.array([len(starts), len(docs)], np.int64).tobytes() + b"".join(a.tobytes() for a in arrays))


def unpack(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, where each one's records start, and the records' documents and times."""
    data = zstandard.decompress(run)
    pairs, records = np.frombuffer(data, np.int64, 2).tolist()
    sizes = np.frombuffer(data, np.uint32, pairs, 16 + 8 * pairs)
    docs, times = np.frombuffer(data, np.uint32, 2 * records, 16 + 12 * pairs).reshape(2, -1)
    return np.frombuffer(data, np.int64, pairs, 16), np.cumsum(sizes, dtype=np.int64) - sizes, docs, times.astype(np.int64)


def count_pairs(runs: Iterator[bytes]) -> Iterator[tuple[int, int]]:
    """Every pair of the given runs in order, with its number of links."""
    def counted(run: bytes) -> Iterator[tuple[int, int]]:
        pairs, starts, _, times = unpack(run)
        return zip(pairs.tolist(), np.add.reduceat(times, starts).tolist())

    merged = heapq.merge(*map(counted, runs))
    for pair, group in itertools.groupby(merged, key=lambda entry: entry[0]):
        yield pair, sum(count for _, count in group)


def _encode(docs: DataFrame, first_file: str, second_file: str, hashed: bool) -> DataFrame:
    """A row per document with its own figures, and one per run with its records (and a null ``place``)."""
    with open(first_file, encoding="utf-8") as first, open(second_file, "rb") as second:
        vocabularies = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    schema = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("n_first", pa.int64()), ("n_second", pa.int64()), ("n_links", pa.int64()),
                        ("groups", pa.string()), ("home", pa.int32()), ("start", pa.int64()), ("run", pa.binary())])

    def document(looked_up: Iterator[list[Piece | None]]) -> tuple[int, int, str, np.ndarray]:
        n_first = n_second = 0
        digest, last, written, links = hashlib.sha256(), "", [], [np.zeros(0, np.int64)]
        for found in looked_up:
            if None in found:
                return 0, 0, "", links[0]
            first, second, groups, linked = zip(*found)
            n_first, n_second = n_first + sum(first), n_second + sum(second)
            links.append(np.fromiter(itertools.chain.from_iterable(linked), np.int64))
            written.append("".join(groups))
            if hashed:
                # Every group ends in a sign, which doesn't belong to the text's last one.
                digest.update((last + written.pop())[:-1].encode())
                last = ";"
        return n_first, n_second, digest.hexdigest() if hashed and n_first else "".join(written)[:-1], np.concatenate(links)

    def documents(cache: PieceCache, batch: pa.RecordBatch) -> Iterator[tuple[int, tuple[int, int, str, np.ndarray]]]:
        lot, chars = [], 0
        for id_, text in zip(batch.column(0).to_pylist(), (text.as_py() for text in batch.column(1))):
            if text and len(text) < _LOT_CHARS:
                lot.append((id_, next(pieces(text))))
                chars += len(text)
            else:
                yield id_, document(map(cache.look_up, pieces(text)) if text else iter(()))
            if chars >= _LOT_CHARS:
                yield from together(cache, lot)
                lot, chars = [], 0
        yield from together(cache, lot)

    def together(cache: PieceCache, lot: list[tuple[int, list[str]]]) -> Iterator[tuple[int, tuple[int, int, str, np.ndarray]]]:
        for (id_, _), found in zip(lot, cache.look_up_all([run for _, run in lot])):
            yield id_, document(iter([found]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, runs = PieceCache(Aligner(*vocabularies.value).align), Runs()
        place, rows = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            for id_, (n_first, n_second, groups, links) in documents(cache, batch):
                rows.append({"id": id_, "place": place, "n_first": n_first, "n_second": n_second, "n_links": len(links), "groups": groups})
                if len(links) and runs.add(place, links):
                    rows += runs.cut()
                place += 1
                if len(rows) >= _ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        yield pa.RecordBatch.from_pylist([*rows, *runs.cut()], schema)

    return docs.mapInArrow(encode, "id long, place long, n_first long, n_second long, n_links long, groups string, home int, start long, run binary")


def _count(frame: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(count_pairs(frame["run"]), columns=["pair", "count"], dtype=np.int64)


def _share_out(runs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """What a slice's runs add to each document: links whose pair is the best of its second token, and summed counts."""
    totals, found = totals.sort_values("pair"), []
    known, counts, best = (totals[name].to_numpy(np.int64) for name in ("pair", "count", "best"))
    for start, run in zip(runs["start"], runs["run"]):
        pairs, starts, docs, times = unpack(run)
        at = np.repeat(np.searchsorted(known, pairs), np.diff(np.append(starts, len(docs))))
        places, docs = np.unique(docs, return_inverse=True)
        sums = np.zeros((2, len(places)), np.int64)
        np.add.at(sums[0], docs, times * best[at])
        np.add.at(sums[1], docs, times * counts[at])
        found.append(pd.DataFrame({"place": start + places.astype(np.int64), "n_best": sums[0], "count_sum": sums[1]}))
    return pd.concat(found) if found else pd.DataFrame({"place": [], "n_best": [], "count_sum": []}, dtype=np.int64)


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", first_file: str | None = None,
                 second_file: str | None = None, hashed: bool = False) -> Alignment:
    """Align the tokens of a byte-level vocabulary with those of a sentence-piece model that adds a leading space.

    Both encode a space and the text. Offsets where tokens of both end cut the
    tokens into groups, and the two tokens that end there are linked.

    ``documents`` has one row per row of ``docs``: ``id_col``; ``n_first`` and
    ``n_second`` tokens; ``n_links`` links, one per group; ``n_best``, how many
    of these link a second token with the first token it is linked with most
    often in all documents, ties included; ``count_sum``, how often the pairs
    of its links are linked in all documents, summed up; and ``groups`` as
    ``1,2|7;3|8,9`` (first ids, second ids), or with ``hashed`` the SHA-256 of
    that. ``pairs`` has ``first_id``, ``second_id``, ``count`` and ``best``.

    Null and empty texts have no tokens: zeros and an empty string. The same
    holds for a text that either vocabulary doesn't give back byte by byte.
    By default the vocabularies are two files in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    first_file = first_file or os.path.join(os.environ["TOKENIZER_DIR"], FIRST_VOCABULARY)
    second_file = second_file or os.path.join(os.environ["TOKENIZER_DIR"], SECOND_VOCABULARY)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    encoded = stored(_encode(rows, first_file, second_file, hashed), "token_runs")
    runs = encoded.where("run IS NOT NULL").select("home", "start", "run")
    largest = runs.groupBy("home").agg(F.sum(F.length("run")).alias("size")).agg(F.max("size")).first()[0] or 0
    slices = -(-largest // SLICE_BYTES) or 1
    runs = runs.withColumn("slice", F.pmod(F.xxhash64("start"), F.lit(slices)).cast("int"))

    counts = runs.groupBy("home", "slice").applyInPandas(_count, "pair long, count long")
    counts = stored(counts.groupBy("pair").agg(F.sum("count").alias("count")), "token_pair_counts")
    counts = counts.withColumn("second_id", F.shiftright("pair", _ID_BITS))
    most = stored(counts.groupBy("second_id").agg(F.max("count").alias("most")), "most_linked")
    totals = join_small(counts, most, "second_id").withColumn("best", F.col("count") == F.col("most"))

    copies = totals.select("pair", "count", "best", F.pmod("second_id", F.lit(RADIX)).cast("int").alias("home"),
                           F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    shares = runs.groupBy("home", "slice").cogroup(copies.groupBy("home", "slice")).applyInPandas(
        _share_out, "place long, n_best long, count_sum long")
    shares = shares.groupBy("place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    figures = encoded.where("place IS NOT NULL").join(shares, "place", "left")
    zero = F.lit(0).cast("long")
    return Alignment(
        figures.select(F.col("id").alias(id_col), "n_first", "n_second", "n_links", F.coalesce("n_best", zero).alias("n_best"),
                       F.coalesce("count_sum", zero).alias("count_sum"), "groups"),
        totals.select(F.col("pair").bitwiseAND((1 << _ID_BITS) - 1).alias("first_id"), "second_id", "count", "best"))
