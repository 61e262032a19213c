"""Near-duplicate groups by SimHash fingerprints, joined with themselves in a binary trie.

Sorted fingerprints are a binary trie: a node is a range of them that agree on
the first bits. The join walks pairs of nodes down together, adds up the bits
in which they differ and gives a pair up when there are more than allowed.

Spark deals the trie out first. Two fingerprints within ``d`` bits agree fully
on at least one of ``d + 1`` blocks of bits. Each fingerprint is therefore
posted once per block, rotated so that the block comes first; below that root
no difference is allowed until the block ends.

Only links that hold groups together leave a task. The walk runs with one bit
of difference allowed, then two, and so on, and skips pairs of nodes that are
already in one group, so thousands of close copies don't become all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored
from tidemark.operators.joins import join_small

BITS = 64
SEED = 42
TASK_FINGERPRINTS = 1 << 15
LARGEST_TASK = 1 << 20
_PAIRS = 1 << 16
_HASHES = 1 << 14


def fingerprint(text: str | None, width: int = 4) -> int:
    """The SimHash of a text's runs of ``width`` words, as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with ``A``-``Z``
    in lower case. Fewer words make one run; no words give 0. A bit is set
    when more than half of the runs' XXH64 values have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(width, len(words)) - 1:].tolist()
    starts = starts[:len(last)].tolist()
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(last), _HASHES):
        runs = zip(starts[first:first + _HASHES], last[first:first + _HASHES])
        hashes = np.array([xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in runs], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last)).view(">i8")[0])


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of places ``a`` and ``b``; a group is named by its smallest place."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low < high
        if not apart.any():
            return group
        np.minimum.at(group, high[apart], low[apart])
        while True:
            further = group[group]
            if np.array_equal(further, group):
                break
            group = further


class Trie:
    """Distinct unsigned 64-bit values in ascending order, seen as a binary trie."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.group = np.arange(len(values))
        self._settle()

    def _settle(self) -> None:
        """Number the runs of neighbours in one group, to tell quickly whether a whole node is in one."""
        self.runs = np.concatenate([[0], np.cumsum(self.group[1:] != self.group[:-1])])

    def _known(self, pairs: np.ndarray) -> np.ndarray:
        """Whether all values below both nodes of a pair are already in one group."""
        first, end, other, other_end = pairs[:4]
        return ((self.runs[first] == self.runs[end - 1]) & (self.runs[other] == self.runs[other_end - 1])
                & (self.group[first] == self.group[other]))

    def _descend(self, pairs: np.ndarray, depth: int) -> np.ndarray:
        """The pairs of child nodes of each pair of nodes at ``depth``."""
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
        first, end, other, other_end, differing = pairs

        def split(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            if (stop - start).max(initial=0) == 1:
                return start + ((self.values[start] & bit) == 0)
            prefix = self.values[start] & ~((bit << np.uint64(1)) - np.uint64(1)) if depth else np.zeros(len(start), np.uint64)
            return np.searchsorted(self.values, prefix | bit)

        middle, other_middle = split(first, end), split(other, other_end)
        apart = first != other
        children = np.concatenate([
            np.stack([first, middle, other, other_middle, differing]),
            np.stack([middle, end, other_middle, other_end, differing]),
            np.stack([first, middle, other_middle, other_end, differing + 1]),
            np.stack([middle, end, other, other_middle, differing + 1])[:, apart]], axis=1)
        return children[:, (children[0] < children[1]) & (children[2] < children[3])]

    def join(self, budget: int, exact_bits: int) -> None:
        """Group values that differ in at most ``budget`` bits, all of them behind the first ``exact_bits``."""
        n = len(self.values)
        waiting = [(0, np.array([[0], [n], [0], [n], [0]]))] if n > 1 else []
        while waiting:
            depth, pairs = waiting.pop()
            pairs = pairs[:, ~self._known(pairs)]
            single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
            a, b = pairs[0, single], pairs[2, single]
            differences = self.values[a] ^ self.values[b]
            near = np.bitwise_count(differences) <= budget
            if exact_bits:
                near &= differences >> np.uint64(BITS - exact_bits) == 0
            if near.any():
                self.group = _merge(self.group, a[near], b[near])
                self._settle()
            pairs = pairs[:, ~single]
            if not pairs.size:
                continue
            pairs = self._descend(pairs, depth)
            pairs = pairs[:, pairs[4] <= (budget if depth >= exact_bits else 0)]
            # The last part is taken next: pairs with the fewest differences, whose links spare later work.
            pairs = pairs[:, np.argsort(-pairs[4], kind="stable")] if pairs.shape[1] > _PAIRS else pairs
            waiting += [(depth + 1, pairs[:, i:i + _PAIRS]) for i in range(0, pairs.shape[1], _PAIRS)]


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """Start and length of ``max_bits + 1`` nearly equal blocks of bits."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(start, end - start) for start, end in zip(cuts, cuts[1:])]


def close_fingerprints(prints: DataFrame, max_bits: int = 4, task_rows: int = TASK_FINGERPRINTS,
                       largest_task: int = LARGEST_TASK) -> DataFrame:
    """Links ``(a, b)`` that connect all values of ``fingerprint`` within ``max_bits`` differing bits.

    ``prints`` holds distinct 64-bit numbers. Two of them are connected by a
    chain of links exactly if a chain of such close pairs connects them.

    The trie is dealt out at a depth that gives a task about ``task_rows``
    values. A subtree with more than ``largest_task`` of them, such as very
    many versions of one text, is cut into even parts and each pair of parts
    is joined by a task of its own.
    """
    blocks, total = _blocks(max_bits), prints.count()
    depth = min(max(0, (max(total, 1) // task_rows).bit_length()), min(length for _, length in blocks))

    def rotated(start: int):
        value = F.col("fingerprint")
        return F.shiftleft(value, start).bitwiseOR(F.shiftrightunsigned(value, BITS - start)) if start else value

    posted = prints.select(F.posexplode(F.array(*[rotated(start) for start, _ in blocks])).alias("block", "value"))
    posted = posted.withColumn("node", F.shiftrightunsigned("value", BITS - depth) if depth else F.lit(0).cast("long"))
    large = posted.groupBy("block", "node").count().where(F.col("count") > largest_task)
    large = stored(large.select("block", "node", F.ceil(F.col("count") / largest_task).cast("int").alias("parts")), "large_subtrees")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("value"), parts).cast("int")
    mates = F.transform(F.sequence(F.lit(0), F.greatest(parts - 1, F.lit(0))), lambda mate: F.struct(F.least(mate, part), F.greatest(mate, part)))
    dealt = join_small(posted, large, ["block", "node"], "left").select("block", "node", "value", F.explode(mates).alias("parts"))

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        start, length = blocks[frame["block"].iloc[0]]
        trie = Trie(np.sort(frame["value"].to_numpy(np.int64).view(np.uint64)))
        for budget in range(1, max_bits + 1):
            trie.join(budget, length)
        values = trie.values
        if start:
            values = (values >> np.uint64(start)) | (values << np.uint64(BITS - start))
        values = values.view(np.int64)
        linked = np.flatnonzero(trie.group != np.arange(len(values)))
        return pd.DataFrame({"a": values[linked], "b": values[trie.group[linked]]})

    return dealt.groupBy("block", "node", "parts").applyInPandas(link, "a long, b long")


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = 4) -> DataFrame:
    """Every document's ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate group.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    groups are what chains of links connect. Returns one row ``(id_col,
    fingerprint, component_id)`` per row of ``docs``. Null and empty texts and
    those of white space only have fingerprint 0 and are linked like any
    other. A row without an id belongs to its group but doesn't name it; a
    group without any id has a null ``component_id``.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(rows.mapInArrow(hashed, "id long, fingerprint long"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct_fingerprints")
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = stored(grouped.select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")), "fingerprint_roots")
    # Only fingerprints in groups of several need the group's smallest id from elsewhere.
    several = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    named = grouped.join(several, "root").select("fingerprint", "component_id")
    return join_small(rows, stored(named, "fingerprint_groups"), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
