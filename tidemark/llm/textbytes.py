"""Words, shingles and hashes of many texts at once, on their UTF-8 bytes.

Arrow hands a column of texts to Python as one byte buffer with offsets.
The helpers here work on that buffer with NumPy, so no text becomes a
Python string. A word is a run of bytes other than ASCII white space
(``0x20``, ``0x09``-``0x0D``) and hashing lower-cases ``A``-``Z`` only. Both
rules are safe on UTF-8, whose multi-byte characters use no ASCII byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5
_SPACES = [0x20, *range(0x09, 0x0E)]


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``chunk_bytes``.

    Yields ``(first_row, end_row, data, offsets)``: text ``i`` of the run is
    ``data[offsets[i]:offsets[i + 1]]``. A null text is an empty one. A text
    longer than ``chunk_bytes`` makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        end = min(rows, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Bytes:
    """Byte tables and powers for hashing byte ranges; build one per task and reuse it."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        codes = np.arange(256, dtype=np.uint64)
        lower = np.where((codes >= 65) & (codes <= 90), codes + np.uint64(32), codes)
        self.values = mix((lower + np.uint64(1)) * np.uint64(self.BASE))
        self.space = np.isin(codes, _SPACES)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        if len(self.powers) > length:
            return
        size = 1 << int(length).bit_length()
        step = np.full(size, self.BASE, np.uint64)
        back = np.full(size, pow(self.BASE, -1, 1 << 64), np.uint64)
        step[0] = back[0] = 1
        self.powers, self.inverses = np.multiply.accumulate(step), np.multiply.accumulate(back)

    def range_hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range ``[start, end)``, ``A``-``Z`` lower-cased."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and where each text's words begin and end in those arrays."""
        if not len(data):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(offsets), np.int64)
        letters = ~self.space[data]
        after = np.zeros(len(data) + 1, bool)
        after[1:] = letters
        after[offsets] = False
        starts = np.flatnonzero(letters & ~after[:-1])
        before = np.zeros(len(data) + 1, bool)
        before[:-1] = letters
        before[offsets] = False
        ends = np.flatnonzero(letters & ~before[1:]) + 1
        return starts, ends, np.searchsorted(starts, offsets)

    def shingles(self, data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
        """The sorted distinct hashes of each text's runs of ``width`` words.

        A text with fewer words has its whole word sequence as its only
        shingle; a text without words has none.
        """
        starts, ends, bounds = self.words(data, offsets)
        hashes = self.range_hashes(data, starts, ends)
        factors = [np.uint64(pow(self.BASE, 2 * i + 1, 1 << 64)) for i in range(width)]
        runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for i, factor in enumerate(factors):
            runs += hashes[i:len(hashes) - width + 1 + i] * factor if len(runs) else np.uint64(0)
        runs = mix(runs)
        for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - first >= width:
                yield np.unique(runs[first:end - width + 1])
            elif end > first:
                whole = hashes[first:end]
                yield mix(np.sum(whole * np.array(factors[:len(whole)], np.uint64), keepdims=True) + np.uint64(len(whole)))
            else:
                yield np.zeros(0, np.uint64)


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one NumPy array per row."""
    bounds = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=bounds[1:])
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat, kind))
