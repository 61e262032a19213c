"""Tokenising text piece by piece, each distinct piece once.

A space after another character than white space always starts a new token,
in byte-level BPE with the usual split pattern as well as in sentence pieces
that carry their space in front. Texts can be cut there and the pieces'
results put together. Most pieces are words that occur again and again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np

_CUT = re.compile(r" (?<=\S )")
_RUN_CHARS = 1 << 20


def pieces(text: str) -> Iterator[list[str]]:
    """The pieces of a text in lists of bounded size, each piece but the first without the space that starts it."""
    start = 0
    while len(text) - start > _RUN_CHARS:
        cut = _CUT.search(text, start + _RUN_CHARS)
        if cut is None:
            break
        yield _CUT.split(text[start:cut.start()])
        start = cut.end()
    yield _CUT.split(text[start:] if start else text)


class PieceCache:
    """What ``encode`` returns for each piece, kept until there are more than ``size`` of them.

    ``encode`` is given pieces that follow a space each. All but the last end
    in another character than white space, so they can be encoded as one text
    with spaces between them.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Any]], size: int = 1 << 17) -> None:
        self.encode, self.size = encode, size
        self.known: dict[str, Any] = {}

    def look_up(self, run: list[str]) -> list[Any]:
        """The results for a run of pieces, in order."""
        return next(self.look_up_all([run]))

    def look_up_all(self, runs: list[list[str]]) -> Iterator[list[Any]]:
        """The results for each of several runs; what is new in any of them is encoded at once."""
        if len(self.known) > self.size:
            self.known.clear()
        missing = set().union(*runs).difference(self.known)
        if missing:
            for last in {run[-1] for run in runs} & missing:
                if not last or last[-1].isspace():
                    missing.discard(last)
                    self.known[last], = self.encode([last])
            found = list(missing)
            self.known.update(zip(found, self.encode(found)))
        return (list(map(self.known.__getitem__, run)) for run in runs)


def _byte_values() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level vocabulary, given as the content of a tokenizer in JSON form, and the bytes of its tokens."""

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        values, vocabulary = _byte_values(), self.tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes[number] = bytes(values.get(c, 0) for c in token)
        self.lengths = np.array(list(map(len, self.bytes)))

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def piece_lengths(self, found: list[str]) -> list[int]:
        """How many tokens each piece has, as :class:`PieceCache` asks for them."""
        ends = np.cumsum([len(piece.encode()) + 1 for piece in found])
        tokens = np.searchsorted(np.cumsum(self.lengths[self.encode(" " + " ".join(found))]), ends, "right") if found else ends
        return np.diff(tokens, prepend=0).tolist()
