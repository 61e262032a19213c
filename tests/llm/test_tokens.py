"""Piecewise tokenising and token alignment against encoding whole texts."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tidemark.llm import pieces, token_alignment, token_lengths

VOCABULARIES = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR names no vocabularies")

TEXTS = [None, "", " ", "\n", "a", "one  two\n three", "It's 12 o'clock ", "déjà vu … ﬁn de", "<|endoftext|> </s> <unk>", "▁ underlined",
         "tab\t \r\n x", "word " * 3000, "no-spaces" * 2000, "漢字 かな　交じり 文", "one  two\n three"]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    signs = [*"ab  \n\té1'.,\x1c", "​", "　", " the", " of"]
    return TEXTS + ["".join(rnd.choices(signs, k=rnd.randrange(60))) for _ in range(300)]


@pytest.fixture(scope="module")
def first():
    with open(f"{VOCABULARIES}/{token_alignment.FIRST_VOCABULARY}", encoding="utf-8") as file:
        return pieces.ByteLevelTokenizer(file.read())


def table(spark, texts):
    return spark.createDataFrame([(9, i, t, "x") for i, t in enumerate(texts)], "length long, doc_id long, text string, place string")


def test_lengths_equal_those_of_whole_texts(spark, texts, first, monkeypatch):
    expected = Counter(len(first.encode(text)) if text else 0 for text in texts)
    assert Counter(r[0] for r in token_lengths.encoded_lengths(table(spark, texts)).collect()) == expected
    monkeypatch.setattr(pieces, "_RUN_CHARS", 50)
    cache = pieces.PieceCache(first.piece_lengths, size=40)
    for text in filter(None, texts):
        runs = pieces.pieces(" " + text if text[0] != " " else text)
        start, *others = next(runs)
        assert len(first.encode(start)) + sum(cache.look_up(others)) + sum(sum(cache.look_up(r)) for r in runs) == len(
            first.encode(" " + text if text[0] != " " else text))


def test_length_histogram_adds_up(spark):
    lengths = [0, 0, 3, 5, 5, 9]
    rows = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert {r["length"] for r in rows} == set(lengths)
    for r in rows:
        limit = r["length"]
        assert r["n_tokens_truncated"] == sum(min(n, limit) for n in lengths)
        assert r["n_tokens"] == sum(n for n in lengths if n <= limit) and r["n_docs"] == lengths.count(limit)
        assert r["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert not token_lengths.length_histogram(spark.createDataFrame([], "length long")).collect()


def aligned(text, first, second):
    """Groups and links of a whole text, token by token."""
    if not text:
        return None
    a, b, whole = first.encode(" " + text), second.encode(text), (" " + text).encode()
    spelled = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(first.bytes[i] for i in a) != whole or b"".join(spelled) != whole:
        return None
    ends_a = list(itertools.accumulate(len(first.bytes[i]) for i in a))
    ends_b = list(itertools.accumulate(map(len, spelled)))
    groups, links, at_a, at_b = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        next_a, next_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(",".join(map(str, a[at_a:next_a])) + "|" + ",".join(map(str, b[at_b:next_b])))
        links.append((a[next_a - 1], b[next_b - 1]))
        at_a, at_b = next_a, next_b
    return len(a), len(b), links, ";".join(groups)


def test_alignment_equals_that_of_whole_texts(spark, texts, first, monkeypatch):
    second = SentencePieceProcessor(model_file=f"{VOCABULARIES}/{token_alignment.SECOND_VOCABULARY}")
    found = [aligned(text, first, second) for text in texts]
    counts = Counter(link for one in found if one for link in one[2])
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = [(i, 0, 0, 0, 0, 0, "") if one is None else
                (i, one[0], one[1], len(one[2]), sum(counts[x] == best[x[1]] for x in one[2]), sum(counts[x] for x in one[2]), one[3])
                for i, one in enumerate(found)]
    assert sum(one is None for one in found) >= 3
    result = token_alignment.align_tokens(table(spark, texts))
    assert sorted(map(tuple, result.documents.collect())) == expected
    assert {(r["first_id"], r["second_id"]): r["count"] for r in result.pairs.collect()} == dict(counts)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 100)  # runs of a partition in many slices
    hashed = token_alignment.align_tokens(table(spark, texts), hashed=True).documents
    assert sorted(map(tuple, hashed.collect())) == [
        (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "") for row in expected]


def test_new_pieces_of_several_texts_are_encoded_at_once():
    asked = []
    cache = pieces.PieceCache(lambda found: asked.append(sorted(found)) or [piece.upper() for piece in found])
    assert list(cache.look_up_all([["a", "b"], ["b", "c", ""], ["a"]])) == [["A", "B"], ["B", "C", ""], ["A"]]
    assert asked == [[""], ["a", "b", "c"]]


def test_runs_are_counted_in_order():
    runs = token_alignment.Runs()
    rnd, counts, found = random.Random(1), Counter(), []
    for doc in range(50):
        links = [rnd.randrange(5) << 20 | rnd.randrange(9) for _ in range(rnd.randrange(1, 30))]
        counts.update(links)
        runs.add(doc, np.array(links))
        if doc % 20 == 19:
            found += runs.cut()
    found += runs.cut()
    assert not list(runs.cut())
    for home in range(token_alignment.RADIX):
        pairs = list(token_alignment.count_pairs(row["run"] for row in found if row["home"] == home))
        assert pairs == sorted((pair, n) for pair, n in counts.items() if (pair >> 20) % token_alignment.RADIX == home)


def test_alignment_of_an_empty_table(spark):
    result = token_alignment.align_tokens(table(spark, ["x"]).limit(0))
    assert not result.documents.collect() and not result.pairs.collect()
