"""Fingerprint groups and vector codes against plain Python."""

import random
import re

import numpy as np
import pytest
import xxhash

from tidemark.llm import fingerprints, vector_codes


def simhash(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(prints, max_bits):
    root = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def test_groups_match_all_pairs(spark):
    rnd, texts = random.Random(4), [None, "", " \n", "One two", "one TWO", "é È x y z"]
    for _ in range(15):
        base = [f"w{rnd.randrange(500)}" for _ in range(rnd.choice([5, 60, 300]))]
        for edits in (0, 0, 1, 2, 3):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts.append("long text " * 20_000)
    prints = [simhash(text) for text in texts]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint long, root string")
    got = sorted((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in fingerprints.fingerprint_groups(docs).collect())
    assert got == list(zip(range(len(texts)), prints, roots(prints, 4)))
    assert not fingerprints.fingerprint_groups(docs.limit(0)).collect()


@pytest.mark.parametrize("largest_task", [10, 1 << 20])
def test_close_fingerprints_connect_the_same_groups(spark, largest_task):
    rnd, centres, values = random.Random(8), [random.Random(9).getrandbits(64) for _ in range(4)], set()
    for _ in range(250):
        value = rnd.choice(centres)
        for bit in rnd.sample(range(64), rnd.randrange(7)):
            value ^= 1 << bit
        values.add(value)
    values = sorted(values)
    table = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    links = fingerprints.close_fingerprints(table, task_rows=20, largest_task=largest_task).collect()
    place = {v: i for i, v in enumerate(values)}
    group = np.arange(len(values))
    for a, b in links:
        a, b = a % (1 << 64), b % (1 << 64)
        assert (a ^ b).bit_count() < 64
        old, new = group[place[a]], group[place[b]]
        group[group == max(old, new)] = min(old, new)
    assert group.tolist() == roots(values, 4)


def test_rows_without_an_id_join_groups(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "other words here"), (None, "alone")], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), str(r["component_id"])) for r in fingerprints.fingerprint_groups(docs).collect())
    assert got == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]


def compressed(vectors, parts, entries, rounds):
    width = vectors.shape[1] // parts
    cut = [vectors[:, i * width:(i + 1) * width] for i in range(parts)]
    books = [part[:entries].copy() for part in cut]

    def assign():
        squares = [((part[:, None] - book[None]) ** 2).sum(2) for part, book in zip(cut, books)]
        return np.stack([s.argmin(1) for s in squares], 1), sum(s.min(1) for s in squares)

    for _ in range(rounds):
        codes, _ = assign()
        for i, (part, book) in enumerate(zip(cut, books)):
            for entry in set(codes[:, i].tolist()):
                mine = part[codes[:, i] == entry]
                book[entry] = mine.sum(0) // len(mine)
    return *assign(), books


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_codes_match_plain_rounds(spark, rounds):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(300, 12)), np.zeros((5, 12)), rng.normal(size=(1, 12)).repeat(20, 0)])[rng.permutation(325)]
    rows = [(i, v.tolist(), "kept", 5) for i, v in enumerate(vectors)]
    odd = [(-1, None, "x", 0), (-2, [float("nan")] * 12, "x", 0), (-3, [None] * 12, "x", 0), (-4, [float("inf")] * 12, "x", 0), (-5, [], "x", 0),
           (900, [1.0], "x", 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, numbers string, error long").repartition(3)
    result = vector_codes.compress_vectors(table, parts=4, entries=16, rounds=rounds)
    codes, errors, books = compressed(np.floor(vectors * 256).astype(np.int64), 4, 16, rounds)
    got = {r["vec_id"]: (list(r["codes"]), r["error"], r["numbers"]) for r in result.codes.collect()}
    assert got == {i: (codes[i].tolist(), errors[i], "kept") for i in range(len(vectors))}
    assert all(np.array_equal(a, b) for a, b in zip(result.codebooks, books))


def test_bounds_spare_most_comparisons(monkeypatch):
    rng = np.random.default_rng(5)
    points = rng.integers(-300, 300, (4000, 3)).astype(float)
    books = [points[:32]]
    codes, bounds, stamps = np.zeros(4000, np.int64), np.zeros(4000, np.float32), np.zeros(4000, np.int64)
    compared, plain = [], vector_codes.nearest_two
    monkeypatch.setattr(vector_codes, "nearest_two", lambda some, entries: compared.append(len(some)) or plain(some, entries))
    for _ in range(8):
        vector_codes.reassign(points, codes, bounds, stamps, books)
        assert np.array_equal(codes, plain(points, books[-1])[0])
        books.append(np.stack([np.floor(points[codes == e].mean(0)) for e in range(32)]))
    assert compared[0] == 4000 and compared[-1] < 2500


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    result = vector_codes.compress_vectors(table)
    assert not result.codes.collect() and result.codebooks == []
