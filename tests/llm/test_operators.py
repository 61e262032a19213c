"""The corpus operators against plain Python on small rows made up here, odd rows included."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    components,
    decontamination,
    language,
    line_dedup,
    mixing,
    quality,
    shingle_join,
    token_lengths,
    toxicity,
    url_lists,
    vector_search,
)

SCHEMA = "doc_id long, text string, source string, n_lines long, token string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "è"]
    result = [None, "", " \t\n", "One two", "one TWO", "single", "a b c d e"]
    passage = " ".join(rnd.choices(vocabulary, k=60))
    for _ in range(12):
        base = rnd.choices(vocabulary, k=rnd.choice([8, 80, 400]))
        result.append(" ".join(base))
        for edits in (0, 1, 2, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rnd.randrange(len(copy))] = "edited"
            result.append("\n".join([" ".join(copy), passage if edits == 6 else "Shared line of more than twenty characters "]))
    return result + result[-1:] + [" ".join(rnd.choices(vocabulary, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 4}", 9, "x") for i, t in enumerate(texts)], SCHEMA).cache()


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_large_groups_of_edited_copies_match_all_pairs(spark):
    # Copies of one made-up text with up to 20 words changed, left out or added: many are near the threshold.
    rnd, rows = random.Random(11), []
    base = [f"b{i}" for i in range(150)]
    for i in range(160):
        copy = list(base)
        for _ in range(rnd.randrange(20) if i else 0):
            at = rnd.randrange(len(copy))
            copy[at:at + 1] = rnd.choice([["x", str(rnd.randrange(9))], [], [f"y{rnd.randrange(99)}"]])
        rows.append((i, " ".join(copy)))
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = dict(shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect())
    assert got == dict(enumerate(root)) and 1 < len(set(root)) < 160


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7)], "a long, b long")
    assert dict(components.connected_components(links).collect()) == {i: 0 for i in range(1, 41)} | {51: 50}


@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_repeated_lines_go_from_all_but_the_last_document(docs, texts, broadcast_keys):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: r for r in line_dedup.deduplicate_lines(docs, broadcast_keys=broadcast_keys).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert got[i].source == (None if i % 5 == 0 else f"s{i % 4}")


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(line_dedup.slots(line_dedup.perfect_hash(keys), keys)) == list(range(len(keys)))


def test_contained_items_match_all_pairs(spark, docs, texts):
    long_text = (texts[-1] or "").split()
    items = [(0, texts[7]), (1, " ".join(long_text[900:940])), (2, None), (3, "one two"), (4, "absent words only here now"), (5, ""), (None, "x")]
    items += [(100 + n, " ".join(long_text[50 * n:50 * n + n])) for n in range(1, 51)]
    # Every sixth word or so replaced, near the allowed share of missing shingles.
    items += [(200 + n, " ".join(long_text[50 * n:50 * n + n - 3] + ["other"] + long_text[50 * n + n - 2:50 * n + n])) for n in range(10, 51)]
    table = spark.createDataFrame(items, "item_id long, text string")

    def expected(item, text):
        width = min(5, len(words(item)))
        w = words(text)
        runs = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)}
        return len(shingles(item) & runs)

    want = {(d, i): expected(item, text) for i, item in items if i is not None and shingles(item) for d, text in enumerate(texts)}
    want = {pair: n for pair, n in want.items() if 100 * n >= 80 * len(shingles(dict(items)[pair[1]]))}
    assert {(r.doc_id, r.item_id): r.n_shared for r in decontamination.contained_items(docs, table).collect()} == want
    long_enough = {pair: n for pair, n in want.items() if len(words(dict(items)[pair[1]])) >= 5}
    assert {(r.doc_id, r.item_id): r.n_shared for r in decontamination.contained_items(docs, table, min_words=5).collect()} == long_enough


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(len(words(t)) for t in texts))
    assert sorted(rows, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    repeated = mixing.repeat_documents(mixing.mix_sources(docs))
    assert repeated.agg(F.sum("n_words")).first()[0] == sum(taken.values())


def test_nearest_vectors_are_found(spark):
    rnd = np.random.default_rng(3)
    vectors = rnd.standard_normal((400, 8)) * rnd.uniform(0.5, 1.5, (400, 1))
    vectors[100:160] = vectors[100]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vector_search.nearest_neighbours(table, table.where("vec_id % 20 = 0"), count=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]))
    products, hits = vectors @ vectors.T, 0
    for q in range(0, 400, 20):
        best = [i for i in np.lexsort((np.arange(400), -np.round(products[q], 9))) if i != q][:5]
        hits += len(set(best) & set(got[q]))
    assert len(got) == 20 and hits >= 90


def test_token_totals(spark):
    lengths = spark.createDataFrame([(n,) for n in (0, 2, 2, 5, 9)], "length long")
    for r in token_lengths.length_histogram(lengths).collect():
        values = [0, 2, 2, 5, 9]
        assert r.n_tokens_truncated == sum(min(v, r.length) for v in values)
        assert (r.n_docs_longer, r.n_tokens) == (sum(v > r.length for v in values), sum(v for v in values if v <= r.length))
        assert r.n_tokens_lost == sum(values) - r.n_tokens_truncated


def test_list_entries_hold_from_addition_to_removal(spark):
    entries = spark.createDataFrame([("Bad.example", 1, True), ("bad.example", 5, False), ("bad.example", 9, True), ("bad.example", 9, True), (None, 1, True)],
                                    "host string, t int, listed boolean").select("host", F.timestamp_seconds("t").alias("changed_at"), "listed")
    rows = [(t, "http://a.BAD.example:80/x", t) for t in (0, 1, 4, 5, 9, 20)] + [(30, "http://notbad.example/", 2), (31, None, 2), (32, "nonsense", 2), (33, "http://bad.example", None)]
    captures = spark.createDataFrame(rows, "page_id long, url string, t int").withColumn("fetched_at", F.timestamp_seconds("t"))
    for limit in (100, 0):
        got = {r.page_id: r.listed for r in url_lists.listed_captures(captures, entries, broadcast_rows=limit).collect()}
        assert got == {0: False, 1: True, 4: True, 5: False, 9: True, 20: True, 30: False, 31: False, 32: False, 33: False}


def test_classifiers_separate_labelled_texts(spark):
    # Made-up insults and shouting stand in for toxic and poor texts.
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        text = [rnd.choice(["house", "tree", "walks", "over", "green"]) + str(rnd.randrange(9)) for _ in range(rnd.choice([5, 40, 90]))]
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            text[rnd.randrange(len(text))] = "dunderhead"
        rows.append((i, " ".join(text) if good else " ".join(text).upper() + " $$$ ###", int(toxic), int(good)))
    rows += [(1000, None, None, None), (1001, "", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()
    learn_from, held = F.col("doc_id") % 5 != 0, [r for r in rows[:400] if r[0] % 5 == 0]
    good = dict(quality.score_quality(table, table.select("doc_id", "quality"), learn_from).collect())
    assert sum((good[i] >= 0.5) == bool(q) for i, _, _, q in held) >= 0.95 * len(held)
    model = toxicity.train(table, table.select("doc_id", "toxic"), learn_from)
    bad = dict(toxicity.score_toxicity(table, model).collect())
    assert sum((bad[i] >= 0.5) == bool(t) for i, _, t, _ in held) >= 0.95 * len(held)
    assert len(good) == len(bad) == 402 and bad[1000] == bad[1001] == 0 and 0 <= good[1000] <= 1


def test_languages_and_texts_without_letters(spark):
    rows = [(i, text * 5, lang) for i, (text, lang) in enumerate([("the house is green and ", "en"), ("das Haus ist grün und ", "de")] * 10)]
    rows += [(100, "die das Haus", None), (101, None, "en"), (102, "12 !", "en"), (103, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(table, language.learn(table, F.lit(True))).collect()}
    assert all(got[i] == lang for i, _, lang in rows[:20])
    assert (got[100], got[101], got[102], got[103]) == ("de", "und", "und", "und")


def test_large_languages_are_learnt_from_a_share(spark):
    # Made-up words: each language has its own.
    rows = [(i, " ".join(f"{lang}word{j % 7}" for j in range(i % 9 + 3)), lang) for lang, n in (("aa", 3000), ("bb", 30)) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(table, F.lit(True), max_per_language=100)
    counts = {r.lang_pred: r["count"] for r in language.identify_languages(table, model).groupBy("lang_pred").count().collect()}
    assert counts == {"aa": 3000, "bb": 30}


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert shingle_join.near_duplicates(none).count() == 0
    assert line_dedup.deduplicate_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert decontamination.contained_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train(none, labels, F.lit(True))).count() == 0
    assert quality.score_quality(none, labels, F.lit(True)).count() == 0
    assert language.identify_languages(docs, language.learn(none.withColumn("lang", F.lit("en")), F.lit(True))).count() == docs.count()
