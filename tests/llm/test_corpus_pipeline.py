"""Stages of the corpus pipeline on small documents made up here."""

import random

import pytest

import corpus_pipeline
from tests.tables import write

SCHEMA = "doc_id long, text string"


def test_a_repeated_line_survives_near_duplicate_removal(spark, scratch):
    line = "This line stands in several documents."
    copy = " ".join(f"word{i}" for i in range(200))
    texts = [(1, f"{copy}\n{line}"), (2, f"something else altogether\n{line}"), (3, f"{copy}\n{line}"), (4, None), (None, "no id")]
    docs = spark.createDataFrame(texts, SCHEMA)
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.remove_near_duplicates):
        docs = stage(spark, docs, scratch)
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {2, 3, 4, None}
    assert kept[3] == f"{copy}\n{line}"


def test_a_larger_copy_without_the_line_doesnt_replace_its_keeper(spark, scratch):
    line = "This line stands in several documents."
    copy = " ".join(f"word{i}" for i in range(200))
    texts = [(1, f"{copy} a\n{line}"), (2, f"something else altogether\n{line}"), (3, f"{copy} b\n{line}"), (4, f"{copy} c")]
    docs = spark.createDataFrame([(i, text, 5, 1) for i, text in texts], f"{SCHEMA}, _size int, component_id int")
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.remove_near_duplicates):
        docs = stage(spark, docs, scratch)
    assert {r.doc_id: r.text for r in docs.collect()} == {2: "something else altogether", 3: f"{copy} b\n{line}"}


@pytest.mark.parametrize("labels", [[], [(1, None)], [(99, 1), (98, 0)], [(1, 1)]])
def test_all_documents_stay_without_labels_to_learn_from(spark, scratch, labels):
    write(spark, scratch, "labels", labels, "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "some words"), (2, "other words"), (3, None)], SCHEMA)
    assert corpus_pipeline.remove_toxic(spark, docs, scratch).count() == 3


def test_whole_pipeline(spark, scratch):
    rnd = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rnd.choices(vocabulary, k=80)) for _ in range(30)]
    item = " ".join(rnd.choices(vocabulary, k=30))
    texts += [texts[0], f"{texts[1]} {item} {texts[2]}", None, ""]
    rows = [(i, text, "en", None if i % 7 == 0 else f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    write(spark, scratch, "documents", rows, f"{SCHEMA}, lang string, source string, n_chars long")
    write(spark, scratch, "labels", [], "doc_id long, toxic int")
    write(spark, scratch, "benchmark", [(1, item)], "item_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert 31 not in kept and not {0, 30} <= kept and kept <= set(range(len(texts)))
