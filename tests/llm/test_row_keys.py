"""Rows whose doc_id is null or repeats are documents like any other."""

from __future__ import annotations

import collections

import corpus_pipeline
from rolodex.llm import mixing, repeated_passages
from rolodex.runtime import stored

from tests.llm.samples import texts

SCHEMA = "doc_id long, text string, lang string, source string"


def _plain(n):
    return [text for text in texts() if text and len(text.split()) >= 60 and "\n" not in text and "changed" not in text][:n]


def test_stages_keep_one_row_of_each_text(spark):
    one, two, three, four, five = _plain(5)
    rows = [(None, one), (None, two), (None, two), (7, three), (7, three), (8, four), (8, five), (9, five), (None, five + " more")]
    docs = spark.createDataFrame([(*row, "en", "a") for row in rows], SCHEMA)
    good = stored(corpus_pipeline.keep_good_documents(spark, docs, ""), "good")
    assert good.count() == len(rows)
    single = stored(corpus_pipeline.keep_one_of_equal_texts(spark, good, ""), "single")
    found = sorted(((r["doc_id"], r["text"]) for r in single.collect()), key=str)
    assert found == sorted([(None, one), (None, two), (7, three), (8, four), (9, five), (None, five + " more")], key=str)
    unlike = corpus_pipeline.keep_one_of_similar_texts(spark, single, "")
    assert sorted(r["text"] for r in unlike.collect()) == sorted([one, two, three, four, five + " more"])


def test_mixture_takes_each_row_once(spark):
    rows = [(i, text) for i, text in zip([None, None, 7, 7, 7, 8], _plain(6))]
    docs = spark.createDataFrame([(*row, "en", "a") for row in [*rows, rows[2]]], SCHEMA)
    got = mixing.mixed_documents(docs, weights=(1,), share=1.0, epochs=1.0).collect()
    assert collections.Counter((r["doc_id"], r["text"]) for r in got) == collections.Counter([*rows, rows[2]])


def test_passages_repeat_across_rows_of_one_id(spark):
    one, two, three = _plain(3)
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(None, f"{one} {passage}"), (None, f"{passage} {two}"), (7, passage), (7, three)]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 35).collect()
    assert sorted(((r["doc_id"], r["n_removed"], r["kept_text"]) for r in got), key=str) == sorted(
        [(None, 40, one), (None, 40, two), (7, 40, ""), (7, 0, three)], key=str
    )
