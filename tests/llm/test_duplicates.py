"""Exact and near duplicates, and repeated passages, against plain versions over all rows."""

from __future__ import annotations

import collections
import hashlib
import random

from rolodex.llm import exact_duplicates, near_duplicates, repeated_passages
from tests.llm.samples import WORD, documents, texts


def _rows(df):
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def test_exact_groups(spark):
    rows = texts()
    groups = collections.defaultdict(list)
    for i, text in enumerate(rows):
        groups[text or ""].append(i)
    for table_bytes in (exact_duplicates.TABLE_BYTES, 3000):  # the small table overflows, so texts are partitioned again
        got = _rows(exact_duplicates.exact_duplicates(documents(spark), table_bytes))
        assert len(got) == len(rows)
        for text, ids in groups.items():
            for i in ids:
                want = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                assert tuple(got[i][k] for k in ("keep_id", "group_size", "kept", "text_sha256")) == want


def test_exact_keeps_one_row_of_a_repeated_id(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = exact_duplicates.exact_duplicates(df).collect()
    assert sorted((r["doc_id"] or 0, r["kept"]) for r in got) == [(0, False), (0, True), (1, False), (1, True)]


def _shingles(text, size):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def _assert_near_groups(spark, rows, size):
    sets = [_shingles(text, size) for text in rows]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = _rows(near_duplicates.near_duplicates(documents(spark, rows), words=size))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(sets))
    }


def test_near_groups(spark):
    _assert_near_groups(spark, texts(), 2)


def test_many_unlike_variants_of_one_text(spark):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        variant = list(base)
        for place in draw.sample(range(150), draw.randrange(1, 14)):
            variant[place] = f"v{draw.randrange(10**6)}"
        rows.append(" ".join(variant))
    _assert_near_groups(spark, rows, 5)


def test_tables_of_candidates_are_joined_once(spark, monkeypatch):
    plans, judge = [], near_duplicates._several_components

    def judged(tables, groups):
        plans.append(tables._jdf.queryExecution().optimizedPlan().toString())
        return judge(tables, groups)

    monkeypatch.setattr(near_duplicates, "_several_components", judged)
    near_duplicates.near_duplicates(documents(spark, [" ".join(f"w{k}" for k in range(40)) + f" x{i}" for i in range(4)]), words=2).collect()
    assert plans and not any("Join" in plan for plan in plans)


def _assert_repeats_removed(spark, rows):
    words = [WORD.findall(text or "") for text in rows]
    found = collections.Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    got = _rows(repeated_passages.without_repeats(documents(spark, rows), 35))
    for doc, w in enumerate(words):
        gone = {k for i in range(len(w) - 34) if found[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        left = " ".join(word for i, word in enumerate(w) if i not in gone)
        assert (got[doc]["n_words"], got[doc]["n_removed"], got[doc]["kept_text"]) == (len(w), len(gone), left)


def test_repeated_passages(spark):
    _assert_repeats_removed(spark, texts())


def test_passages_that_differ_in_the_order_of_words(spark):
    draw = random.Random(4)
    rows = []
    for i in range(60):
        head, tail = ([f"w{draw.randrange(10**6)}" for _ in range(60)] for _ in range(2))
        rows += [" ".join([*head, *ratings, *tail]) for ratings in ("5445", "4554")]
    _assert_repeats_removed(spark, rows)


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert exact_duplicates.exact_duplicates(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeated_passages.without_repeats(empty).count() == 0
