"""Phrases against a count of all runs of words in plain Python."""

from __future__ import annotations

import collections
import re

import numpy as np

from rolodex.llm import phrases
from tests.llm.samples import ODD, documents, texts


def _runs(rows):
    """Occurrences of each run of one to four words, and of all words, for each language."""
    found, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    return found, total


def _best(rows, best, least):
    found, total = _runs(rows)
    out = []
    for lang, f in found.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = collections.Counter()
        for p in frequent:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], f[p])
        scored = []
        for p in frequent:
            if 100 * inside[p] < 80 * f[p] or not inside[p]:
                score, _, l, r = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def _check(spark, rows, best=50, least=4):
    df = documents(spark, rows)
    given = [(r["lang"], r["text"]) for r in df.select("lang", "text").collect()]
    want = _best(given, best, least)
    assert sorted(map(tuple, phrases.phrases(df, best=best, least=least).collect())) == want
    return want


def test_best_phrases(spark):
    rows = [(t or "").replace("a ", "A, ").replace("b", "b\t") for t in texts()] + ["new york\x0bcity new york. new  york! New\tYork city"] * 9 + ODD
    assert _check(spark, rows, best=10**6)
    assert len(_check(spark, rows, best=7)) == 21


def test_no_phrase(spark):
    assert _check(spark, []) == []
    assert _check(spark, [None, "", "one", " , "]) == []


def test_texts_are_told_apart_when_all_fingerprints_are_equal(spark, monkeypatch):
    """Every run of words gets one fingerprint here, so only the comparison with the text separates them."""
    docs = spark.createDataFrame([("en", "a b c a b d a b")], "lang string, text string")
    monkeypatch.setattr(phrases.Words, "fingerprints", lambda self, at, k: np.zeros(len(at), np.uint64))
    batches = docs.toArrow().to_batches()
    for words, _ in phrases._words(iter(batches)):
        at = words.runs(2)
        assert words.same(at, at[np.zeros(len(at), int)], 2).tolist() == [True, False, False, True, False, False, True]
