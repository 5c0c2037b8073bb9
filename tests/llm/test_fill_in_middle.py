"""Texts cut for filling in: each cut against plain Python, and exact round trips."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from rolodex.llm import fill_in_middle
from tests.llm.samples import documents, texts

LINED = ["a\n", "\n", "\n\n\nb", "a\r\nb\r\n c", "x <P> y\nz", "$1 \\ {2}\n%d", "𝄞 é\n𝄞\n", "line\n" * 60_000, "y" * 200_000 + "\n" + "z" * 1000]


def _want(doc, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_cuts_and_round_trip(spark):
    rows = [t.replace("a ", "\n") if t else t for t in texts()] + LINED * 4
    got = fill_in_middle.fill_in_middle(documents(spark, rows))
    got = got.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = rows[r["doc_id"]]
        assert tuple(r)[1:6] == _want(r["doc_id"], text)
        assert r["restored"] == (text or "")


def test_share_of_plain_texts_and_null_ids(spark):
    df = spark.createDataFrame([(i or None, f"{i}\nb\nc") for i in range(400)], "doc_id long, text string")
    forms = [r["form"] for r in fill_in_middle.fill_in_middle(df, fill_in_middle.Rates(rearranged=25)).collect()]
    assert 60 < 400 - forms.count("plain") < 140
    assert tuple(fill_in_middle.fill_in_middle(df.where("doc_id is null")).first())[1:] == _want(None, "0\nb\nc")
    assert fill_in_middle.fill_in_middle(df.limit(0)).count() == 0
