"""URL rules, preference pairs and token rollups on rows made up for the tests."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from rolodex.llm.preferences import preference_pairs
from rolodex.llm.token_rollups import KEYS, TokenRollup, signed, token_counts
from rolodex.llm.url_rules import judged_pages, judged_urls
from rolodex.runtime import new_folder
from tests.llm.samples import documents


def test_url_verdicts(spark):
    # Invented URLs: pages about pills are labelled bad, in any host.
    urls = [f"https://h{i % 9}.test/{'pills' if i % 4 == 0 else 'news'}/{i}" for i in range(400)]
    odd = [None, "", "no scheme", "http://WWW.Example.NET/en/x?q#f", "x://example.net/de", "http://a.org/fr/", "http://org?x", "http://example.com/de/1", "http://h.test/pills/new"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    labelled = spark.createDataFrame([(i, i % 4 == 0) for i in range(400)], "page_id long, bad boolean")
    got = {r["page_id"]: tuple(r)[1:] for r in judged_urls(pages, labelled).collect()}
    assert all(got[i][3] == ("block" if i % 4 == 0 else "allow") for i in range(400))
    assert [got[400 + i] for i in range(len(odd))] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("www.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"),
        ("a.org", "/fr/", "org/fr/", "allow"), ("org", "", None, "allow"),
        ("example.com", "/de/1", "example.com/de/", "block"), ("h.test", "/pills/new", None, "block"),
    ]


def test_segments_that_pages_share_are_one_item(spark):
    # Invented URLs with 30 shared segments, whose combinations would be a billion itemsets.
    shared = "/".join(f"s{i}" for i in range(30))
    urls = [f"https://h.test/{shared if i % 3 == 0 else 'plain'}/{i}" for i in range(200)] + ["https://new.test/s7", "https://new.test/plain"]
    labelled = spark.createDataFrame([(i, i % 3 == 0) for i in range(200)], "page_id long, bad boolean")
    got = judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), labelled).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == {*range(0, 200, 3), 200}


def test_no_pages_and_no_labels(spark):
    pages = spark.createDataFrame([(1, "https://a.test/x")], "page_id long, url string")
    labelled = spark.createDataFrame([], "page_id long, bad boolean")
    assert [r["verdict"] for r in judged_urls(pages, labelled).collect()] == ["allow"]
    assert judged_urls(pages.limit(0), labelled).count() == 0


def test_counts_of_two_versions_of_a_tokenizer_are_kept_apart(spark, tmp_path):
    given = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    changed = shutil.copy(given, tmp_path)
    with open(changed, "a") as file:
        file.write("\n")
    docs = documents(spark, [None, "", "two words", "x " * 50_000])
    old, new = ({r["doc_id"]: (r["tokenizer"], r["tokens"]) for r in token_counts(docs, path).collect()} for path in (given, changed))
    assert [old[i][1] for i in range(4)] == [new[i][1] for i in range(4)] == [0, 0, 2, 50_000]
    assert old[0][0] != new[0][0] and token_counts(docs.limit(0), given).count() == 0


def test_pages_take_the_label_of_the_document_in_their_path(spark):
    # Invented URLs and labels: documents 1000 and up are bad on pill hosts, those numbered like the pages are all bad.
    folder, ends = new_folder(spark, "pages"), ["", "/", ".html", "?page=2", "#top"]
    urls = [f"https://{'pills' if i % 4 == 0 else 'news'}.h{i % 9}.test/en/{1000 + i}{ends[i % 5]}" for i in range(400)]
    urls += ["https://pills.new.test/about", "https://news.new.test/about", "https://news.new.test/en/" + "9" * 30]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    labels = [(i, 0, 0) for i in range(400)] + [(1000 + i, int(i % 4 > 0), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = {r["page_id"]: r["verdict"] for r in judged_pages(spark, folder).collect()}
    assert got == {i: "block" if "pills" in url else "allow" for i, url in enumerate(urls)}


def test_preference_pairs(spark):
    # Invented chat turns.
    rows = [
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "yes"), (1, "chosen", 2, "user", "ok"),
        (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "no"),
        (2, "chosen", 5, None, "x"), (2, "rejected", 6, None, "x"), (3, "chosen", 0, "user", None), (4, "other", 0, "user", "a"),
    ]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "pair_id int, side string, turn int, role string, text string, said string")
    got = {r["pair_id"]: r for r in preference_pairs(df).collect()}
    assert set(got) == {1, 2, 3}
    pair = got[1]
    assert pair["prompt"] == "<|im_start|>user\nhi<|im_end|>\n" and pair["prompt_turns"] == 1
    assert [pair["chosen"][a:b] for a, b in pair["chosen_mask"]] == ["yes<|im_end|>\n"]
    assert [pair["rejected"][a:b] for a, b in pair["rejected_mask"]] == ["no<|im_end|>\n"]
    assert pair["chosen"].endswith("<|im_start|>user\nok<|im_end|>\n")
    assert got[2]["prompt_turns"] == 1 and got[2]["chosen"] == got[2]["rejected"] == ""
    assert got[3]["prompt"] == "" and got[3]["chosen"] == "<|im_start|>user\n<|im_end|>\n"


def test_rollup_counts_each_batch_once(spark):
    row = "struct<source:string,lang:string,tokenizer:string,tokens:long>"
    batch = lambda *rows: spark.createDataFrame(list(rows), f"before {row}, after {row}")
    rollup = TokenRollup(spark, new_folder(spark, "rollup"))
    assert rollup.totals().count() == 0
    assert rollup.apply("one", batch((None, ("a", "en", "t", 10)), (None, ("a", "en", "t", 5)), (None, ("b", None, "t", 7))))
    second = batch((("a", "en", "t", 10), ("a", "en", "t", 12)), (("b", None, "t", 7), None), (None, ("b", "de", "t", None)))
    assert rollup.apply("two", second) and not rollup.apply("two", second)
    # An attempt that stopped before it was named does not count.
    signed(second).withColumn("attempt", F.lit("stopped")).write.mode("append").parquet(rollup.deltas)
    got = {tuple(r[k] for k in KEYS): (r["documents"], r["tokens"]) for r in rollup.totals().collect()}
    assert got == {("a", "en", "t"): (2, 17), ("b", "de", "t"): (1, 0)}
