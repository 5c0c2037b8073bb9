"""Requests, orders and uploads at the edge of the rules, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from rolodex.functions.text import email_ok, query_param, strip_unicode
from rolodex.model import STAGING_COLUMNS, Directory
from rolodex.operators.lookups import parse_page
from rolodex.operators.removals import delete_cascade, delete_set_null
from rolodex.plans.ingest import apply_batches, ingest_csv_files, ingest_staging_loads
from rolodex.runtime import new_folder
from rolodex.sources.requests import parse_writes
from tests.test_removals import TS, _directory


def test_body_is_one_complete_object(spark):
    bodies = ['{"name":"a"}', ' {"name":"a"} ', '{"name":"a"}]', '{"name":"a"}] junk', '{"name":"a"},{}', '{"name":"a"} {}', '["a"]', ""]
    rows = [(i, TS, "POST", "/companies", None, body) for i, body in enumerate(bodies)]
    calls = spark.createDataFrame(rows, "seq long, received_at timestamp, method string, path string, query string, body string")
    assert [r["seq"] for r in parse_writes(calls).where("object").orderBy("seq").collect()] == [0, 1]


def test_page_numbers_of_any_length(spark):
    rows = [(1, "9" * 40, "0"), (2, "5", "9" * 45), (3, "-" + "9" * 40, None), (4, None, None), (5, "x", None)]
    pages = {r["seq"]: r for r in parse_page(spark.createDataFrame(rows, "seq long, limit_text string, offset_text string")).collect()}
    assert [pages[i]["reason"] for i in range(1, 6)] == [None, None, "negative", None, "not_integer"]
    assert pages[1]["limit"] == 10**18 and pages[2]["offset"] == 10**18 and pages[4]["limit"] == 20


def test_orders_for_unknown_ids_change_nothing(spark):
    d = _directory(spark)
    d = d.replace(
        phones=spark.createDataFrame([(99, "principal", "555")], d.phones.schema),
        contacts=spark.createDataFrame([(1, "A", "A", "a@example.com", 98, None, TS, TS)], d.contacts.schema),
    )
    orders = spark.createDataFrame([(1, TS, "contact", 99), (2, TS, "company", 98)], "removal_id long, requested_at timestamp, entity string, entity_id long")
    assert delete_cascade(orders, d)[0].phones.count() == 1
    left, changed = delete_set_null(orders, d, TS)
    assert changed.count() == 0 and left.contacts.first()["company_id"] == 98


def test_only_refused_uploads(spark):
    lines = spark.createDataFrame([("a.csv", 1, "h"), ("a.csv", 2, "one,two"), ("b.csv", 1, "h")], "file_name string, line_no long, line string")
    state, reports = ingest_csv_files(spark, lines, Directory.empty(spark), new_folder(spark, "run"))
    assert reports[0].status == "refused" and state.contacts.count() == 0


def test_ingest_resumes_after_a_stop_during_a_write(spark, monkeypatch):
    row = ("Ann", "Lee", "Acme", "1 St", "Reno", "NV", "1", "5", "6", "ann@example.com", "Ops")
    columns = "first_name last_name company_name address city state zip phone1 phone2 email department".split()
    batches = [("one", spark.createDataFrame([row], " string, ".join(columns) + " string"), TS)]
    run, write = new_folder(spark, "run"), Directory.write

    def stopped(self, folder):
        write(self.replace(), folder)
        raise KeyboardInterrupt

    monkeypatch.setattr(Directory, "write", stopped)
    try:
        apply_batches(spark, Directory.empty(spark), batches, run)
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(Directory, "write", write)
    for _ in range(2):
        state, _ = apply_batches(spark, Directory.empty(spark), batches, run)
        assert [r["email"] for r in state.contacts.collect()] == ["ann@example.com"]


def test_long_values_are_judged(spark):
    """Emails of any length, and a text with a long run of spaces inside."""
    rows = [("a" * n + ".b" * n + "@" + "x." * n + "com",) for n in (1, 10, 10_000, 1_000_000)] + [("a" + " " * 200_000 + "b ",)]
    got = spark.createDataFrame(rows, "e string").select(email_ok("e").alias("ok"), F.length(strip_unicode("e")).alias("n")).collect()
    assert [r["ok"] for r in got] == [True, True, False, False, False]
    assert got[-1]["n"] == 200_002


def test_last_value_of_a_repeated_key_counts(spark):
    rows = [(1, TS, "POST", "/companies", None, '{"name":"a","x":1,"x":2,"name":"b"}')]
    calls = spark.createDataFrame(rows, "seq long, received_at timestamp, method string, path string, query string, body string")
    assert [(r["object"], r["name"]) for r in parse_writes(calls).collect()] == [(True, "b")]


def test_names_of_query_parameters_are_decoded(spark):
    df = spark.createDataFrame([("a=1&lim%69t=5",), ("limit=%37&limit=8",), ("limi%t=5",), ("limit",), (None,)], "q string")
    assert [r[0] for r in df.select(query_param("q", "limit")).collect()] == ["5", "7", None, "", None]


def test_empty_export_leaves_the_directory_as_it_was(spark):
    columns = "load_id long, line_no long, received_at timestamp, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)
    d = _directory(spark)
    state, reports = ingest_staging_loads(spark, spark.createDataFrame([], columns), d, new_folder(spark, "run"))
    assert reports == [] and state.contacts.count() == d.contacts.count()
