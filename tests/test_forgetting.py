"""Removed people leave the raw tables, and nothing else does. The people and calls are made up for the test."""

from __future__ import annotations

import os

from rolodex.model import STAGING_COLUMNS
from rolodex.plans.forgetting import forget_contacts
from rolodex.runtime import new_folder

UPLOADS = {
    "a.csv": ["header", 'Al,Ax,,"two', 'lines",,,,,, AL@example.com,', "Bo,Bx,,,,,,,,bo@example.com,", "Al,Ax,,,,,,,,al@example.com,"],
    "bad.csv": ["header", "Al,al@example.com"],
}
CALLS = [
    (1, "GET", "/contacts/al%40example.com", None),
    (2, "POST", "/phones", '{"email": "Al@Example.com ", "kind": "home", "number": "1"}'),
    (3, "PUT", "/contacts/al@example.com", '{"email": "al@example.com"}'),
    (4, "PUT", "/contacts/al@example.com", '{"email": "di@example.com"}'),
    (5, "POST", "/contacts", '{"email": "bo@example.com"}'),
    (6, "POST", "/contacts", "broken al@example.com"),
    (7, "GET", "/states", None),
]


def _tables(spark):
    emails = ["al@example.com", " AL@example.com ", "bo@example.com", None, "", "cy@example.com", "al@example.com"]
    rows = [(1, i, *[e if c == "email" else None for c in STAGING_COLUMNS]) for i, e in enumerate(emails)]
    rows.append(rows[0])
    lines = [(f, i + 1, line) for f, text in UPLOADS.items() for i, line in enumerate(text)]
    return (
        spark.createDataFrame(rows, "load_id long, line_no long, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)),
        spark.createDataFrame(lines, "file_name string, line_no long, line string"),
        spark.createDataFrame([(s, None, m, p, None, b) for s, m, p, b in CALLS],
                              "seq long, received_at timestamp, method string, path string, query string, body string"),
    )


def test_removed_people_are_erased_everywhere(spark):
    contacts = spark.createDataFrame(
        [(1, "Al@example.com"), (2, "al@example.com"), (3, "bo@example.com"), (4, "BO@example.com"), (5, "di@example.com"), (6, " "), (7, "cy@example.com"),
         (8, "ed@example.com")],
        "contact_id long, email string",
    )
    orders = [("contact", i) for i in (1, 2, 2, 3, 5, 6, 8, 99)] + [("company", 7)]
    removals = spark.createDataFrame(orders, "entity string, entity_id long")
    tables = _tables(spark)
    folder = new_folder(spark, "forget-test")
    report = forget_contacts(spark, *tables, removals, contacts, folder)
    assert {tuple(r) for r in report.collect()} == {
        ("al@example.com", 4, 2, 4), ("di@example.com", 0, 0, 1), ("ed@example.com", 0, 0, 0),
    }
    rows, lines, calls = (spark.read.parquet(os.path.join(folder, n)) for n in ("contact_rows", "csv_lines", "api_calls"))
    assert [t.columns for t in (rows, lines, calls)] == [t.columns for t in tables]
    assert sorted(r["line_no"] for r in rows.collect()) == [2, 3, 4, 5]
    assert sorted((r["file_name"], r["line_no"]) for r in lines.collect()) == [("a.csv", 1), ("a.csv", 4), ("bad.csv", 1), ("bad.csv", 2)]
    assert sorted(r["seq"] for r in calls.collect()) == [5, 6, 7]
    assert [r["file_name"] for r in spark.read.parquet(os.path.join(folder, "refused")).collect()] == ["bad.csv"]
    again = forget_contacts(spark, rows, lines, calls, removals, contacts, new_folder(spark, "forget-test"))
    assert again.where("staging_rows + upload_records + calls > 0").isEmpty() and again.count() == 3
