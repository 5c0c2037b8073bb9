"""Loads merged together leave the same directories as loads applied one after another. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rolodex.model import STAGING_COLUMNS, TABLES, Directory
from rolodex.operators.integrity import integrity_violations, violations_over_time
from rolodex.operators.load import apply_batch
from rolodex.operators.survivorship import survivors
from rolodex.plans.ingest import apply_batches
from rolodex.runtime import new_folder

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PICK = random.Random(3)
VALUES = {
    "first_name": ["Ann", "Bo", ""], "last_name": ["Lee", "Ng"], "company_name": [None, "", "Acme", "acme", "New", "Newer"], "address": [None, "", "1 St"],
    "city": [None, "", "Waco", "waco", "Reno"], "state": [None, "TX", "tx", "NV", "X"], "zip": [None, "1"], "phone1": [None, "", "5", "6"], "phone2": [None, "7"],
    "email": [None, " ", "a@example.com", "A@example.com", "b@example.com", "c@example.com", "old@example.com", "OLD@example.com"], "department": [None, "HR", "hr", "Ops"],
}


def _start(spark) -> Directory:
    """A directory with repeated names, a repeated phone, a state of no valid code and references without a row."""
    d, at = Directory.empty(spark), TS - dt.timedelta(days=9)
    rows = {
        "states": [(1, "TX", "Texas"), (2, "X", "Odd"), (3, "TX", "Again")], "cities": [(1, "Waco", 3), (2, None, 9)], "companies": [(4, "Acme"), (5, "Acme"), (6, None)],
        "departments": [(1, "HR")], "contacts": [(7, "O", "L", "old@example.com", 99, 1, at, at), (8, "S", "T", "still@example.com", 4, None, at, at)],
        "addresses": [(7, 1, "9 St", None), (70, 3, None, None)], "phones": [(7, "principal", "1"), (7, "principal", "2"), (8, "home", None)], "memberships": [(7, 1), (7, 5)],
    }
    return d.replace(**{name: spark.createDataFrame(r, d.table(name).schema) for name, r in rows.items()})


def _rows(d: Directory) -> dict:
    return {name: sorted(map(tuple, d.table(name).collect()), key=repr) for name in TABLES}


def test_states_and_violations_after_each_load(spark):
    columns = ", ".join(f"{c} string" for c in STAGING_COLUMNS)
    batches = []
    for i in range(3):
        rows = [tuple(PICK.choice(VALUES[c]) for c in STAGING_COLUMNS) for _ in range(12)]
        batches.append((f"load {i}", spark.createDataFrame(rows, columns), TS + dt.timedelta(days=i)))
    current = _start(spark)
    last, reports = apply_batches(spark, current, batches, new_folder(spark, "run"))
    for (_, rows, at), report in zip(batches, reports, strict=True):
        folder = new_folder(spark, "one-by-one")
        apply_batch(current, rows, survivors(rows), at).write(folder)
        current = Directory.read(spark, folder)
        assert _rows(Directory.read(spark, report.folder)) == _rows(current)
        assert sorted(report.violations) == sorted(map(tuple, integrity_violations(current).collect()))
        assert report.report == f"contactos={current.contacts.count()}"
    assert _rows(last) == _rows(current)


def test_batches_write_what_they_change(spark):
    """Each of many small batches stores its own row, not the whole directory again."""
    d, at = Directory.empty(spark), TS - dt.timedelta(days=9)
    people = [(i, "O", "L", f"old{i}@example.com", None, None, at, at) for i in range(1, 201)]
    d = d.replace(contacts=spark.createDataFrame(people, d.contacts.schema))
    columns = ", ".join(f"{c} string" for c in STAGING_COLUMNS)
    batches = []
    for i in range(1, 6):
        row = {c: None for c in STAGING_COLUMNS} | {"first_name": "N", "last_name": "L", "email": f"old{i}@example.com"}
        batches.append((f"load {i}", spark.createDataFrame([tuple(row.values())], columns), TS))
    run = new_folder(spark, "run")
    _, reports = apply_batches(spark, d, batches, run)
    assert [Directory.read(spark, r.folder).contacts.where("first_name = 'N'").count() for r in reports] == [1, 2, 3, 4, 5]
    # The directory with the five rows that changed, and the last state as plain tables.
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{run}/*/contacts.parquet").count() == 205 + 200


def test_nulls_of_all_columns_are_counted_in_one_scan_of_each_table(spark):
    empty = Directory.empty(spark)
    held = {"since": F.lit(0).cast("long"), "until": F.lit(1).cast("long")}
    versions = {name: empty.table(name).withColumns(held) for name in TABLES}
    nameless = spark.createDataFrame([(1, None, None, 0, 3), (2, "TX", None, 1, 2)], "state_id long, code string, name string, since long, until long")
    found = violations_over_time(versions | {"states": nameless}, 0, 2)
    counts = {(r["constraint_name"], r["step"]): r["violations"] for r in found.where("rule = 'not_null'").collect()}
    assert counts == {("code", 0): 1, ("code", 1): 1, ("code", 2): 1, ("name", 0): 1, ("name", 1): 2, ("name", 2): 1}
    assert found._jdf.queryExecution().analyzed().toString().count("not_null AS rule") == len(TABLES)
