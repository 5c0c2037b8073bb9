"""Load reports, contact versions and foreseen refusals against the states that an ingest leaves. All rows are made up."""

from __future__ import annotations

import datetime as dt

from rolodex.model import STAGING_COLUMNS, Directory
from rolodex.operators.lookups import FLAT_COLUMNS, contacts_flat
from rolodex.plans.ingest import ingest_staging_loads, read_manifest
from rolodex.plans.load_reports import contact_history, load_reports, refused_loads
from rolodex.runtime import new_folder

START = dt.datetime(2025, 1, 1)
COLUMNS = "load_id long, line_no long, file_name string, received_at timestamp, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)


def _row(load, line, day, email, first="Ann", last="Lee", company=None, city=None, state=None, department=None):
    at = START + dt.timedelta(days=day)
    return (load, line, f"{load}.csv", at, first, last, company, "1 St", city, state, None, "55555", None, email, department)


# Load 3 arrives first, load 1 is refused, load 4 changes nothing but arrives with load 2, load 5 comes twice.
LOADS = [
    _row(3, 1, 1, "a@example.com", company="Acme"), _row(3, 2, 1, "b@example.com"), _row(3, 3, 1, None, first=None),
    _row(1, 1, 2, "a@example.com", first=None), _row(1, 2, 2, "c@example.com"),
    _row(2, 1, 3, "a@example.com", company="ACME"), _row(2, 2, 3, "old@example.com", city="Waco", state="TX"), _row(2, 3, 3, "A@example.com", last=None),
    _row(4, 1, 3, "b@example.com"), _row(4, 2, 3, "b@example.com"),
    *[_row(5, 1, 5, "old@example.com", last="New", department="Ops")] * 2,
]


def _snapshot(spark):
    d = Directory.empty(spark)
    at = START - dt.timedelta(days=9)
    return d.replace(
        contacts=spark.createDataFrame([(7, "O", "L", "old@example.com", None, None, at, at), (8, "S", "T", "still@example.com", None, None, at, at)], d.contacts.schema),
        addresses=spark.createDataFrame([(7, None, "1 St", None)], d.addresses.schema),
    )


def test_reports_and_history(spark):
    rows, snapshot = spark.createDataFrame(LOADS, COLUMNS), _snapshot(spark)
    folder = new_folder(spark, "reports")
    got = {r["position"]: tuple(r) for r in load_reports(spark, rows, snapshot, folder).collect()}
    assert got == {
        1: (3, 1, 3, True, 2, 0, "contactos=4"), 2: (1, 2, 2, False, 0, 0, "contactos=4"), 3: (2, 3, 3, True, 0, 2, "contactos=4"),
        4: (4, 4, 2, True, 0, 1, "contactos=4"), 5: (5, 5, 1, True, 0, 1, "contactos=4"),
    }
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/duplicate_emails").collect()] == [(4, 1, "b@example.com", 2)]
    # A report needs no copy of the directory for each load; an ingest over the same folder writes them later.
    assert all(entry["folder"] is None for entry in read_manifest(spark, folder))

    # The same folder again: the loads are not applied twice, and what was noted of them is read back.
    history = contact_history(spark, rows, snapshot, folder).collect()
    # The states after each load, taken one by one.
    _, reports = ingest_staging_loads(spark, rows, snapshot, folder)
    assert {r.status for r in reports} == {"applied (resumed)", "refused (resumed)"}
    want, last = {}, {}
    before = {r["contact_id"]: r["updated_at"] for r in snapshot.contacts.collect()}
    for load, at, d in [(None, None, snapshot)] + [(int(r.batch[5:]), r.run_ts, Directory.read(spark, r.folder)) for r in reports if r.folder]:
        for r in contacts_flat(d).collect():
            if last.get(r["contact_id"]) != r:
                last[r["contact_id"]] = r
                want.setdefault(r["contact_id"], []).append((load, at or before[r["contact_id"]], tuple(r)[1:]))
    made = {}
    for r in sorted(history, key=lambda r: (r["contact_id"], r["version"])):
        made.setdefault(r["contact_id"], []).append((r["load_id"], r["valid_from"], tuple(r[c] for c in FLAT_COLUMNS[1:])))
        later = want[r["contact_id"]][r["version"]:]
        assert r["valid_to"] == (later[0][1] if later else None)
    assert made == want and len(want[7]) == 3 and len(want[8]) == 1


def test_refusals_are_foreseen(spark):
    fields = ",".join(["x"] * 11)
    lines = [("ok.csv", 1, "h"), ("ok.csv", 2, fields), ("bad.csv", 1, "h"), ("bad.csv", 2, "x"), ("none.csv", 1, "h"),
             ("name.csv", 1, "h"), ("name.csv", 2, "," + fields[2:]), ("name.csv", 3, '"",' + fields[2:-1].replace("x", "y") + "z")]
    uploads = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {tuple(r) for r in refused_loads(spark.createDataFrame(LOADS, COLUMNS), uploads).collect()}
    assert got == {
        ("export", "1", True, "missing_name", 1), *{("export", i, i == "2", "missing_name" if i == "2" else None, int(i == "2")) for i in "345"},
        ("export", "2", False, None, 0), ("upload", "ok.csv", False, None, 0), ("upload", "none.csv", False, None, 0),
        ("upload", "bad.csv", True, "bad_file", 0), ("upload", "name.csv", True, "missing_name", 1),
    }
