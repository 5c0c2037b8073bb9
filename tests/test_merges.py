"""Bulk-load merges of contacts, addresses, phones and memberships equal a row-by-row merge in plain Python.

The staging rows and the stored tables are made up: few distinct values, so that case variants,
repeated names, blanks and references without a row all meet.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rolodex.model import TABLE_SCHEMAS
from rolodex.operators import load

OLD, NOW = dt.datetime(2020, 1, 1), dt.datetime(2027, 1, 1)
PICK = random.Random(5)
EMAILS = [f"{name}{i}@example.com" for i in range(8) for name in ("ana", "Ana", "bo")]
COMPANIES = [(1, "Acme"), (2, "acme"), (5, "Acme"), (6, None)]
DEPARTMENTS = [(1, "Sales"), (2, "HR"), (3, "hr")]
STATES = [(1, "TX"), (2, "CA"), (3, "TX")]
CITIES = [(1, "Austin", 1), (2, "Austin", 3), (3, "austin", 1), (4, "Fresno", 2), (5, None, 2), (6, "Austin", 9)]
CONTACTS = [(10 + i, "Old", f"No{i}", email, i % 3 or None, None, OLD, OLD) for i, email in enumerate(EMAILS[::2])]
SURVIVORS = [
    {
        "email": email, "first_name": "New", "last_name": PICK.choice(["", "Ng"]),
        "company_name": PICK.choice([None, "", "Acme", "acme", "Unknown"]), "department": PICK.choice([None, "", "Sales", "hr", "Lost"]),
        "address": PICK.choice([None, "", "1 Main St"]), "zip": PICK.choice([None, "", "01234"]),
        "city": PICK.choice([None, "", "Austin", "austin", "Fresno"]), "state": PICK.choice([None, "TX", "CA", "NY"]),
        "phone1": PICK.choice([None, "", "555-1"]), "phone2": PICK.choice([None, "555-2"]),
    }
    for email in EMAILS if PICK.random() < 0.8
]
ID_OF = {c[3]: c[0] for c in CONTACTS}


@pytest.fixture(scope="module")
def survivors(spark):
    return spark.createDataFrame(SURVIVORS, ", ".join(f"{c} string" for c in SURVIVORS[0]))


def _table(spark, name: str, rows: list):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def _smallest(rows: list, name):
    return min((r[0] for r in rows if name and r[1] == name), default=None)


def test_contacts(spark, survivors):
    merged = load.merge_contacts(
        survivors, _table(spark, "contacts", CONTACTS), _table(spark, "companies", COMPANIES), _table(spark, "departments", DEPARTMENTS),
        NOW.replace(tzinfo=dt.timezone.utc),
    ).drop("created_at", "updated_at")
    expected = {c[0]: c[:6] for c in CONTACTS}
    new_ids = {email: 1 + i + max(ID_OF.values()) for i, email in enumerate(sorted({s["email"] for s in SURVIVORS} - set(ID_OF)))}
    for s in SURVIVORS:
        contact_id = ID_OF.get(s["email"]) or new_ids[s["email"]]
        references = _smallest(COMPANIES, s["company_name"]), _smallest(DEPARTMENTS, s["department"])
        expected[contact_id] = (contact_id, s["first_name"], s["last_name"], s["email"], *references)
    assert new_ids and _rows(merged) == sorted(expected.values(), key=repr)


def test_contact_times(spark, survivors):
    merged = load.merge_contacts(
        survivors, _table(spark, "contacts", CONTACTS), _table(spark, "companies", COMPANIES), _table(spark, "departments", DEPARTMENTS),
        NOW.replace(tzinfo=dt.timezone.utc),
    ).selectExpr("email", "year(created_at)", "year(updated_at)")
    loaded = {s["email"] for s in SURVIVORS}
    expected = [(e, 2020 if e in ID_OF else 2027, 2027 if e in loaded else 2020) for e in loaded | set(ID_OF)]
    assert _rows(merged) == sorted(expected, key=repr)


def test_addresses(spark, survivors):
    stored = {10: (4, "9 Old Rd", "99999"), 11: (1, None, None), 500: (None, "nobody's", None)}
    merged = load.merge_addresses(
        survivors, _table(spark, "contacts", CONTACTS), _table(spark, "states", [(i, c, c) for i, c in STATES]),
        _table(spark, "cities", CITIES), _table(spark, "addresses", [(i, *a) for i, a in stored.items()]),
    )
    code = dict(STATES)
    for s in SURVIVORS:
        if s["email"] in ID_OF:
            places = [i for i, name, state in CITIES if name and name == s["city"] and state in code and code[state] == s["state"]]
            stored[ID_OF[s["email"]]] = (min(places, default=None), s["address"] or None, s["zip"] or None)
    assert _rows(merged) == sorted(((i, *a) for i, a in stored.items()), key=repr)


def test_phones(spark, survivors):
    stored = {(10, "principal"): "1", (10, "alterno"): "2", (11, "principal"): "3", (500, "principal"): "4", (12, "fax"): "5"}
    merged = load.merge_phones(survivors, _table(spark, "contacts", CONTACTS), _table(spark, "phones", [(*k, n) for k, n in stored.items()]))
    for s in SURVIVORS:
        for column, kind in (("phone1", "principal"), ("phone2", "alterno")):
            if s[column] and s["email"] in ID_OF:
                stored[ID_OF[s["email"]], kind] = s[column]
    assert _rows(merged) == sorted(((*k, n) for k, n in stored.items()), key=repr)


def test_memberships(spark):
    rows = [(PICK.choice([None, "", " ", *EMAILS]), PICK.choice([None, " ", "Sales", " Sales ", "HR", "hr", "Lost"])) for _ in range(60)]
    stored = {(10, 1), (10, 3), (500, 1)}
    merged = load.load_memberships(
        spark.createDataFrame(rows, "email string, department string"), _table(spark, "contacts", CONTACTS),
        _table(spark, "departments", DEPARTMENTS), _table(spark, "memberships", sorted(stored)),
    )
    for email, department in rows:
        stored |= {
            (contact[0], d) for contact in CONTACTS for d, name in DEPARTMENTS
            if email and contact[3].lower() == email.strip(" ").lower() and department and name == department.strip(" ")
        }
    assert _rows(merged) == sorted(stored, key=repr)
