"""Bulk lookups answer each call as a search through plain Python lists does.

The directory and the calls are made up for the test: repeated emails, case variants, references without a row.
"""

from __future__ import annotations

import pytest

from rolodex.model import TABLE_SCHEMAS, Directory
from rolodex.operators import lookups

CONTACTS = [  # contact_id, first_name, last_name, email, company_id, department_id
    (7, "Ana", "Later", "ana@example.com", 2, None), (3, "Ana", "Ruiz", "ana@example.com", 1, 1),
    (9, "Bo", "Ng", "bo@EXAMPLE.com", None, 2), (12, "Cy", "Lee", "cy@example.com", 99, 2),
    (15, "Di", None, None, 1, 99), (20, "ana", "Upper", "Ana@example.com", 1, 1),
]
COMPANIES, DEPARTMENTS = {1: "Acme", 2: None}, {1: "Sales", 2: "HR"}
STATES = {1: "TX", 2: "ca", 3: "CA", 4: None}
CITIES = {1: ("Austin", 1), 2: ("Fresno", 2), 3: ("Albany", 3), 4: ("Fresno", 3), 5: (None, 3), 6: ("Lost", 77)}
ADDRESSES = {3: (1, "1 Main St", "01234"), 7: (4, None, None), 12: (None, "2 Oak", None), 20: (6, "3 Elm", "9")}
PHONES = [(7, "principal", "2"), (3, "principal", "10"), (3, "alterno", None), (3, "alterno", "5"), (12, "principal", "1"), (99, "principal", "0")]
EMAILS = {  # what a call asks for, and the email it is looked up by; None where it is refused
    1: (" ana@EXAMPLE.com", "ana@example.com"), 2: ("bo@example.com", "bo@example.com"), 3: ("cy@example.com", "cy@example.com"),
    4: ("nobody@example.com", "nobody@example.com"), 5: ("nobody", None), 6: (None, None),
    7: ("ana@example.com", "ana@example.com"), 8: ("Ana@example.com", "Ana@example.com"),
}


@pytest.fixture(scope="module")
def directory(spark):
    rows = {
        "contacts": [(*c, None, None) for c in CONTACTS], "companies": list(COMPANIES.items()), "departments": list(DEPARTMENTS.items()),
        "states": [(i, code, code) for i, code in STATES.items()], "cities": [(i, *c) for i, c in CITIES.items()],
        "addresses": [(i, *a) for i, a in ADDRESSES.items()], "phones": PHONES, "memberships": [],
    }
    return Directory(**{name: spark.createDataFrame(r, TABLE_SCHEMAS[name]) for name, r in rows.items()})


@pytest.fixture(scope="module")
def email_calls(spark):
    return spark.createDataFrame([(seq, asked) for seq, (asked, _) in EMAILS.items()], "seq long, path_email string")


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def _named(contact) -> tuple:
    return (*contact[:4], COMPANIES.get(contact[4]), DEPARTMENTS.get(contact[5]))


def _holder(email):
    return min((c for c in CONTACTS if c[3] == email), default=None)


def test_contacts_by_email(directory, email_calls):
    rows, rejected = lookups.get_contacts(directory, email_calls)
    holders = {seq: _holder(email) for seq, (_, email) in EMAILS.items() if email}
    assert _rows(rows) == sorted(((seq, bool(c), *(_named(c) if c else [None] * 6)) for seq, c in holders.items()), key=repr)
    assert _rows(rejected) == [(5, "invalid_email"), (6, "invalid_email")]


def test_addresses_by_email(directory, email_calls):
    rows, _ = lookups.get_addresses(directory, email_calls)
    expected = []
    for seq, (_, email) in EMAILS.items():
        if email:
            holder = _holder(email)
            city_id, address, zip_code = ADDRESSES.get(holder and holder[0], (None, None, None))
            city, state_id = CITIES.get(city_id, (None, None))
            expected.append((seq, bool(holder), address, zip_code, city, STATES.get(state_id)))
    assert _rows(rows) == sorted(expected, key=repr)


def test_phones_by_email(directory, email_calls):
    rows, _ = lookups.list_phones(directory, email_calls)
    expected = []
    for seq, (_, email) in EMAILS.items():
        owners = {c[0] for c in CONTACTS if email and c[3] == email}
        own = sorted((p[1:] for p in PHONES if p[0] in owners), key=lambda p: (p[0], p[1] is None, p[1] or ""))
        expected += [(seq, i + 1, *p) for i, p in enumerate(own)]
    assert _rows(rows) == sorted(expected, key=repr)


def test_cities_of_a_state(spark, directory):
    asked = {1: "ca", 2: "TX", 3: "NY", 4: "Texas", 5: "CA"}
    rows, rejected = lookups.list_cities_by_state(directory, spark.createDataFrame(list(asked.items()), "seq long, state_param string"))
    expected = []
    for seq, code in asked.items():
        named = [(i, name, STATES[s]) for i, (name, s) in CITIES.items() if (STATES.get(s) or "").upper() == code.upper()]
        named.sort(key=lambda c: (c[1] is None, c[1] or "", c[0]))
        expected += [(seq, i + 1, *c) for i, c in enumerate(named)]
    assert _rows(rows) == sorted(expected, key=repr)
    assert _rows(rejected) == [(4, "invalid_state")]


def test_pages_of_contacts(spark, directory):
    pages = {1: (None, None), 2: ("2", "1"), 3: ("0", "0"), 4: ("5", "4"), 5: ("1", "6"), 6: ("x", None), 7: ("-1", None), 8: ("9" * 30, "3")}
    rows, rejected = lookups.list_contacts(
        directory, spark.createDataFrame([(s, *p) for s, p in pages.items()], "seq long, limit_text string, offset_text string")
    )
    expected = []
    for seq, (limit, offset) in pages.items():
        if seq not in (6, 7):
            start = int(offset or 0)
            page = sorted(CONTACTS, key=lambda c: c[0])[start : start + int(limit or 20)]
            expected += [(seq, i + 1, *_named(c)) for i, c in enumerate(page)]
    assert _rows(rows) == sorted(expected, key=repr)
    assert _rows(rejected) == [(6, "not_integer"), (7, "negative")]
