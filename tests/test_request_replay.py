"""Bulk request replay equals applying the calls one at a time, checked against a plain-Python replay.

All names, emails and bodies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from rolodex.model import Directory
from rolodex.operators.requests import apply_writes

TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
EMAIL = re.compile(r"^[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+)*@"
                   r"([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?$")


def _norm_email(e):
    if not isinstance(e, str):
        return None
    e = e.strip()
    if not EMAIL.match(e) or e.rsplit(".", 1)[-1].lower() in {"arpa", "invalid", "local", "localhost", "onion", "test"}:
        return None
    local, domain = e.split("@")
    return local + "@" + domain.lower()


def _text(v, n=1):
    return isinstance(v, str) and len(v.strip()) >= n


def brute_force(calls, contacts, states):
    """Apply calls one by one; contacts: email -> dict, states: list of codes."""
    contacts = {e: dict(v) for e, v in contacts.items()}
    states = list(states)
    cities, companies, departments, addresses, phones, outcomes = set(), set(), set(), {}, {}, {}
    for seq, method, path, body in sorted(calls):
        b = json.loads(body)
        route = f"{method} {path}" if method == "POST" else "PUT /contacts/{email}"
        reason = None
        if route in ("POST /contacts", "PUT /contacts/{email}"):
            email = _norm_email(b.get("email"))
            opt_ok = all(b.get(k) is None or _text(b.get(k)) for k in ("company", "department"))
            if not (_text(b.get("first_name")) and _text(b.get("last_name")) and email and opt_ok):
                reason = "invalid"
            elif route.startswith("PUT") and _norm_email(path.split("/")[-1].replace("%40", "@")) != email:
                reason = "email_mismatch"
            else:
                comp = b.get("company").strip() if b.get("company") else None
                dept = b.get("department").strip() if b.get("department") else None
                companies |= {comp} - {None}
                departments |= {dept} - {None}
                contacts[email] = {"first": b["first_name"].strip(), "last": b["last_name"].strip(),
                                   "company": comp, "department": dept}
        elif route == "POST /states":
            code = b["code"].strip().upper()
            if code not in states:
                states.append(code)
        elif route == "POST /cities":
            if b["state_code"].upper() not in [s.upper() for s in states]:
                reason = "unknown_state"
            else:
                cities.add((b["name"], b["state_code"].upper()))
        elif route == "POST /addresses":
            email = _norm_email(b.get("email"))
            if email not in contacts:
                reason = "contact_not_found"
            elif b.get("city") and b.get("state") and b["state"].upper() not in [s.upper() for s in states]:
                reason = "unknown_state"
            else:
                city = None
                if b.get("city") and b.get("state"):
                    city = (b["city"], b["state"].upper())
                    cities.add(city)
                addresses[email] = (b.get("address"), city)
        elif route == "POST /phones":
            email = _norm_email(b.get("email"))
            if email not in contacts:
                reason = "contact_not_found"
            else:
                phones[(email, b["kind"].strip())] = b["number"].strip()
        outcomes[seq] = reason
    return outcomes, contacts, addresses, phones, cities


CALLS = [
    (1, "POST", "/addresses", {"email": "new@example.com", "address": "1 A St", "city": "Town", "state": "NV"}),
    (2, "POST", "/contacts", {"first_name": " Ann ", "last_name": "Lee", "email": "new@Example.com", "company": "Acme"}),
    (3, "POST", "/addresses", {"email": "new@example.com", "address": "1 A St", "city": "Town", "state": "NV"}),
    (4, "POST", "/states", {"code": "nv", "name": "Nevada"}),
    (5, "POST", "/addresses", {"email": "new@example.com", "address": "2 B St", "city": "Town", "state": "nv"}),
    (6, "POST", "/cities", {"name": "Reno", "state_code": "NV"}),
    (7, "POST", "/phones", {"email": "old@example.com", "kind": "mobile", "number": "555-0101"}),
    (8, "POST", "/phones", {"email": "old@example.com", "kind": "mobile", "number": "555-0102"}),
    (9, "PUT", "/contacts/old%40example.com", {"first_name": "Ole", "last_name": "Berg", "email": "other@example.com"}),
    (10, "PUT", "/contacts/old%40example.com", {"first_name": "Ole", "last_name": "Berg", "email": "old@example.com",
                                                "department": "Ops"}),
    (11, "POST", "/contacts", {"first_name": "  ", "last_name": "X", "email": "bad@example.com"}),
    (12, "POST", "/phones", {"email": "new@example.com", "kind": "home", "number": "555-0200"}),
    (13, "POST", "/cities", {"name": "Elko", "state_code": "ZZ"}),
    (14, "POST", "/contacts", {"first_name": "Ann", "last_name": "Lee", "email": "new@example.com", "company": "Beta"}),
]


def _directory(spark):
    d = Directory.empty(spark)
    contacts = spark.createDataFrame(
        [(1, "Old", "Timer", "old@example.com", None, None, TS, TS)], d.contacts.schema
    )
    states = spark.createDataFrame([(1, "TX", "Texas")], d.states.schema)
    return d.replace(contacts=contacts, states=states)


def test_bulk_replay_equals_one_by_one(spark):
    rows = [(s, TS, m, p, None, json.dumps(b)) for s, m, p, b in CALLS]
    api = spark.createDataFrame(rows, "seq bigint, received_at timestamp, method string, path string, "
                                      "query string, body string")
    result = apply_writes(api, _directory(spark), TS)
    want_out, want_contacts, want_addr, want_phones, want_cities = brute_force(
        [(s, m, p, json.dumps(b)) for s, m, p, b in CALLS],
        {"old@example.com": {"first": "Old", "last": "Timer", "company": None, "department": None}},
        ["TX"],
    )
    got_out = {r["seq"]: r["reason"] for r in result.outcomes.collect()}
    assert got_out == want_out

    d = result.directory
    comp = {r["company_id"]: r["name"] for r in d.companies.collect()}
    dept = {r["department_id"]: r["name"] for r in d.departments.collect()}
    got_contacts = {
        r["email"]: {"first": r["first_name"], "last": r["last_name"],
                     "company": comp.get(r["company_id"]), "department": dept.get(r["department_id"])}
        for r in d.contacts.collect()
    }
    assert got_contacts == want_contacts
    assert set(comp.values()) == {"Acme", "Beta"} and set(dept.values()) == {"Ops"}

    email_of = {r["contact_id"]: r["email"] for r in d.contacts.collect()}
    codes = {r["state_id"]: r["code"] for r in d.states.collect()}
    city_of = {r["city_id"]: (r["name"], codes[r["state_id"]]) for r in d.cities.collect()}
    got_addr = {email_of[r["contact_id"]]: (r["address"], city_of.get(r["city_id"])) for r in d.addresses.collect()}
    assert got_addr == want_addr
    got_phones = {(email_of[r["contact_id"]], r["kind"]): r["number"] for r in d.phones.collect()}
    assert got_phones == want_phones
    assert set(city_of.values()) == want_cities
    assert {r["code"]: r["name"] for r in d.states.collect()} == {"TX": "Texas", "NV": "Nevada"}
