"""A directory rebuilt in bulk equals one to which each event was applied in turn. All events are made up for the test."""

from __future__ import annotations

import collections
import datetime as dt
import json
import random

import pytest

from rolodex.model import STAGING_COLUMNS, Directory
from rolodex.plans.timeline import Timeline, lost_edits, rebuild_directory
from rolodex.runtime import new_folder

DAY = dt.datetime(2025, 1, 1)
EMAILS = ["a@example.com", "b@example.com", "c@example.com", "A@example.com", "d@example.com"]
CODES, CITIES, COMPANIES, DEPARTMENTS = ["TX", "NV", "tx", "QQ", "ZZ"], ["p", "q", "r"], ["Acme", "Beta", "Gama"], ["Ops", "IT", "ops"]
START = {
    "states": [(1, "TX", "Texas"), (2, "tx", "Small"), (3, "NV", "Nevada"), (4, "AK", "Empty")],
    "cities": [(1, "p", 1), (2, "q", 1), (3, "p", 3), (4, "q", 2), (5, "p", 99)],
    "companies": [(1, "Acme"), (2, "Beta"), (3, "Acme"), (4, None)],
    "departments": [(1, "Ops"), (2, "IT"), (3, "Ops"), (4, "Law")],
    "contacts": [(1, "A", "A", EMAILS[0], 1, 1, DAY, DAY), (2, "B", "B", EMAILS[0], 3, 4, DAY, DAY), (3, None, "C", EMAILS[1], 98, None, DAY, DAY), (4, "D", "D", "still@example.com", 2, 2, DAY, DAY)],
    "addresses": [(1, 1, "1 St", None), (2, 3, None, "2"), (4, 4, "4 St", "4"), (40, 1, "lost", None)],
    "phones": [(1, "home", "11111"), (2, "principal", "22222"), (40, "home", "44444")],
    "memberships": [(1, 1), (2, 1), (3, 2), (4, 2)],
}


class OneByOne:
    """The directory as plain dictionaries by id, changed by one event at a time."""

    def __init__(self):
        named = lambda name, *keys: {r[0]: dict(zip(keys, r[1:])) for r in START[name]}
        self.states, self.cities = named("states", "code", "name"), named("cities", "name", "state")
        self.companies, self.departments = named("companies", "name"), named("departments", "name")
        self.contacts = named("contacts", "first", "last", "email", "company", "department", "created", "updated")
        self.addresses = {c: (city, address, zip_) for c, city, address, zip_ in START["addresses"]}
        self.phones = {(c, kind): number for c, kind, number in START["phones"]}
        self.members, self.next = set(START["memberships"]), 1000

    def find(self, table, **wanted):
        return min((i for i, r in table.items() if all(r[k] == v for k, v in wanted.items())), default=None)

    def make(self, table, wanted, **more):
        if (found := self.find(table, **wanted)) is None:
            self.next += 1
            table[found := self.next] = wanted | more
        return found

    def write(self, at, email, first, last, company, department):
        links = {"company": company and self.make(self.companies, {"name": company}), "department": department and self.make(self.departments, {"name": department})}
        self.make(self.contacts, {"email": email}, created=at)
        for c in self.contacts.values():
            if c["email"] == email:
                c.update(first=first, last=last, updated=at, **links)

    def load(self, at, rows):
        if any(r["first_name"] is None for r in rows if r["email"]):
            return
        people = [r for r in rows if r["email"]]
        for r in people:
            if r["state"] and r["state"].isupper():
                self.make(self.states, {"code": r["state"]}, name=r["state"])
        for r in people:
            if r["city"] and (state := self.find(self.states, code=r["state"])):
                self.make(self.cities, {"name": r["city"], "state": state})
        for r in rows:
            if r["department"]:
                self.make(self.departments, {"name": r["department"]})
        for r in people:
            self.write(at, r["email"], r["first_name"], r["last_name"], r["company_name"], r["department"])
            city = min((i for i, c in self.cities.items() if c["name"] == r["city"] and c["state"] in self.states and self.states[c["state"]]["code"] == r["state"]), default=None)
            for i in [i for i, c in self.contacts.items() if c["email"] == r["email"]]:
                self.addresses[i] = city, r["address"], r["zip"]
                if r["phone1"]:
                    self.phones[i, "principal"] = r["phone1"]
        for r in people:
            self.members |= {(i, d) for i, c in self.contacts.items() for d, named in self.departments.items() if c["email"].lower() == r["email"].lower() and named["name"] == r["department"]}

    def call(self, at, path, b):
        place = lambda code: min((i for i, s in self.states.items() if s["code"].upper() == code.upper()), default=None)
        contact = self.find(self.contacts, email=b.get("email"))
        if path == "/contacts":
            self.write(at, b["email"], "F", b["last_name"], b["company"], b["department"])
        elif path == "/companies":
            self.make(self.companies, {"name": b["name"]})
        elif path == "/states":
            self.make(self.states, {"code": b["code"].upper()}, name=b["name"])
            for s in self.states.values():
                if s["code"] == b["code"].upper():
                    s["name"] = b["name"]
        elif path == "/cities":
            if not (state := place(b["state_code"])):
                return "unknown_state"
            self.make(self.cities, {"name": b["name"], "state": state})
        elif contact is None:
            return "contact_not_found"
        elif path == "/phones":
            self.phones[contact, b["kind"]] = b["number"]
        elif b["city"] and not (state := place(b["state"])):
            return "unknown_state"
        else:
            self.addresses[contact] = b["city"] and self.make(self.cities, {"name": b["city"], "state": state}) or None, b["address"], None

    def remove(self, at, entity, i):
        table = {"contact": self.contacts, "company": self.companies, "department": self.departments, "city": self.cities, "state": self.states}[entity]
        if i not in table:
            return "absent"
        if entity == "state" and any(c["state"] == i for c in self.cities.values()) or entity == "department" and any(d == i for _, d in self.members):
            return "refused"
        del table[i]
        for c in self.contacts.values():
            if entity in ("company", "department") and c[entity] == i:
                c.update({entity: None, "updated": at})
        if entity == "city":
            self.addresses = {c: (None if a[0] == i else a[0], *a[1:]) for c, a in self.addresses.items()}
        if entity == "contact":
            self.addresses.pop(i, None)
            self.phones = {k: v for k, v in self.phones.items() if k[0] != i}
            self.members = {m for m in self.members if m[0] != i}
        return "deleted"


def _events(draw, n):
    """Random loads, calls and removals, a day apart; some calls are logged late."""
    out, load = [], 0
    for day in range(1, n + 1):
        pick = draw.random()
        if pick < 0.1:
            load += 1
            people = {e.lower(): e for e in draw.sample(EMAILS, 3)}.values()
            rows = [{c: None for c in STAGING_COLUMNS} | {
                "email": e, "first_name": "L" if draw.random() < 0.95 else None, "last_name": str(day), "company_name": draw.choice([None, *COMPANIES]),
                "department": draw.choice([None, *DEPARTMENTS]), "city": draw.choice([None, *CITIES]), "state": draw.choice(["TX", "NV", "AK", "QQ"]),
                "address": draw.choice([None, "x"]), "phone1": draw.choice([None, str(day)]),
            } for e in people] + [{c: None for c in STAGING_COLUMNS} | {"department": draw.choice(DEPARTMENTS)}]
            out.append(("load", load, day, rows))
        elif pick < 0.35:
            out.append(("removal", day, day, (draw.choice(["contact", "company", "department", "city", "state"]), draw.randint(1, 6))))
        else:
            email, code = draw.choice(EMAILS), draw.choice(CODES)
            out.append(("call", day, day, draw.choice([
                ("/contacts", {"first_name": "F", "last_name": str(day), "email": email, "company": draw.choice([None, *COMPANIES]), "department": draw.choice([None, *DEPARTMENTS])}),
                ("/companies", {"name": draw.choice(COMPANIES)}), ("/states", {"code": draw.choice(["TX", "nv", "AK"]), "name": str(day)}),
                ("/cities", {"name": draw.choice(CITIES), "state_code": code}), ("/phones", {"email": email, "kind": "home", "number": f"{day:05}"}),
                ("/addresses", {"email": email, "address": str(day), "city": draw.choice([None, *CITIES]), "state": code}),
            ])))
    return out


def _tables(d):
    """The model's tables with names in place of the ids of new rows."""
    name = lambda table, i: table[i]["name"] if i in table else None
    place = lambda i: (d.cities[i]["name"], d.states[d.cities[i]["state"]]["code"] if d.cities[i]["state"] in d.states else None) if i in d.cities else None
    who = lambda i: (i if i < 1000 else 0, d.contacts[i]["email"] if i in d.contacts else None)
    return {k: collections.Counter(v) for k, v in {
        "states": [(s["code"], s["name"]) for s in d.states.values()], "cities": map(place, d.cities),
        "companies": [c["name"] for c in d.companies.values()], "departments": [c["name"] for c in d.departments.values()],
        "contacts": [(who(i), c["first"], c["last"], name(d.companies, c["company"]), name(d.departments, c["department"]), c["created"], c["updated"]) for i, c in d.contacts.items()],
        "addresses": [(who(i), place(a[0]), *a[1:]) for i, a in d.addresses.items()],
        "phones": [(who(i), kind, n) for (i, kind), n in d.phones.items()], "memberships": [(who(i), name(d.departments, x)) for i, x in d.members],
    }.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_bulk_equals_one_by_one(spark, seed):
    draw = random.Random(seed)
    one, want_calls, want_orders, loads, calls, orders = OneByOne(), {}, {}, [], [], []
    for kind, i, day, what in _events(draw, 260):
        at = DAY + dt.timedelta(days=day)
        if kind == "load":
            one.load(at, what)
            loads += [(i, line, at, *[r[c] for c in STAGING_COLUMNS]) for line, r in enumerate(what)] * draw.randint(1, 2)
        elif kind == "removal":
            want_orders[i] = one.remove(at, *what)
            orders.append((i, at, *what))
        else:
            # A read arrived just before; the write itself may be logged with an earlier time.
            calls += [(2 * i, at, "GET", "/states", None, None), (2 * i + 1, at - dt.timedelta(days=draw.choice([0, 0, 3])), "POST", what[0], None, json.dumps(what[1]))]
            want_calls[2 * i + 1] = one.call(at, *what)
    d = Directory.empty(spark)
    d = d.replace(**{name: spark.createDataFrame(rows, d.table(name).schema) for name, rows in START.items()})
    folder = new_folder(spark, "rebuild")
    got = rebuild_directory(
        spark, spark.createDataFrame(loads, "load_id long, line_no long, received_at timestamp, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)),
        spark.createDataFrame(calls, "seq long, received_at timestamp, method string, path string, query string, body string"),
        spark.createDataFrame(orders, "removal_id long, requested_at timestamp, entity string, entity_id long"), d, folder,
    )
    rejected = {r["seq"]: r["reason"] for r in spark.read.parquet(f"{folder}/rejected_calls").collect()}
    assert rejected == {seq: reason for seq, reason in want_calls.items() if reason}
    assert {r["removal_id"]: r["outcome"] for r in spark.read.parquet(f"{folder}/removals").collect()} == want_orders
    assert set(want_orders.values()) == {"deleted", "refused", "absent"}

    read = OneByOne()
    rows = {name: [tuple(r) for r in t.collect()] for name, t in got.tables().items()}
    # New rows of all tables are renumbered from 1001, as their ids are free to choose.
    last = {name: max(r[0] for r in START[name]) for name in ("states", "cities", "companies", "departments", "contacts")} | {"contacts": 40, "cities": 6}
    new = lambda table, i: i if i is None or i <= max(last[table], 6) or table == "states" and i == 99 or table == "companies" and i <= 98 else 1000 + i
    read.states = {new("states", i): {"code": c, "name": n} for i, c, n in rows["states"]}
    read.cities = {new("cities", i): {"name": n, "state": new("states", s)} for i, n, s in rows["cities"]}
    read.companies = {new("companies", i): {"name": n} for i, n in rows["companies"]}
    read.departments = {new("departments", i): {"name": n} for i, n in rows["departments"]}
    keys = ("first", "last", "email", "company", "department", "created", "updated")
    read.contacts = {new("contacts", i): dict(zip(keys, r)) for i, *r in rows["contacts"]}
    for c in read.contacts.values():
        c["company"], c["department"] = new("companies", c["company"]), new("departments", c["department"])
    read.addresses = {new("contacts", i): (new("cities", c), *r) for i, c, *r in rows["addresses"]}
    read.phones = {(new("contacts", i), k): n for i, k, n in rows["phones"]}
    read.members = {(new("contacts", i), new("departments", x)) for i, x in rows["memberships"]}
    made, want = _tables(read), _tables(one)
    for name in want:
        assert made[name] == want[name], name


def _shown(d, email):
    """The fields of the first contact with this email, as the flat view and its phones show them."""
    i = d.find(d.contacts, email=email)
    if i is None:
        return {}
    c, name = d.contacts[i], lambda table, k: table[k]["name"] if k in table else None
    city, address, zip_ = d.addresses.get(i, (None, None, None))
    state = d.states.get(d.cities[city]["state"], {}).get("code") if city else None
    return {
        "first_name": c["first"], "last_name": c["last"], "company": name(d.companies, c["company"]), "department": name(d.departments, c["department"]),
        "address": address, "zip": zip_, "city": name(d.cities, city), "state": state, "principal": d.phones.get((i, "principal")),
    }


def test_edits_lost_to_loads(spark):
    draw = random.Random(3)
    one, last, want, loads, calls = OneByOne(), {}, set(), [], []
    written = {"/contacts": ["first_name", "last_name", "company", "department"], "/addresses": ["address", "zip", "city", "state"], "/phones": ["principal"]}
    for kind, i, day, what in _events(draw, 300):
        at = DAY + dt.timedelta(days=day)
        if kind == "load":
            one.load(at, what)
            loads += [(i, line, at, *[r[c] for c in STAGING_COLUMNS]) for line, r in enumerate(what)]
            people = [r for r in what if r["email"]]
            for r in people if all(r["first_name"] for r in people) else []:
                now = _shown(one, r["email"])
                for field in [f for fields in written.values() for f in fields if f != "principal" or r["phone1"]]:
                    seq, edited = last.pop((r["email"], field), (None, None))
                    if seq and edited != now[field]:
                        want.add((seq, field, r["email"], i, edited, now[field]))
        elif kind == "call":
            path, body = what[0], what[1] | ({"kind": "principal"} if what[0] == "/phones" else {})
            calls.append((i, at, "POST", path, None, json.dumps(body)))
            if not one.call(at, path, body):
                now = _shown(one, body.get("email"))
                last |= {(body["email"], field): (i, now[field]) for field in written.get(path, [])}
    d = Directory.empty(spark)
    d = d.replace(**{name: spark.createDataFrame(rows, d.table(name).schema) for name, rows in START.items()})
    got = lost_edits(
        spark.createDataFrame(loads, "load_id long, line_no long, received_at timestamp, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)),
        spark.createDataFrame(calls, "seq long, received_at timestamp, method string, path string, query string, body string"), d,
    ).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {r[1] for r in want} >= {"last_name", "company", "address", "city", "principal"}


def test_contacts_that_nobody_edited_are_left_out(spark):
    row = lambda line, email: (1, line, DAY, *[{"email": email}.get(c, "x") for c in STAGING_COLUMNS])
    loads = spark.createDataFrame(
        [row(1, "edited@example.com"), row(2, "loaded@example.com")],
        "load_id long, line_no long, received_at timestamp, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS),
    )
    call = (1, DAY + dt.timedelta(days=1), "POST", "/phones", None, json.dumps({"email": "edited@example.com", "kind": "principal", "number": "55555"}))
    calls = spark.createDataFrame([call], "seq long, received_at timestamp, method string, path string, query string, body string")
    nothing = spark.createDataFrame([], "removal_id long, requested_at timestamp, entity string, entity_id long")
    writes = Timeline(loads, calls, nothing, Directory.empty(spark)).edited_field_writes().collect()
    assert {r["email"] for r in writes} == {"edited@example.com"}
    assert [r["values"] for r in sorted(writes, key=lambda r: r["t"]) if r["fields"] == ["principal"]] == [["x"], ["55555"]]
