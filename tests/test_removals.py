"""Removal orders against a plain-Python, order-by-order run on a small made-up directory."""

from __future__ import annotations

import datetime as dt

from rolodex.model import Directory
from rolodex.operators.removals import apply_removals, delete_restrict

TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _directory(spark):
    d = Directory.empty(spark)
    return d.replace(
        states=spark.createDataFrame([(1, "TX", "Texas"), (2, "NV", "Nevada"), (3, "CA", "California")], d.states.schema),
        cities=spark.createDataFrame([(10, "Austin", 1), (11, "Reno", 2), (12, "Elko", 2)], d.cities.schema),
        companies=spark.createDataFrame([(20, "Acme"), (21, "Beta")], d.companies.schema),
        departments=spark.createDataFrame([(30, "Ops"), (31, "HR"), (32, "Legal")], d.departments.schema),
        contacts=spark.createDataFrame([
            (1, "A", "A", "a@example.com", 20, 30, T0, T0),
            (2, "B", "B", "b@example.com", 21, 31, T0, T0),
            (3, "C", "C", "c@example.com", 20, None, T0, T0),
        ], d.contacts.schema),
        addresses=spark.createDataFrame([(1, 10, "1 St", "1"), (2, 11, "2 St", "2")], d.addresses.schema),
        phones=spark.createDataFrame([(1, "principal", "555"), (2, "alterno", "556")], d.phones.schema),
        memberships=spark.createDataFrame([(1, 30), (2, 31), (3, 31)], d.memberships.schema),
    )


ORDERS = [  # removal_id, minute, entity, entity_id
    (1, 1, "state", 2),        # refused: Reno and Elko
    (2, 2, "city", 11),
    (3, 3, "state", 2),        # refused: Elko left
    (4, 4, "city", 12),
    (5, 5, "state", 2),        # deleted
    (6, 6, "state", 2),        # absent now
    (7, 7, "department", 31),  # refused: members 2 and 3
    (8, 8, "contact", 2),
    (9, 8, "contact", 3),      # same minute, later id
    (10, 9, "department", 31),  # deleted
    (11, 10, "company", 20),
    (12, 11, "company", 99),   # absent
    (13, 12, "contact", 2),    # absent now
    (14, 0, "state", 3),       # first in time: CA has no cities, deleted
]


def brute_force():
    cities = {10: 1, 11: 2, 12: 2}
    states, companies, departments = {1, 2, 3}, {20, 21}, {30, 31, 32}
    contacts = {1, 2, 3}
    members = {(1, 30), (2, 31), (3, 31)}
    out = {}
    for rid, minute, entity, eid in sorted(ORDERS, key=lambda o: (o[1], o[0])):
        if entity == "contact":
            out[rid] = "deleted" if eid in contacts else "absent"
            contacts.discard(eid)
            members = {m for m in members if m[0] != eid}
        elif entity == "city":
            out[rid] = "deleted" if eid in cities else "absent"
            cities.pop(eid, None)
        elif entity == "company":
            out[rid] = "deleted" if eid in companies else "absent"
            companies.discard(eid)
        elif entity == "state":
            if eid not in states:
                out[rid] = "absent"
            elif eid in cities.values():
                out[rid] = "refused"
            else:
                out[rid] = "deleted"
                states.discard(eid)
        elif entity == "department":
            if eid not in departments:
                out[rid] = "absent"
            elif any(m[1] == eid for m in members):
                out[rid] = "refused"
            else:
                out[rid] = "deleted"
                departments.discard(eid)
    return out


def _orders(spark):
    rows = [(rid, T0 + dt.timedelta(minutes=m), e, i) for rid, m, e, i in ORDERS]
    return spark.createDataFrame(rows, "removal_id bigint, requested_at timestamp, entity string, entity_id bigint")


def test_orders_take_effect_one_at_a_time(spark):
    new, report = apply_removals(_orders(spark), _directory(spark), TS)
    got = {r["removal_id"]: r["outcome"] for r in report.collect()}
    assert got == brute_force()
    contacts = {r["contact_id"]: (r["company_id"], r["department_id"], r["updated_at"]) for r in new.contacts.collect()}
    assert set(contacts) == {1}
    assert contacts[1][0] is None and contacts[1][1] == 30
    assert {r["state_id"] for r in new.states.collect()} == {1}
    assert {r["department_id"] for r in new.departments.collect()} == {30, 32}
    assert {(r["contact_id"], r["city_id"]) for r in new.addresses.collect()} == {(1, 10)}
    assert {r["contact_id"] for r in new.phones.collect()} == {1}
    assert {tuple(r) for r in new.memberships.collect()} == {(1, 30)}


def test_restrict_is_judged_against_the_tables_as_given(spark):
    _, outcome = delete_restrict(_orders(spark), _directory(spark), TS)
    got = {(r["entity"], r["entity_id"]): r["outcome"] for r in outcome.collect()}
    assert got == {("state", 2): "refused", ("state", 3): "deleted", ("department", 31): "refused"}
