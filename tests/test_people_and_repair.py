"""People under several emails, and repaired directories, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from rolodex.model import STAGING_COLUMNS, Directory
from rolodex.operators.integrity import integrity_violations
from rolodex.operators.people import duplicate_people, match_rows_without_email
from rolodex.operators.repair import repair_directory

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _staging(spark, rows):
    """Staging rows of (first name, last name, phone1, phone2, email)."""
    order = ["first_name", "last_name", "phone1", "phone2", "email"]
    full = [tuple(r[order.index(c)] if c in order else None for c in STAGING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in STAGING_COLUMNS))


def _people(rows):
    """Union-find over rows of one name, one pair at a time."""
    kept = []
    for first, last, p1, p2, email in rows:
        name = [" ".join((first or "").split()).lower(), " ".join((last or "").split()).lower()]
        phones = {d for p in (p1, p2) if len(d := "".join(c for c in p or "" if c in "0123456789")) >= 5}
        if all(name) and phones:
            kept.append((" ".join(name), phones, (email or "").strip(" ").lower()))
    root = list(range(len(kept)))
    for i, (a, p, _) in enumerate(kept):
        for j, (b, q, _) in enumerate(kept):
            if a == b and p & q and root[i] != root[j]:
                root = [root[i] if r == root[j] else r for r in root]
    out = set()
    for r in set(root):
        own = [k for k, at in zip(kept, root) if at == r]
        emails = {e for _, _, e in own if e}
        if len(emails) > 1:
            out |= {(own[0][0], min(min(p) for _, p, _ in own), e) for e in emails}
    return out


def test_people_with_several_emails(spark):
    draw = random.Random(4)
    phones = [None, "", "N/A", "1234", *[f"({i}) 555-{i:04}" for i in range(100, 130)]]
    rows = [
        (draw.choice(["Ann", " ann ", "Bo", None, ""]), draw.choice(["Lee", "LEE ", "Ray"]), draw.choice(phones), draw.choice(phones),
         draw.choice([None, "", " ", "x@example.com", " X@example.com", "y@example.com", f"{i}@example.com"]))
        for i in range(150)
    ]
    chain = [("Cy", "Fox", f"5550{i}", f"5550{i + 1}", "a@example.com" if i == 0 else "b@example.com" if i == 7 else None) for i in range(8)]
    want = _people(rows + chain)
    got = duplicate_people(_staging(spark, rows + chain + rows)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert ("cy fox", "55500", "b@example.com") in want
    assert duplicate_people(_staging(spark, [])).count() == 0


def _digits(*phones):
    return {d for p in phones if len(d := "".join(c for c in p or "" if c in "0123456789")) >= 5}


def _name(first, last):
    names = [(n or "").strip().lower() for n in (first, last)]
    return " ".join(names) if all(names) else None


def test_owners_of_rows_without_email(spark):
    draw = random.Random(7)
    phones = [None, "N/A", "1234", *[f"({i}) 555-{i:04}" for i in range(100, 106)]]
    emails = [None, "", "  ", "x@example.com", " X@example.com", "y@example.com", "z@example.com"]
    rows = [
        (draw.choice(["Ann", " ann", "Bo", None]), draw.choice(["Lee", "LEE\u00a0", ""]), draw.choice(phones), draw.choice(phones), draw.choice(emails))
        for _ in range(200)
    ]
    people = [(i, draw.choice(["Ann", "Bo"]), "Lee", draw.choice(emails[1:])) for i in range(12)]
    numbers = [(draw.randrange(14), str(k), draw.choice(phones)) for k in range(40)]
    known = [(_name(f, n), _digits(p, q), (e or "").strip(" ").lower()) for f, n, p, q, e in rows]
    known += [(_name(f, n), _digits(*[p for c, _, p in numbers if c == i]), e.strip(" ").lower()) for i, f, n, e in people]
    want = {}
    for i, (f, n, p, q, e) in enumerate(rows):
        if not (e or "").strip(" "):
            found = [k[2] for k in known if k[2] and k[0] and k[0] == _name(f, n) and k[1] & _digits(p, q)]
            want[i] = (len(set(found)), min(found, key=lambda x: (-found.count(x), x), default=None))
    staged = _staging(spark, rows).rdd.zipWithIndex().map(lambda r: (1, r[1], *r[0]))
    staged = spark.createDataFrame(staged, "load_id long, line_no long, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS))
    contacts = spark.createDataFrame(people, "contact_id long, first_name string, last_name string, email string")
    stored = spark.createDataFrame(numbers, "contact_id long, kind string, number string")
    got = match_rows_without_email(staged.union(staged), contacts, stored).collect()
    assert {r["line_no"]: (r["candidates"], r["email_key"]) for r in got} == want and len(got) == len(want)
    assert max(n for n, _ in want.values()) == 3 and (0, None) in want.values()


ROWS = {
    "states": [(1, "TX", "Texas"), (2, "nv", "Nevada"), (3, "Q1", "Odd"), (4, None, "None"), (5, "TX", "Again")],
    "cities": [(1, "Waco", 1), (2, "Waco", 5), (3, "Reno", 2), (4, "Lost", 3), (5, "Gone", 99), (6, None, 1)],
    "companies": [(1, "Acme"), (2, None), (3, "Acme"), (4, "acme")],
    "departments": [(1, "Ops"), (2, "Ops"), (3, "IT")],
    "contacts": [
        (1, "A", "A", "a@example.com", 3, 2, TS, TS), (2, "B", "B", "a@example.com", 1, 3, TS, TS), (3, None, "C", "c@example.com", 1, 1, TS, TS),
        (4, "D", "", "A@example.com", 2, 77, TS, TS), (5, "E", "E", "e@example.com", None, None, TS, TS),
    ],
    "addresses": [(2, 2, "second", "1"), (1, 4, "first", None), (3, 1, "lost", None), (4, 2, None, None), (9, 1, "orphan", None)],
    "phones": [(2, "home", "2"), (1, "home", "1"), (2, "work", "3"), (4, "home", None), (4, "fax", "5"), (4, "fax", "4"), (9, "home", "9")],
    "memberships": [(1, 1), (2, 2), (2, 3), (2, 3), (3, 1), (4, 99), (5, None)],
}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repair(spark):
    d = Directory.empty(spark)
    d = d.replace(**{name: spark.createDataFrame(rows, d.table(name).schema) for name, rows in ROWS.items()})
    fixed, aside = repair_directory(d)
    assert _rows(fixed.states) == [(1, "TX", "Texas"), (2, "nv", "Nevada")]
    assert _rows(fixed.cities) == [(1, "Waco", 1), (3, "Reno", 2)]
    assert _rows(fixed.companies) == [(1, "Acme"), (4, "acme")]
    assert _rows(fixed.departments) == [(1, "Ops"), (3, "IT")]
    assert [(r[0], r[1], r[4], r[5]) for r in _rows(fixed.contacts)] == [(1, "A", 1, 1), (4, "D", None, None), (5, "E", None, None)]
    assert _rows(fixed.addresses) == [(1, None, "first", None), (4, 1, None, None)]
    assert _rows(fixed.phones) == [(1, "home", "1"), (1, "work", "3"), (4, "fax", "4")]
    assert _rows(fixed.memberships) == [(1, 1), (1, 3)]
    assert integrity_violations(fixed).count() == 0
    broken = aside.groupBy("table_name", "rule").count().collect()
    assert sum(r["count"] for r in broken) == sum(map(len, ROWS.values())) - sum(t.count() for t in fixed.tables().values())
    assert {r["rule"] for r in broken} == {"not_null", "state_code", "foreign_key", "unique"}
    again, nothing = repair_directory(fixed)
    assert nothing.count() == 0
    assert all(_rows(again.table(n)) == _rows(t) for n, t in fixed.tables().items())
