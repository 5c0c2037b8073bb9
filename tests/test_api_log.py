"""A request log replayed in bulk answers what a call-by-call run answers. All calls are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

from rolodex.model import Directory
from rolodex.plans.api_log import replay_api_log
from rolodex.operators.keys import running_totals
from rolodex.runtime import new_folder

TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
EMAILS = [f"{name}@example.com" for name in ("ann", "bob", "cy", "Ann")]
CODES = ["TX", "nv", "NV", "zz"]
COLUMNS = "seq long, received_at timestamp, method string, path string, query string, body string"


def _start(spark):
    d = Directory.empty(spark)
    rows = {
        "states": [(1, "TX", "Texas"), (2, "nv", "Nevada")],
        "cities": [(1, "Waco", 1), (2, "Reno", 2), (3, "Lost", 99)],
        "contacts": [(1, "A", "A", EMAILS[0], None, None, TS, TS), (2, "A", "B", EMAILS[0], None, None, TS, TS)],
        "phones": [(1, "home", "55555"), (1, "home", "66666"), (2, "home", "77777"), (3, "home", "88888")],
    }
    return d.replace(**{name: spark.createDataFrame(r, d.table(name).schema) for name, r in rows.items()})


def _calls(n, draw):
    """Random reads and writes, some of which fail."""
    out = []
    for seq in range(1, n + 1):
        email, code = draw.choice(EMAILS), draw.choice(CODES)
        out.append((seq, *draw.choice([
            ("POST", "/contacts", None, {"first_name": "F", "last_name": draw.choice(["L", " "]), "email": email}),
            ("PUT", f"/contacts/{draw.choice(EMAILS)}", None, {"first_name": "F", "last_name": "L", "email": email}),
            ("POST", "/states", None, {"code": code, "name": "S"}),
            ("POST", "/cities", None, {"name": draw.choice("pqr"), "state_code": draw.choice([code, "QQ"])}),
            ("POST", "/addresses", None, {"email": email, "city": draw.choice(["p", "s", ""]), "state": code}),
            ("POST", "/phones", None, {"email": email, "kind": draw.choice(["home", "work"]), "number": "12345"}),
            ("GET", "/contacts", draw.choice([None, "limit=2", "limit=3&offset=1", "offset=-1", "limit=x"]), None),
            ("GET", f"/{draw.choice(['contacts', 'addresses', 'phones'])}/{draw.choice([email, email, 'x'])}", None, None),
            ("GET", "/states", None, None),
            ("GET", "/cities", draw.choice([None, f"state={code}", "state=TXX"]), None),
        ])))
    return out


def _one_by_one(calls):
    """(status, reason, items) of each call, with the directory as plain lists."""
    states, cities = ["TX", "nv"], [("Waco", "TX"), ("Reno", "nv")]
    contacts, phones = [EMAILS[0], EMAILS[0]], [(0, "home"), (0, "home"), (1, "home")]
    find = lambda code: next((s for s in states if s.upper() == code.upper()), None)
    out = {}
    for seq, method, path, query, body in calls:
        b, params = body or {}, dict(p.split("=") for p in (query or "").split("&") if p)
        email, reason, answer = path.split("/")[-1], None, None
        if method == "GET" and path == "/contacts":
            limit, offset = params.get("limit", "20"), int(params.get("offset", 0))
            answer = (422, 0) if limit == "x" else (500, 0) if offset < 0 else (200, max(0, min(int(limit), len(contacts) - offset)))
        elif path == "/states" and method == "GET":
            answer = 200, len(states)
        elif path == "/cities" and method == "GET":
            code = params.get("state")
            answer = (422, 0) if code == "TXX" else (200, sum(code is None or s.upper() == code.upper() for _, s in cities))
        elif method == "GET" and email == "x":
            answer = 422, 0
        elif method == "GET" and path.startswith("/phones"):
            answer = 200, sum(contacts[c] == email for c, _ in phones)
        elif method == "GET":
            answer = (200, 1) if email in contacts else (404, 0)
        elif path.startswith("/contacts"):
            reason = "invalid" if b["last_name"] == " " else "email_mismatch" if method == "PUT" and email != b["email"] else None
            if not reason and b["email"] not in contacts:
                contacts.append(b["email"])
        elif path == "/states":
            if b["code"].upper() not in states:
                states.append(b["code"].upper())
        elif path == "/phones":
            reason = None if b["email"] in contacts else "contact_not_found"
            if not reason and (phone := (contacts.index(b["email"]), b["kind"])) not in phones:
                phones.append(phone)
        else:
            name, code = (b["name"], b["state_code"]) if path == "/cities" else (b["city"], b["state"])
            if path == "/addresses" and b["email"] not in contacts:
                reason = "contact_not_found"
            elif name and not find(code):
                reason = "unknown_state"
            elif name and (name, find(code)) not in cities:
                cities.append((name, find(code)))
        status = {"invalid": 422, "contact_not_found": 404, None: 201 if method == "POST" else 200}.get(reason, 400)
        out[seq] = (answer[0], None, answer[1]) if answer else (status, reason, int(reason is None))
    return out


def test_reads_see_earlier_writes(spark):
    calls = _calls(400, random.Random(8))
    rows = [(seq, TS, method, path, query, body and json.dumps(body)) for seq, method, path, query, body in calls]
    folder = new_folder(spark, "log")
    got = replay_api_log(spark, spark.createDataFrame(rows, COLUMNS), _start(spark), folder, TS).collect()
    want = _one_by_one(calls)
    assert {r["seq"]: (r["status"], r["reason"], r["items"]) for r in got} == want and len(got) == len(calls)
    assert len({reason for _, reason, _ in want.values()}) == 5
    assert {tuple(r) for r in spark.read.parquet(f"{folder}/rejected").collect()} == {(seq, w[1]) for seq, w in want.items() if w[1]}
    assert Directory.read(spark, f"{folder}/tables").phones.where("contact_id = 3").count() == 1


def test_empty_log(spark):
    assert replay_api_log(spark, spark.createDataFrame([], COLUMNS), _start(spark), new_folder(spark, "log"), TS).count() == 0


def test_running_totals_of_groups_over_many_partitions(spark):
    draw = random.Random(1)
    rows = [("hot" if i % 10 else draw.choice("abc"), i, draw.randint(-3, 3)) for i in range(3000)]
    got = running_totals(spark.createDataFrame(rows, "g string, i long, n long"), ["g"], "i", "n", "total").collect()
    so_far, want = {}, {}
    for g, i, n in rows:
        so_far[g] = want[i] = so_far.get(g, 0) + n
    assert {r["i"]: r["total"] for r in got} == want
