"""Request parsing and validation on made-up request bodies."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rolodex.functions.text import email_normalized, email_ok, strip_unicode
from rolodex.operators.validate import checked_writes, validate_text
from rolodex.sources.requests import json_requests


@pytest.mark.parametrize("value,normalized", [
    ("ana@Example.COM", "ana@example.com"),
    ("  ana.b+x@mail.example  ", "ana.b+x@mail.example"),
    ("Ana@example.com", "Ana@example.com"),
    ("ana@example", None),
    ("ana..b@example.com", None),
    (".ana@example.com", None),
    ("ana@-x.example.com", None),
    ("ana@example.test", None),
    ("ana@EXAMPLE.LOCALHOST", None),
    ("a b@example.com", None),
    ("ana@exa_mple.com", None),
    ("x" * 65 + "@example.com", None),
    ("", None),
    (None, None),
])
def test_email_rules(spark, value, normalized):
    df = spark.createDataFrame([(value,)], "e string")
    row = df.select(email_normalized(strip_unicode("e")).alias("n"), email_ok(strip_unicode("e")).alias("ok")).first()
    assert row["n"] == normalized
    assert row["ok"] == (normalized is not None)


def _calls(spark, rows):
    return spark.createDataFrame(
        [(i + 1, None, m, p, None, b) for i, (m, p, b) in enumerate(rows)],
        "seq bigint, received_at timestamp, method string, path string, query string, body string",
    )


def test_bodies_are_typed_and_routed(spark):
    calls = _calls(spark, [
        ("POST", "/companies", json.dumps({"name": "Acme", "extra": 1})),
        ("POST", "/companies", '{"name": "Acm'),
        ("PUT", "/contacts/a%40b.example", json.dumps({"first_name": "A", "last_name": "B",
                                                        "email": "a@b.example", "company": 8014})),
        ("POST", "/phones", json.dumps({"email": "a@b.example", "kind": None, "number": "Número"})),
        ("POST", "/states", '{"code": "tx"} {"name": "x"}'),
        ("POST", "/cities", "[]"),
    ])
    got = {r["seq"]: r for r in json_requests(calls).collect()}
    assert got[1]["object"] and got[1]["typed"] and got[1]["name"] == "Acme"
    assert not got[2]["object"] and got[2]["typed"] is None
    assert got[3]["route"] == "PUT /contacts/{email}" and got[3]["typed"] is False
    assert got[3]["company"] is None and got[3]["target_email"] == "a@b.example"
    assert got[4]["typed"] and got[4]["kind"] is None and got[4]["number"] == "Número"
    assert not got[5]["object"] and not got[6]["object"]


def test_text_rules(spark):
    calls = _calls(spark, [
        ("POST", "/phones", json.dumps({"email": "a@b.example", "kind": "home", "number": " 1234 "})),
        ("POST", "/phones", json.dumps({"email": "a@b.example", "kind": "home", "number": "abcde"})),
        ("POST", "/contacts", json.dumps({"first_name": "A", "last_name": "B", "email": "a@b.example",
                                          "company": " "})),
        ("POST", "/contacts", json.dumps({"first_name": "A", "last_name": "B", "email": "a@b.example"})),
    ])
    ok = {(r["seq"], r["field"]): r["ok"] for r in validate_text(calls).collect()}
    assert ok[(1, "number")] is False and ok[(2, "number")] is True
    assert ok[(3, "company")] is False and ok[(4, "company")] is True
    valid = {r["seq"]: r["valid"] for r in checked_writes(calls).select("seq", F.col("valid")).collect()}
    assert valid == {1: False, 2: True, 3: False, 4: True}
