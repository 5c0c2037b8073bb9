"""Request validation, re-aimed from one request at a time to whole request tables.

Each check produces one row per (call, checked field) with the value it saw
and whether it passed; `checked_writes` folds them into one verdict per call
together with the stripped and normalized values the write rules use.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodex.functions.text import email_normalized, email_ok, is_state_code, strip_unicode
from rolodex.sources.requests import parse_reads, parse_writes, with_routes

CONTACT_ROUTES = ["POST /contacts", "PUT /contacts/{email}"]

# (field, routes, required, minimum length after stripping)
TEXT_RULES: list[tuple[str, list[str], bool, int]] = [
    ("name", ["POST /companies", "POST /departments", "POST /states", "POST /cities"], True, 1),
    ("first_name", CONTACT_ROUTES, True, 1),
    ("last_name", CONTACT_ROUTES, True, 1),
    ("company", CONTACT_ROUTES, False, 1),
    ("department", CONTACT_ROUTES, False, 1),
    ("kind", ["POST /phones"], True, 1),
    ("number", ["POST /phones"], True, 5),
]

# (field, route, required)
STATE_RULES: list[tuple[str, str, bool]] = [
    ("code", "POST /states", True),
    ("state_code", "POST /cities", True),
    ("state", "POST /addresses", False),
]

EMAIL_BODY_ROUTES = ["POST /contacts", "PUT /contacts/{email}", "POST /addresses", "POST /phones"]
EMAIL_PATH_ROUTES = ["PUT /contacts/{email}", "GET /contacts/{email}", "GET /addresses/{email}", "GET /phones/{email}"]


def _well_formed(writes: DataFrame) -> DataFrame:
    return writes.filter(F.col("object") & F.col("typed"))


def _stack(df: DataFrame, entries: list[tuple[Column, dict[str, Column]]], names: list[str]) -> DataFrame:
    """One output row per (input row, entry whose condition holds)."""
    structs = [
        F.when(cond, F.struct(*[vals[n].alias(n) for n in names])) for cond, vals in entries
    ]
    return (
        df.select("seq", F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("_e"))
        .select("seq", *[F.col(f"_e.{n}").alias(n) for n in names])
    )


def validate_text(api_calls: DataFrame) -> DataFrame:
    """Length checks of text fields after stripping Unicode white space."""
    writes = _well_formed(parse_writes(api_calls))
    entries = []
    for field, routes, required, min_len in TEXT_RULES:
        value = strip_unicode(F.col(field))
        long_enough = F.coalesce(F.length(value) >= min_len, F.lit(False))
        ok = long_enough if required else (F.col(field).isNull() | long_enough)
        entries.append((F.col("route").isin(*routes), {
            "field": F.lit(field), "value": value, "ok": ok,
        }))
    return _stack(writes, entries, ["field", "value", "ok"])


def validate_state_code(api_calls: DataFrame) -> DataFrame:
    """Two-letter code checks: body codes stripped, the city-list parameter as decoded."""
    writes = _well_formed(parse_writes(api_calls))
    entries = []
    for field, route, required in STATE_RULES:
        value = strip_unicode(F.col(field))
        cond = F.col("route") == route
        if not required:
            cond = cond & F.col(field).isNotNull()
        entries.append((cond, {"field": F.lit(field), "value": value, "ok": is_state_code(value)}))
    body = _stack(writes, entries, ["field", "value", "ok"])
    reads = parse_reads(api_calls).filter((F.col("path") == "/cities") & F.col("state_param").isNotNull())
    query = reads.select(
        "seq", F.lit("query").alias("field"), F.col("state_param").alias("value"),
        is_state_code("state_param").alias("ok"),
    )
    return body.unionByName(query)


def validate_email(api_calls: DataFrame) -> DataFrame:
    """Email syntax of body emails and path emails, with the normalized form."""
    writes = _well_formed(parse_writes(api_calls)).filter(F.col("route").isin(*EMAIL_BODY_ROUTES))
    body = writes.select("seq", F.lit("email").alias("field"), F.col("email").alias("value"))
    calls = with_routes(api_calls).filter(F.col("route").isin(*EMAIL_PATH_ROUTES))
    path = calls.select("seq", F.lit("path").alias("field"), F.col("path_email").alias("value"))
    both = body.unionByName(path)
    stripped = strip_unicode(F.col("value"))
    return both.select(
        "seq", "field", "value",
        email_normalized(stripped).alias("normalized"),
        email_ok(stripped).alias("ok"),
    )


def _all(conds: list[Column]) -> Column:
    return functools.reduce(lambda a, b: a & b, conds)


def checked_writes(api_calls: DataFrame) -> DataFrame:
    """One row per write call: its verdict and the values the write rules use.

    valid: well formed and every check of its route passes. Text fields are
    stripped; code is upper-cased; email is the normalized body email and
    path_norm the normalized path email of PUT calls. Address, zip and city
    are kept as sent.
    """
    w = parse_writes(api_calls)
    well = F.coalesce(F.col("object") & F.col("typed"), F.lit(False))
    checks: list[Column] = [well]
    for field, routes, required, min_len in TEXT_RULES:
        value = strip_unicode(F.col(field))
        long_enough = F.coalesce(F.length(value) >= min_len, F.lit(False))
        ok = long_enough if required else (F.col(field).isNull() | long_enough)
        checks.append(~F.col("route").isin(*routes) | ok)
    for field, route, required in STATE_RULES:
        ok = is_state_code(strip_unicode(F.col(field)))
        if not required:
            ok = F.col(field).isNull() | ok
        checks.append((F.col("route") != route) | ok)
    body_email = strip_unicode(F.col("email"))
    checks.append(~F.col("route").isin(*EMAIL_BODY_ROUTES) | email_ok(body_email))
    path_email = strip_unicode(F.col("target_email"))
    checks.append((F.col("route") != "PUT /contacts/{email}") | email_ok(path_email))
    stripped = {f: strip_unicode(F.col(f)) for f in ["name", "first_name", "last_name", "company", "department", "kind", "number"]}
    return w.select(
        "seq", "route",
        F.coalesce(_all(checks), F.lit(False)).alias("valid"),
        *[stripped[f].alias(f) for f in stripped],
        F.upper(strip_unicode(F.col("code"))).alias("code"),
        strip_unicode(F.col("state_code")).alias("state_code"),
        strip_unicode(F.col("state")).alias("state"),
        email_normalized(body_email).alias("email"),
        email_normalized(path_email).alias("path_norm"),
        "address", "zip", "city",
    )
