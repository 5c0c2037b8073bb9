"""Survivorship rules on small hand-built batches (names and addresses are made up)."""

from __future__ import annotations

import random

import pytest

from rolodex.model import STAGING_COLUMNS
from rolodex.operators.survivorship import department_frequency, survivors, survivors_of_loads


def _batch(spark, cases):
    """cases: list of (email, department, company, address); other fields fixed."""
    rows = []
    for i, (email, dept, company, address) in enumerate(cases):
        base = {c: f"x{c}" for c in STAGING_COLUMNS}
        base.update(email=email, department=dept, company_name=company, address=address)
        rows.append((1, i + 1, *[base[c] for c in STAGING_COLUMNS]))
    schema = "load_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _winner(spark, triples):
    df = _batch(spark, [("p@example.com", d, c, a) for d, c, a in triples])
    out = survivors(df).collect()
    assert len(out) == 1
    r = out[0]
    return (r["department"], r["company_name"], r["address"])


@pytest.mark.parametrize("rows,expected", [
    ([(None, "C", "A"), (None, "C", "A"), ("Ops", None, None)], ("Ops", None, None)),
    ([("Audit", "C", "A"), ("Ops", "C", "A"), ("Ops", "C", "A")], ("Ops", "C", "A")),
    ([("Audit", "C", "A"), ("ops", "C", "A"), (" Ops ", "C", "A")], ("Ops", "C", "A")),
    ([("Ops", "C", "A"), ("Audit", None, None)], ("Audit", None, None)),
    ([("Ops", "", "A"), ("Ops", "C", None)], ("Ops", "C", None)),
    ([("Ops", "C", ""), ("Ops", "C", "A")], ("Ops", "C", "A")),
    ([("", "C", "A"), (None, None, None), (None, None, None)], (None, None, None)),
    ([("", None, None), (None, "C", "A")], (None, "C", "A")),
    ([("Ops", "D", "A"), ("Ops", "C", "B")], ("Ops", "C", "B")),
])
def test_ranking_rules(spark, rows, expected):
    assert _winner(spark, rows) == expected


def test_email_case_and_padding_group_together_and_blank_emails_drop(spark):
    df = _batch(spark, [
        ("a@example.com", "Ops", "C", "A"),
        (" A@Example.com ", "Ops", "C", "A"),
        ("  ", "Ops", "C", "A"),
        (None, "Ops", "C", "A"),
        ("\ta@example.com", "Ops", "C", "A"),
    ])
    keys = sorted(r["email_key"] for r in survivors(df).collect())
    assert keys == ["\ta@example.com", "a@example.com"]
    counts = {(r["email_key"], r["dept_key"]): r["dept_count"] for r in department_frequency(df).collect()}
    assert counts[("a@example.com", "ops")] == 2


def test_result_does_not_depend_on_partitioning(spark):
    cases = [(f"u{i % 7}@example.com", ["Ops", "ops", "", None, "HR"][i % 5], f"C{i % 3}", f"A{i % 4}")
             for i in range(200)]
    df = _batch(spark, cases)
    one = sorted(tuple(r) for r in survivors(df.repartition(1)).collect())
    many = sorted(tuple(r) for r in survivors(df.repartition(13, "address")).collect())
    assert one == many


def test_survivors_of_loads_with_copied_lines(spark):
    """Lines delivered twice count once, and whole rows are moved to other tasks once."""
    pick = random.Random(5)
    cases = [(f"u{pick.randrange(9)}@example.com", pick.choice(["Ops", "ops", "", None, "HR"]), pick.choice([None, "C", "D"]), pick.choice([None, "A", "B"])) for _ in range(120)]
    rows = _batch(spark, cases).selectExpr("line_no % 4 AS load_id", "* EXCEPT (load_id)")
    twice = rows.unionByName(rows.where("line_no % 3 = 0"))
    found = survivors_of_loads(twice)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert sum("SortAggregate" in line and "partial_min(" in line and "company_name" in line for line in plan.splitlines()) == 1
    assert sorted(map(repr, found.collect())) == sorted(map(repr, survivors(rows, per_load=True).collect()))
