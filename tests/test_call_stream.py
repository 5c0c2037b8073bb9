"""The stream of write calls ends where one replay ends, and its plans do not grow with its history.

The calls are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from rolodex.model import Directory
from rolodex.operators.requests import apply_writes
from rolodex.streaming import api_writes

TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _call(seq: int, company: str) -> tuple:
    body = {"first_name": "Ana", "last_name": f"No{seq}", "email": f"ana{seq % 3}@example.com", "company": company}
    return seq, TS, "POST", "/contacts", None, json.dumps(body)


def _flat(d: Directory) -> list:
    named = d.contacts.join(d.companies, "company_id")
    return sorted(tuple(r) for r in named.select("contact_id", "email", "last_name", "company_id", "name").collect())


def test_late_calls_and_a_restart(spark, tmp_path):
    landing, run_dir = str(tmp_path / "landing"), str(tmp_path / "run")
    arrivals = [[1, 2, 5], [6, 8], [3, 9], [10, 8]]  # 3 is late, 8 is delivered twice
    start = Directory.empty(spark)
    every_call = spark.createDataFrame([_call(s, f"Co{s % 4}") for s in sorted({s for a in arrivals for s in a})], api_writes.API_CALLS_SCHEMA)
    for first, last in ((0, 2), (2, 4)):
        for i in range(first, last):
            calls = spark.createDataFrame([_call(s, f"Co{s % 4}") for s in arrivals[i]], api_writes.API_CALLS_SCHEMA)
            calls.coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i}"))
        final, outcomes = api_writes.stream_api_writes(spark, os.path.join(landing, "*"), start, run_dir, TS)
    expected = apply_writes(every_call, start, TS)
    assert _flat(final) == _flat(expected.directory)
    assert sorted(map(tuple, outcomes.collect())) == sorted(map(tuple, expected.outcomes.collect()))


def test_files_that_landed_together_are_one_micro_batch(spark, tmp_path):
    landing, run_dir = str(tmp_path / "landing"), str(tmp_path / "run")
    calls = spark.createDataFrame([_call(s, "Co") for s in range(1, 7)], api_writes.API_CALLS_SCHEMA)
    calls.repartition(3).write.parquet(os.path.join(landing, "arrival-0"))
    _, outcomes = api_writes.stream_api_writes(spark, os.path.join(landing, "*"), Directory.empty(spark), run_dir, TS)
    assert outcomes.count() == 6
    assert spark.read.json(os.path.join(run_dir, "manifest")).count() == 1


def test_outcomes_are_one_scan_after_many_micro_batches(spark, tmp_path):
    run_dir = str(tmp_path)
    entries = []
    for i in range(20):
        folder = os.path.join(run_dir, f"state-{i}")
        spark.createDataFrame([(i, "POST /contacts", "applied", None)], api_writes.OUTCOMES_SCHEMA).coalesce(1).write.parquet(
            os.path.join(folder, "outcomes.parquet")
        )
        parent = api_writes.ROOT if i == 0 else f"state-{i - 1}"
        entries.append({"batch_id": i, "state": f"state-{i}", "folder": folder, "parent": parent, "max_seq": i, "last_arrived": i})
    Directory.empty(spark).write(os.path.join(run_dir, "state-19", "tables"))
    spark.createDataFrame([(json.dumps(e),) for e in entries], "value string").write.text(os.path.join(run_dir, "manifest"))
    _, outcomes = api_writes.final_result(spark, run_dir, Directory.empty(spark))
    assert sorted(r["seq"] for r in outcomes.collect()) == list(range(20))
    assert outcomes._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
