"""What route jobs leave in their run folder: new tables, rejected calls and results. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from rolodex.model import TABLE_SCHEMAS, Directory
from rolodex.operators.keys import join_known
from rolodex.plans.replay import answer_api_reads, apply_routes

TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
CALLS = "seq long, received_at timestamp, method string, path string, query string, body string"


def _read(spark, folder):
    return sorted(tuple(r) for r in spark.read.parquet(str(folder)).collect())


def test_company_calls_keep_table_and_rejects(spark, tmp_path):
    start = Directory.empty(spark).replace(
        companies=spark.createDataFrame([(4, "Acme"), (7, "Acme"), (5, None)], TABLE_SCHEMAS["companies"])
    )
    bodies = ['{"name": " Acme "}', '{"name": ""}', '{"name": "Bolt"}', '{"name"', '{"name": "Bolt"}']
    calls = spark.createDataFrame([(i, TS, "POST", "/companies", None, b) for i, b in enumerate(bodies, 1)], CALLS)
    got = apply_routes(calls, start, str(tmp_path / "run"), TS, "companies", ["companies"])
    assert sorted((r.name, r.created) for r in got.collect()) == [("Acme", False), ("Bolt", True)]
    assert _read(spark, tmp_path / "run/rejected") == [(2, "invalid"), (4, "invalid")]
    table = {r.company_id: r.name for r in spark.read.parquet(str(tmp_path / "run/tables/companies.parquet")).collect()}
    assert len(table) == 4 and table[4] == "Acme" and table[5] is None
    assert [n for i, n in table.items() if i > 7] == ["Bolt"]


def test_whole_lists_name_their_calls(spark):
    calls = [(1, "/states", None), (2, "/cities", None), (3, "/cities", "state=TX"), (4, "/contacts", None), (5, "/states", None)]
    calls = spark.createDataFrame([(seq, TS, "GET", path, query, None) for seq, path, query in calls], CALLS)
    _, rows = answer_api_reads(Directory.empty(spark), calls)
    assert sorted(map(tuple, rows["listing_calls"].collect())) == [(1, "states"), (2, "cities"), (5, "states")]


def test_rows_without_a_key_match_nothing(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, 30), (4, None)], "id long, key long")
    right = spark.createDataFrame([(10, "a"), (None, "b")], "key long, name string")
    got = join_known(left, right, "key", "id")
    assert got.columns == ["id", "key", "name"]
    assert sorted(map(tuple, got.select("id", "name").collect())) == [(1, "a"), (2, None), (3, None), (4, None)]
