"""Id assignment: consecutive ranks in key order, whatever the number of partitions."""

from __future__ import annotations

import pytest

import rolodex.operators.keys as keys


def test_ranks_follow_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("á",), ("ab",)], "name string")
    got = {r["name"]: r["id"] for r in keys.assign_ids(df, ["name"], "id", 10).collect()}
    assert got == {"B": 11, "a": 12, "ab": 13, "b": 14, "á": 15}


@pytest.mark.parametrize("parts", ["1", "9"])
def test_ranks_do_not_depend_on_partitions(spark, parts):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        df = spark.range(5000).selectExpr("cast((id * 7919) % 5000 as string) as k").repartition(7)
        ranked = sorted((r["k"], r["id"]) for r in keys.assign_ids(df, ["k"], "id", 3).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert ranked == [(k, i + 4) for i, k in enumerate(sorted(map(str, range(5000))))]


def test_rank_within_groups(spark):
    rows = [("x", 3), ("x", 1), ("y", 2), ("x", 2), (None, 5), ("y", 1)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted(
        (tuple(r) for r in keys.rank_within(df, ["g"], ["v"], "pos").collect()),
        key=lambda t: (t[0] is not None, t[0] or "", t[1]),
    )
    assert got == [(None, 5, 1), ("x", 1, 1), ("x", 2, 2), ("x", 3, 3), ("y", 1, 1), ("y", 2, 2)]
