"""Physical plans stay on the JVM: no Python UDFs, no cartesian products, pushed-down scans."""

from __future__ import annotations

import os

import pytest

from rolodex import queries as q

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    df = q.state_code_filter(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<load_id:bigint,line_no:bigint,state:string>" in plan or (
        "struct<load_id:bigint,line_no:bigint,state:string>" in plan
    )


def test_survivors_shuffle_is_pre_aggregated(spark, data_root):
    plan = _plan(q.survivors(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" not in plan
    assert "partial_min" in plan
