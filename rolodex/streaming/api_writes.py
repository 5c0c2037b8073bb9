"""Continuous request replay: write calls applied in seq order as the log grows.

Calls can arrive late and out of seq order, yet the result must equal the
batch replay, where every call takes effect in seq order. Each micro-batch
appends its calls to a log under the run folder, then re-applies from the
newest stored state that precedes every new call: usually the last state, so
only the new calls are applied; after a late call, the state before it, so
the calls after it are applied again in the right order. Applying calls with
larger seqs to a state is the same as applying them together with the calls
before (write routes never delete, and new ids follow the creating seq), so
the chain of states always equals one replay over all calls seen.

A state records the calls it covers (`max_seq`), its parent and the outcomes
of the calls it applied, and of the log the highest seq of its own file. So a
micro-batch reads only log files that hold calls after its base, and the
outcomes are one scan over the folders of the chain: neither the plans nor the
calls read grow with the number of micro-batches before. A micro-batch
replayed after a crash finds its own manifest entry and does nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from rolodex.model import Directory
from rolodex.operators.requests import apply_writes
from rolodex.runtime import cache_scope

API_CALLS_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("received_at", TimestampType()),
    StructField("method", StringType()),
    StructField("path", StringType()),
    StructField("query", StringType()),
    StructField("body", StringType()),
])
OUTCOMES_SCHEMA = "seq bigint, route string, outcome string, reason string"
ROOT = "snapshot"
BEFORE_ALL = -(2**63)


def _manifest(spark: SparkSession, run_dir: str) -> list[dict]:
    try:
        rows = spark.read.json(os.path.join(run_dir, "manifest")).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r.asDict() for r in rows), key=lambda r: r["batch_id"])


def _record(spark: SparkSession, run_dir: str, entry: dict) -> None:
    df = spark.createDataFrame([json.dumps(entry)], "string").toDF("value")
    df.coalesce(1).write.mode("append").text(os.path.join(run_dir, "manifest"))


def _chain(entries: list[dict], last: dict | None) -> list[dict]:
    """States from the given one back to the snapshot, newest first."""
    by_id = {e["state"]: e for e in entries}
    out, cur = [], last
    while cur is not None:
        out.append(cur)
        cur = by_id.get(cur["parent"])
    return out


def _head(entries: list[dict]) -> dict | None:
    return entries[-1] if entries else None


def final_result(spark: SparkSession, run_dir: str, snapshot: Directory) -> tuple[Directory, DataFrame]:
    """The directory of the newest state and the outcome of every call it covers."""
    entries = _manifest(spark, run_dir)
    head = _head(entries)
    if head is None:
        return snapshot, spark.createDataFrame([], OUTCOMES_SCHEMA)
    # Each state holds the outcomes of the calls between its parent and itself, so no call is in two of them.
    folders = [os.path.join(e["folder"], "outcomes.parquet") for e in _chain(entries, head)]
    outcomes = spark.read.schema(OUTCOMES_SCHEMA).parquet(*folders)
    return Directory.read(spark, os.path.join(head["folder"], "tables")), outcomes


def stream_api_writes(
    spark: SparkSession, landing_dir: str, snapshot: Directory, run_dir: str, run_ts: dt.datetime,
) -> tuple[Directory, DataFrame]:
    """Apply every call landed in `landing_dir`; returns the final directory and per-call outcomes.

    All calls that landed since the last run are one micro-batch, in however many files
    they were written: each micro-batch costs a replay and eight tables.
    """
    log_dir = os.path.join(run_dir, "log")

    def apply(batch: DataFrame, batch_id: int) -> None:
        entries = _manifest(spark, run_dir)
        if any(e["batch_id"] == batch_id for e in entries):
            return
        calls = batch.select("seq", "received_at", "method", "path", "query", "body")
        arrived = os.path.join(log_dir, f"batch={batch_id}")
        calls.write.mode("overwrite").parquet(arrived)
        new = spark.read.schema(API_CALLS_SCHEMA).parquet(arrived)
        low = new.agg(F.min("seq"), F.max("seq")).first()
        if low[0] is None:
            return
        min_new, max_new = int(low[0]), int(low[1])
        # Newest state on the current chain that covers only calls before every new one.
        chain = _chain(entries, _head(entries))
        base = next((e for e in chain if e["max_seq"] < min_new), None)
        base_dir = snapshot if base is None else Directory.read(spark, os.path.join(base["folder"], "tables"))
        from_seq = BEFORE_ALL if base is None else base["max_seq"]
        covered = max([max_new] + [e["max_seq"] for e in chain[:1]])
        again = [os.path.join(log_dir, f"batch={e['batch_id']}") for e in entries if e["last_arrived"] > from_seq]
        todo = spark.read.schema(API_CALLS_SCHEMA).parquet(arrived, *again).filter(
            (F.col("seq") > F.lit(from_seq)) & (F.col("seq") <= F.lit(covered))
        ).dropDuplicates(["seq"])
        # A fresh folder per attempt, so a write cut short is never mixed with a later one.
        folder = os.path.join(run_dir, f"state-{batch_id:06d}-{uuid.uuid4().hex}")
        with cache_scope():
            result = apply_writes(todo, base_dir, run_ts)
            result.outcomes.write.parquet(os.path.join(folder, "outcomes.parquet"))
            result.directory.write(os.path.join(folder, "tables"))
        _record(spark, run_dir, {
            "batch_id": batch_id, "state": f"state-{batch_id:06d}", "folder": folder,
            "parent": ROOT if base is None else base["state"], "max_seq": covered, "last_arrived": max_new,
        })

    stream = spark.readStream.schema(API_CALLS_SCHEMA).parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", os.path.join(run_dir, "stream-checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return final_result(spark, run_dir, snapshot)

