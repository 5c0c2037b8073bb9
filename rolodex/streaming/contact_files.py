"""Continuous CSV ingest: uploads landing in a folder, applied as they arrive.

Each landing file holds the `csv_lines` rows of one or more uploads. The
stream reads the folder with Structured Streaming, one file per micro-batch,
and `foreachBatch` applies each upload as one staging batch exactly as the
batch ingest does. Exactly-once application rests on two records kept under
the run folder: the stream's checkpoint (which files were read) and the ingest
manifest (which uploads were applied or refused). A micro-batch that is
replayed after a crash skips every upload already in the manifest.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rolodex.model import Directory
from rolodex.plans.ingest import DEFAULT_RUN_TS, apply_uploads, directory_of, read_manifest

CSV_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

_log = logging.getLogger("rolodex.ingest")


def current_state(spark: SparkSession, run_dir: str, snapshot: Directory) -> tuple[Directory, list[dict]]:
    """The directory after the last applied batch of the run (the snapshot if none)."""
    entries = read_manifest(spark, run_dir)
    applied = [e for e in entries if e["status"] == "applied"]
    state = directory_of(spark, applied[-1]) if applied else snapshot
    return state, entries


def stream_contact_files(
    spark: SparkSession, landing_dir: str, snapshot: Directory, run_dir: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS, log=_log.info,
) -> Directory:
    """Apply every upload in `landing_dir` and return the final directory.

    Runs with an available-now trigger: it processes what has landed, in order
    of upload names and with the files of one upload together, and stops; started again with the same `run_dir` it continues where it ended.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        state, entries = current_state(spark, run_dir, snapshot)
        lines = batch.persist()
        done = spark.createDataFrame([(e["batch"],) for e in entries], "file_name string")
        apply_uploads(spark, lines.join(F.broadcast(done), "file_name", "left_anti"), state, run_dir, run_ts, log, first_step=len(entries))
        lines.unpersist()

    stream = (
        spark.readStream.schema(CSV_LINES_SCHEMA)
        .parquet(landing_dir)
        .select("file_name", "line_no", "line")
        .filter(F.col("line").isNotNull())
    )
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", os.path.join(run_dir, "stream-checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_state(spark, run_dir, snapshot)[0]
