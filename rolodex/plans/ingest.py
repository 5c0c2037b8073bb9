"""Bulk ingest jobs: apply staging batches to the directory in order.

A batch is all or nothing. All batches are merged together, with the result that
they have one after another: a large part of the time of a batch applied alone is
the planning of its many small jobs. As an upsert does, each applied batch writes to the
eight tables the rows that it adds or changes, so what is written grows with the batches
and not with their number times the size of the directory. Rows that are replaced stay,
which leaves every state readable: `Directory.read` takes the folder in a batch's report.
The last state is also written as eight plain tables. A manifest row written after that
marks a batch as done, so a restarted run never applies one twice.

Jobs that only ask what the batches did leave out the plain tables, which a later ingest
over the same run folder writes.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import logging
import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.model import STAGING_COLUMNS, Directory, read_versions
from rolodex.operators.integrity import violations_over_time
from rolodex.operators.load import apply_batch
from rolodex.operators.lookups import contacts_flat
from rolodex.operators.profile import CONTACT_COUNT_LABEL, duplicate_emails, staging_count
from rolodex.operators.survivorship import SURVIVORS_SQL, survivors
from rolodex.plans.versions import write_versions
from rolodex.runtime import at_once, remember, stored, write_parts
from rolodex.sources.csv_upload import csv_scan, file_lines

DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

_log = logging.getLogger("rolodex.ingest")


@dataclass
class BatchReport:
    batch: str
    status: str
    staging_rows: int = 0
    duplicate_emails: list = field(default_factory=list)
    reason: str | None = None
    report: str | None = None
    violations: list = field(default_factory=list)
    created: int = 0
    updated: int = 0
    folder: str | None = None
    versions: str | None = None
    run_ts: dt.datetime | None = None


def first_load_directory(rows: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> tuple[Directory, DataFrame]:
    """All rows as one batch into an empty directory; returns (directory, flat view)."""
    spark = rows.sparkSession
    surv = remember(survivors(rows))
    d = apply_batch(Directory.empty(spark), rows, surv, run_ts)
    return d, contacts_flat(d)


def read_manifest(spark: SparkSession, run_dir: str) -> list[dict]:
    path = os.path.join(run_dir, "manifest")
    try:
        done = spark.read.json(path).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    # A batch has a second entry if its tables were written after the merge was noted.
    entries = {r["step"]: r.asDict() for r in sorted(done, key=lambda r: (r["step"], "folder" in r and r["folder"] is not None))}
    return list(entries.values())


def _write_manifest(spark: SparkSession, run_dir: str, entries: list[dict]) -> None:
    df = spark.createDataFrame([json.dumps(e) for e in entries], "string").toDF("value")
    df.coalesce(1).write.mode("append").text(os.path.join(run_dir, "manifest"))


def _state(entry: dict) -> str:
    return f"{entry['versions']}@v{entry['step']}"


def directory_of(spark: SparkSession, entry: dict) -> Directory:
    """The directory after an applied batch of the manifest."""
    return Directory.read(spark, entry.get("folder") or _state(entry))


def _write_last(spark: SparkSession, run_dir: str, entries: list[dict]) -> None:
    """Note in each applied batch's entry where its state is read, and write the last one as eight plain tables."""
    applied = [entry for entry in entries if entry["status"] == "applied"]
    for entry in applied:
        entry["folder"] = _state(entry)
    if applied:
        # A new folder for each attempt: one that stopped halfway is never read or written again.
        folder = os.path.join(run_dir, f"step-{applied[-1]['step']:06d}-{uuid.uuid4().hex}")
        directory_of(spark, applied[-1]).write(folder)
        applied[-1]["folder"] = folder


def apply_batches(
    spark: SparkSession,
    start: Directory,
    batches: list[tuple[str, DataFrame, dt.datetime]],
    run_dir: str,
    log=_log.info,
) -> tuple[Directory, list[BatchReport]]:
    """Apply batches (name, staging rows, run_ts) in the given order from `start`, as `apply_staged` does."""
    rows = [rows.select(*STAGING_COLUMNS, F.lit(name).alias("batch")) for name, rows, _ in batches]
    staged = functools.reduce(DataFrame.unionByName, rows)
    return apply_staged(spark, start, staged, [(name, run_ts, None) for name, _, run_ts in batches], run_dir, log)


def _profiles(staged: DataFrame, chosen: DataFrame) -> dict[int, dict]:
    """By step: number of rows, most repeated emails, and why the batch is refused if it is."""
    nameless = chosen.where("first_name is null or last_name is null").groupBy("step").agg(F.min("email").alias("email"))
    counts, repeated, refused = at_once(staging_count(staged, "step").collect, duplicate_emails(staged, "step").collect, nameless.collect)
    out = {r["step"]: {"staging_rows": r["staging_rows"], "duplicate_emails": []} for r in counts}
    for r in sorted(repeated, key=lambda r: r["position"]):
        out[r["step"]]["duplicate_emails"].append((r["position"], r["email"], r["c"]))
    for r in refused:
        out[r["step"]]["reason"] = f"survivor without first or last name: {r['email']!r}"
    return out


def apply_staged(
    spark: SparkSession,
    start: Directory,
    staged: DataFrame,
    batches: list[tuple[str, dt.datetime | None, str | None]],
    run_dir: str,
    log=_log.info,
    first_step: int = 0,
    write_tables: bool = True,
) -> tuple[Directory, list[BatchReport]]:
    """Apply batches in the given order from `start`, resuming a stopped run in `run_dir`.

    `staged` has the staging columns and `batch`. Each batch is (name, run_ts,
    reason); a reason stands for a batch refused before staging. A refused batch
    changes nothing and is recorded; later batches still apply. Without `write_tables`
    the last state is not written as plain tables.
    """
    manifest = read_manifest(spark, run_dir)
    unwritten = [m for m in manifest if m["status"] == "applied" and not m.get("folder")] if write_tables else []
    if unwritten:
        _write_last(spark, run_dir, unwritten)
        _write_manifest(spark, run_dir, unwritten)
    done = {m["batch"]: m for m in manifest}
    reports, todo, last = {}, [], None
    for step, (name, run_ts, reason) in enumerate(batches, start=first_step):
        if name not in done:
            todo.append((step, name, run_ts, reason))
            continue
        entry = done[name]
        if entry["status"] == "applied":
            last = entry
        reports[step] = BatchReport(
            name, entry["status"] + " (resumed)", entry.get("staging_rows") or 0, entry.get("duplicate_emails") or [], entry.get("reason"), entry.get("report"),
            created=entry.get("created") or 0, updated=entry.get("updated") or 0, folder=entry.get("folder"), versions=entry.get("versions"), run_ts=run_ts,
        )
    current = start if last is None else directory_of(spark, last)
    if not todo:
        return current, [reports[step] for step in sorted(reports)]

    steps = spark.createDataFrame([(step, name, at) for step, name, at, reason in todo if reason is None], "step long, batch string, at timestamp")
    staged = stored(staged.join(F.broadcast(steps.select("step", "batch")), "batch").select("step", *STAGING_COLUMNS), "staged")
    chosen = survivors(staged.withColumnRenamed("step", "load_id"), per_load=True).withColumnRenamed("load_id", "step")
    chosen = stored(chosen, "survivors")
    profiles = _profiles(staged, chosen)
    refused = [step for step, profile in profiles.items() if "reason" in profile]
    accepted = ~F.col("step").isin(refused)
    versions_dir = os.path.join(run_dir, f"versions-{uuid.uuid4().hex}")
    write_versions(current, staged.where(accepted), chosen.where(accepted), steps.select("step", "at"), versions_dir)
    versions = read_versions(spark, versions_dir)

    changes = versions["contacts"].where("since >= 0").groupBy("since").agg(
        F.count_if(F.col("born") == F.col("since")).alias("created"), F.count_if(F.col("born") < F.col("since")).alias("updated")
    )
    changes, found, contacts = at_once(changes.collect, violations_over_time(versions, todo[0][0], todo[-1][0]).collect, current.contacts.count)
    changes, violations = {r["since"]: r for r in changes}, {}
    for r in found:
        violations.setdefault(r["step"], []).append(tuple(r)[1:])

    entries = []
    for step, name, run_ts, reason in todo:
        profile = profiles.get(step, {"staging_rows": 0, "duplicate_emails": []})
        reason = reason or profile.get("reason")
        report = reports[step] = BatchReport(name, "refused" if reason else "applied", run_ts=run_ts, reason=reason, **{k: profile[k] for k in ("staging_rows", "duplicate_emails")})
        if not reason:
            report.versions, report.violations = versions_dir, violations.get(step, [])
            if step in changes:
                report.created, report.updated = changes[step]["created"], changes[step]["updated"]
        contacts += report.created
        report.report = f"{CONTACT_COUNT_LABEL}{contacts}"
        entries.append({"step": step, "batch": name} | {
            k: getattr(report, k) for k in ("status", "reason", "staging_rows", "duplicate_emails", "report", "created", "updated", "folder", "versions")
        })
    if write_tables:
        _write_last(spark, run_dir, entries)
    _write_manifest(spark, run_dir, entries)
    for entry in entries:
        report = reports[entry["step"]]
        report.folder = entry["folder"]
        if not report.reason:
            last = entry
        log(f"{report.batch}: staging_rows={report.staging_rows} duplicate_emails={report.duplicate_emails}")
        if report.reason:
            log(f"{report.batch}: refused: {report.reason}")
        if report.violations:
            log(f"{report.batch}: integrity violations: {report.violations}")
        log(f"{report.batch}: {report.report}")
    return start if last is None else directory_of(spark, last), [reports[step] for step in sorted(reports)]


def ingest_staging_loads(
    spark: SparkSession, contact_rows: DataFrame, snapshot: Directory, run_dir: str, log=_log.info, write_tables: bool = True
) -> tuple[Directory, list[BatchReport]]:
    """Apply every load of the staging export once, in arrival order (ties by load id), to the snapshot.

    A load delivered twice repeats every (load_id, line_no); one copy of each
    line is kept. Only the list of loads reaches the driver. `write_tables` is that of `apply_staged`.
    """
    name = F.concat(F.lit("load-"), F.col("load_id"))
    loads = (
        contact_rows.groupBy("load_id").agg(F.min("received_at").alias("received_at"))
        .orderBy("received_at", "load_id").select(name.alias("batch"), "received_at").collect()
    )
    staged = contact_rows.dropDuplicates(["load_id", "line_no"]).withColumn("batch", name)
    return apply_staged(spark, snapshot, staged, [(r["batch"], r["received_at"], None) for r in loads], run_dir, log, write_tables=write_tables)


def apply_uploads(
    spark: SparkSession, csv_lines: DataFrame, start: Directory, run_dir: str, run_ts: dt.datetime, log=_log.info, first_step: int = 0,
) -> tuple[Directory, list[BatchReport]]:
    """Each upload as one batch in file name order; files with a bad record are refused whole.

    The records of every accepted file are first written as its staging table, which
    is kept in `staging` under the run folder even when the batch is then refused.
    """
    rows, refused = csv_scan(csv_lines)
    reasons = {
        r["file_name"]: f"record {r['record_no']} at line {r['line_no']} has {r['n_fields']} fields, not {len(STAGING_COLUMNS)}"
        for r in refused.collect()
    }
    files = sorted(r["file_name"] for r in csv_lines.select("file_name").distinct().collect())
    staging = os.path.join(run_dir, "staging", uuid.uuid4().hex)
    write_parts(rows, "file_name", staging)
    staged = spark.read.schema(rows.schema).parquet(staging)  # there is no file if all uploads are refused
    batches = [(name, run_ts, reasons.get(name)) for name in files]
    return apply_staged(spark, start, staged.withColumnRenamed("file_name", "batch"), batches, run_dir, log, first_step)


def ingest_csv_files(
    spark: SparkSession, csv_lines: DataFrame, snapshot: Directory, run_dir: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS, log=_log.info,
) -> tuple[Directory, list[BatchReport]]:
    """Apply each CSV upload as one batch, in file name order, to the snapshot."""
    return apply_uploads(spark, csv_lines, snapshot, run_dir, run_ts, log)


def replace_directory(
    spark: SparkSession, uploads: str, run_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, log=_log.info
) -> tuple[Directory, list[BatchReport]]:
    """A new directory from the CSV files in the folder `uploads` alone, with ids from 1.

    The files load in name order, each as one batch. The reports, also kept in the
    run's manifest, name the refused files and why. Nothing of an earlier directory
    remains in the new one, whose eight tables lie in the last applied batch's folder.
    """
    lines = stored(file_lines(spark, uploads), "uploaded-lines")
    return ingest_csv_files(spark, lines, Directory.empty(spark), run_dir, run_ts, log)


# Reference SQL (DuckDB): the flat directory after loading all staging rows into an
# empty directory, written directly from the survivors; empty when the load is refused.

FIRST_LOAD_DIRECTORY_SQL = f"""
WITH s AS ({SURVIVORS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY email) AS contact_id FROM s),
f AS (
  SELECT *, regexp_full_match(state, '[A-Z]{{2}}') AND city IS NOT NULL AND city <> '' AS located FROM r
)
SELECT CAST(contact_id AS BIGINT) AS contact_id, first_name, last_name, email,
       nullif(company_name, '') AS company, department,
       nullif(address, '') AS address, nullif(zip, '') AS zip,
       CASE WHEN located THEN city END AS city,
       CASE WHEN located THEN state END AS state
FROM f
WHERE NOT EXISTS (SELECT 1 FROM s WHERE first_name IS NULL OR last_name IS NULL)
"""
