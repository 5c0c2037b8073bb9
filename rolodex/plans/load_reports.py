"""What staging loads did to the directory: a report of each, the versions of each contact, and refusals foreseen."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rolodex.model import Directory, read_versions
from rolodex.operators.lookups import FLAT_COLUMNS, contacts_flat
from rolodex.operators.survivorship import survivors
from rolodex.plans.ingest import ingest_staging_loads
from rolodex.sources.csv_upload import csv_scan

_REPORT = "load_id long, position long, staging_rows long, applied boolean, created long, updated long, report string"


def load_reports(spark: SparkSession, contact_rows: DataFrame, snapshot: Directory, run_dir: str) -> DataFrame:
    """Apply every staging load to the snapshot and report each, refused ones included.

    Returns (load_id, position, staging_rows, applied, created, updated, report): the
    load's place in the order of application, its rows, the contacts it added and
    overwrote, and the count of contacts after it. `run_dir` keeps the report in
    `reports`, the most repeated emails of each load in `duplicate_emails`, and the
    merged versions of all rows, but no copy of the directory for each load.
    """
    _, reports = ingest_staging_loads(spark, contact_rows, snapshot, run_dir, write_tables=False)
    ids = [int(r.batch.removeprefix("load-")) for r in reports]
    rows = [
        (load, position, r.staging_rows, r.status.startswith("applied"), r.created, r.updated, r.report)
        for position, (load, r) in enumerate(zip(ids, reports), 1)
    ]
    repeated = [(load, int(position), email, int(n)) for load, r in zip(ids, reports) for position, email, n in r.duplicate_emails]
    spark.createDataFrame(repeated, "load_id long, position int, email string, c long").write.parquet(os.path.join(run_dir, "duplicate_emails"))
    spark.createDataFrame(rows, _REPORT).write.parquet(os.path.join(run_dir, "reports"))
    return spark.read.schema(_REPORT).parquet(os.path.join(run_dir, "reports"))


def contact_history(spark: SparkSession, contact_rows: DataFrame, snapshot: Directory, run_dir: str) -> DataFrame:
    """Every version that each contact had while the staging loads were applied to the snapshot.

    Returns (contact_id, version, load_id, valid_from, valid_to) and the columns of
    the flat view. Version 1 is the contact at the start, valid since its last update,
    or as a load created it; a load that leaves another value in any column adds one.
    The last version has no end.

    Loads add companies, departments, cities and states but never rename them, so one
    flat view over the contacts and addresses that the loads wrote, each with its load,
    needs the last names only.
    """
    final, reports = ingest_staging_loads(spark, contact_rows, snapshot, run_dir, write_tables=False)
    applied = [(step, int(r.batch.removeprefix("load-")), r.run_ts, r.versions) for step, r in enumerate(reports) if r.versions]
    contacts = snapshot.contacts.withColumn("step", F.lit(-1).cast("long"))
    addresses = snapshot.addresses.withColumn("step", F.lit(-1).cast("long"))
    for folder in sorted({versions for *_, versions in applied}):  # one, unless the run was stopped and resumed
        written = read_versions(spark, folder)
        in_run = F.col("since").isin([step for step, *_, versions in applied if versions == folder])
        contacts = contacts.unionByName(written["contacts"].where(in_run).withColumnRenamed("since", "step").select(contacts.columns))
        addresses = addresses.unionByName(written["addresses"].where(in_run).withColumnRenamed("since", "step").select(addresses.columns))
    loads = spark.createDataFrame([a[:3] for a in applied], "step long, load_id long, at timestamp")

    # Each version of a contact gets an id of its own, so that the flat view can be taken of all at once.
    key = F.struct("contact_id", "step")
    contacts = contacts.join(F.broadcast(loads), "step", "left").withColumn("_state", key)
    flat = contacts_flat(final.replace(contacts=contacts.withColumn("contact_id", F.col("_state")), addresses=addresses.withColumn("contact_id", key)))
    flat = flat.withColumnRenamed("contact_id", "_state").join(contacts.select("_state", "contact_id", "load_id", "at", "updated_at"), "_state")

    # A contact has one row for each load at most.
    in_order = Window.partitionBy("contact_id").orderBy("_state.step")
    values = F.struct(*FLAT_COLUMNS[1:])
    versions = flat.withColumn("_before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("_before")))
    since = F.coalesce("at", "updated_at")
    return versions.select(
        "contact_id", F.row_number().over(in_order).cast("long").alias("version"), "load_id",
        since.alias("valid_from"), F.lead(since).over(in_order).alias("valid_to"), *FLAT_COLUMNS[1:],
    )


def refused_loads(contact_rows: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Which staging loads and uploads an ingest would refuse, without applying any.

    Returns (source, load, refused, reason, nameless), one row per load: `bad_file` for
    an upload with a record of the wrong width, `missing_name` if survivors lack a first
    or last name, and how many do. The survivors of all loads are chosen in one pass.
    """
    name = lambda source, load: F.struct(F.lit(source).alias("source"), F.col(load).cast("string").alias("load"))
    exported = contact_rows.dropDuplicates(["load_id", "line_no"]).withColumn("load_id", name("export", "load_id")).drop("line_no")
    uploaded, bad = csv_scan(csv_lines)
    uploaded = uploaded.withColumn("load_id", name("upload", "file_name"))
    staged = exported.select(uploaded.drop("file_name", "record_no").columns).unionByName(uploaded.drop("file_name", "record_no"))
    lacking = F.col("first_name").isNull() | F.col("last_name").isNull()
    nameless = survivors(staged, per_load=True).where(lacking).groupBy("load_id").agg(F.count(F.lit(1)).alias("nameless"))
    loads = contact_rows.select(name("export", "load_id").alias("load_id")).unionByName(csv_lines.select(name("upload", "file_name").alias("load_id"))).distinct()
    bad = bad.select(name("upload", "file_name").alias("load_id"), F.lit("bad_file").alias("bad"))
    reason = F.coalesce("bad", F.when(F.col("nameless") > 0, F.lit("missing_name")))
    return loads.join(nameless, "load_id", "left").join(bad, "load_id", "left").select(
        "load_id.source", "load_id.load", reason.isNotNull().alias("refused"), reason.alias("reason"),
        F.when(F.col("bad").isNull(), F.coalesce("nameless", F.lit(0))).otherwise(0).cast("long").alias("nameless"),
    )
