"""Erases removed people from the raw tables, so that no later load or replay brings them back."""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.functions.text import strip_unicode
from rolodex.operators.keys import join_known
from rolodex.runtime import at_once, stored
from rolodex.sources.csv_upload import csv_scan, without_records
from rolodex.sources.requests import parse_writes, with_routes


def _compared(email: str) -> Column:
    """The email as it is compared here: stripped and lower-cased, NULL if nothing is left."""
    return F.nullif(F.lower(strip_unicode(email)), F.lit("")).alias("forgotten")


def forgotten_emails(removals: DataFrame, contacts: DataFrame) -> DataFrame:
    """The emails of removed contacts that no remaining contact has, as a column `forgotten`."""
    removed = removals.where("entity = 'contact'").select(F.col("entity_id").alias("contact_id"), F.lit(True).alias("removed")).distinct()
    owners = contacts.select("contact_id", _compared("email")).where("forgotten IS NOT NULL").join(removed, "contact_id", "left")
    return owners.groupBy("forgotten").agg(F.every(F.coalesce("removed", F.lit(False))).alias("all")).where("all").select("forgotten")


def forget_contacts(
    spark: SparkSession, rows: DataFrame, csv_lines: DataFrame, api_calls: DataFrame, removals: DataFrame, contacts: DataFrame, folder: str
) -> DataFrame:
    """Write the raw tables without the people whose contact was removed; returns what was erased per email.

    `folder` gets contact_rows, csv_lines and api_calls as they were but for the erased
    rows, records and calls, and `refused`: the uploads that cannot be read as records.
    They are kept whole and may still name someone. A call is erased if its body or its
    path names a forgotten email. The result has one row per forgotten email with the
    number of staging rows, upload records and calls that named it.
    """
    gone = stored(forgotten_emails(removals, contacts), "forgotten")
    accepted, refused = csv_scan(csv_lines)
    records = stored(accepted.select("file_name", "record_no", _compared("email")).join(gone, "forgotten"), "erased-records")
    named = parse_writes(api_calls).select("seq", _compared("email")).unionByName(
        with_routes(api_calls).select("seq", _compared("path_email"))
    )
    calls = stored(named.distinct().join(gone, "forgotten"), "erased-calls")

    # Rows without an email match nothing; join_known keeps them from meeting in one task.
    marked = rows.withColumn("forgotten", _compared("email"))
    kept = join_known(marked, gone.withColumn("_gone", F.lit(True)), "forgotten", "line_no").where("_gone IS NULL").select(rows.columns)
    at_once(
        lambda: kept.write.parquet(os.path.join(folder, "contact_rows")),
        lambda: without_records(csv_lines, records).write.parquet(os.path.join(folder, "csv_lines")),
        lambda: api_calls.join(calls.select("seq").distinct(), "seq", "left_anti").select(api_calls.columns)
        .write.parquet(os.path.join(folder, "api_calls")),
        lambda: refused.write.parquet(os.path.join(folder, "refused")),
    )

    found = {"staging_rows": marked.join(gone, "forgotten", "left_semi"), "upload_records": records, "calls": calls}
    hits = [t.select("forgotten", F.lit(kind).alias("kind")) for kind, t in found.items()]
    every = functools.reduce(DataFrame.unionByName, hits, gone.withColumn("kind", F.lit("")))
    report = every.groupBy(F.col("forgotten").alias("email")).agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in found])
    return stored(report, "forgotten-report")
