"""Replay a whole request log, in which reads see what earlier writes stored.

Writes are applied in bulk first. No route deletes anything, so what a read finds
is a matter of counting: the rows of its list that were there at the start, and
those that calls with a smaller `seq` created. All lists are counted in one pass
over their rows and the reads, ordered by list, key and `seq`.
"""

from __future__ import annotations

import datetime as dt
import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.functions.text import email_normalized, strip_unicode
from rolodex.model import Directory
from rolodex.operators.keys import running_totals
from rolodex.operators.lookups import city_rows
from rolodex.operators.requests import WriteResult, apply_writes
from rolodex.plans.replay import answered
from rolodex.runtime import cache_scope
from rolodex.sources.requests import parse_reads

#: Stands for the time before the first call.
START = -(2**63)
#: Status that a rejected write answers, by reason.
REJECTED = {"invalid": 422, "email_mismatch": 400, "unknown_state": 400, "contact_not_found": 404}


def _rows(name: str, df: DataFrame, key: Column | None = None) -> DataFrame:
    """Rows (list, key, seq) of one list, from rows with the `seq` that created them."""
    return df.select(F.lit(name).alias("list"), (F.lit("") if key is None else key).alias("key"), "seq").where("key is not null")


def _listed_rows(start: Directory, final: Directory, new_phones: DataFrame, last_ids: dict[str, int]) -> DataFrame:
    """(list, key, seq): each row of each list that a call can ask for, and the call that created it."""

    def born(df: DataFrame, id_col: str) -> DataFrame:
        last = last_ids[id_col]
        return df.withColumn("seq", F.when(F.col(id_col) > last, F.col(id_col) - last).otherwise(F.lit(START)))

    contacts, cities = born(final.contacts, "contact_id"), born(city_rows(final), "city_id")
    emails = final.contacts.select("contact_id", "email")
    phones = start.phones.select("contact_id", F.lit(START).alias("seq")).unionByName(new_phones.select("contact_id", F.col("first_seq").alias("seq")))
    return functools.reduce(DataFrame.unionByName, [
        _rows("contacts", contacts),
        _rows("email", contacts, F.col("email")),
        _rows("states", born(final.states, "state_id")),
        _rows("cities", cities),
        _rows("cities of", cities, F.upper("state_code")),
        _rows("phones", phones.join(emails, "contact_id"), F.col("email")),
    ])


def _asked(reads: DataFrame) -> DataFrame:
    """Parsed read calls with the list and key that each names."""
    email = email_normalized(strip_unicode("path_email"))
    route, by_state = F.col("route"), (F.col("path") == "/cities") & F.col("state_param").isNotNull()
    name = (
        F.when(route == "GET /contacts", "contacts").when(route == "GET /states", "states")
        .when(by_state, "cities of").when(route == "GET /cities", "cities")
        .when(route == "GET /phones/{email}", "phones").otherwise("email")
    )
    key = F.when(by_state, F.upper("state_param")).when(F.col("path_email").isNotNull(), email)
    return reads.withColumns({"list": name, "key": F.coalesce(key, F.lit(""))})


def _answers(reads: DataFrame, rows: DataFrame) -> DataFrame:
    """Status and items of each read, from the rows of its list that earlier calls or the start had stored."""
    asked = _asked(reads)
    rows = rows.join(asked.select("list", "key").distinct(), ["list", "key"], "left_semi")
    counted = rows.groupBy("list", "key", "seq").agg(F.count(F.lit(1)).alias("n")).withColumn("read", F.lit(False))
    both = counted.unionByName(asked.select("list", "key", "seq", F.lit(0).cast("long").alias("n"), F.lit(True).alias("read")))
    listed = running_totals(both, ["list", "key"], "seq", "n", "listed").where("read").select("seq", "listed")
    return answered(asked.join(listed, "seq"))


def replay_api_log(spark: SparkSession, api_calls: DataFrame, start: Directory, run_dir: str, run_ts: dt.datetime) -> DataFrame:
    """What each call of the log answered, had they been made one at a time in `seq` order.

    Returns (seq, route, status, reason, items), one row per call. `run_dir`, a new
    folder, then holds the eight final tables in `tables` and seq and reason of each
    rejected write in `rejected`.
    """
    with cache_scope():
        done: WriteResult = apply_writes(api_calls, start, run_ts)
        done.directory.write(os.path.join(run_dir, "tables"))
        done.outcomes.write.parquet(os.path.join(run_dir, "outcomes"))
        done.new_phones.write.parquet(os.path.join(run_dir, "new-phones"))
    outcomes = spark.read.schema(done.outcomes.schema).parquet(os.path.join(run_dir, "outcomes"))
    outcomes.where("reason is not null").select("seq", "reason").write.parquet(os.path.join(run_dir, "rejected"))
    new_phones = spark.read.schema(done.new_phones.schema).parquet(os.path.join(run_dir, "new-phones"))
    final = Directory.read(spark, os.path.join(run_dir, "tables"))
    reads = _answers(parse_reads(api_calls), _listed_rows(start, final, new_phones, done.last_ids))
    refused = functools.reduce(lambda so_far, r: so_far.when(F.col("reason") == r, REJECTED[r]), REJECTED, F)
    applied = F.when(F.col("route").startswith("PUT"), 200).otherwise(201)
    writes = outcomes.select(
        "seq", "route", refused.otherwise(applied).alias("status"), "reason", F.col("reason").isNull().cast("long").alias("items")
    )
    return writes.unionByName(reads.withColumn("reason", F.lit(None).cast("string")))
