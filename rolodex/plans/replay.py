"""Request-log jobs: replay every write call, and answer every read call in bulk."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodex.functions.text import email_ok, is_state_code, strip_unicode
from rolodex.model import Directory
from rolodex.operators import lookups
from rolodex.operators.requests import WriteResult, apply_writes
from rolodex.runtime import cache_scope
from rolodex.sources.requests import parse_reads

DONE_MARKER = "_APPLIED"
READ_ROUTES = [
    "GET /contacts", "GET /contacts/{email}", "GET /states", "GET /cities", "GET /addresses/{email}", "GET /phones/{email}",
]
#: Results of write calls with one row for each key that they touched.
CHANGES = ["companies", "departments", "states", "cities", "contacts", "addresses", "phones"]


def apply_routes(
    api_calls: DataFrame, start: Directory, run_dir: str, run_ts: dt.datetime, result: str, tables: list[str]
) -> DataFrame:
    """Apply the write calls to `start` and return `result`, a field of WriteResult, as written.

    `run_dir`, a new folder, then holds the result in `result`, the new `tables`
    in `tables`, and seq and reason of each refused call in `rejected`.
    """
    spark = api_calls.sparkSession
    with cache_scope():
        done = apply_writes(api_calls, start, run_ts)
        for name in tables:
            done.directory.table(name).write.parquet(os.path.join(run_dir, "tables", f"{name}.parquet"))
        done.rejected().write.parquet(os.path.join(run_dir, "rejected"))
        rows = getattr(done, result)
        rows.write.parquet(os.path.join(run_dir, "result"))
    return spark.read.schema(rows.schema).parquet(os.path.join(run_dir, "result"))


def replay_api_writes(
    spark: SparkSession, api_calls: DataFrame, start: Directory, run_dir: str, run_ts: dt.datetime
) -> tuple[Directory, DataFrame]:
    """Apply all write calls to `start`; write the eight tables, the outcomes and the changed keys under `run_dir`.

    The result is written once; a rerun over the same `run_dir` after a stop
    reads the finished result instead of applying the calls again.
    """
    tables_dir = os.path.join(run_dir, "tables")
    outcomes_dir = os.path.join(run_dir, "outcomes.parquet")
    marker = os.path.join(run_dir, DONE_MARKER)
    if not _exists(spark, marker):
        with cache_scope():
            result: WriteResult = apply_writes(api_calls, start, run_ts)
            result.outcomes.write.mode("overwrite").parquet(outcomes_dir)
            for name in CHANGES:
                getattr(result, name).write.mode("overwrite").parquet(os.path.join(run_dir, "changes", name))
            result.directory.write(_fresh(spark, tables_dir))
            _touch(spark, marker)
    return Directory.read(spark, _latest(spark, tables_dir)), spark.read.parquet(outcomes_dir)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def _fresh(spark: SparkSession, tables_dir: str) -> str:
    """A new attempt folder, so a write interrupted halfway is never mixed with a later one."""
    fs, p = _fs(spark, tables_dir)
    n = len(fs.listStatus(p)) if fs.exists(p) else 0
    return os.path.join(tables_dir, f"attempt-{n:04d}")


def _latest(spark: SparkSession, tables_dir: str) -> str:
    fs, p = _fs(spark, tables_dir)
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    return os.path.join(tables_dir, names[-1])


def answered(reads: DataFrame) -> DataFrame:
    """(seq, route, status, items) of parsed read calls with `listed`, the length of the list or number of contacts that each names."""
    one_contact = F.col("route").isin("GET /contacts/{email}", "GET /addresses/{email}")
    bad_email = (one_contact | (F.col("route") == "GET /phones/{email}")) & ~email_ok(strip_unicode("path_email"))
    bad_state = (F.col("path") == "/cities") & F.col("state_param").isNotNull() & ~is_state_code("state_param")
    listing = F.col("path") == "/contacts"
    pages = lookups.parse_page(reads.filter(listing)).select("seq", F.col("reason").alias("page_reason"), "limit", "offset")
    known = F.col("route").isin(*READ_ROUTES)
    status = (
        F.when(~known, F.lit(404))
        .when(bad_email | bad_state | (F.col("page_reason") == "not_integer"), F.lit(422))
        .when(F.col("page_reason") == "negative", F.lit(500))
        .when(one_contact & (F.col("listed") == 0), F.lit(404))
        .otherwise(F.lit(200))
    )
    page_items = F.greatest(
        F.lit(0).cast("decimal(38,0)"),
        F.least(F.col("limit"), F.col("listed").cast("decimal(38,0)") - F.col("offset")),
    ).cast("long")
    items = (
        F.when(status != 200, F.lit(0)).when(listing, page_items)
        .when(one_contact, F.lit(1)).otherwise(F.col("listed"))
    )
    return reads.join(pages, "seq", "left").select("seq", "route", status.cast("int").alias("status"), items.cast("long").alias("items"))


def answer_api_reads(d: Directory, api_calls: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Status and item count of every read call, plus each listing's answer rows by route.

    The lists of all states and all cities are the same for each call, so they
    are answered once; `listing_calls` names the list that each such call gets.
    """
    reads = parse_reads(api_calls)
    is_cities = F.col("path") == "/cities"
    listing = F.col("path") == "/contacts"
    contacts_rows, _ = lookups.get_contacts(d, reads.filter(F.col("route") == "GET /contacts/{email}"))
    address_rows, _ = lookups.get_addresses(d, reads.filter(F.col("route") == "GET /addresses/{email}"))
    city_calls = reads.filter(is_cities & F.col("state_param").isNotNull())
    by_state_rows, _ = lookups.list_cities_by_state(d, city_calls)
    phone_rows, _ = lookups.list_phones(d, reads.filter(F.col("route") == "GET /phones/{email}"))
    found = contacts_rows.select("seq", "found").unionByName(address_rows.select("seq", "found"))
    counts = (
        by_state_rows.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
        .unionByName(phone_rows.groupBy("seq").agg(F.count(F.lit(1)).alias("n")))
    )
    n_contacts = d.contacts.count()
    n_states = d.states.count()
    n_cities = lookups.city_rows(d).count()
    listed = (
        F.when(listing, F.lit(n_contacts))
        .when(F.col("route") == "GET /states", F.lit(n_states))
        .when(is_cities & F.col("state_param").isNull(), F.lit(n_cities))
        .when(F.col("found"), F.lit(1))
        .otherwise(F.coalesce(F.col("n"), F.lit(0)))
    )
    answers = answered(reads.join(found, "seq", "left").join(counts, "seq", "left").withColumn("listed", listed))
    whole_list = F.when(F.col("route") == "GET /states", "states").when(is_cities & F.col("state_param").isNull(), "cities")
    page_rows, _ = lookups.list_contacts(d, reads.filter(listing))
    rows = {
        "contacts_pages": page_rows,
        "contacts": contacts_rows,
        "addresses": address_rows,
        "cities_by_state": by_state_rows,
        "phones": phone_rows,
        "states": lookups.list_states(d),
        "cities": lookups.list_cities(d),
        "listing_calls": reads.select("seq", whole_list.alias("listing")).where("listing is not null"),
    }
    return answers, rows


def write_answers(rows: dict[str, DataFrame], folder: str) -> None:
    """Write each route's answer rows as JSON Lines, NULL fields kept as null."""
    for name, df in rows.items():
        df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")).write.text(
            os.path.join(folder, name)
        )
