"""Many staging loads merged at once: every version that the rows of a directory have while loads are applied in turn.

Loads never delete, so a row lives from the load that first names its key, and the
last load that wrote to it decides its values. Each version is one row with the loads
`since` which and `until` which it holds. The directory after any load is then a filter,
and the work grows with the rows, not with the number of loads.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolodex.functions.text import has_text, is_clean_state, null_if_empty
from rolodex.model import ID_COLUMNS, TABLE_SCHEMAS, TABLES, Directory
from rolodex.operators.cleanse import distinct_departments, distinct_memberships
from rolodex.operators.keys import join_known, max_id, rank_rows
from rolodex.operators.load import PHONE_KINDS, ids_by_name, state_ids_by_code
from rolodex.runtime import at_once, stored, write_parts

#: `since` of the rows that were there before the first load, and `until` of those that no load replaces.
START, NEVER = -1, 2**62


def _kept(table: DataFrame) -> DataFrame:
    return table.withColumn("since", F.lit(START).cast("long"))


def _new_rows(table: DataFrame, name: str, asked: DataFrame, key: list[str]) -> DataFrame:
    """A row with an id for each key of `asked` (key, step) that the table lacks, `since` the first load that asks for it."""
    new = asked.groupBy(*key).agg(F.min("step").alias("since")).join(table.select(*key), key, "left_anti")
    return rank_rows(new, ["since", *[F.col(k).asc_nulls_last() for k in key]], ID_COLUMNS[name], max_id(table, ID_COLUMNS[name]))


def _ended(versions: DataFrame, key: list[str]) -> DataFrame:
    """The versions with `until`: the next load that wrote to the same key. Keys may repeat."""
    later = Window.partitionBy(*key).orderBy("since").rangeBetween(1, Window.unboundedFollowing)
    return versions.withColumn("until", F.coalesce(F.min("since").over(later), F.lit(NEVER)))


def _overwritten(table: DataFrame, writes: DataFrame, key: list[str]) -> DataFrame:
    """The versions of a table's rows under `writes`, which add the keys that it lacks."""
    return _ended(_kept(table).unionByName(writes.join(table.select(*key), key, "left")), key)


def write_versions(start: Directory, rows: DataFrame, survivors: DataFrame, loads: DataFrame, folder: str) -> None:
    """Merge accepted loads into `start` in the order of `step` and write all versions of the eight tables to `folder`.

    In each table, the rows that a load wrote are a partition of their own.

    `rows` holds the loads' staging rows and `survivors` their survivors, both with
    `step`; `loads` has (step, at), the time of each load. Ids are those that the loads
    would give out one after another.
    """

    def places() -> tuple[DataFrame, DataFrame]:
        codes = survivors.where(is_clean_state("state")).select(F.col("state").alias("code"), "step")
        states = stored(_kept(start.states).unionByName(_new_rows(start.states, "states", codes, ["code"]).withColumn("name", F.col("code"))), "states")
        named = survivors.where(has_text("city")).select(F.col("city").alias("name"), F.col("state").alias("code"), "step")
        named = named.join(state_ids_by_code(states), "code")
        return states, stored(_kept(start.cities).unionByName(_new_rows(start.cities, "cities", named, ["name", "state_id"])), "cities")

    def names(table: str, asked: DataFrame) -> DataFrame:
        old = start.table(table)
        return stored(_kept(old).unionByName(_new_rows(old, table, asked, ["name"])), table)

    def people() -> DataFrame:
        new = _new_rows(start.contacts, "contacts", survivors.select("email", "step"), ["email"])
        new = new.join(F.broadcast(loads.select(F.col("step").alias("since"), F.col("at").alias("created_at"))), "since")
        return stored(_kept(start.contacts.select("contact_id", "email", "created_at")).unionByName(new).withColumnRenamed("since", "born"), "people")

    companies_named = survivors.where(has_text("company_name")).select(F.col("company_name").alias("name"), "step")
    (states, cities), companies, departments, known = at_once(
        places, lambda: names("companies", companies_named), lambda: names("departments", distinct_departments(rows, "step")), people,
    )

    # What each load writes about each person. Names and places are only added, so the last tables find what the load found.
    placed = cities.join(states.select("state_id", F.col("code").alias("state")), "state_id").groupBy(F.col("name").alias("city"), "state")
    found = survivors.join(placed.agg(F.min("city_id").alias("city_id")), ["city", "state"], "left")
    found = join_known(found, ids_by_name(companies, "company_id").withColumnRenamed("name", "company_name"), "company_name", "email")
    found = join_known(found, ids_by_name(departments, "department_id").withColumnRenamed("name", "department"), "department", "email")
    found = found.withColumns({id_col: F.when(has_text(c), F.col(id_col)) for c, id_col in (("company_name", "company_id"), ("department", "department_id"))})
    found = found.join(F.broadcast(loads), "step").withColumnsRenamed({"step": "since", "at": "updated_at"})
    found = stored(found.join(known, "email"), "written")

    columns = {name: [*TABLE_SCHEMAS[name].names, "since"] for name in TABLES}
    contacts = _kept(start.contacts).withColumn("born", F.col("since")).unionByName(found.select(*columns["contacts"], "born"))
    addresses = found.withColumns({c: null_if_empty(c) for c in ("address", "zip")}).select(*columns["addresses"])
    kinds = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("number")) for c, kind in PHONE_KINDS]))
    phones = found.select("contact_id", "since", kinds).where(has_text("number"))
    links = (
        distinct_memberships(rows, "step").join(known.select("contact_id", "born", F.lower("email").alias("email_key")), "email_key").where("born <= step")
        .join(departments.select("department_id", F.col("name").alias("department")), "department")
        .groupBy("contact_id", "department_id").agg(F.min("step").alias("since"))
        .join(start.memberships, ["contact_id", "department_id"], "left_anti")
    )
    lasting = {"states": states, "cities": cities, "companies": companies, "departments": departments, "memberships": _kept(start.memberships).unionByName(links)}
    versions = {name: df.withColumn("until", F.lit(NEVER)) for name, df in lasting.items()} | {
        "contacts": _ended(contacts, ["contact_id"]),
        "addresses": _overwritten(start.addresses, addresses, ["contact_id"]),
        "phones": _overwritten(start.phones, phones, ["contact_id", "kind"]),
    }
    at_once(*[functools.partial(write_parts, df, "since", os.path.join(folder, f"{name}.parquet")) for name, df in versions.items()])
