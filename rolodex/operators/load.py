"""Bulk-load steps: merge one staging batch's survivors into the directory.

Each step takes the survivors (one cleaned row per email) and the tables the
previous step left, and returns the whole new table. Two merge shapes recur:
insert-missing (anti-join against the existing keys, then union) and upsert
(existing rows whose key matches take the new values, the rest are added).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rolodex.functions.text import has_text, is_clean_state, null_if_empty
from rolodex.model import Directory, conform
from rolodex.operators.cleanse import DISTINCT_DEPARTMENTS_SQL, distinct_departments, distinct_memberships
from rolodex.operators.keys import assign_ids, join_known, max_id
from rolodex.operators.survivorship import SURVIVORS_SQL
from rolodex.runtime import at_once, stored

PHONE_KINDS = [("phone1", "principal"), ("phone2", "alterno")]


class LoadRefused(ValueError):
    """A batch that cannot be applied; nothing of it is written."""


def _insert_missing(table: DataFrame, name: str, candidates: DataFrame, key: list[str], id_col: str) -> DataFrame:
    new = candidates.join(table.select(*key), key, "left_anti")
    new = assign_ids(new, key, id_col, max_id(table, id_col))
    return table.unionByName(conform(new, name))


def load_states(survivors: DataFrame, states: DataFrame) -> DataFrame:
    """Add valid two-capital survivor states, named by their code; existing rows stay."""
    codes = survivors.select(F.col("state").alias("code")).filter(is_clean_state("code")).distinct()
    return _insert_missing(states, "states", codes.withColumn("name", F.col("code")), ["code"], "state_id")


def state_ids_by_code(states: DataFrame) -> DataFrame:
    """Exact code -> smallest state id holding it."""
    return states.groupBy("code").agg(F.min("state_id").alias("state_id"))


def load_cities(survivors: DataFrame, states: DataFrame, cities: DataFrame) -> DataFrame:
    """Add distinct (city, state) pairs of survivors whose state is stored and city non-blank."""
    cand = (
        survivors.filter(has_text("city"))
        .select(F.col("city").alias("name"), F.col("state").alias("code"))
        .join(state_ids_by_code(states), "code", "inner")
        .select("name", "state_id")
        .distinct()
    )
    return _insert_missing(cities, "cities", cand, ["name", "state_id"], "city_id")


def load_companies(survivors: DataFrame, companies: DataFrame) -> DataFrame:
    """Add survivors' non-blank companies; names only on losing rows are not created."""
    cand = survivors.select(F.col("company_name").alias("name")).filter(has_text("name")).distinct()
    return _insert_missing(companies, "companies", cand, ["name"], "company_id")


def load_departments(rows: DataFrame, departments: DataFrame) -> DataFrame:
    """Add every trimmed department of any staging row of the batch."""
    return _insert_missing(departments, "departments", distinct_departments(rows), ["name"], "department_id")


def ids_by_name(table: DataFrame, id_col: str) -> DataFrame:
    """Exact name -> smallest id holding it."""
    return table.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min(id_col).alias(id_col))


def refuse_incomplete_names(survivors: DataFrame) -> None:
    """Refuse the batch if a survivor lacks a first or last name ('' is allowed)."""
    bad = survivors.filter(F.col("first_name").isNull() | F.col("last_name").isNull())
    sample = bad.select("email").limit(1).collect()
    if sample:
        raise LoadRefused(f"survivor without first or last name: {sample[0]['email']!r}")


def merge_contacts(
    survivors: DataFrame, contacts: DataFrame, companies: DataFrame, departments: DataFrame,
    run_ts: dt.datetime, observed: Observation | None = None,
) -> DataFrame:
    """Upsert one contact per survivor on exact email; ids and created_at stay.

    `observed` then counts the rows `created` and `updated` while the result is first written.
    """
    ts = F.lit(run_ts).cast("timestamp")
    comp = ids_by_name(companies, "company_id").withColumnRenamed("name", "company_name")
    dept = ids_by_name(departments, "department_id").withColumnRenamed("name", "department")
    src = (
        join_known(join_known(survivors, comp, "company_name", "email"), dept, "department", "email")
        .select(
            "email", "first_name", "last_name",
            F.when(has_text("company_name"), F.col("company_id")).alias("company_id"),
            F.when(has_text("department"), F.col("department_id")).alias("department_id"),
        )
    )
    s = src.alias("s")
    o = contacts.alias("o")
    matched = F.col("s.email").isNotNull()
    updated = o.join(s, F.col("o.email") == F.col("s.email"), "left").select(
        F.col("o.contact_id").alias("contact_id"),
        *[F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
          for c in ("first_name", "last_name")],
        F.col("o.email").alias("email"),
        *[F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
          for c in ("company_id", "department_id")],
        F.col("o.created_at").alias("created_at"),
        F.when(matched, ts).otherwise(F.col("o.updated_at")).alias("updated_at"),
        F.when(matched, "updated").alias("_change"),
    )
    new = src.join(contacts.select("email"), "email", "left_anti")
    new = assign_ids(new, ["email"], "contact_id", max_id(contacts, "contact_id"))
    new = new.withColumns({"created_at": ts, "updated_at": ts, "_change": F.lit("created")})
    merged = updated.unionByName(new.select(updated.columns))
    if observed is not None:
        merged = merged.observe(observed, *[F.count_if(F.col("_change") == c).alias(c) for c in ("created", "updated")])
    return conform(merged, "contacts")


def contact_ids_by_email(contacts: DataFrame) -> DataFrame:
    return contacts.select("contact_id", "email")


def merge_addresses(
    survivors: DataFrame, contacts: DataFrame, states: DataFrame, cities: DataFrame, addresses: DataFrame,
) -> DataFrame:
    """One address per contact matching a survivor's exact email; all three fields overwrite."""
    city_lookup = (
        cities.join(states.select("state_id", "code"), "state_id", "inner")
        .groupBy(F.col("name").alias("city"), F.col("code").alias("state"))
        .agg(F.min("city_id").alias("city_id"))
    )
    src = (
        survivors.join(city_lookup, ["city", "state"], "left")
        .join(contact_ids_by_email(contacts), "email", "inner")
        .select(
            "contact_id", "city_id",
            null_if_empty("address").alias("address"),
            null_if_empty("zip").alias("zip"),
        )
    )
    return _upsert_all(addresses, src, ["contact_id"], ["city_id", "address", "zip"], "addresses")


def _upsert_all(old: DataFrame, src: DataFrame, key: list[str], values: list[str], name: str) -> DataFrame:
    """Every old row whose key is in `src` takes its values; keys not in `old` are added.

    `src` must be unique on `key`.
    """
    o, s = old.alias("o"), src.select(*key, *values, F.lit(True).alias("_hit")).alias("s")
    cond = [F.col(f"o.{k}") == F.col(f"s.{k}") for k in key]
    hit = F.col("s._hit").isNotNull()
    kept = o.join(s, cond, "left").select(
        *[F.col(f"o.{k}").alias(k) for k in key],
        *[F.when(hit, F.col(f"s.{v}")).otherwise(F.col(f"o.{v}")).alias(v) for v in values],
    )
    added = src.join(old.select(*key), key, "left_anti")
    return conform(kept, name).unionByName(conform(added, name))


def merge_phones(survivors: DataFrame, contacts: DataFrame, phones: DataFrame) -> DataFrame:
    """phone1 as 'principal' and phone2 as 'alterno'; blank phones leave stored numbers alone."""
    stacked = survivors.select(
        "email",
        F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(c).alias("number")) for c, kind in PHONE_KINDS
        ])).alias("p"),
    ).select("email", "p.kind", "p.number").filter(has_text("number"))
    src = stacked.join(contact_ids_by_email(contacts), "email", "inner").select("contact_id", "kind", "number")
    return _upsert_all(phones, src, ["contact_id", "kind"], ["number"], "phones")


def load_memberships(rows: DataFrame, contacts: DataFrame, departments: DataFrame, memberships: DataFrame) -> DataFrame:
    """Link contacts whose lower-cased email matches to each department named with it; never unlink."""
    pairs = distinct_memberships(rows)
    by_key = contacts.select("contact_id", F.lower("email").alias("email_key"))
    dept = departments.select("department_id", F.col("name").alias("department"))
    links = (
        pairs.join(by_key, "email_key", "inner")
        .join(dept, "department", "inner")
        .select("contact_id", "department_id")
        .distinct()
    )
    new = links.join(memberships.select("contact_id", "department_id"), ["contact_id", "department_id"], "left_anti")
    return memberships.unionByName(conform(new, "memberships"))


def apply_batch(
    directory: Directory, rows: DataFrame, survivors: DataFrame, run_ts: dt.datetime, observed: Observation | None = None
) -> Directory:
    """All load steps in order, each reading the tables the previous one left.

    `rows` is the whole batch (losers and rows without email included) and
    `survivors` its survivors. Raises LoadRefused before building anything if
    a survivor lacks a name. Contacts are stored at once, since three other tables
    need them; `observed` counts those created and updated.
    """
    refuse_incomplete_names(survivors)

    def places() -> tuple[DataFrame, DataFrame]:
        states = load_states(survivors, directory.states)
        return states, load_cities(survivors, states, directory.cities)

    (states, cities), companies, departments = at_once(
        places,
        lambda: load_companies(survivors, directory.companies),
        lambda: load_departments(rows, directory.departments),
    )
    contacts = stored(merge_contacts(survivors, directory.contacts, companies, departments, run_ts, observed), "contacts")
    addresses = merge_addresses(survivors, contacts, states, cities, directory.addresses)
    phones = merge_phones(survivors, contacts, directory.phones)
    memberships = load_memberships(rows, contacts, departments, directory.memberships)
    return Directory(
        states=states, cities=cities, companies=companies, departments=departments,
        contacts=contacts, addresses=addresses, phones=phones, memberships=memberships,
    )


# Reference SQL (DuckDB, tables as views under their names): each step for the
# whole export as one batch over the snapshot.

LOAD_STATES_SQL = f"""
WITH s AS ({SURVIVORS_SQL}),
new AS (
  SELECT DISTINCT state AS code FROM s
  WHERE regexp_full_match(state, '[A-Z]{{2}}')
    AND NOT EXISTS (SELECT 1 FROM dir_states d WHERE d.code = s.state)
)
SELECT state_id, code, name FROM dir_states
UNION ALL
SELECT (SELECT coalesce(max(state_id), 0) FROM dir_states) + row_number() OVER (ORDER BY code),
       code, code
FROM new
"""

LOAD_COMPANIES_SQL = f"""
WITH s AS ({SURVIVORS_SQL}),
new AS (
  SELECT DISTINCT company_name AS name FROM s
  WHERE company_name IS NOT NULL AND company_name <> ''
    AND NOT EXISTS (SELECT 1 FROM dir_companies d WHERE d.name = s.company_name)
)
SELECT company_id, name FROM dir_companies
UNION ALL
SELECT (SELECT coalesce(max(company_id), 0) FROM dir_companies) + row_number() OVER (ORDER BY name), name
FROM new
"""

LOAD_DEPARTMENTS_SQL = f"""
WITH new AS (
  SELECT name FROM ({DISTINCT_DEPARTMENTS_SQL}) a
  WHERE NOT EXISTS (SELECT 1 FROM dir_departments d WHERE d.name = a.name)
)
SELECT department_id, name FROM dir_departments
UNION ALL
SELECT (SELECT coalesce(max(department_id), 0) FROM dir_departments) + row_number() OVER (ORDER BY name), name
FROM new
"""

LOAD_CITIES_SQL = f"""
WITH st AS ({LOAD_STATES_SQL}),
s AS ({SURVIVORS_SQL}),
cand AS (
  SELECT DISTINCT s.city AS name, m.state_id
  FROM s JOIN (SELECT code, min(state_id) AS state_id FROM st GROUP BY code) m ON m.code = s.state
  WHERE s.city IS NOT NULL AND s.city <> ''
),
new AS (
  SELECT * FROM cand
  WHERE NOT EXISTS (SELECT 1 FROM dir_cities d WHERE d.name = cand.name AND d.state_id = cand.state_id)
)
SELECT city_id, name, state_id FROM dir_cities
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM dir_cities) + row_number() OVER (ORDER BY name, state_id),
       name, state_id
FROM new
"""
